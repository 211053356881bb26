"""Line tokenization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(line: Column, separator: str = ",") -> Column:
    """Split a line into an array of tokens, without trimming or normalizing them.

    Only trailing empty tokens are dropped. An empty line yields a single empty token. A line that
    is null or contains only separators yields null.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    trimmed_line = F.rtrim(line, F.lit(separator))
    pattern = separator if separator.isalnum() else f"\\{separator}"
    return F.when((trimmed_line != "") | (line == ""), F.split(trimmed_line, pattern))
