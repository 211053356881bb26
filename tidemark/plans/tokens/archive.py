"""Token statistics over the stored archive of text lines."""

from collections.abc import Iterable
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.times import floor_time
from tidemark.operators.frequent import top_k_items
from tidemark.operators.rows import tokenize
from tidemark.operators.user_functions import flat_map
from tidemark.sources.tables import TEXT_LINES, repartition_if_small

# Tokens are counted in windows of this length, aligned to the epoch.
WINDOW_DURATION = timedelta(seconds=5)
TOP_TOKENS = 10


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each line into one row per token, with its position."""
    return tokenize(TEXT_LINES.load(spark, data_dir).select("line_id", "line"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's count and its first and last arrival times."""
    tokens = tokenize(
        repartition_if_small(TEXT_LINES.load(spark, data_dir).select("arrival", "line"))
    )
    return tokens.groupBy("token").agg(
        F.count("*").alias("n"),
        F.min("arrival").alias("first_arrival"),
        F.max("arrival").alias("last_arrival"),
    )


def window_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent tokens per five-second arrival-time window."""
    counts = (
        tokenize(
            repartition_if_small(
                TEXT_LINES.load(spark, data_dir).select("arrival", "line")
            )
        )
        .groupBy(
            floor_time(F.col("arrival"), WINDOW_DURATION).alias("window_start"), "token"
        )
        .agg(F.count("*").alias("n"))
    )
    ranked = top_k_items(counts, ["window_start"], "token", TOP_TOKENS)
    return ranked.select("window_start", "rank_no", "token", "n")


def adjacent_tokens(line: str | None) -> Iterable[tuple[str, str]]:
    """Return the pairs of adjacent tokens (bigrams) in a line."""
    return pairwise((line or "").rstrip(",").split(","))


def user_function_token_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count token bigrams by flat-mapping a Python function over the lines."""
    lines = repartition_if_small(TEXT_LINES.load(spark, data_dir).select("line"))
    pairs = flat_map(
        lines, ["line"], adjacent_tokens, "first_token string, second_token string"
    )
    return pairs.groupBy("first_token", "second_token").agg(F.count("*").alias("n"))
