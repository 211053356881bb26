"""Allow and block rules for URLs, matched by a sort-merge range join in plain Spark SQL.

With its labels reversed, a host shares a prefix with all its subdomains, and keys with the same
prefix form an interval in sort order. These intervals can nest but never partially overlap, so a
sweep over the sorted endpoints and URLs only needs a stack of open intervals.

The first sweep matches each URL's host and parent domains against the rule hosts, and the second
matches its path against the rules of those hosts. Neither rules nor URLs are broadcast, and the
sweeps are range-partitioned to handle skew: one host may have millions of rules or a third of all
pages.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import scan
from tidemark.operators.scans import Preceding, RunningSum
from tidemark.storage import Materializer, materialize, temporary_tables

ALLOW, BLOCK = "allow", "block"
# This byte never occurs in UTF-8, so prefix + sentinel sorts right after all keys with that prefix.
PREFIX_END_SENTINEL = b"\xff"


def url_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and ``/``, ``?`` or ``#``, lowercasing ASCII."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    id_column: str = "page_id",
    url: str = "url",
    default: str = ALLOW,
    bare_hosts: bool = True,
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, best matching ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. Precedence goes to the longest rule, then the
    longer host, then a block verdict. With ``bare_hosts``, host matching ignores any user info,
    port or trailing dot.

    A null URL, or one without ``://``, has an empty host and path. If no rule matches, ``rule`` is
    null and the verdict is ``default``. A rule with a null path matches every path, and one with no
    host or no verdict is ignored. Ids are only passed through, so they may be null or duplicated.
    """
    rules = rules.select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).filter("host != '' AND verdict IS NOT NULL")
    ranked_rule = F.struct(
        (F.length("host") + F.length("path")).alias("length"),
        F.length("host").alias("host_length"),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    host = F.col("host")
    hostname = (
        F.regexp_replace(host, r"(?s)^.*@|\.?(:\d*)?\z", "") if bare_hosts else host
    )

    with temporary_tables(pages.sparkSession) as materialize_temp:
        urls = materialize_temp(
            pages.select(
                F.col(id_column).alias("id"),
                url_host(F.col(url)).alias("host"),
                url_path(F.col(url)).alias("path"),
                F.monotonically_increasing_id().alias("row"),
            )
        )
        host_prefixes = rules.select(
            _reverse_host(host).alias("key"), host.alias("value")
        )
        host_matches = _match_prefixes(
            urls.select("row", "path", _reverse_host(hostname).alias("key")),
            host_prefixes,
            materialize_temp,
        )
        candidates = host_matches.select(
            "row", "path", F.explode("stack").alias("host")
        )

        path_key = F.concat(_reverse_host(host), F.lit("/"), "path").alias("key")
        path_prefixes = rules.select(path_key, ranked_rule.alias("value"))
        path_matches = _match_prefixes(
            materialize_temp(candidates.select("row", path_key)),
            path_prefixes,
            materialize_temp,
        )
        best_matches = path_matches.groupBy("row").agg(
            F.max(F.array_max("stack")).alias("winner")
        )
        return materialize(
            urls.join(best_matches, "row", "left").select(
                F.col("id").alias(id_column),
                "host",
                "path",
                "winner.rule",
                F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
            )
        )


def _match_prefixes(
    points: DataFrame, prefixes: DataFrame, materialize_temp: Materializer
) -> DataFrame:
    """Add ``stack``: the ``value`` of every prefix matching the point's ``key``, shortest first.

    Duplicate prefixes keep their maximum value. Points must have a non-negative ``row`` id, which
    breaks ties so that equal keys can be split across partitions.
    """
    key = F.col("key").cast("binary")
    intervals = prefixes.groupBy("key").agg(F.max("value").alias("value"))
    start = (key, F.lit(1), "value")
    end = (F.concat(key, F.lit(PREFIX_END_SENTINEL)), F.lit(-1), F.lit(None))
    endpoints = materialize_temp(
        intervals.select(F.stack(F.lit(2), *start, *end)).toDF("key", "step", "value")
    )
    endpoints = scan(endpoints, [], ["key"], height=RunningSum(F.col("step")))
    # An interval's start pushes its value onto the stack, and its end clears the same level.
    level = F.col("height") + (F.col("step") < 0).cast("int")
    endpoints = materialize_temp(
        endpoints.select("key", F.lit(-1).alias("row"), level.alias("level"), "value")
    )

    level_scans = {
        f"level_{level}": Preceding(F.when(F.col("level") == level, F.struct("value")))
        for level in range(1, (endpoints.agg(F.max("level")).first()[0] or 1) + 1)
    }
    merged = points.withColumn("key", key).unionByName(
        endpoints, allowMissingColumns=True
    )
    stack = F.array_compact(F.array(*(f"{level}.value" for level in level_scans)))
    scanned = scan(merged, [], ["key", "row"], **level_scans)
    return scanned.filter("row >= 0").select(*points.columns, stack.alias("stack"))


def _reverse_host(host: Column) -> Column:
    """Convert ``www.example.org`` to ``org.example.www.``, so prefixes only match whole labels."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
