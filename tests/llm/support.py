"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names used by the operators that may collide with columns in the caller's table.
CONFLICTING_COLUMNS = (
    "id",
    "key",
    "row",
    "label",
    "score",
    "size",
    "copies",
    "described",
    "spans",
    "group",
)

BLANK_TEXTS = [None, "", " \t\r\n"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "12 34 --",
    "one",
    "É\u00a0é\u2003日本語 🙂",
    "a\x00b",
    "echo " * 500_000,
]


def table(spark: SparkSession, rows, schema: str = DOCUMENTS_SCHEMA) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        2
    )


def create_documents(spark: SparkSession, texts) -> DataFrame:
    return table(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = (
        f"'mine' AS `{name}`"
        for name in (*CONFLICTING_COLUMNS, "odd.name")
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    return {row[id_column]: row for row in df.collect()}


def generate_words(count: int, syllables: str, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return [
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4))) for _ in range(count)
    ]


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
