"""Build a training mix from raw documents: filtering, deduplication, decontamination and mixing.

Each stage consumes the full output of the previous one, and all but the last preserve the input
schema. Documents with null text or no letters are dropped by the language filter, and repeated
rows are dropped by deduplication. Every stage accepts an empty table.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_contamination
from tidemark.llm.language_id import fit_languages, identify_languages
from tidemark.llm.mixing import apply_mix, cycled_weights, plan_mix
from tidemark.llm.near_duplicates import drop_near_duplicates
from tidemark.llm.queries import SOURCE_WEIGHTS, read_table, toxicity_model
from tidemark.llm.toxicity import score_toxicity
from tidemark.session import build_session
from tidemark.storage import materialize, temporary_tables

MAX_TOXICITY = 0.5
# Just below 0.5, so documents split evenly between two known languages are retained.
MIN_LANGUAGE_SCORE = 0.45


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data in `sf_dir`."""
    scored_df = score_toxicity(_wrap_documents(docs), toxicity_model(spark, sf_dir))
    return _filter_and_unwrap(scored_df, F.col("score") < MAX_TOXICITY)


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not confidently match any language labelled in the corpus.

    Without language labels there is no training data, so only documents with no letters are dropped.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions_df = identify_languages(_wrap_documents(docs), model)
    return _filter_and_unwrap(predictions_df, F.col("score") >= MIN_LANGUAGE_SCORE)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (5-word shingle Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one."""
    contamination_df = find_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _filter_and_unwrap(contamination_df, ~F.col("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight, numbering the copies in `epoch`."""
    return apply_mix(docs, plan_mix(docs, cycled_weights(*SOURCE_WEIGHTS)))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with temporary_tables(spark) as materialize_temp:
        for _, stage in filter_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `text` plus the full row as a struct, so operators cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("document"))


def _filter_and_unwrap(wrapped_df: DataFrame, condition: Column) -> DataFrame:
    return wrapped_df.filter(condition).select("document.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)
