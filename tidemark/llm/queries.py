"""Queries that run each operator on its full input table from a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.decontamination import find_contamination
from tidemark.llm.language_id import fit_languages, identify_languages
from tidemark.llm.minhash import MinHash
from tidemark.llm.mixing import cycled_weights, plan_mix
from tidemark.llm.multi_index import MultiIndex
from tidemark.llm.near_duplicates import find_near_duplicates
from tidemark.llm.pseudo_likelihood import fit_masked_model, score_pseudo_likelihood
from tidemark.llm.token_counts import UnigramCounter, count_tokens
from tidemark.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tidemark.llm.url_rules import ALLOW, BLOCK, apply_url_rules

SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY_FILE = "piece_bpe_32k.model"
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def held_out() -> Column:
    """Flag the 20% of documents held out from classifier training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out set."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return MultiIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the words each document contributes with round-robin source weights 1, 2 and 3."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), cycled_weights(*SOURCE_WEIGHTS)
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document using the vocabulary in ``tokenizer_dir`` or ``$TOKENIZER_DIR``."""
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counter = UnigramCounter.from_sentencepiece(
        os.path.join(vocabulary_dir, VOCABULARY_FILE)
    )
    token_counts = count_tokens(read_table(spark, data_dir, "documents"), counter)
    return token_counts.select("doc_id", "n_tokens", "path_score")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(), "score", predicted, "margin")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the held-out set."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, fit_languages(docs.filter(~held_out())))
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def masked_lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a model trained on all documents."""
    docs = read_table(spark, data_dir, "documents")
    return score_pseudo_likelihood(docs, fit_masked_model(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, matching hosts as written."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rule_array).toDF("host", "path", "verdict")
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), rules, bare_hosts=False
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and a Jaccard threshold of 0.8."""
    minhash = MinHash(shingle_words=2, threshold=0.8)
    return find_near_duplicates(read_table(spark, data_dir, "documents"), minhash)
