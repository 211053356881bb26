import random

import pytest

import corpus_pipeline
from tests.llm.support import generate_words, table, with_conflicting_columns
from tests.support import collect_sorted_rows
from tidemark.storage import materialize

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
VOCABULARIES = {
    "ka": generate_words(300, "ka ri to mu na"),
    "ze": generate_words(300, "zé or sch ül ben"),
    "ру": generate_words(300, "до ми ля ро си"),
}


def prose(seed: int, lang: str = "ka", insults: int = 0) -> str:
    """Generate synthetic text, using a nonsense word as a placeholder for toxic language."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARIES[lang], k=100) + ["grobnak"] * insults
    return " ".join(rng.sample(words, len(words)))


def write_input_tables(
    spark,
    folder,
    documents: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    rows = [
        (doc_id, text, lang, ("a", "b", None)[doc_id % 3], None)
        for doc_id, text, lang in documents
    ]
    with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_drops_only_the_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, prose(n, lang), lang) for n, lang in enumerate([*VOCABULARIES] * 50)
    ]
    clean_rows += [
        (150, prose(150), None),
        (151, " ".join(map(prose, range(2000, 4000))), "ka"),
    ]
    bad_rows_by_stage = {
        "toxicity": [(n, prose(n, insults=3), "ka") for n in range(200, 240)],
        "language_id": [
            (300, None, "ka"),
            (301, "12 34", None),
            (302, "日本語 中文", None),
        ],
        "near_duplicates": [(400, prose(0), "ka"), (401, prose(3) + " kari", "ka")],
        "decontamination": [(500, f"{prose(500)} {prose(999).upper()[:200]}", "ka")],
    }
    documents = [
        *clean_rows,
        clean_rows[1],
        *(row for rows in bad_rows_by_stage.values() for row in rows),
    ]
    labels = [(n, int(n >= 200)) for n in (*range(120), *range(200, 230))]
    folder = write_input_tables(spark, tmp_path, documents, labels, [(1, prose(999))])

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs.dtypes
    expected_ids = {doc_id for doc_id, *_ in documents}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        expected_ids -= {doc_id for doc_id, *_ in bad_rows_by_stage[name]}
        assert {
            doc_id for [doc_id] in collect_sorted_rows(docs, "doc_id")
        } == expected_ids, name
        assert docs.dtypes == expected_dtypes
    assert docs.count() == len(clean_rows)

    mixed_df = corpus_pipeline.mix_sources(spark, docs, folder)
    word_counts_df = (
        mixed_df.selectExpr("source", "size(split(text, ' ')) AS words")
        .groupBy("source")
        .sum()
    )
    word_counts = dict(word_counts_df.collect())
    assert (word_counts["a"], word_counts[None]) == (3 * 5100, 3 * 5000)
    assert sum(word_counts.values()) == pytest.approx(215_100, rel=0.1)


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    mixed_df = corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    )
    assert mixed_df.count() == 0 and mixed_df.columns[-1] == "epoch"
