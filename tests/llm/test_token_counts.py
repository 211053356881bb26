import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents,
    get_executed_plan,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows
from tidemark.llm import token_counts
from tidemark.llm.queries import VOCABULARY_FILE, unigram_token_counts
from tidemark.llm.token_counts import UnigramCounter, count_tokens

# Use a small alphabet and few distinct scores so that segmentations often tie.
SCORES = st.dictionaries(
    st.text("ab é", min_size=1, max_size=3),
    st.sampled_from([-1.0, -2.0, -3.0, -1.5]),
    min_size=1,
)


def build_reference_tokenizer(counter: UnigramCounter) -> Unigram:
    byte_pieces = [
        (f"<0x{value:02X}>", 0.0) for value in range(256) if counter.byte_fallback
    ]
    pieces = [("<unk>", 0.0), *byte_pieces, *counter.scores.items()]
    return Unigram(pieces, 0, counter.byte_fallback)


@pytest.fixture(scope="module")
def counter():
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return UnigramCounter.from_sentencepiece(path)


@given(
    SCORES,
    st.booleans(),
    st.lists(st.text("ab éx🙂", max_size=14), min_size=1, max_size=6),
)
@settings(deadline=None, database=None, max_examples=400)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, byte_fallback, texts
):
    counter = UnigramCounter(scores, byte_fallback)
    expected = [
        len(build_reference_tokenizer(counter).tokenize(text)) for text in texts
    ]
    assert [counter.best_path(text)[1] for text in texts] == expected
    assert counter.describe(pa.array(texts))["n_tokens"].tolist() == expected


def test_tie_break_prefers_longer_last_piece_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "cd": -1.0, "abc": -2.0}
    assert UnigramCounter(scores).best_path("abcd") == (-3.0, 3)


def test_cache_eviction_does_not_change_counts(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_STRETCHES", 1)
    counter = UnigramCounter({"a": -1.0, "b": -1.0, "ab": -1.0})
    assert counter.describe(pa.array(["abba", "bab"]))["n_tokens"].tolist() == [3, 2]


def test_sample_token_counts_match_reference_tokenizer(sample, counter):
    sample.run(unigram_token_counts)
    rows = sample.rows(
        "SELECT text, n_tokens FROM documents LEFT JOIN result USING (doc_id)"
    )
    tokenizer = build_reference_tokenizer(counter)
    assert all(
        n == len(tokenizer.tokenize(counter.normalize(text))) for text, n in rows
    )


def test_counts_from_unigram_model_file_match_sentencepiece(sample, counter, tmp_path):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.ParseFromString(
        Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE).read_bytes()
    )
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    for entry in proto.pieces:
        entry.score = counter.scores.get(entry.piece, 0.0)
    path = tmp_path / "unigram.model"
    path.write_bytes(proto.SerializeToString())

    texts = [
        text for [text] in sample.rows("SELECT text FROM documents")
    ] + EDGE_CASE_TEXTS[1:]
    expected = map(len, SentencePieceProcessor(model_file=str(path)).encode(texts))
    result = UnigramCounter.from_sentencepiece(path).describe(pa.array(texts))
    assert result["n_tokens"].tolist() == list(expected)


def test_handles_edge_case_and_duplicate_rows(spark, counter):
    texts = [*EDGE_CASE_TEXTS, "<s> one </s>", "one"]
    result = count_tokens(
        with_conflicting_columns(create_documents(spark, texts)), counter
    )
    tokenizer = build_reference_tokenizer(counter)
    expected = [
        len(tokenizer.tokenize(counter.normalize(text or ""))) for text in texts
    ]
    assert collect_sorted_rows(result, "doc_id", "n_tokens") == list(
        enumerate(expected)
    )
    assert expected[:2] == [0, 0]
    assert "Exchange" not in get_executed_plan(result)
    assert count_tokens(table(spark, []), counter).collect() == []
