"""Tests for SentencePiece encoding and decoding, checked against the library's output on full texts."""

import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from titlemill.llm import pieces, queries
from titlemill.llm.chunks import vocabulary_path


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=str(path))


@pytest.mark.parametrize(
    "table_bytes",
    [0, 3000, 1 << 20],
    ids=["no table", "part of the words", "all shared words"],
)
def test_encode_and_decode_match_sentencepiece(spark, path, library, table_bytes):
    rng = random.Random(3)
    random_texts = [
        "".join(rng.choices([*"   ▁\n\t\xa0é🙂a", "the"], k=rng.randint(1, 25)))
        for _ in range(500)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(0, 50_000, "de")]
    encoded = pieces.encode_pieces(
        with_conflicting_columns(documents(spark, texts)), path, table_bytes
    )
    actual = sorted(
        collect_tuples(
            pieces.decode_pieces(encoded, path).select(
                "doc_id", "token_ids", "decoded", "row"
            )
        )
    )
    expected_ids = library.encode([text or "" for text in texts])
    assert actual == [
        (doc_id, ids, library.decode(ids) or "", "extra")
        for doc_id, ids in enumerate(expected_ids)
    ]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "none"])
def test_round_trip_matches_encode_then_decode(spark, path, texts):
    docs = with_conflicting_columns(documents(spark, texts))
    expected = pieces.decode_pieces(pieces.encode_pieces(docs, path), path).toArrow()
    assert_same_rows(
        pieces.round_trip(docs, path).toArrow().select(expected.column_names),
        collect_tuples(expected),
    )


@pytest.mark.parametrize("texts", [[], [None], [""]])
def test_handles_empty_and_null_input(spark, path, texts):
    decoded = pieces.decode_pieces(
        pieces.encode_pieces(documents(spark, texts), path), path
    )
    assert collect_tuples(decoded.select("token_ids", "decoded")) == [([], "")] * len(
        texts
    )


def test_supplied_corpus_digests_match_sentencepiece(spark, supplied_dir, library):
    def build_expected_row(doc_id, text):
        ids = library.encode(text or "")
        texts = ",".join(map(str, ids)), library.decode(ids) or ""
        return doc_id, len(ids), *(sha256(text.encode()).hexdigest() for text in texts)

    rows = collect_tuples(
        queries.read_table(spark, supplied_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.piece_digests(spark, supplied_dir),
        [build_expected_row(*row) for row in rows],
    )
