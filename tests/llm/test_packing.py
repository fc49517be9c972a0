"""Tests for sequence packing, checked against the reference tokenizer and a brute-force subset-sum search."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from titlemill.errors import SettingsError
from titlemill.llm import packing, queries
from titlemill.llm.byte_bpe import make_byte_bpe_encoder, load_byte_bpe
from titlemill.llm.chunks import vocabulary_path


@pytest.fixture(scope="module")
def path():
    return vocabulary_path(queries.BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(path):
    return make_byte_bpe_encoder(load_byte_bpe(path.read_bytes()))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"  \n\t\xa0\u2003\x1c's1é🙂.", "<|endoftext|>", "the"])
        ).map("".join)
    )
)
def test_byte_bpe_encoder_matches_reference_tokenizer(encode, ids_of, texts):
    assert encode(pa.array(["sliced off", *texts])[1:]).to_pylist() == list(
        map(ids_of, texts)
    )


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(SettingsError):
        load_byte_bpe(vocabulary_path("word_bpe_49k.json").read_bytes())


@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 9), max_size=6),
    st.integers(0, 90),
)
def test_subset_sum_is_optimal(length_counts, capacity):
    sums = {0}
    for length in Counter(length_counts).elements():
        sums |= {total + length for total in sums if total + length <= capacity}
    selected = packing.solve_subset_sum(length_counts.items(), capacity)
    assert sum(selected.elements()) == max(sums)
    assert selected <= Counter(length_counts)


@pytest.mark.parametrize(
    ("lengths", "max_padding", "expected"),
    [
        ([4, 4, 3, 3, 3, 3], 10, [[4, 3, 3], [4, 3, 3]]),
        ([6] * 5, 10, [[6]] * 5),
        ([6] * 5, 1, [[6, 4], [6, 2, 2], [6, 4]]),
    ],
    ids=["better than first fit", "uncut copies", "cut copies"],
)
def test_packing_minimizes_padding(spark, path, lengths, max_padding, expected):
    docs = documents(spark, [" a" * (length - 1) for length in lengths]).coalesce(1)
    pieces = packing.pack_documents(
        docs, path, end_id=1, window=10, max_padding=max_padding
    )
    assert [
        row[-1]
        for row in sorted(
            collect_tuples(packing.assemble_sequences(pieces, 0, window=10))
        )
    ] == expected


def test_every_token_is_packed_exactly_once(spark, path, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, random.Random(seed).randint(1, 90))
            for seed in range(200)
        ),
    ]
    docs = with_conflicting_columns(documents(spark, texts)).coalesce(2)
    pieces = packing.pack_documents(
        docs, path, end_id=1, window=64, max_padding=1, pool_tokens=4000
    )
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    rows = collect_tuples(pieces)
    for doc_id, start, length, doc_tokens, _, _, ids in sorted(rows):
        assert (start, 4 * length, doc_tokens) == (
            len(by_document[doc_id]),
            len(ids),
            len(ids_of(texts[doc_id])) + 1,
        )
        by_document[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert by_document == {
        doc_id: [*ids_of(text), 1] for doc_id, text in enumerate(texts)
    }

    for *_, sequence_id, offset, ids in sorted(rows, key=lambda row: row[4:6]):
        assert offset == len(by_sequence[sequence_id])
        by_sequence[sequence_id] += np.frombuffer(ids, "<u4").tolist()
    assert max(map(len, by_sequence.values())) == 64
    assembled = collect_tuples(packing.assemble_sequences(pieces, pad_id=7, window=64))
    padded = {
        sequence_id: ids + [7] * (64 - len(ids))
        for sequence_id, ids in by_sequence.items()
    }
    assert {
        row[0]: np.frombuffer(row[1], "<u4").tolist() for row in assembled
    } == padded


def test_handles_duplicate_ids_null_ids_and_empty_input(spark, path):
    docs = documents(spark, ["a", "a", None], ids=[5, 5, None]).coalesce(1)
    assert [
        row[:3] for row in collect_tuples(packing.pack_documents(docs, path, 1))
    ] == [(5, 0, 2), (5, 0, 2), (None, 0, 1)]
    assert packing.pack_documents(documents(spark, []), path, 1).count() == 0


def test_packs_supplied_corpus_with_low_padding_and_no_shuffle(
    spark, supplied_dir, ids_of
):
    pieces = queries.packed_pieces(spark, supplied_dir)
    assert "Exchange" not in pieces._jdf.queryExecution().executedPlan().toString()
    texts = collect_tuples(
        queries.read_table(spark, supplied_dir, "documents").select("doc_id", "text")
    )
    ids = {doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in texts}
    rows = collect_tuples(pieces)
    assert all(
        crc == zlib.crc32(ids[doc_id][start : start + length])
        for doc_id, start, length, crc, *_ in rows
    )
    assert (
        sum(row[2] for row in rows)
        == sum(map(len, ids.values()))
        > 0.99 * 2048 * len({row[5] for row in rows})
    )


def test_sequence_ids_are_stable_after_coalesce(spark, path):
    docs = documents(
        spark, [generate_text(seed, 40) for seed in range(30)]
    ).repartition(3, "doc_id")
    pieces = packing.pack_documents(docs, path, end_id=1, window=256)
    assert sorted(collect_tuples(pieces.coalesce(1))) == sorted(collect_tuples(pieces))
