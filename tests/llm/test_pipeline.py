"""Tests for each stage of the corpus pipeline. The low-quality texts and the credential are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples
from titlemill.llm import queries
from titlemill.llm.chunks import vocabulary_path
from titlemill.operators import skew
from titlemill.sources.scratch import materialize


@pytest.mark.parametrize(
    "broadcast_bytes", [skew.BROADCAST_BYTES, 0], ids=["small lookups", "large lookups"]
)
def test_each_stage_removes_expected_content(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    clean_texts = [
        generate_text(seed, 20_000 if seed == 9 else 120) for seed in range(80)
    ]
    text_with_secret = f'{generate_text(99, 200)} pwd = "m@de-up!1"'
    dropped_by_stage = {
        "language_id": [None, "", "123 456"],
        "quality_rules": ["The er on", generate_text(90, 120).replace(" ", "### ")],
        "near_duplicates": [clean_texts[0], replace_random_words(clean_texts[1], 0, 1)],
        "secret_scan": [],
    }
    texts = [
        *clean_texts,
        text_with_secret,
        *(text for dropped in dropped_by_stage.values() for text in dropped),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, lang=[None] + ["en"] * (len(texts) - 1))
    )
    remaining_ids = list(range(len(texts)))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(
            stage(spark, docs, str(tmp_path)), name
        )
        del remaining_ids[81 : 81 + len(dropped_by_stage[name])]
        assert docs.dtypes == input_dtypes
        assert (
            sorted(doc_id for (doc_id,) in collect_tuples(docs.select("doc_id")))
            == remaining_ids
        )
    assert docs.filter("n_chars != length(text)").count() == 0

    packed = [b""] * len(remaining_ids)
    for doc_id, *_, ids in sorted(
        collect_tuples(corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)))
    ):
        packed[doc_id] += ids
    tokenizer = Tokenizer.from_file(str(vocabulary_path(queries.BYTE_BPE_FILE)))
    decoded = [
        tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist()) for ids in packed
    ]
    assert decoded == [
        *clean_texts,
        text_with_secret.replace("m@de-up!1", "[REDACTED]"),
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
