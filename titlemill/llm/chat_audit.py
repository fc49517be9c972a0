"""Audit formatted conversations by decoding their turns and the text that contributes to the training loss."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, nvl2, sha2

from titlemill.llm.batches import map_to_rows, iter_rows
from titlemill.llm.chat import ChatTemplate, decode_masked_spans
from titlemill.llm.chunks import broadcast_vocabulary
from titlemill.sources.scratch import materialize

_DECODED_SCHEMA = "conv_id long, n_turns long, said string, loss_chars long, learned string, chars long, section long, part long"
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def audit_conversations(
    formatted: DataFrame,
    tokenizer_path: Path | str,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Return counts and SHA-256 digests of each conversation's parsed turns and the characters its loss mask selects.

    Each turn is hashed as its role and its text, each followed by a line feed. Single-row conversations are hashed
    without a shuffle. Multi-part conversations are hashed incrementally in order, with one part in memory at a time.
    """
    vocabulary = broadcast_vocabulary(formatted.sparkSession, tokenizer_path)

    def decode_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = None
        for conv_id, text, ids, mask, *position in iter_rows(batches):
            tokenizer = tokenizer or template.tokenizer(vocabulary.value)
            turns, loss_text = template.parse(text), "".join(
                decode_masked_spans(tokenizer, template, ids, mask)
            )
            turns_text = "".join(f"{role}\n{content}\n" for role, content in turns)
            yield conv_id, len(turns), turns_text, len(loss_text), loss_text, len(
                text
            ), *position

    rows = formatted.select(
        "conv_id", "text", "token_ids", "loss_mask", "section", "part"
    )
    decoded = map_to_rows(
        rows, decode_rows, _DECODED_SCHEMA, row_bytes=lambda row: 256 + 2 * len(row[2])
    )
    hash_if_unsplit = {
        name: nvl2("part", name, sha2(name, 256)) for name in ("said", "learned")
    }
    decoded = materialize(decoded.withColumns(hash_if_unsplit), "spelled")

    parts = decoded.filter("part IS NOT NULL").repartition("conv_id")
    parts = parts.sortWithinPartitions(
        "conv_id", asc_nulls_last("section"), "part"
    ).drop("section", "part")
    unsplit = decoded.filter("part IS NULL").drop("section", "part")
    return map_to_rows(parts, _digest_parts, _DIGEST_SCHEMA).union(unsplit)


def _digest_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, parts in groupby(iter_rows(batches), lambda row: row[0]):
        turn_digest = sha256()
        loss_digest = sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for _, part_turns, turns_text, part_loss_chars, loss_text, part_chars in parts:
            turn_digest.update(turns_text.encode())
            loss_digest.update(loss_text.encode())
            n_turns += part_turns
            loss_chars += part_loss_chars
            formatted_chars += part_chars
        yield conv_id, n_turns, turn_digest.hexdigest(), loss_chars, loss_digest.hexdigest(), formatted_chars
