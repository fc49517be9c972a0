"""Cached tokenization: split texts into chunks that no token can span, and tokenize each distinct chunk once."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from titlemill.errors import SettingsError
from titlemill.llm.batches import make_list_array

CHUNK_SCHEMA = pa.schema([("chunk", pa.string()), ("ids", pa.list_(pa.int32()))])

_MAX_VOCABULARY_BYTES = 128 << 20


def vocabulary_path(name: str) -> Path:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: Path | str) -> Broadcast:
    """Broadcast the contents of a tokenizer file so that executors don't need a local copy."""
    if Path(path).stat().st_size > _MAX_VOCABULARY_BYTES:
        raise SettingsError(f"{path} is too large to be a tokenizer's vocabulary")
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def split_at_spaces(
    texts: pa.StringArray, not_after: str
) -> tuple[pa.StringArray, np.ndarray]:
    """Split before each space unless it follows a character in ``not_after``. The split is zero-copy.

    Returns the chunks of all texts in order, and each text's offset into them. Nulls are treated as empty strings.
    """
    texts = texts.fill_null("").cast(pa.string())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    data = np.frombuffer(data_buffer, np.uint8)
    spaces = offsets[0] + np.flatnonzero(data[offsets[0] : offsets[-1]] == ord(" "))

    preceding_bytes = np.zeros(len(spaces), np.uint32)
    excluded = np.zeros(len(spaces), bool)
    codes = [character.encode() for character in not_after]
    for width in range(1, max(map(len, codes)) + 1):
        preceding_bytes |= data.take(spaces - width, mode="clip").astype(
            np.uint32
        ) << 8 * (width - 1)
        excluded |= np.isin(
            preceding_bytes,
            [int.from_bytes(code) for code in codes if len(code) == width],
        )

    splits = np.sort(
        np.concatenate(
            (offsets, spaces[~excluded]), dtype=np.int32, casting="same_kind"
        ),
        kind="stable",
    )
    splits = splits[np.diff(splits, prepend=-1) > 0]
    return pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data_buffer
    ), np.searchsorted(splits, offsets)


class ChunkTable:
    """A per-task cache that maps distinct chunks to their token ids.

    :param tokenize: returns the token ids for each chunk in a list.
    :param known: initial cache entries, in ``CHUNK_SCHEMA``.
    :param memory_bytes: new chunks are cached while the table is smaller than this. Does not affect results.
    """

    def __init__(
        self,
        tokenize: Callable[[list[str]], pa.ListArray],
        known: pa.Table | None = None,
        memory_bytes: int = 32 << 20,
    ):
        self._segment = tokenize
        self._known = CHUNK_SCHEMA.empty_table() if known is None else known
        self._memory_bytes = memory_bytes

    def encode(self, chunks: pa.StringArray, offsets: np.ndarray) -> pa.ListArray:
        """Return each text's token ids, concatenated in chunk order, given the output of :func:`split_at_spaces`."""
        dict_encoded = chunks.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return make_list_array(ids.values, ids.offsets.to_numpy()[offsets])

    def _look_up(self, distinct_chunks: pa.StringArray) -> pa.ListArray:
        match_indices = pc.index_in(self._known["chunk"], distinct_chunks)
        hits = match_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_chunks)), hits)
        new_chunks = distinct_chunks.take(misses)
        new_ids = self._segment(new_chunks.to_pylist())
        ids = pa.concat_arrays(
            [*self._known["ids"].filter(match_indices.is_valid()).chunks, new_ids]
        )
        if self._known.nbytes < self._memory_bytes:
            self._known = pa.concat_tables(
                [self._known, pa.table([new_chunks, new_ids], schema=CHUNK_SCHEMA)]
            )
        order = np.empty(len(distinct_chunks), np.int64)
        order[np.concatenate((hits, misses))] = np.arange(len(distinct_chunks))
        return ids.take(order)
