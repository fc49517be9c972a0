"""SentencePiece encoding using a lookup table of distinct words, and decoding.

The model replaces each space with a marker, and no piece contains a marker after a non-marker character. A word with
its leading markers is therefore segmented the same way in any context.

Spark finds the words that occur in more than one batch of texts and segments each once. The resulting lookup table is
broadcast, and tasks join its ids back to the words by position. Words missing from the table are segmented once by
each task that encounters them. Only distinct words are shuffled, never individual occurrences.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, octet_length
from sentencepiece import SentencePieceProcessor

from titlemill.errors import SettingsError
from titlemill.llm.batches import (
    make_batch_udf,
    make_list_array,
    lists_to_numpy,
    map_batches,
    lengths_to_offsets,
    batch_by_weight,
    iter_slices,
)
from titlemill.llm.chunks import (
    CHUNK_SCHEMA,
    ChunkTable,
    split_at_spaces,
    broadcast_vocabulary,
)
from titlemill.llm.columns import with_struct_fields
from titlemill.sources.scratch import materialize, delete_materialized

_WORD_START_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_TABLE_BYTES = 64 << 20
_LISTING_BYTES = 16 << 20
_CHARACTERS_PER_CALL = 1 << 18


def encode_pieces(
    docs: DataFrame, model_path: Path | str, table_bytes: int = _TABLE_BYTES
) -> DataFrame:
    """Add ``token_ids``, identical to the ``sentencepiece`` encoding of the full ``text`` with no special tokens added.

    A null or empty text has no ids. All rows are encoded, including duplicates, and empty input gives empty output.
    Raises ``SettingsError`` if the model's pieces can span a space.

    :param table_bytes: size limit of the broadcast lookup table, which prioritizes words found in the most batches.
        It affects only where a word is segmented, never its ids.
    """
    encoder_factory = _make_encoder_factory(
        docs, broadcast_vocabulary(docs.sparkSession, model_path), table_bytes
    )
    return docs.withColumn(
        "token_ids",
        make_batch_udf(docs.sparkSession, encoder_factory, "array<int>")("text"),
    )


def decode_pieces(encoded_df: DataFrame, model_path: Path | str) -> DataFrame:
    """Add ``decoded``, the text decoded from ``token_ids``. Null or empty ids decode to an empty string."""
    model = broadcast_vocabulary(encoded_df.sparkSession, model_path)
    decode_udf = make_batch_udf(
        encoded_df.sparkSession, lambda: partial(_decode, _load(model)), "string"
    )
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(
    docs: DataFrame, model_path: Path | str, table_bytes: int = _TABLE_BYTES
) -> DataFrame:
    """Combine :func:`encode_pieces` and :func:`decode_pieces`, using one Python worker per task instead of two."""
    model = broadcast_vocabulary(docs.sparkSession, model_path)
    encoder_factory = _make_encoder_factory(docs, model, table_bytes)
    result_fields = ["token_ids", "decoded"]

    def make_round_trip_fn():
        encode = encoder_factory()
        processor = _load(model)

        def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
            ids = encode(texts)
            return pa.StructArray.from_arrays(
                [ids, _decode(processor, ids)], result_fields
            )

        return encode_and_decode

    round_trip_udf = make_batch_udf(
        docs.sparkSession, make_round_trip_fn, "token_ids array<int>, decoded string"
    )
    return with_struct_fields(docs, round_trip_udf("text"), result_fields)


def _make_encoder_factory(
    docs: DataFrame, model: Broadcast, table_bytes: int
) -> Callable[[], Callable]:
    """Build and broadcast the word lookup table, and return a factory that creates each task's encoder."""
    _validate_word_boundaries(_load(model))
    table = docs.sparkSession.sparkContext.broadcast(
        _build_common_word_table(docs, model, table_bytes)
    )

    def make_encoder():
        word_cache = ChunkTable(
            partial(_segment, _load(model)),
            table.value,
            table.value.nbytes + _LISTING_BYTES,
        )
        return lambda texts: word_cache.encode(*_split_words(texts))

    return make_encoder


def _decode(processor: SentencePieceProcessor, lists: pa.ListArray) -> pa.StringArray:
    return pa.array(
        [processor.decode(ids.tolist()) or "" for ids in lists_to_numpy(lists)],
        pa.string(),
    )


def _load(model: Broadcast) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model.value)


def _validate_word_boundaries(processor: SentencePieceProcessor) -> None:
    pieces = processor.id_to_piece(list(range(len(processor))))
    if processor.normalize("a") != f"{_WORD_START_MARKER}a" or any(
        _WORD_START_MARKER in piece.lstrip(_WORD_START_MARKER) for piece in pieces
    ):
        raise SettingsError(
            "The model must mark the start of every word, and none of its pieces may cross a space"
        )


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts into words with their leading spaces, prepending a space to the first word as the model does."""
    prefixed = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    return split_at_spaces(prefixed, not_after=" " + _WORD_START_MARKER)


def _segment(processor: SentencePieceProcessor, words: list[str]) -> pa.ListArray:
    """Encode space-prefixed words as ids. A dummy letter is prepended so the library doesn't add its own marker."""
    prefix_length = len(processor.encode("a"))
    arrays = [pa.array([], CHUNK_SCHEMA.field("ids").type)]
    for batch in batch_by_weight(words, _CHARACTERS_PER_CALL, len):
        id_lists = [
            ids[prefix_length:]
            for ids in processor.encode(["a" + word for word in batch], num_threads=1)
        ]
        arrays.append(
            make_list_array(
                np.fromiter(chain.from_iterable(id_lists), np.int32),
                lengths_to_offsets(list(map(len, id_lists))),
            )
        )
    return pa.concat_arrays(arrays)


def _list_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    word_arrays = (
        _split_words(texts)[0].unique()
        for batch in batches
        for texts in iter_slices(batch["text"])
    )
    for word_batch in batch_by_weight(
        word_arrays, _LISTING_BYTES, lambda words: words.nbytes
    ):
        yield pa.record_batch({"chunk": pa.chunked_array(word_batch).unique()})


def _build_common_word_table(
    docs: DataFrame, model: Broadcast, table_bytes: int
) -> pa.Table:
    """Build an id lookup table of words found in multiple batches, keeping the most frequent within ``table_bytes``."""
    batch_words_df = map_batches(docs.select("text"), _list_words, "chunk string")
    counts_df = batch_words_df.groupBy("chunk").count().filter("count > 1")
    # Bucket the counts on a log scale; eight levels per doubling gives at most about 500 levels.
    words_df = materialize(
        counts_df.select("chunk", floor(8 * log2("count")).alias("level")), "words"
    )

    # Each row stores two offsets, the word's bytes, and at most one id per byte.
    level_sizes = (
        words_df.groupBy("level")
        .agg(F.sum(8 + 5 * octet_length("chunk").cast("long")))
        .collect()
    )
    level_sizes.sort(reverse=True)
    cumulative_bytes = np.cumsum([size for _, size in level_sizes])
    selected_levels = [
        level
        for (level, _), total in zip(level_sizes, cumulative_bytes)
        if total <= table_bytes
    ]

    segment_udf = make_batch_udf(
        docs.sparkSession, lambda: partial(_segment_array, _load(model)), "array<int>"
    )
    table = (
        words_df.filter(col("level").isin(selected_levels))
        .select("chunk", segment_udf("chunk").alias("ids"))
        .toArrow()
    )
    delete_materialized(words_df)
    return table.cast(CHUNK_SCHEMA).combine_chunks()


def _segment_array(
    processor: SentencePieceProcessor, words: pa.StringArray
) -> pa.ListArray:
    return _segment(processor, words.to_pylist())
