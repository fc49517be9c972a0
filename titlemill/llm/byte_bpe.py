"""Byte-level BPE encoding that matches the ``tokenizers`` library's ids, but encodes each distinct word only once."""

import os
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from titlemill.errors import SettingsError
from titlemill.llm.batches import make_list_array, lengths_to_offsets, batch_by_weight
from titlemill.llm.chunks import ChunkTable, split_at_spaces

# The ideographic space is the highest whitespace code point.
_WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)
_CHUNKS_PER_LINE = 128
_LINES_PER_CALL = 64


def load_byte_bpe(tokenizer_json: bytes) -> Tokenizer:
    """Load a tokenizer from JSON bytes. Reject any that alters the input text, since its ids would not round-trip."""
    # Each task has one core, so the library's threads would only add per-thread cache and heap overhead.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    pre_tokenizer = tokenizer.pre_tokenizer
    is_lossless = (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    if not is_lossless or tokenizer.normalizer is not None:
        raise SettingsError(
            "The tokenizer must be a byte-level BPE with no normalizer and no prefix space"
        )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A cumulative sum over a text's tokens gives their offsets."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    # The vocabulary represents each byte as one character; added tokens are stored verbatim.
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return byte_lengths


def make_byte_bpe_encoder(
    tokenizer: Tokenizer,
) -> Callable[[pa.StringArray], pa.ListArray]:
    """Return a function that encodes batches of texts within one task.

    These tokenizers never merge a word with the space after it, so texts can safely be split there.
    """
    byte_lengths = token_byte_lengths(tokenizer)

    def encode_chunks(chunks: list[str]) -> pa.ListArray:
        batches = batch_by_weight(_join_chunks(chunks), _LINES_PER_CALL)
        encodings = chain.from_iterable(
            tokenizer.encode_batch_fast(lines, add_special_tokens=False)
            for lines in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        chunk_offsets = lengths_to_offsets([len(chunk.encode()) for chunk in chunks])
        return make_list_array(
            ids, np.searchsorted(lengths_to_offsets(byte_lengths[ids]), chunk_offsets)
        )

    chunk_table = ChunkTable(encode_chunks)
    return lambda texts: chunk_table.encode(
        *split_at_spaces(texts, not_after=_WHITE_SPACE)
    )


def _join_chunks(chunks: list[str]) -> Iterator[str]:
    """Concatenate chunks wherever no token can span the boundary, which halves the library's encoding time."""
    line = []
    for chunk in chunks:
        if line and (
            len(line) == _CHUNKS_PER_LINE or chunk[0] != " " or line[-1][-1].isspace()
        ):
            yield "".join(line)
            line = []
        line.append(chunk)
    yield "".join(line)
