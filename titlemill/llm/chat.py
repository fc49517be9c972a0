"""Formatting conversations for training, with a loss mask aligned to tokens by their offsets.

Each conversation is rendered in full and encoded once, so its tokens match what the model sees at inference time.
The assistant spans and the token spans are both sorted, so they are intersected with binary search.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count_distinct, floor, lit
from tokenizers import Tokenizer

from titlemill.errors import SettingsError
from titlemill.llm.batches import (
    lists_to_numpy,
    map_to_rows,
    lengths_to_offsets,
    iter_rows,
    batch_by_weight,
)
from titlemill.llm.byte_bpe import (
    make_byte_bpe_encoder,
    load_byte_bpe,
    token_byte_lengths,
)
from titlemill.llm.chunks import broadcast_vocabulary
from titlemill.operators.skew import lookup_join
from titlemill.sources.scratch import materialize

_CHARACTERS_PER_CALL = 1 << 20
_FORMATTED_SCHEMA = "conv_id long, section long, part long, text string, token_ids array<int>, loss_mask array<boolean>"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``start``, role, ``separator``, text, ``end``. Each of the three markers is a single token.

    Markers and ``reserved`` strings inside a role or text are escaped with a backslash after their first character.
    If backslashes are already there, one more is added, so escaping is reversible. All other text is unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)
    train_on_end: bool = False

    def __post_init__(self):
        controls = self.markers + self.reserved
        forbidden_chars = {control[:1] for control in controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or forbidden_chars & set(control[1:])
            for control in controls
        ):
            raise SettingsError(
                "A control string needs two characters, and may hold no backslash or start of another"
            )
        if " " in "".join(self.markers):
            raise SettingsError("A marker may hold no space")
        pattern = "|".join(
            rf"{re.escape(control[0])}\\*+{re.escape(control[1:])}"
            for control in controls
        )
        object.__setattr__(self, "_controls", re.compile(pattern))

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.start, self.separator, self.end

    def escape(self, text: str) -> str:
        return self._controls.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return self._controls.sub(lambda match: match[0].replace("\\", "", 1), text)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` turns, returning the text and the UTF-8 byte spans to train on."""
        rendered, spans, length = [], [], 0
        for role, text in turns:
            parts = (
                self.start + self.escape(role) + self.separator,
                self.escape(text),
                self.end,
            )
            _, start, end, length = accumulate(
                (len(part.encode()) for part in parts), initial=length
            )
            if role in self.trained_roles:
                spans.append((start, length if self.train_on_end else end))
            rendered += parts
        return "".join(rendered), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse text produced by :meth:`render` back into ``(role, text)`` turns."""
        turns = (
            turn.removeprefix(self.start).split(self.separator)
            for turn in rendered.split(self.end)[:-1]
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def tokenizer(self, tokenizer_json: bytes) -> Tokenizer:
        """Load a byte-level BPE tokenizer with the markers as special tokens. Missing markers get the next free ids."""
        tokenizer = load_byte_bpe(tokenizer_json)
        tokenizer.add_special_tokens(list(self.markers))
        return tokenizer


def format_conversations(
    turns: DataFrame,
    tokenizer_path: Path | str,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 4096,
    part_characters: int = 1 << 20,
) -> DataFrame:
    """Build each conversation's ``text``, ``token_ids`` and ``loss_mask`` from rows of ``conv_id``, ``turn``, ``role``
    and ``text``.

    Each conversation becomes one row with a null ``part``, unless it far exceeds any model's context window. In that
    case it is split into one ``section`` per ``section_turns`` turn numbers, distributed across tasks, and each section
    into one ``part`` per roughly ``part_characters`` characters. Splits fall on markers, so concatenating the rows in
    section and part order reproduces the full conversation.

    A null text or role is treated as empty. Turns are not deduplicated; ties on turn number are broken by role and
    text, and null turn numbers come last. Rows with a null ``conv_id`` form one conversation. Empty input gives empty
    output, and other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(turns.sparkSession, tokenizer_path)

    def render_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for (*key, is_multi_section), section in groupby(
            iter_rows(batches), lambda row: row[:3]
        ):
            parts = batch_by_weight(
                (row[3:] for row in section),
                part_characters,
                lambda turn: 32 + sum(map(len, turn)),
            )
            for part_index, (part, next_part) in enumerate(
                pairwise(chain(parts, [None]))
            ):
                yield *key, (
                    part_index if is_multi_section or part_index or next_part else None
                ), *template.render(part)

    def format_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        tokenizer = None
        for rows in batch_by_weight(
            render_parts(batches), _CHARACTERS_PER_CALL, lambda row: len(row[3])
        ):
            if tokenizer is None:
                tokenizer = template.tokenizer(vocabulary.value)
                encode = make_byte_bpe_encoder(tokenizer)
                byte_lengths = token_byte_lengths(tokenizer)
            for (*row, spans), ids in zip(
                rows, lists_to_numpy(encode(pa.array([row[3] for row in rows])))
            ):
                yield *row, ids, span_mask(lengths_to_offsets(byte_lengths[ids]), spans)

    text_columns = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    turns = turns.select(
        "conv_id",
        floor(col("turn") / section_turns).alias("section"),
        "turn",
        *text_columns,
    )
    conversations = turns.groupBy("conv_id").agg(
        (count_distinct(array("section")) > 1).alias("spread")
    )
    sorted_turns = (
        lookup_join(
            turns,
            materialize(conversations.filter("spread"), "spread"),
            ["conv_id"],
            spread_by="turn",
            how="left",
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "text")
        .select("conv_id", "section", "spread", "role", "text")
    )
    return map_to_rows(
        sorted_turns,
        format_partition,
        _FORMATTED_SCHEMA,
        row_bytes=lambda row: 256 + 3 * len(row[3]),
    )


def span_mask(offsets: np.ndarray, spans: Sequence[tuple[int, int]]) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any span. Each token runs from its offset to the next."""
    starts, ends = offsets[:-1], offsets[1:]
    mask = np.zeros(len(starts), bool)
    for start, end in spans:
        mask[
            np.searchsorted(ends, start, "right") : np.searchsorted(starts, end, "left")
        ] |= (start < end)
    return mask


def decode_masked_spans(
    tokenizer: Tokenizer, template: ChatTemplate, ids: np.ndarray, mask: np.ndarray
) -> list[str]:
    """Return the training targets: each contiguous run of tokens where ``mask`` is true, decoded and unescaped."""
    spans = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)
    decoded = (
        tokenizer.decode(ids[start:end].tolist(), skip_special_tokens=False)
        for start, end in spans
    )
    return list(map(template.unescape, decoded))
