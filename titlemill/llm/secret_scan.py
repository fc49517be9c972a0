"""Detect and redact credentials in text.

Three regex patterns detect secrets by their format. In addition, every assignment is lexed, constants are propagated
through variables and concatenations, and each literal is scored by the sensitivity of the name it is assigned to. This
catches passwords that are first stored in an innocuous variable or are built from several parts.

Texts are scanned without a shuffle. A vectorised regex prefilter skips those that cannot contain a finding.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, nvl2, struct
from pyspark.sql.pandas.types import from_arrow_type

from titlemill.llm.assignments import ASSIGNMENT_PREFILTER, Constant, find_assignments
from titlemill.llm.batches import make_batch_udf

# Maps each finding kind to (regex, minimum secret length). The "value" group captures the secret.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 16),
    "hex": (r"(?P<value>[0-9a-f]{32,})", 32),
}
LITERAL_KIND = "literal"

_KINDS = [*PATTERNS, LITERAL_KIND]
_SECRET_PREFILTER = ASSIGNMENT_PREFILTER + "|AKIA|[0-9a-f]{32}"

# Sensitivity weights, matched against each word of an identifier and each concatenated pair of adjacent words.
_SENSITIVE_WORDS = {
    1.0: "password passwd passphrase pwd secret credential credentials apikey accesskey privatekey signingkey",
    0.8: "token auth authorization bearer pass connectionstring",
    0.55: "key salt dsn cookie",
}
_SENSITIVITY = {
    word: weight for weight, words in _SENSITIVE_WORDS.items() for word in words.split()
}
# An identifier ending in one of these words holds metadata about a secret, not the secret itself.
_METADATA_WORDS = frozenset(
    "count dir env expiry field file format header hint id label length message name path policy prompt size "
    "timeout type uri url".split()
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_PLACEHOLDER_PATTERN = re.compile(
    r"(?i)(?:your|example|dummy|placeholder|change_?me|redacted|todo)(?:[\W_].*)?"
    r"|<.*>|\[.*\]|\$?\{.*\}|\$[a-z_]+|%.*[%s]"
)
_MIN_SECRET_LENGTH = 6
# Minimum length and minimum number of distinct characters of a generated key.
_KEY_LENGTH, _KEY_ALPHABET = 16, 8

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("value_start", pa.int64()),
        ]
        + [("target", pa.string()), ("score", pa.float64())]
    )
)


class Finding(NamedTuple):
    """A detected span in code points, with an exclusive end. The secret starts at ``value_start``, after any name."""

    kind: str
    start: int
    end: int
    value_start: int
    target: str | None
    score: float


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``findings`` column of :class:`Finding` structs for all secrets in ``text``, sorted by start, then kind.

    Matches of one pattern are leftmost and non-overlapping, but different kinds may overlap. A lexed literal is
    included if it scores at least ``min_score`` and is not fully covered by pattern matches. Null or empty text has no
    findings. Rows are scanned independently, so duplicate rows get identical findings.
    """
    scan_batch = partial(
        _map_candidate_texts, lambda text: scan(text, min_score), [], _FINDINGS_TYPE
    )
    findings = make_batch_udf(
        docs.sparkSession, lambda: scan_batch, from_arrow_type(_FINDINGS_TYPE)
    )("text")
    return docs.withColumn("findings", findings)


def redact_secrets(
    docs: DataFrame, replacement: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Redact secrets in ``text``, merging overlapping spans, and update ``n_chars`` on redacted rows if present.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    redact_batch = partial(
        _map_candidate_texts,
        lambda text: _redact_text(text, replacement, min_score),
        None,
        pa.string(),
    )
    redacted_text = make_batch_udf(docs.sparkSession, lambda: redact_batch, "string")(
        "text"
    )
    redacted_row = col("row").withField("text", col("redacted"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", length("redacted").cast(docs.schema["n_chars"].dataType)
        )
    scanned_df = docs.select(struct("*").alias("row"), redacted_text.alias("redacted"))
    return scanned_df.select(nvl2("redacted", redacted_row, "row").alias("row")).select(
        "row.*"
    )


def scan(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the findings for a single text."""
    findings = [
        Finding(kind, match.start(), match.end(), match.start("value"), None, 1.0)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match["value"]) >= min_length
    ]
    match_mask = bytearray(len(text))
    for finding in findings:
        match_mask[finding.value_start : finding.end] = b"\1" * (
            finding.end - finding.value_start
        )
    findings += [
        literal
        for literal in _find_sensitive_literals(text, min_score)
        if 0 in match_mask[literal.start : literal.end]
    ]
    return sorted(
        findings,
        key=lambda finding: (finding.start, _KINDS.index(finding.kind), finding.end),
    )


def _map_candidate_texts(
    work: Callable[[str], object], otherwise: object, kind: pa.DataType, texts: pa.Array
) -> pa.Array:
    candidates = pc.if_else(
        pc.match_substring_regex(texts, _SECRET_PREFILTER), texts, None
    )
    return pa.array(
        [otherwise if text is None else work(text) for text in candidates.to_pylist()],
        kind,
    )


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Finding]:
    visited: set[Constant] = set()
    for name, value in find_assignments(text):
        score = _name_weight(name) * _value_weight(value)
        stack = [value] if score > 0 and score >= min_score else []
        while stack:
            part = stack.pop()
            if part not in visited:
                visited.add(part)
                stack += part.parts
                if part.literal:
                    yield Finding(
                        LITERAL_KIND,
                        part.start,
                        part.start + part.length,
                        part.start,
                        name,
                        score,
                    )


def _name_weight(name: str) -> float:
    words = [word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)]
    if not words or words[-1] in _METADATA_WORDS or "public" in words:
        return 0.0
    return max(
        _SENSITIVITY.get(word, 0.0)
        for word in [*words, *map("".join, zip(words, words[1:]))]
    )


def _value_weight(value: Constant) -> float:
    """Score a value from 0 to 1. More character classes and more distinct characters score higher."""
    if (
        value.length < _MIN_SECRET_LENGTH
        or len(value.alphabet) < 4
        or _PLACEHOLDER_PATTERN.fullmatch(value.literal)
    ):
        return 0.0
    if _looks_generated(value):
        return 1.0
    predicates = (
        str.islower,
        str.isupper,
        str.isdigit,
        lambda char: not char.isalnum(),
    )
    has_lower, has_upper, has_digit, has_symbol = (
        any(map(predicate, value.alphabet)) for predicate in predicates
    )
    if not value.quoted and not (has_digit and (has_lower or has_upper)):
        # An unquoted value like this is more likely a plain word, a variable or a number.
        return 0.0
    return (
        0.35
        + 0.1 * (has_lower + has_upper + has_digit + has_symbol)
        + 0.25 * min(len(value.alphabet) / 16, 1)
    )


def _looks_generated(value: Constant) -> bool:
    """Check for a long, varied alphanumeric value that mixes letters and digits, or cases more evenly than camelCase."""
    alphabet = "".join(value.alphabet)
    if (
        value.length < _KEY_LENGTH
        or len(alphabet) < _KEY_ALPHABET
        or not (alphabet.isascii() and alphabet.isalnum())
    ):
        return False
    n_lower, n_upper, n_digits = (
        sum(map(predicate, alphabet))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return 0 < n_digits < len(alphabet) or (
        value.quoted and 4 * min(n_lower, n_upper) > len(alphabet)
    )


def _redact_text(text: str, replacement: str, min_score: float) -> str | None:
    segments, position = [], 0
    for start, end in sorted(
        (finding.value_start, finding.end) for finding in scan(text, min_score)
    ):
        if start >= position:
            segments += [text[position:start], replacement]
        position = max(position, end)
    return "".join([*segments, text[position:]]) if segments else None
