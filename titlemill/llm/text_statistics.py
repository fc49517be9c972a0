"""Document-level text statistics as column expressions. Words are delimited by ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WINDOW_WORDS = 3
_POSITION_MASK = (1 << 31) - 1


def text_statistics(text: Column | str) -> Column:
    """Return a struct of the following counts, all 0 for null text.

    - ``n_words``: words
    - ``word_chars``: code points within words
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by word trigrams that occur more than once
    - ``n_lines``: non-blank lines
    - ``n_capitals``: uppercase letters
    - ``n_non_letters``: non-letter characters within words
    """
    text = coalesce(text, lit(""))

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_stats(words: Column, lines: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_matches("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_non_letters": count_matches(rf"[^a-z{_WHITESPACE_CHARS}\p{{L}}\p{{M}}]"),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in stats.items()]
        )

    all_words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(" \t\v\f\r")) != ""
    )
    return _let(
        all_words,
        lambda words: _let(non_blank_lines, lambda lines: build_stats(words, lines)),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting the n-grams to make duplicates adjacent.

    The first sort is on integers that pack a hash into the high bits and a position into the low bits. The few
    candidate duplicates are then sorted by their text, so hash collisions cannot affect the count.
    """

    def get_ngram(position: Column) -> list[Column]:
        return [get(words, position + offset) for offset in range(_WINDOW_WORDS)]

    def encode_ngram(position: Column) -> Column:
        return (
            xxhash64(*get_ngram(position))
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(position)
        )

    def decode_ngram(code: Column) -> Column:
        position = code.bitwiseAND(_POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(position)).alias("words"),
            position.alias("position"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_WINDOW_WORDS)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    codes = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), encode_ngram)
    candidates = _values_with_duplicate_keys(
        codes, lambda code: shiftright(code, _POSITION_MASK.bit_length())
    )
    duplicates = _values_with_duplicate_keys(
        transform(candidates, decode_ngram), lambda ngram: ngram["words"]
    )
    return when(
        size(words) > _WINDOW_WORDS,
        _let(sort_array(duplicates["position"]), count_covered_words),
    ).otherwise(0)


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose ``key`` occurs more than once. The key must be the leading part of their sort order."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            return key(value).isin(
                key(get(sorted_values, index - 1)), key(get(sorted_values, index + 1))
            )

        return F.filter(sorted_values, is_duplicate)

    return _let(sort_array(values), keep_duplicates)
