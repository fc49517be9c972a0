"""Small test corpora. All text here is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = {
    "en": "th er on an ing st ly wh",
    "de": "sch ung keit ä ü ber ge ß",
    "fr": "eau é è que ment oi ç ê",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\v\f ",
    "one",
    "Two words",
    "  leading,  double   and trailing  ",
    "line\n\nline\n line \r\nline\n",
    "it's 12345 o'clock !!! 'll",
    "no\N{NO-BREAK SPACE} break\N{EM SPACE} \n em\x85 next\x1c \x00 nul",
    "ÉÀ İ ſ K 日本語のテキスト 🙂🙂 e\N{COMBINING ACUTE ACCENT} ﬁ",
    "mark▁ed ▁ ▁▁ spaces" + " " * 40 + "end▁",
    "<|endoftext|> <s> a</s> <unk> <0x0A>",
    "same text twice",
    "same text twice",
    "x" * 30_000,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row result found score lang_pred digest node size rank tie hash shard slot slice key value stack host path rule "
    "verdict x own kept leads component_id payload token_ids findings section part offset count"
).split()


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang].split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 11]).capitalize() + "."
        for start in range(0, num_words, 11)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(
    spark: SparkSession, texts: list, ids: list | None = None, **columns: list
) -> DataFrame:
    values = {
        "doc_id": range(len(texts)) if ids is None else ids,
        "text": texts,
        **columns,
    }
    rows = [dict(zip(values, row)) for row in zip(*values.values(), strict=True)]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [{**row, "n_chars": row["text"] and len(row["text"]) or 0} for row in rows],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )
