"""Convert free-text scores to letter grades."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, when

from titlemill.functions.numbers import parse_number

# Minimum score for each grade.
GRADE_THRESHOLDS = {"A": 0.9, "B": 0.8, "C": 0.7, "D": 0.6, "F": 0.0}
BAD_SCORE = "Bad score"
GRADES = (*GRADE_THRESHOLDS, BAD_SCORE)


def parse_score(text: Column) -> Column:
    """Parse a score as a double, returning null unless it is a number in [0, 1]."""
    score = parse_number(text)
    return when(score.between(0, 1), score)


def grade(text: Column) -> Column:
    """Return 'A' to 'F' for a score in [0, 1], otherwise 'Bad score'.

    'nan' is not considered out of range but meets no threshold, so it maps to 'F'.
    """
    score = parse_score(text)
    grade_index = sum(
        (score < threshold).cast("int") for threshold in GRADE_THRESHOLDS.values()
    )
    fallback = when(text.rlike(r"(?i)\A\s*+[+-]?nan\s*+\z"), "F").otherwise(BAD_SCORE)
    return coalesce(get(lit(list(GRADE_THRESHOLDS)), grade_index), fallback)
