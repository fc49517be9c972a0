"""Python reference implementations for results that SQL can't express. They share no logic with the library."""

import csv
import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import permutations
from typing import NamedTuple

import numpy as np

from titlemill.schemas import CATALOGUE_COLUMNS, MISSING_MARKERS, REQUIRED_COLUMNS

# Placeholder for a lone carriage return, which Python's CSV reader would treat as a record terminator.
_LONE_CR_SENTINEL = "\N{SYMBOL FOR CARRIAGE RETURN}"
_END_SENTINEL = "\N{SYMBOL FOR END OF TEXT}"


class Delivery(NamedTuple):
    file_id: int
    status: str
    header: list[str]
    records: list[list[str]]

    def missing(self) -> list[str]:
        return sorted(set(REQUIRED_COLUMNS) - set(self.header))

    def extra(self) -> list[str]:
        return sorted(set(self.header) - set(CATALOGUE_COLUMNS))

    def column(self, index: int) -> list[str | None]:
        return [
            r[index] if index < len(r) and r[index] not in MISSING_MARKERS else None
            for r in self.records
        ]

    def rows(self) -> list[dict]:
        columns = [
            self.column([*self.header, name].index(name)) for name in CATALOGUE_COLUMNS
        ]
        return [
            {
                "file_id": self.file_id,
                "record_no": record_no,
                **dict(zip(CATALOGUE_COLUMNS, values)),
            }
            for record_no, values in enumerate(zip(*columns), 1)
        ]

    def cleaned(self) -> list[dict]:
        first_row_by_key = {}
        for row in self.rows():
            typed_row = row | {
                "country": row["country"] or "Unknown",
                "date_added": parse_export_date(row["date_added"] or ""),
                "release_year": parse_integer(row["release_year"] or ""),
            }
            if row["title"] is not None:
                first_row_by_key.setdefault(
                    (row["title"], typed_row["date_added"]), typed_row
                )
        return list(first_row_by_key.values())

    def verdict(self) -> str:
        if self.status != "ok":
            return "unreadable"
        if self.missing():
            return "missing_columns"
        return (
            "extra_columns"
            if self.extra() or len(set(self.header)) < len(self.header)
            else "loaded"
        )


def read_delivery(file_id: int, content: bytes | None) -> Delivery:
    def reject(status: str) -> Delivery:
        return Delivery(file_id, status, [], [])

    if content is None:
        return reject("missing")
    try:
        text = re.sub(r"\r(?!\n)", _LONE_CR_SENTINEL, content.decode("utf-8-sig"))
    except UnicodeDecodeError:
        return reject("bad_encoding")
    # Append a sentinel line to detect an unclosed quote, which would consume it as part of the field.
    *rows, last_row = filter(
        None, csv.reader(line + "\n" for line in [*text.split("\n"), _END_SENTINEL])
    )
    if last_row != [_END_SENTINEL]:
        return reject("unclosed_quote")
    if not rows:
        return reject("empty")
    header, *records = (
        [field.replace(_LONE_CR_SENTINEL, "\r") for field in fields] for fields in rows
    )
    if any(len(record) > len(header) for record in records):
        return reject("too_many_fields")
    return Delivery(file_id, "ok", header, records)


def parse_export_date(text: str) -> datetime | None:
    try:
        return (
            datetime.strptime(text, "%B %d, %Y")
            if text == " ".join(text.split())
            else None
        )
    except ValueError:
        return None


def number(text: str) -> float | None:
    try:
        return float(text) if set(text) <= set("0123456789+-.eE \t\n\v\f\r") else None
    except ValueError:
        return None


def parse_integer(text: str) -> int | None:
    value = number(text)
    return (
        int(value)
        if value is not None and abs(value) < 1e15 and value.is_integer()
        else None
    )


def inferred_type(values: list[str | None]) -> str:
    if all(
        v
        and re.fullmatch(r"\s*[+-]?\d+\s*", v, re.ASCII)
        and -(2**63) <= int(v) < 2**63
        for v in values
    ):
        return "integer"
    is_numeric = (
        v is None or number(v) is not None or v.lower() in ("inf", "+inf", "-inf")
        for v in values
    )
    return "float" if all(is_numeric) else "text"


def entries(text: str | None) -> list[str]:
    return list(
        dict.fromkeys(
            filter(None, (entry.strip(" ") for entry in (text or "").split(",")))
        )
    )


def countries(text: str) -> list[str]:
    return [entry for entry in entries(text) if entry != "Unknown"]


def page_rank(groups: list[list], damping: float = 0.85) -> list[tuple]:
    """Return (node, degree, weighted degree, PageRank) for each co-occurring member, using a direct linear solve."""
    weights = Counter(pair for group in groups for pair in permutations(group, 2))
    nodes = sorted({node for node, _ in weights})
    if not nodes:
        return []
    adjacency = np.array([[weights[row, column] for column in nodes] for row in nodes])
    system = np.eye(len(nodes)) - damping * adjacency / adjacency.sum(axis=0)
    ranks = np.linalg.solve(system, np.full(len(nodes), (1 - damping) / len(nodes)))
    return list(
        zip(
            nodes,
            (adjacency > 0).sum(axis=0).tolist(),
            adjacency.sum(axis=0).tolist(),
            ranks.tolist(),
        )
    )


def compute_similarity_matrix(
    works: list[dict], query_indices: list[int] | None = None
) -> np.ndarray:
    """Score works at ``query_indices`` (default: all) against all works by mean genre and word cosine similarity."""
    query_indices = range(len(works)) if query_indices is None else query_indices

    def compute_cosines(term_sets: list[set[str]], min_doc_freq: int) -> np.ndarray:
        postings = defaultdict(list)
        for index, terms in enumerate(term_sets):
            for term in terms:
                postings[term].append(index)
        postings = {
            term: np.array(indices)
            for term, indices in postings.items()
            if len(indices) >= min_doc_freq
        }
        idf_squared = {
            term: math.log((len(works) + 1) / len(indices)) ** 2
            for term, indices in postings.items()
        }
        norms = np.sqrt(
            [
                sum(idf_squared.get(term, 0) for term in terms) or 1
                for terms in term_sets
            ]
        )
        dot_products = np.zeros((len(query_indices), len(works)))
        for row, index in enumerate(query_indices):
            for term in term_sets[index] & postings.keys():
                dot_products[row, postings[term]] += idf_squared[term] / norms[index]
        return dot_products / norms

    genres = [set(entries(work["listed_in"]) or ["Unknown"]) for work in works]
    words = [
        set(re.findall(r"[^\W_]+", (work["description"] or "").lower()))
        for work in works
    ]
    return (compute_cosines(genres, 1) + compute_cosines(words, 2)) / 2


def get_first_row_per_key(rows: list[dict], *key_columns: str) -> list[dict]:
    """Return the row with the lowest ``row_id`` for each key."""
    newest_first = sorted(rows, key=lambda row: -row["row_id"])
    return list(
        {tuple(row[name] for name in key_columns): row for row in newest_first}.values()
    )
