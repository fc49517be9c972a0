"""Tests for URL rules, checked against brute-force matching of every rule to every URL. The URLs are synthetic."""

import random
import re

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples
from titlemill.llm import queries, queries_sql, urls

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"
RESULT_COLUMNS = ["page_id", "host", "path", "rule", "verdict"]


def expected_verdicts(pages: list[tuple], rules: list[tuple]) -> list[tuple]:
    rows = []
    for page_id, url in pages:
        address = re.split("[?#]", (url or "").partition("://")[2])[0]
        host, slash, rest = address.partition("/")
        host, path = host.encode().lower().decode(), slash + rest
        matches = [
            (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
            for verdict, rule_host, prefix in rules
            if (host == rule_host or host.endswith("." + rule_host))
            and path.startswith(prefix)
        ]
        rows.append(
            (page_id, host, path, *(max(matches)[2:] if matches else (None, "allow")))
        )
    return rows


def test_classifies_edge_case_urls(spark):
    edge_cases = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://net",
        "http://NET/",
        "http://example.net?/en/",
        "x://.net/#a",
    ]
    edge_cases += [
        "http://badexample.net/en/",
        "http://example.net:80/en/",
        "http://É.Example.COM/de/É",
        "a://b://org/fr/",
    ]
    edge_cases += ["http://example.net/EN/", "http://a.org/fr/\U0010ffffx\n"]
    edge_cases += ["http://" + "a." * 20_000 + "net/" + "b" * 50_000]
    pages = [
        *enumerate(edge_cases),
        (None, "http://example.net/en/1"),
        (None, "http://example.net/en/1"),
    ]
    actual = urls.classify_urls(
        with_conflicting_columns(make_df(spark, PAGES_SCHEMA, pages)),
        urls.create_rule_table(spark, queries.URL_RULES),
    )
    assert_same_rows(
        actual.select(*RESULT_COLUMNS, "stack"),
        [(*row, "extra") for row in expected_verdicts(pages, queries.URL_RULES)],
    )


def test_url_variants_match_rules_after_normalization(spark):
    raw_to_normalized = {
        "http://someone:a@b@Example.COM.:8080//./de//x": "http://example.com/de/x",
        "http://example.com/de/.": "http://example.com/de/",
        "http://example.org@other.net?a": "http://other.net/",
        "http://[::1]:80/.well/known./": "http://[::1]/.well/known./",
        "no address": None,
        None: None,
    }
    rules = urls.create_rule_table(spark, queries.URL_RULES)
    actual = urls.classify_urls(
        make_df(spark, PAGES_SCHEMA, enumerate(raw_to_normalized)),
        rules,
        normalize=True,
    )
    assert_same_rows(
        actual.select(RESULT_COLUMNS),
        expected_verdicts([*enumerate(raw_to_normalized.values())], queries.URL_RULES),
    )


def test_handles_overlapping_rules_and_skewed_host(spark):
    rng = random.Random(8)

    def generate_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_parts))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xé/", k=max_parts)))[
                : rng.randint(0, max_parts + 1)
            ],
        )

    rules = [
        (rng.choice([urls.ALLOW, urls.BLOCK]), *generate_host_and_path(3))
        for _ in range(300)
    ]
    addresses = ["".join(generate_host_and_path(5)) for _ in range(2000)] + [
        f"a.b/x{n}" for n in range(1000)
    ]
    pages = [(n, f"http://{address}") for n, address in enumerate(addresses)]
    incomplete_rules = [(None, "a", ""), ("block", None, "")]
    actual = urls.classify_urls(
        make_df(spark, PAGES_SCHEMA, pages),
        make_df(spark, RULES_SCHEMA, rules + incomplete_rules),
    )
    assert_same_rows(actual.select(RESULT_COLUMNS), expected_verdicts(pages, rules))


def test_handles_empty_inputs_and_rejects_unknown_verdict(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [(1, "http://a/")])
    rules_df = make_df(spark, RULES_SCHEMA, [("block", "A", None)])
    assert collect_tuples(
        urls.classify_urls(
            pages_df, urls.create_rule_table(spark, []), urls.BLOCK
        ).select(RESULT_COLUMNS[3:])
    ) == [(None, "block")]
    assert urls.classify_urls(make_df(spark, PAGES_SCHEMA, []), rules_df).count() == 0
    with pytest.raises(SparkRuntimeException, match="verdict must be"):
        urls.classify_urls(
            pages_df, urls.create_rule_table(spark, [("deny", "a", "/")])
        )


def test_supplied_page_verdicts_match_reference_and_duckdb(spark, supplied_dir):
    pages = (
        queries.read_table(spark, supplied_dir, "pages")
        .select("page_id", "url")
        .toArrow()
    )
    actual = queries.url_verdicts(spark, supplied_dir).toArrow()
    assert_same_rows(
        actual, expected_verdicts(collect_tuples(pages), queries.URL_RULES)
    )
    with duckdb.connect() as connection:
        assert_same_rows(
            actual,
            connection.register("pages", pages)
            .execute(queries_sql.URL_VERDICTS)
            .fetchall(),
        )
