"""Tests for secret detection and redaction. Every credential in this file is fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples
from titlemill.llm import queries, secret_scan
from titlemill.llm.assignments import ASSIGNMENT_PREFILTER, find_assignments

HEX = "0123456789abcdef" * 2


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def find_literal_secrets(text: str) -> list[str]:
    return [
        text[finding.start : finding.end]
        for finding in secret_scan.scan(text)
        if finding.kind == secret_scan.LITERAL_KIND
    ]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            [
                "Token",
                "api_key",
                "ſecret",
                "pwd",
                "AKIA",
                "ABCD12",
                HEX[:16],
                *" =:\"'+$\n🙂x",
            ]
        )
    )
)
def test_pattern_findings_match_reference_regexes(parts):
    text = "".join(parts)
    findings = secret_scan.scan(text)
    assert [
        finding[:3] for finding in findings if finding.kind != secret_scan.LITERAL_KIND
    ] == find_pattern_spans(text)
    assert all(
        0 <= finding.start <= finding.value_start < finding.end <= len(text)
        for finding in findings
    )


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                "pwd",
                "setPwd",
                '"pwd"',
                '"m4de-Up"',
                " or ",
                ": |\n ",
                "://",
                *' =:,()"+@\\\n',
            ]
        )
    )
)
def test_lexer_accepts_any_text_and_prefilter_has_no_false_negatives(parts):
    text = "".join(parts)
    assert re.search(ASSIGNMENT_PREFILTER, text) or not list(find_assignments(text))
    assert all(
        0 <= finding.start < finding.end <= len(text)
        for finding in secret_scan.scan(text)
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('db_pwd = "m@de up!1"', ["m@de up!1"]),
        ('passphrase: str = "m@de-up!1"', ["m@de-up!1"]),
        ("config['signingKey'] = 'm@de-up!1'", ["m@de-up!1"]),
        ('{"user": "someone", "credentials": "m@de-up!1"}', ["m@de-up!1"]),
        ("db:\n  user: someone\n  pwd: m@de-up!1\n", ["m@de-up!1"]),
        ("<Password>m@de-up!1</Password>", ["m@de-up!1"]),
        ("ENV ACCESS_KEY m4de-up-k3y", ["m4de-up-k3y"]),
        ("tool --verbose --password m4de-up", ["m4de-up"]),
        ("authToken := `m@de-up!1`", ["m@de-up!1"]),
        ('private_key = """m4de\nup-key"""', ["m4de\nup-key"]),
        ('It\'s set so: link = "host=db;pwd=m@de-up!1"', ["m@de-up!1"]),
        ('a = "m@de-up!1"\nb = a\npwd = b', ["m@de-up!1"]),
        ('a = "m@de"\nb = "-up!"\npwd = a + b + "1"', ["m@de", "-up!", "1"]),
        ('A="m@de"\nexport PWD_2="${A}-up!1"', ["m@de", "-up!1"]),
        ('a = "m@de-up!1"\na = ask()\npwd = a', []),
        ('a = "f1rst-value"\na = "m@de-up!1"\npwd = a', ["m@de-up!1"]),
        ('title = "m@de-up!1"; pwd_file = "/etc/pw1"; public_key = "m@de-up!1"', []),
        (
            'pwd = "<your password>"; passphrase = "${FROM_ENV}"; credentials = "********"',
            [],
        ),
        ("The key: patience. Pwd == 'm@de-up!1'", []),
    ],
)
def test_detects_literals_assigned_to_sensitive_names(text, expected):
    assert find_literal_secrets(text) == expected


# These keys are fake.
@pytest.mark.parametrize(
    "name", ["ENCRYPTION_KEY", "masterKey", "salt", "DSN", "session_cookie"]
)
@pytest.mark.parametrize(
    "key",
    [
        "M4deUpK3yQ7xZr9TbW2nLs8VcH5jF6gA",
        "m4deupk3yq7xzr9t",
        "M4DEUPK3YQ7XZR9T",
        "mAdEuPkQxZrTbWnL",
        HEX[4:20],
    ],
)
def test_detects_alphanumeric_keys_assigned_to_ambiguous_names(name, key):
    assert find_literal_secrets(f'{name} = "{key}"') == [key]
    assert find_literal_secrets(f'a = "{key[:7]}"\n{name} = a + "{key[7:]}"') == [
        key[:7],
        key[7:],
    ]
    assert (
        find_literal_secrets(
            f'title = "{key}"; public_key = "{key}"; {name}_id = "{key}"'
        )
        == []
    )


def test_redacts_generated_key_and_preserves_lookup_keys(spark):
    lookup_keys = [
        "title2",
        "releaseYearDescending",
        "customer_address_line_2",
        "1234567890123456",
    ]
    texts = [f'sort_key = "{value}"' for value in lookup_keys]
    # This key is fake.
    redacted = secret_scan.redact_secrets(
        documents(spark, [*texts, "MASTER_KEY=m4deupk3yq7xzr9t"])
    )
    assert_same_rows(redacted, documents(spark, [*texts, "MASTER_KEY=[REDACTED]"]))


# Each template has a {} placeholder for the fake secret.
ASSIGNMENT_TEMPLATES = [
    "db:\n  pwd: |\n    {}\n  host: a\n",
    "pwd: >-\r\n  {}\r\nhost: a",
    'pwd:\n  "{}"\n',
    'pwd = \\\n    "{}"',
    'pwd = (\n    "{}"\n)',
    "- name: DB_PASSWORD\n  value: {}\n- name: HOST\n  value: h0st-name",
    '["name": "DB_PASSWORD", "value": "{}"]',
    '<add key="DbPassword" value="{}"/>',
    "<property><name>store.secret.key</name><value>{}</value></property>",
    'connection.setPassword("{}");',
    'settings.put("db.password", "{}");',
    'System.setProperty("db.password", "{}");',
    "define('DB_PASSWORD', '{}');",
    'chosen = os.getenv("DB_PASSWORD", "{}")',
    'a = "{}"; log("a", 1); builder.withCredentials(a)',
    'connect("host", pwd="{}")',
    'set_login(pwd="{}")',
    'var pwd string = "{}"',
    'char pwd[16] = "{}";',
    'pwd, user = "{}", "s0me-one!"',
    'const pwd = process.env.PW || "{}";',
    'pwd = os.environ.get("PW") or "{}"',
    "link=postgres://someone:{}@host:5432/db",
]


def test_redacts_only_the_secret_in_each_assignment_syntax(spark):
    docs = documents(
        spark, [template.format("m4de-Up!1") for template in ASSIGNMENT_TEMPLATES]
    )
    assert_same_rows(
        secret_scan.redact_secrets(docs),
        documents(
            spark, [template.format("[REDACTED]") for template in ASSIGNMENT_TEMPLATES]
        ),
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ('pwd = (\n    "m@de"\n    "-up!1"\n)', ["m@de", "-up!1"]),
        ('pwd = "m@de" \\\n    "-up!1"', ["m@de", "-up!1"]),
        ('pwd = "m@de"\npwd += "-up!1"', ["m@de", "-up!1"]),
        ("private_key: |\n  m4de\n  up-key\nuser: someone", ["m4de\n  up-key"]),
        ("credentials: |\n  user: someone\n  pwd: m@de-up!1", ["m@de-up!1"]),
        ('rows.select("password", "user_name")', []),
        ('credentials = ("user_name", "pass_word")', []),
        ('class Credentials:\n    """Made up, 1 line."""', []),
        ('credentials:\n  "user-1": someone', []),
        ("postgres://user:password@host http://host:8080?to=a1@b.example", []),
    ],
)
def test_detects_multiline_values_without_false_positives(text, expected):
    assert find_literal_secrets(text) == expected


@pytest.mark.parametrize(
    "line",
    ["a = a + a\n", "a=", 'a="', 'a = "x" ', 'a="""', "a.", "--a ", "a=\"b='", "a=b+"]
    + [
        "a, ",
        " a: |\n",
        'pwd += "x"\n',
        'a = ("x"\n',
        '("a", ',
        "setA(",
        'a = "x" or ',
        "://a:",
        "\n",
    ],
)
def test_adversarial_input_does_not_take_quadratic_time(line):
    assert (
        find_literal_secrets(
            'a = "m@de"\n' + line * 30_000 + '\n"""\npwd = "m@de-up!1"'
        )[-1]
        == "m@de-up!1"
    )


def test_scans_and_redacts_edge_case_rows(spark):
    long_text = generate_text(1, 100_000)
    expected_redactions = {
        f'🙂 token = "{HEX}" and AKIAMADEUPMADEUP00': '🙂 token = "[REDACTED]" and [REDACTED]',
        f"{long_text} ENV PWD m4de-up": f"{long_text} ENV PWD [REDACTED]",
    }
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *expected_redactions])
    )
    actual_kinds = [
        kinds
        for _, kinds in sorted(
            collect_tuples(
                secret_scan.find_secrets(docs).select("doc_id", "findings.kind")
            )
        )
    ]
    assert actual_kinds == [[]] * len(EDGE_CASE_TEXTS) + [
        ["assign", "hex", "access"],
        ["literal"],
    ]
    redacted = secret_scan.redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert_same_rows(
        redacted,
        with_conflicting_columns(
            documents(spark, [*EDGE_CASE_TEXTS, *expected_redactions.values()])
        ),
    )
    assert secret_scan.find_secrets(documents(spark, [])).count() == 0


def test_supplied_corpus_spans_match_reference(spark, supplied_dir):
    def build_expected_row(doc_id, text):
        spans = find_pattern_spans(text or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized

    rows = collect_tuples(
        queries.read_table(spark, supplied_dir, "documents").select("doc_id", "text")
    )
    assert sorted(collect_tuples(queries.secret_spans(spark, supplied_dir))) == sorted(
        build_expected_row(*row) for row in rows
    )
