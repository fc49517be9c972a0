"""Tests for reading CSV exports and writing cleaned CSV output. All files, including malformed ones, are synthetic."""

import csv
import gzip
import io
import random
from datetime import datetime

import pytest

from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    collect_plan_metrics,
    create_isolated_session,
    collect_tuples,
)
from titlemill.errors import MissingInputError, SettingsError, UnreadableInputError
from titlemill.schemas import cleaned_schema
from titlemill.sources.csv_files import read_typed_csv, write_csv
from titlemill.sources.csv_lines import inspect_files, read_lines
from titlemill.sources.deliveries import (
    explode_records,
    parse_deliveries,
    filter_readable,
)
from titlemill.sources.exports import SEQ, SINGLE_TASK_BYTES, open_export

PARAMETRIZE_READERS = pytest.mark.parametrize(
    "limit", [SINGLE_TASK_BYTES, 0], ids=["whole", "by-lines"]
)

CSV_SYNTAX = '""",,\n\r a\\'
CONTROL_CHARACTERS = "\0\t\x1a\x85#\N{BYTE ORDER MARK}\N{LINE SEPARATOR}"
RANDOM_HEADER = ("file", "a", "b", "c", "d")
MANY_SMALL_FILES_CONF = {
    "spark.sql.files.openCostInBytes": 1000,
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 10_000,
}


def random_string(rng: random.Random, alphabet: str, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))


def read(spark, path, limit=SINGLE_TASK_BYTES) -> list[tuple]:
    """Return the header followed by the records in sequence order, asserting that the sequence has no gaps."""
    with open_export(spark, str(path), limit) as export_df:
        rows = sorted(collect_tuples(export_df), key=lambda row: row[0])
    assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
    return [tuple(export_df.drop(SEQ).columns), *(row[1:] for row in rows)]


@pytest.fixture
def file(tmp_path):
    def write_file(content: bytes, name: str = "export.csv"):
        (tmp_path / name).write_bytes(content)
        return tmp_path / name

    return write_file


@PARAMETRIZE_READERS
def test_parses_quotes_short_records_and_empty_lines(spark, file, limit):
    content = (
        b'\xef\xbb\xbftitle,type\n"a,""b""\n\nc",Movie\n\n short\n \n#1,\\\n"",last'
    )
    expected = [
        ('a,"b"\n\nc', "Movie"),
        (" short", None),
        (" ", None),
        ("#1", "\\"),
        (None, "last"),
    ]
    assert read(spark, file(content), limit) == [("title", "type"), *expected]


def test_parses_crlf_and_unescaped_quotes(spark, file):
    content = b'\r\ntitle,type\r\n"a\r\nb"c,5" nail\r\nKite,\r\n'
    assert read(spark, file(content)) == [
        ("title", "type"),
        ("a\r\nbc", '5" nail'),
        ("Kite", None),
    ]


def test_parses_quoted_fields_spanning_input_splits(spark, file):
    rng = random.Random(3)
    values = [*awkward.EDGE_CASE_STRINGS, "plain", "line\n" * 400, '",\n"' * 100]
    records = [("title", "type"), *((f"{i}", rng.choice(values)) for i in range(300))]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": 1500}
    )
    assert read(session, file(buffer.getvalue().encode()), limit=0) == records


@pytest.fixture(scope="module")
def random_files() -> list[bytes]:
    rng = random.Random(11)
    files = [
        f"{','.join(RANDOM_HEADER)}\n{n},{random_string(rng, CSV_SYNTAX, 12)}".encode()
        for n in range(1500)
    ]
    return files + [(content + b"\n").replace(b"\n", b"\r\n") for content in files]


def padded_records(deliveries: list[brute_force.Delivery]) -> list[tuple]:
    return [
        (*record, *[None] * (len(d.header) - len(record)))
        for d in deliveries
        for record in d.records
    ]


def test_random_deliveries_match_python_parser(spark, random_files):
    files = [
        brute_force.read_delivery(file_id, content)
        for file_id, content in enumerate(random_files)
    ]
    rows = [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(random_files)
    ]
    df = parse_deliveries(make_df(spark, "export_files", rows))
    assert_same_rows(
        df.select("file_id", "status"),
        [(delivery.file_id, delivery.status) for delivery in files],
    )
    assert_same_rows(
        explode_records(filter_readable(df), RANDOM_HEADER, []).drop("record_no"),
        padded_records(files),
    )


def test_random_exports_match_python_parser(spark, random_files, file, tmp_path):
    files = [
        brute_force.read_delivery(file_id, content + b"\n")
        for file_id, content in enumerate(random_files)
    ]
    for delivery in files:
        if delivery.status == "ok":
            file(random_files[delivery.file_id], f"{delivery.file_id}.csv")
    records = [
        tuple(value or None for value in record) for record in padded_records(files)
    ]
    assert read(create_isolated_session(spark, MANY_SMALL_FILES_CONF), tmp_path) == [
        RANDOM_HEADER,
        *records,
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_well_formed_file_without_shuffle(spark, file, capsys, line_end):
    records = [("title", "type"), *[("a,\n\n" * 9 + '"b"\n', "Movie")] * 40]
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(records)
    session = create_isolated_session(spark, {"spark.sql.files.maxPartitionBytes": 300})
    with open_export(session, str(file(buffer.getvalue().encode()))) as export_df:
        assert_same_rows(export_df.drop(SEQ), records[1:])
        export_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_inspect_files_shuffles_one_row_per_split(spark, file):
    conf = {
        "spark.sql.files.maxPartitionBytes": 10_000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 77,
    }
    lines_df = read_lines(
        create_isolated_session(spark, conf),
        [str(file(b"title\n" + b'"a\nb"\n' * 4999))],
    )
    assert collect_plan_metrics(
        inspect_files(lines_df, "title"), "Exchange", "shuffleRecordsWritten"
    ) == [3]


@pytest.mark.parametrize(
    "alphabet", [CSV_SYNTAX, CSV_SYNTAX + CONTROL_CHARACTERS], ids=["syntax", "control"]
)
def test_random_strings_round_trip_through_csv(spark, tmp_path, alphabet):
    rng = random.Random(13)
    rows = [
        tuple(random_string(rng, alphabet, 5) or None for _ in range(3))
        for _ in range(20_000)
    ]
    df = make_df(spark, "title string, type string, description string", rows)
    write_csv(df, tmp_path)
    assert_same_rows(read_typed_csv(spark, tmp_path, df.schema), rows)
    assert read(spark, tmp_path)[1:] == rows


def test_reads_part_files_in_numeric_order(spark, file, tmp_path):
    file(b"title\nten\n", "part 10.csv")
    file(gzip.compress(b"title\ntwo\n"), "part 2.csv.gz")
    file(b"title\r\nthree\r\n", "part 3 [50%].csv")
    assert read(spark, tmp_path) == [("title",), ("two",), ("three",), ("ten",)]


def test_disambiguates_conflicting_column_names(spark, file):
    assert read(spark, file(b"Title,title,title,seq,\n")) == [
        ("Title.1", "title", "title.2", "seq.1", "Unnamed: 4")
    ]


def test_missing_export_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read(spark, tmp_path / "absent.csv")


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (b"", "no header"),
        (b"title\nP\xe9rou\n", "UTF-8"),
        (b'title,type\n"Kite,Movie\nSea,Movie\n', "never closed"),
        (b"title,type\nKite,Movie,\n", "more fields"),
        (b"title,type\r\nKite,Movie,x\r\n", "more fields"),
    ],
)
def test_unreadable_export_raises_even_on_count(spark, file, content, reason):
    with pytest.raises(UnreadableInputError, match=reason), open_export(
        spark, str(file(content))
    ) as export_df:
        export_df.count()


def test_rejects_part_files_with_mismatched_headers(spark, file, tmp_path):
    file(b"title,type\n", "1.csv")
    file(b"type,title\n", "2.csv")
    with pytest.raises(UnreadableInputError, match="header differs"):
        read(spark, tmp_path)


def test_write_csv_overwrites_previous_output_with_standard_csv(spark, tmp_path):
    schema = "title string, date_added timestamp_ntz, release_year bigint"
    rows = [
        ('say "hi"', datetime(2021, 3, 4), None),
        ("Kite", datetime(2021, 3, 4, 5, 6, 7), 2010),
    ]
    write_csv(make_df(spark, schema, [("Earlier", None, None)]), tmp_path)
    write_csv(make_df(spark, schema, rows).coalesce(1), tmp_path)
    (part_file,) = tmp_path.glob("part-*")
    expected = [
        "title,date_added,release_year",
        '"say ""hi""",2021-03-04,',
        "Kite,2021-03-04 05:06:07,2010",
        "",
    ]
    assert part_file.read_text().split("\n") == expected
    assert_same_rows(
        read_typed_csv(
            spark, tmp_path, cleaned_schema(["title", "date_added", "release_year"])
        ),
        rows,
    )


def test_write_csv_does_not_overwrite_directory_with_unrelated_files(
    spark, file, tmp_path
):
    unrelated_file = file(b"keep me", "notes.txt")
    with pytest.raises(SettingsError):
        write_csv(make_df(spark, "title string", []), tmp_path)
    assert unrelated_file.exists()
