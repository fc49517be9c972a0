"""Small edge-case datasets, skewed so that one hot key holds a third of the rows.

All names, texts and malformed files here are synthetic test data.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table
from titlemill.schemas import CATALOGUE_COLUMNS, REQUIRED_COLUMNS
from titlemill.sources.datasets import SCHEMAS

MISSING_VALUES = [None, "", "NA", "null", "#N/A N/A"]
EDGE_CASE_STRINGS = [
    " ",
    " NA",
    "none",
    "a,b",
    'say "hi"',
    '"quoted"',
    '"',
    "two\nlines",
    "two\r\nlines",
    "ends\r",
    "\n",
    "back\\slash\\",
    '\\"',
    "#hash",
    " padded ",
    "\ttab",
    "<b>&</b>",
    "nul\0inside",
]
LONG_TITLE = "abcdefghij" * 14
TITLES = [
    "Harbour",
    "harbour",
    "Harbor",
    "Harbour ",
    "Harbuor",
    "Harrbour",
    "Arbour",
    "Sea",
    "See",
    "Am\xe9lie",
    "Ame\N{COMBINING ACUTE ACCENT}lie",
    "AM\xc9LIE",
    "Red\xa0 Kite",
    "Red Kite",
    "\xa0",
    "Run \N{CRESCENT MOON}",
    "Run \N{FULLWIDTH TILDE}",
    "Run x",
    LONG_TITLE,
    *(LONG_TITLE[:i] + LONG_TITLE[i + 1 :] for i in (0, 63, 64, 127, 139)),
    *(LONG_TITLE[:i] + "!" + LONG_TITLE[i + 1 :] for i in (63, 64, 128)),
    *(LONG_TITLE[:length] for length in (63, 64, 65)),
    *EDGE_CASE_STRINGS,
]
VALUE_POOLS = {
    "show_id": [
        *MISSING_VALUES,
        " s1",
        "S1",
        *(f"s{number}" for number in range(1, 90)),
    ],
    "type": [
        *MISSING_VALUES,
        " Movie",
        "movie",
        "<i>Clip</i>",
        "TV Show\t",
        *["Movie", "TV Show"] * 6,
    ],
    "title": [*MISSING_VALUES, *TITLES],
    "director": [*MISSING_VALUES, "Ana Vale", "Bo Ness"],
    "country": [
        *MISSING_VALUES,
        "  ",
        ",",
        "Unknown",
        " Unknown",
        "Japan",
        "Japan",
        " Japan ",
        "japan",
        "Japan\t",
        "\xa0Peru",
        "Peru",
        "Japan, Peru",
        "Peru,Japan,Peru,",
        "Unknown, Chad",
        "Chad , Fiji, Peru",
        "\xc5land, Zambia",
    ],
    "date_added": [
        *MISSING_VALUES,
        "March 4, 2021",
        "MARCH 04, 2021",
        "may 1, 2020",
        "February 29, 2020",
        "February 29, 2021",
        " March 4, 2021",
        "March 4, 2021\n",
        "March  4, 2021",
        "Mar 4, 2021",
        "Sept 4, 2021",
        "2021-03-04",
        "2021-3-4",
        "04/03/2021",
        "31/04/2021",
        "March 0, 2021",
        "December 30, 2011",
        "October 10, 1582",
        "soon",
    ],
    "release_year": [
        *MISSING_VALUES,
        "2020",
        "2020",
        "2021",
        "1900",
        "2030",
        "1899",
        "2031",
        "2010.0",
        "+2e3",
        " 2010\t",
        "-5",
        "2010.5",
        "inf",
        "2,017",
        "2010f",
        "0x7e4",
        "1e15",
        "1e400",
        "\N{ARABIC-INDIC DIGIT TWO}",
    ],
    "rating": [*MISSING_VALUES, "13+", "74 min"],
    "listed_in": [
        *MISSING_VALUES,
        " , ",
        "Drama",
        "drama",
        "Drama, Comedy",
        "Comedy,Comedy ,",
        "Talk, Drama, Nature, Kids",
    ],
    "description": [
        *MISSING_VALUES,
        *EDGE_CASE_STRINGS,
        "A quiet nurse finds a kite.",
        "A loud nurse loses a kite.",
        "word " * 1500,
    ],
}
STORED_VALUE_POOLS = {
    "title": ["", "NA", *TITLES],
    "country": VALUE_POOLS["country"][1:],
    "date_added": [
        None,
        datetime(2021, 3, 4),
        datetime(2020, 5, 1),
        datetime(2011, 12, 30),
        datetime(2019, 9, 29, 3, 30),
        datetime(2021, 3, 31, 23, 59, 59, 999999),
    ],
    "release_year": [None, 2020, 2020, 2020, 2021, 1900, 1850, 9999, -5],
}
ISO_DATE_SAMPLES = [
    None,
    "",
    "2021-03-04",
    " 2021-03-04",
    "2021-03-04 ",
    "2021-03-04T05:06:07",
    "2021-03-04 05:06:07.123456  ",
    "2021-03-04 05:06:07.1234567",
    "2021-03-04 24:00:00",
    "2021-03-04 05:06",
    "2021-02-30",
    "2021",
    "2020-07",
    "2011-12-30",
    "March 4, 2021",
]
SCORES = [
    None,
    "",
    "0",
    "-0.0",
    "1",
    "1.",
    ".9",
    "0.8",
    "7e-1",
    " 0.6\n",
    "0.59999",
    "1.0001",
    "-0.1",
    "nan",
    " -NaN ",
    "inf",
    "0,8",
    "85%",
    "0.9f",
    "good",
]

_HEADER = ",".join(REQUIRED_COLUMNS).encode()
_RECORD = b'Peru,"March 4, 2021",2020,Harbour,Movie'
EDGE_CASE_FILES = [
    None,
    b"",
    b"\n\r\n",
    b"\xef\xbb\xbf",
    _HEADER,
    b'title\n \n\n""\n',
    b"\0\1\2",
    b"\xef\xbb\xbf\r\n" + _HEADER + b"\r\n\r\n" + _RECORD + b"\r\n" + _RECORD,
    _HEADER + b"\nP\xe9rou,,,Harbour,\n",
    _HEADER + b"\n" + _RECORD + b",\n",
    _HEADER + b'\n"Peru,,,Harbour,\n',
    _HEADER + b'\n,,,,,,"too long and open ""',
    _HEADER
    + b'\nPeru\n,,,5" nail\n,,,"Sea" view"s\n,,, "a,b"\n,,,lone\rreturn\n,,,"\\"\n',
    _HEADER + b",title\n" + _RECORD + b",Second\n",
    _HEADER + b',"Zeta, too",,alpha\n' + _RECORD + b"\n",
    _HEADER.title() + b"\n" + _RECORD + b"\n",
    b'a,b,c,d,e,f,g\n1,1,9223372036854775808,-INF,x,,1.\n" +2 ",NA,1,1,1,,1e3\n',
]


def _rows(rng: random.Random, count: int, **pools: list) -> list[dict]:
    rows = [
        {name: rng.choice(pool) for name, pool in (VALUE_POOLS | pools).items()}
        for _ in range(count)
    ]
    for row in rows[::3]:
        row.update(title="Untitled", date_added=None, show_id="s0")
    return rows


def _generate_feed_rows(rng: random.Random) -> list[dict]:
    payloads = _rows(rng, 240)
    records = []
    for seq in rng.sample(range(5000), 420):
        # The hot key repeatedly reverts to the same few payloads, and there is no export on 5 January.
        payload = rng.choice(payloads[:9:3] if seq % 4 == 0 else payloads)
        day_offset = rng.choice([0, 1, 2, 3, 5, 7, 8, 11, 12, 12, 20, 30, 31, 32, 33])
        exported_at = datetime(2025, 1, 1) + timedelta(
            days=day_offset, hours=rng.choice([0, 6, 23])
        )
        received_at = exported_at + timedelta(
            hours=rng.choice([0, 0, 0, 1, 24, 25, 2000])
        )
        records.append(
            {
                **payload,
                "seq": seq,
                "exported_at": exported_at,
                "received_at": received_at,
            }
        )
    null_title_date = datetime(2025, 2, 9)
    records.append(
        {"seq": 5000, "exported_at": null_title_date, "received_at": null_title_date}
    )
    return [*records, *records[:20], *records[20:21] * 60]


def _generate_delivery_rows(rng: random.Random) -> list[dict]:
    contents = list(EDGE_CASE_FILES)
    for variant in range(6):
        buffer = io.StringIO()
        header = rng.sample(CATALOGUE_COLUMNS, len(CATALOGUE_COLUMNS))
        writer = csv.DictWriter(
            buffer,
            header,
            quoting=variant % 2,
            lineterminator="\r\n" if variant < 3 else "\n",
        )
        writer.writeheader()
        writer.writerows(_rows(rng, 30))
        contents += [buffer.getvalue().encode()] * (1 + variant % 3)
    return [
        {
            "file_id": index,
            "file_name": f"{index}.csv",
            "received_at": datetime(2025, 1, 1 + index % 2),
            "content": raw,
        }
        for index, raw in enumerate(contents)
    ]


def generate_edge_case_datasets() -> dict[str, list[dict]]:
    rng = random.Random(7)
    scores = [
        {
            "entry_id": entry_id,
            "show_id": rng.choice(
                ["s0", "nowhere", rng.choice(VALUE_POOLS["show_id"])]
            ),
            "entered_at": datetime(2025, 1, rng.randint(1, 4), rng.choice([0, 23])),
            "score": rng.choice(SCORES),
        }
        for entry_id in range(200)
    ]
    datasets = {
        "titles_raw": [
            {**row, "seq": 3 * index - 50} for index, row in enumerate(_rows(rng, 600))
        ],
        "title_feed": _generate_feed_rows(rng),
        "stored_titles": [
            {**row, "row_id": 7 * index}
            for index, row in enumerate(_rows(rng, 400, **STORED_VALUE_POOLS))
        ],
        "title_handover": _rows(
            rng,
            150,
            date_added=ISO_DATE_SAMPLES,
            release_year=STORED_VALUE_POOLS["release_year"],
        )
        * 2,
        "export_files": _generate_delivery_rows(rng),
        "score_entries": [*scores, *scores[:1] * 100],
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in datasets.items()}


def write_datasets(
    output_dir: Path, datasets: dict[str, list[dict]], files: int = 1
) -> Path:
    """Write all six datasets as Parquet directories of ``files`` part files; omitted datasets are written empty."""
    for name, schema in SCHEMAS.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(files):
            rows = datasets.get(name, [])[part::files]
            pq.write_table(
                make_arrow_table(schema, rows),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return output_dir
