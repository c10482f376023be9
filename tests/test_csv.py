"""CSV exports in both dialects, from lines and from files."""

from __future__ import annotations

import os

from compare import as_bag
from reelhouse.operators.normalize import build_all
from reelhouse.scratch import fresh_location
from reelhouse.sources.csv import parse_csv_lines, read_csv_files
from reelhouse.tables import RAW_COLUMNS

# A made-up export for the test: empty lists, a repeated record, doubled quotes,
# a quoted line break and a quoted empty field.
HEADER = ",".join(RAW_COLUMNS)


def _record(**values):
    return ",".join(values.get(c, "") for c in RAW_COLUMNS)


RECORDS = [
    _record(id="1", imdb_id="tt0000011", title="Alpha", genres="\"[{'id': 9, 'name': 'Drama'}]\""),
    _record(id="2", title="Café", genres="[]"),
    _record(id="7", title="Twice"),
    _record(id="7", title="Twice"),
    _record(id="8", title="Quoted", production_companies="\"[{'name': \"\"O'Neil\"\", 'id': 30}]\""),
    _record(id="9", title="\"Two\nlines\"", genres="\"[{'id': 9, 'name': 'Drama'}]\""),
    _record(id="10", title='""', homepage=""),
]


def _lines(spark):
    text = "\n".join([HEADER, *RECORDS])
    rows = [("export_1.csv", i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_rfc4180_records(spark):
    raw = parse_csv_lines(_lines(spark), rfc4180=True)
    rows = raw.collect()
    assert len(rows) == len(RECORDS)
    by_id = {}
    for r in rows:
        by_id.setdefault(r.id, []).append(r)
    assert by_id["9"][0].title == "Two\nlines"
    assert by_id["10"][0].title == "" and by_id["10"][0].homepage is None
    assert len(by_id["7"]) == 2
    companies = build_all(raw)["movie_prod_companies"].collect()
    assert [(r.movie_tmdb_id, r.company_id, r.company_name) for r in companies] == [("8", "30", "O'Neil")]


def test_default_dialect_reads_physical_lines(spark):
    raw = parse_csv_lines(_lines(spark), rfc4180=False)
    assert raw.count() == len(RECORDS) + 1
    ids = [r.id for r in raw.collect()]
    assert "9" in ids


def test_files_and_lines_agree(spark):
    folder = fresh_location(spark, "csv-files")
    local = folder.split("file:", 1)[-1]
    os.makedirs(local)
    with open(os.path.join(local, "export_1.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join([HEADER, *RECORDS]) + "\n")
    from_files = as_bag(read_csv_files(spark, folder, rfc4180=True).collect())
    from_lines = as_bag(parse_csv_lines(_lines(spark), rfc4180=True).collect())
    assert from_files == from_lines
