"""Entity table, bridges and dimensions against an independent parse of the raw rows."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from compare import as_bag
from lenient_json import object_elements
from reelhouse.operators.normalize import BRIDGES, COMPANIES, COUNTRIES, GENRES, build_all, explode_list
from reelhouse.tables import RAW_COLUMNS, read_raw_export


def _lenient(text):
    if text is None:
        return None
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.[0-9]*)?", text.strip())
    if not m or text.strip() in ("", "+", "-"):
        return None
    v = int(f"{m[1]}0{m[2]}")
    return v if -2**31 <= v < 2**31 else None


def expected_bridge(rows, spec):
    out = []
    for r in rows:
        for code, name in object_elements(r[spec.list_column], spec.code_field):
            key, c = (_lenient(r["id"]), _lenient(code)) if spec.integer_keys else (r["id"], code)
            if key is not None and c is not None and name is not None:
                out.append((key, c, name))
    return out


@pytest.fixture(scope="module")
def raw_rows(spark, base_dir):
    return read_raw_export(spark, base_dir).collect()


@pytest.mark.parametrize("spec", BRIDGES, ids=[s.bridge_table for s in BRIDGES])
def test_bridge_matches_independent_parse(spark, base_dir, raw_rows, spec):
    tables = build_all(read_raw_export(spark, base_dir))
    assert as_bag(tables[spec.bridge_table].collect()) == as_bag(expected_bridge(raw_rows, spec))


@pytest.mark.parametrize("spec", BRIDGES, ids=[s.dimension_table for s in BRIDGES])
def test_dimension_is_distinct_bridge_pairs(spark, base_dir, spec):
    tables = build_all(read_raw_export(spark, base_dir))
    pairs = {(r[1], r[2]) for r in tables[spec.bridge_table].collect()}
    dim = as_bag(tables[spec.dimension_table].collect())
    assert dim == as_bag(pairs)


def test_explode_keeps_null_fields_and_null_ids(spark, base_dir, raw_rows):
    got = as_bag(explode_list(read_raw_export(spark, base_dir), COMPANIES).collect())
    exp = [(r["id"], c, n) for r in raw_rows for c, n in object_elements(r["production_companies"], "id")]
    assert got == as_bag(exp)


def test_movies_keep_rows_with_a_key(spark, base_dir, raw_rows):
    movies = build_all(read_raw_export(spark, base_dir))["movies"]
    assert movies.count() == sum(1 for r in raw_rows if r["id"] is not None)
    assert "tmdb_id" in movies.columns and "genres" not in movies.columns


# Made-up rows for the test: one per kind of list cell the parser has to handle.
EDGE_ROWS = [
    ("1", "[{'id': 9, 'name': 'Drama'}, {'id': 10, 'name': 'Comedy'}]", "[{'name': 'North', 'id': 420}]",
     "[{'iso_3166_1': 'US', 'name': 'United States'}]"),
    ("2", "[]", "[]", "[]"),
    ("3", "[{'id': 9, 'name': 'Drama'}, {'id': 9, 'name': 'Drama'}]", "[{'name': 'North Ltd', 'id': 420}]", "4.5"),
    (None, "[{'id': 11, 'name': 'Lost'}]", "[{'name': 'Lost', 'id': 6}]", "[]"),
    ("x-5", "[{'id': 12, 'name': 'Horror'}]", "[{'name': 'South', 'id': 5}]", "[]"),
    ("6", "[{'id': 'x', 'name': 'Bad'}, {'id': 13}, 7, {'id': 14.7, 'name': 'Noir'}]",
     "[{'name': None, 'id': 7}, {'name': 'East', 'id': 8}]", "{'iso_3166_1': 'DE', 'name': 'Germany'}"),
    ("8", "[{'Id': 1, 'name': 'Misc'}]", "[{'name': \"O'Neil\", 'id': 30}]",
     "[{'iso_3166_1': 'IE', 'Name': 'Ireland'}]"),
    ("9", "[{'id': 007, 'name': 'Zero'}]", "[{'name': 'a\\xa0b', 'id': 1}]", "[{'iso_3166_1': 'FR', 'name"),
    (" 10", "[null, {'id': 2553.7, 'name': 'Frac'}]", "False", "[{'iso_3166_1': 'GB', 'name': 'UK'}]"),
]


def test_edge_rows(spark):
    cols = ["id", "genres", "production_companies", "production_countries"]
    rows = [dict(zip(cols, r)) for r in EDGE_ROWS]
    raw = spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS) for r in rows],
                                ", ".join(f"{c} string" for c in RAW_COLUMNS))
    tables = build_all(raw)
    genres = Counter(tuple(r) for r in tables["movie_genres"].collect())
    assert genres == Counter({(1, 9, "Drama"): 1, (1, 10, "Comedy"): 1, (3, 9, "Drama"): 2, (6, 14, "Noir"): 1,
                              (10, 2553, "Frac"): 1})
    companies = Counter(tuple(r) for r in tables["movie_prod_companies"].collect())
    # Row 6's company cell holds Python's None, which is not JSON, so the whole list yields nothing.
    assert companies == Counter({("1", "420", "North"): 1, ("3", "420", "North Ltd"): 1, ("x-5", "5", "South"): 1,
                                 ("8", "30", "O'Neil"): 1})
    countries = Counter(tuple(r) for r in tables["movie_prod_countries"].collect())
    assert countries == Counter({("1", "US", "United States"): 1, (" 10", "GB", "UK"): 1})
    assert as_bag(tables["prod_companies"].collect()) == as_bag(
        [("420", "North"), ("420", "North Ltd"), ("5", "South"), ("30", "O'Neil")])
    for spec in (GENRES, COMPANIES, COUNTRIES):
        assert as_bag(tables[spec.bridge_table].collect()) == as_bag(expected_bridge(rows, spec))
