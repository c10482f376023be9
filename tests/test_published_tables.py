"""Refresh differences, field changes and nested documents: their laws, and plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from compare import as_bag
from reelhouse.functions import whole_int
from reelhouse.operators.feed import merge_into_source, valid_messages
from reelhouse.operators.normalize import BRIDGES, build_all
from reelhouse.plans import field_changes
from reelhouse.plans.documents import LISTS, movie_documents, movie_documents_job
from reelhouse.plans.field_changes import FIELDS, movie_field_changes_job
from reelhouse.plans.refresh_audit import warehouse_diff
from reelhouse.tables import RAW_COLUMNS, read_raw_export, read_table


def bags(tables) -> Counter:
    return Counter((t, tuple(None if v is None else str(v) for v in r)) for t, df in tables.items() for r in df.collect())


def test_swapping_the_sides_swaps_the_changes(spark):
    one, two = (spark.createDataFrame(rows, "a int, b string") for rows in ([(1, "x"), (1, "x"), (2, None)], [(1, "x"), (2, None), (None, "2"), (3, "X")]))
    there, back = (sorted((r.row_values, r.change, r.n_copies) for r in warehouse_diff({"t": a}, {"t": b}).withColumn(
        "row_values", F.to_json("row_values")).collect()) for a, b in ((one, two), (two, one)))
    assert there == [('["1","x"]', "removed", 1), ('["3","X"]', "added", 1), ('[null,"2"]', "added", 1)]
    assert back == [(v, {"added": "removed", "removed": "added"}[c], n) for v, c, n in there]
    assert warehouse_diff({"t": one}, {"t": one}).count() == 0


def test_applying_all_changes_gives_the_merged_rows(spark, base_dir):
    export, valid = read_raw_export(spark, base_dir), valid_messages(read_table(spark, base_dir, "movie_feed"))
    changes = movie_field_changes_job(spark, base_dir).collect()
    assert len({(r.feed_offset, r.column_name) for r in changes}) == len(changes)
    rows = defaultdict(lambda: dict.fromkeys(FIELDS))
    for r in merge_into_source(export, valid.where("false")).collect():
        rows[r.id] = {c: r[c] for c in FIELDS}
    for r in sorted(changes, key=lambda r: (r.changed_at, r.feed_offset)):
        assert rows[r.id][r.column_name] == r.old_value != r.new_value
        rows[r.id][r.column_name] = r.new_value
    merged = merge_into_source(export, valid).collect()
    assert all(rows[r.id] == {c: r[c] for c in FIELDS} for r in merged)
    gone = set(rows) - {r.id for r in merged}
    assert all(set(rows[i].values()) == {None} for i in gone)


def test_documents_equal_plain_grouping(spark, base_dir):
    tables = build_all(read_raw_export(spark, base_dir))
    got = {r.tmdb_id: r for r in movie_documents_job(spark, base_dir).collect()}
    movies = tables["movies"].withColumn("n", whole_int("tmdb_id")).collect()
    best, keys = {}, {}
    for r in movies:
        best[r.tmdb_id] = max(best.get(r.tmdb_id, ()), tuple((v is not None, v or "") for v in r[:-1]))
        keys[r.tmdb_id] = r.n
    pairs = {LISTS[s.bridge_table]: defaultdict(set) for s in BRIDGES}
    for spec in BRIDGES:
        for key, *pair in tables[spec.bridge_table].collect():
            pairs[LISTS[spec.bridge_table]][key].add(tuple(pair))
    assert got.keys() == best.keys()
    for i, r in got.items():
        assert tuple((v is not None, v or "") for v in r[:19]) == best[i]
        assert [tuple(x) for x in r.genres] == sorted(pairs["genres"][keys[i]])
        assert [tuple(x) for x in r.companies] == sorted(pairs["companies"][i]) and [tuple(x) for x in r.countries] == sorted(pairs["countries"][i])


def test_documents_without_rows(spark):
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS))
    assert as_bag(movie_documents(build_all(raw)).collect()) == []


def test_busy_movies_have_the_same_changes(spark, data_root, monkeypatch):
    base = f"{data_root}/sf0.001"
    export, valid = read_raw_export(spark, base), valid_messages(read_table(spark, base, "movie_feed"))
    found = []
    for most in (0, 3, 10**9):
        monkeypatch.setattr(field_changes, "BUSY", most)
        found.append(as_bag(field_changes.field_changes(export, valid).collect()))
    assert found[0] == found[1] == found[2] != []
