"""Python literals in cells against Python's own reader, and the tables built from them."""

from __future__ import annotations

import ast

import pytest

from reelhouse.functions.literals import read_objects
from reelhouse.plans.extra_links import build_languages_collections_job
from reelhouse.tables import read_raw_export

ODD_CELLS = [None, "", " ", "[]", "{}", "[{'id': 1, 'name': None}]", '[{"a": "it\'s"}, 7, {\'b\': \'\\xa0\\u00e9\\n\\\\\'}]', "{'id': 5.50, 'name': 'x'}",
             "[{'id': 007}]", "[{'id': 1}", "[{'id': 1}] x", "{'id': [1, {'deep': True}], 'name': 'n'}", "[[{'id': 1}]]", "{1: 2}", "['a' 'b']", "[{'id': 1},]",
             "[,]", "4.5", "False", "None", "[{'a': '\\x'}]", "[{'a': 'no end", "[" * 5000, "[{'a': 1} {'b': 2}]", "{'a', 'b'}"]


def plain_objects(cell: str | None, kind: type) -> list[dict]:
    try:
        value = ast.literal_eval(cell or "")
    except (SyntaxError, ValueError, MemoryError, RecursionError):
        return []
    if not isinstance(value, kind) or isinstance(value, dict) and not all(isinstance(k, str) for k in value):
        return []
    return [value] if kind is dict else [x for x in value if isinstance(x, dict)]


def as_numbers(value: object) -> object:
    """Numbers in place of their texts, as far as a text looks like one."""
    if isinstance(value, dict):
        return {k: as_numbers(v) for k, v in value.items()}
    if isinstance(value, list):
        return [as_numbers(v) for v in value]
    try:
        return float(value) if isinstance(value, (str, int, float)) and not isinstance(value, bool) else value
    except ValueError:
        return value


@pytest.mark.parametrize("kind", [list, dict])
def test_cells_equal_pythons_own_reading(spark, base_dir, kind):
    columns = ["spoken_languages", "belongs_to_collection", "genres", "production_companies", "production_countries"]
    cells = ODD_CELLS + [c for r in read_raw_export(spark, base_dir).select(*columns).collect() for c in r]
    for cell in cells:
        if cell != "['a' 'b']":  # Python joins neighbouring texts, but never prints them so
            assert as_numbers(read_objects(cell, kind)) == as_numbers(plain_objects(cell, kind)), cell


def test_broken_cells_keep_what_is_complete():
    read = lambda cell: read_objects(cell, object, whole=False)
    assert read("[{'id': 1, 'name': 'a'}, {'id': 2, 'na") == [{"id": "1", "name": "a"}]
    assert read("[{'id': 1}, junk") == read("[{'id': 1}] junk") == read("{'id': 1} junk") == [{"id": "1"}]
    assert read("{'id': {'x': 1}, ") == []
