"""List cells and requests count only if the whole text is one JSON value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.lists import list_elements

ONE = "[{'id': 1, 'name': 'x'}]"


@pytest.mark.parametrize(("cell", "found"), [(ONE, 1), (f" {ONE} ", 1), (f"[7, {ONE[1:]}", 1), ("[]", 0), (f"{ONE} junk", None),
                                             (f"{ONE},[2]", None), (f"{ONE}]", None), ('["{\'id\': 1}"]', 0),
                                             ('["{\'id\': 1}", {"id": 2, "name": "y"}]', 1), ("[{'id': 1, 'name': '{x'}]", 1),
                                              (ONE[1:-1], None), ("4.5", None), (None, None)])
def test_list_cells(spark, cell, found):
    df = spark.createDataFrame([(cell,)], "cell string").select(list_elements(F.col("cell"), "id").alias("e"))
    out = df.first()["e"]
    assert (None if out is None else len(out)) == found
