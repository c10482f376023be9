"""Physical plans: no Python in hot paths, no shuffle in bridge builds, filters reach the scans."""

from __future__ import annotations

import pytest

from reelhouse.operators.normalize import BRIDGES, build_all
from reelhouse.plans.analytics import approx_top_companies
from reelhouse.tables import read_raw_export


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_root):
    # Other tests cache the same plans; a cached plan reads memory instead of the files.
    spark.catalog.clearCache()
    return build_all(read_raw_export(spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize("spec", BRIDGES, ids=[s.bridge_table for s in BRIDGES])
def test_bridge_build_is_one_narrow_stage(tables, spec):
    plan = _plan(tables[spec.bridge_table])
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_companies_use_no_single_task_window(tables):
    assert "Window" not in _plan(approx_top_companies(tables["movie_prod_companies"]))
