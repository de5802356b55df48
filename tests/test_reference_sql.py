"""Every job that has reference SQL returns the same rows as the SQL does in DuckDB."""

from __future__ import annotations

import importlib
import os

import pytest

from flightdeck.operators.oracles import available, reference_sql
from support import assert_same_rows, duck_query

PLAN_MODULES = ["flightdeck.plans.reports", "flightdeck.plans.telemetry", "flightdeck.plans.quality",
                "flightdeck.plans.assign", "flightdeck.plans.rules", "flightdeck.plans.planning",
                "flightdeck.plans.sources"]


def job(name):
    for m in PLAN_MODULES:
        mod = importlib.import_module(m)
        found = getattr(mod, name, None)
        if getattr(found, "__module__", None) == m:  # not one that the module only imports
            return found
    raise LookupError(name)


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_dir, name, size):
    root = os.path.join(data_dir, size)
    got = job(name)(spark, root)
    assert_same_rows(got, duck_query(root, reference_sql(name)))
