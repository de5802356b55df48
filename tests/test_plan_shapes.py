"""Physical plans of the read-only jobs avoid the shapes that do not scale."""

from __future__ import annotations

import importlib
import inspect
import json
import os
import re

import pytest

MODULES = ["flightdeck.plans.reports", "flightdeck.plans.telemetry", "flightdeck.plans.quality",
           "flightdeck.plans.assign", "flightdeck.plans.rules", "flightdeck.plans.planning"]
# jobs that write tables as part of their work are covered by their own tests
WRITES = {"stamp_flight_actuals", "replay_telemetry", "integrity_audit", "quarantine_bundles",
          "controller_assignment_batch", "landing_strip_assignment_batch", "assign_landing_airstrips_sequential"}
BAD = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython")


def jobs():
    out = []
    for m in MODULES:
        mod = importlib.import_module(m)
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != m or name.startswith("_") or name in WRITES:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                out.append(pytest.param(fn, id=name))
    return out


@pytest.mark.parametrize("job", jobs())
def test_plan_has_no_unscalable_shape(spark, data_dir, job):
    df = job(spark, os.path.join(data_dir, "odd"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not BAD.findall(plan), BAD.findall(plan)
    # a window without a partition key runs in one task
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    single = [n for n in nodes if n.get("class", "").endswith("WindowExec") and not n.get("partitionSpec")]
    assert not single
