"""Bucketed look-backs equal a plain per-key scan, also when runs cross many bucket edges."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from flightdeck.functions.ordered import carry_forward, runs, with_previous

T0 = dt.datetime(2020, 8, 1)


def rows(seed):
    rnd = random.Random(seed)
    out = []
    for key in (1, 2, 3):
        times = sorted(rnd.sample(range(0, 3000), 60 if key == 1 else 15))
        status = rnd.choice("abc")
        for t in times:
            if rnd.random() < 0.3:
                status = rnd.choice(["a", "b", "c", None])
            out.append((key, T0 + dt.timedelta(seconds=t * 7), status,
                        rnd.choice([None, None, t])))
    return out


def frame(spark, seed):
    return spark.createDataFrame(rows(seed), "k long, t timestamp_ntz, s string, v long")


def minute():
    return F.date_trunc("minute", F.col("t"))


@pytest.mark.parametrize("seed", range(3))
def test_previous_row(spark, seed):
    got = {(r["k"], r["t"]): (r["prev_t"], r["prev_s"]) for r in
           with_previous(frame(spark, seed), "k", "t", ["s"], bucket=minute()).collect()}
    want, last = {}, {}
    for k, t, s, _ in sorted(rows(seed)):
        want[(k, t)] = last.get(k, (None, None))
        last[k] = (t, s)
    assert got == want


@pytest.mark.parametrize("seed", range(3))
def test_runs(spark, seed):
    got = {(r["k"], r["run_start"], r["run_end"], r["run_rows"]) for r in
           runs(frame(spark, seed), "k", "t", "s", bucket=minute()).collect()}
    want, cur = set(), {}
    for k, t, s, _ in sorted(rows(seed)):
        c = cur.get(k)
        if c is None or c[3] != s:
            if c is not None:
                want.add((k, c[0], c[1], c[2]))
            cur[k] = [t, t, 1, s]
        else:
            c[1], c[2] = t, c[2] + 1
    want |= {(k, c[0], c[1], c[2]) for k, c in cur.items()}
    assert got == want


@pytest.mark.parametrize("seed", range(3))
def test_carry_forward(spark, seed):
    got = {(r["k"], r["t"]): r["last_v"] for r in
           carry_forward(frame(spark, seed), "k", "t", "v", minute()).collect()}
    want, last = {}, {}
    for k, t, _, v in sorted(rows(seed)):
        if v is not None:
            last[k] = v
        want[(k, t)] = last.get(k)
    assert got == want
