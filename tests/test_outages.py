"""Runs of abnormal live readings: late rows extend, join and split them, whatever the batches."""

import os
import random

import pyarrow.parquet as pq
import pytest

from gridsense.plans import live
from gridsense.streaming import outages
from tests.compare import assert_same_rows, duck
from tests.landing import in_two_waves, live_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_two_waves_equal_one_run(spark, data_root, tmp_path, folder):
    tables_dir = os.path.join(data_root, folder)
    table = pq.read_table(os.path.join(tables_dir, "current_readings.parquet")).sort_by("ingest_time")
    want = duck(tables_dir, live.STREAM_SESSIONIZED_OUTAGES_SQL)
    assert_same_rows(live.stream_sessionized_outages(spark, tables_dir), want)
    assert_same_rows(in_two_waves(spark, table, str(tmp_path / "landing"),
                                  lambda s: outages.follow_outages(s, str(tmp_path / "job"))), want)


def runs_of(rows):
    """The runs of made-up rows (id, minute, arrival, status, value), found one by one."""
    first, found, run = {}, [], []
    for row in rows:
        first.setdefault(row[0], row)
    for row in sorted((r for r in first.values() if r[1] is not None), key=lambda r: (r[1], r[0])):
        if row[3] is not None and row[3].strip(" ").upper() != "NOMINAL":
            run.append(row)
        else:
            found, run = found + [run] * bool(run), []
    return sorted((run[0][0], len(run)) for run in found + [run] * bool(run))


@pytest.mark.parametrize("seed", [1, 2])
def test_rows_in_any_order(spark, tmp_path, monkeypatch, seed):
    # Made-up readings that arrive far out of order, some of them twice.
    monkeypatch.setattr(outages, "FOLD_EVERY", 3)
    rng = random.Random(seed)
    rows = [(i, rng.randint(0, 30) if i % 9 else None, n, rng.choice(["NOMINAL", " nominal ", None, "FAULT", "FAULT", "STANDBY"]), 1.0)
            for n, i in enumerate(rng.sample(range(40), 40))]
    rows += [(*row[:2], 100 + n, *row[3:]) for n, row in enumerate(rows[:5])]
    got = in_two_waves(spark, live_table(rows), str(tmp_path / "landing"),
                       lambda s: outages.follow_outages(s, str(tmp_path / "job")), files=4)
    assert sorted((r["start_id"], r["length"]) for r in got.collect()) == runs_of(rows)
