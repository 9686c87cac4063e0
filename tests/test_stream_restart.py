"""Streams over files landing in two waves, with a stop and restart in between."""

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from gridsense.plans import live
from gridsense.sources.tables import read_table
from gridsense.streaming import jobs
from gridsense.streaming.sources import stream_parquet
from tests.compare import assert_same_rows, duck


def land(tables_dir, landing, wave):
    """Writes the live table as one file per ingest hour; wave 0 lands the first half of the hours."""
    table = pq.read_table(os.path.join(tables_dir, "current_readings.parquet"))
    hours = pd.Series(table.column("ingest_time").to_pandas()).dt.floor("h")
    ordered = sorted(hours.unique())
    half = ordered[: len(ordered) // 2] if wave == 0 else ordered[len(ordered) // 2:]
    os.makedirs(landing, exist_ok=True)
    base = 1_700_000_000 + (0 if wave == 0 else 10_000)
    for i, h in enumerate(half):
        mask = (hours == h).to_numpy()
        path = os.path.join(landing, f"part-{h:%Y%m%d%H}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (base + i, base + i))


@pytest.fixture()
def landing(tmp_path):
    return str(tmp_path / "landing")


def run_twice(spark, tables_dir, landing, start):
    out = None
    for wave in (0, 1):
        land(tables_dir, landing, wave)
        out = start(stream_parquet(spark, landing, max_files_per_trigger=7))
    return out


def test_plant_agg_across_restart(spark, sf01, landing, tmp_path):
    plants = read_table(spark, sf01, "plants")
    out = run_twice(spark, sf01, landing, lambda s: jobs.run_complete(
        jobs.plant_sliding_agg(s, plants), str(tmp_path / "agg"), str(tmp_path / "cp")))
    assert_same_rows(out, duck(sf01, live.STREAM_PLANT_AGG_SQL))


def test_window_updates_across_restart(spark, sf01, landing, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "FOLD_EVERY", 3)
    keys = ["window_start", "window_end", "device_type", "device_operational_status"]
    out = run_twice(spark, sf01, landing, lambda s: jobs.run_update_merge(
        jobs.sliding_agg(s), str(tmp_path / "agg"), str(tmp_path / "cp"), keys))
    assert_same_rows(out, duck(sf01, live.STREAM_SLIDING_AGG_SQL))


def test_enrich_gold_across_restart(spark, sf01, landing, tmp_path):
    plants = read_table(spark, sf01, "plants")
    out = run_twice(spark, sf01, landing, lambda s: jobs.enrich_gold(
        s, plants, str(tmp_path / "gold"), str(tmp_path / "cp")))
    assert_same_rows(out, duck(sf01, live.STREAM_ENRICH_GOLD_SQL))


def test_upsert_and_dedup_across_restart(spark, sf01, landing, tmp_path):
    up = run_twice(spark, sf01, landing, lambda s: jobs.upsert_latest_by_id(
        s, str(tmp_path / "up"), str(tmp_path / "cp_up")))
    assert_same_rows(up, duck(sf01, live.STREAM_UPSERT_READINGS_SQL))
    dedup = jobs.append_first_delivery(stream_parquet(spark, landing, max_files_per_trigger=7),
                                       str(tmp_path / "dd"), str(tmp_path / "cp_dd"))
    assert_same_rows(dedup, duck(sf01, live.STREAM_DEDUP_READINGS_SQL))


def test_watermarked_counts_within_bounds(spark, sf01, landing, tmp_path):
    out = run_twice(spark, sf01, landing, lambda s: jobs.run_update_merge(
        jobs.watermarked_counts(s), str(tmp_path / "wm"), str(tmp_path / "cp"), ["window_start", "device_type"]))
    got = out.toPandas()
    rows = duck(sf01, """
        SELECT timezone('UTC', reading_time) AS t, timezone('UTC', ingest_time) AS i, device_type
        FROM current_readings WHERE reading_time IS NOT NULL""")
    rows = rows.sort_values("i").reset_index(drop=True)
    firsts = rows.groupby("i")["t"].max().cummax().shift(1)
    rows["m"] = rows["i"].map(firsts)
    rows["on_time"] = rows["m"].isna() | (rows["t"] >= rows["m"] - pd.Timedelta(minutes=10))
    rows["w"] = rows["t"].dt.floor("5min")
    key = [rows["w"], rows["device_type"].fillna("<null>")]
    bounds = rows.groupby(key).agg(low=("on_time", "sum"), high=("t", "size"))
    got_key = zip(pd.to_datetime(got["window_start"]), got["device_type"].fillna("<null>"))
    got_counts = dict(zip(got_key, got["count"]))
    for (w, d), b in bounds.iterrows():
        c = got_counts.get((w, d), 0)
        assert b["low"] <= c <= b["high"], (w, d, c, b["low"], b["high"])


def test_dashboard_stops_and_resumes(spark, sf01, landing, tmp_path):
    plants = read_table(spark, sf01, "plants")
    dest, cp = str(tmp_path / "dash"), str(tmp_path / "cp")
    for wave in (0, 1):
        land(sf01, landing, wave)
        query = jobs.start_plant_dashboard(stream_parquet(spark, landing, max_files_per_trigger=5), plants,
                                           dest, cp, every="1 second")
        query.processAllAvailable()
        query.stop()
        assert not query.isActive and query.exception() is None
    order = ("device_type", "plant_id", "plant_type", "device_operational_status")
    got = jobs.latest_rows(jobs.read_latest_batch(spark, dest), 10, order)
    assert_same_rows(got, duck(sf01, live.STREAM_PLANT_DASHBOARD_SQL), ordered=True)
