"""Curation of the live feed: late rows change earlier repairs, whatever the batches."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridsense.operators.changes import merge_upsert
from gridsense.plans import live
from gridsense.sources.tables import read_table
from gridsense.streaming import curation
from tests.compare import assert_same_rows, duck
from tests.landing import in_two_waves


def history(spark, folder):
    return merge_upsert(read_table(spark, folder, "readings").distinct(), read_table(spark, folder, "backfill"), ["id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    assert_same_rows(live.curate_live_feed(spark, tables_dir), duck(tables_dir, live.CURATE_LIVE_FEED_SQL))


def test_readings_in_any_order(spark, data_root, tmp_path, monkeypatch):
    # The readings arrive in random order over eight batches, with many more bad values than usual.
    monkeypatch.setattr(curation, "FOLD_EVERY", 3)
    source, folder = os.path.join(data_root, "sf0.001"), tmp_path / "tables"
    os.makedirs(folder)
    for name in os.listdir(source):
        if name.endswith(".parquet") and name != "current_readings.parquet":
            os.symlink(os.path.join(source, name), folder / name)
    table, rng = pq.read_table(os.path.join(source, "current_readings.parquet")), np.random.default_rng(5)
    kind = table.schema.field("ingest_time").type
    arrival = pa.array(rng.permutation(len(table)) * 1_000_000).cast(pa.timestamp("us")).cast(kind)
    value = np.where(rng.random(len(table)) < 0.3, 999.99, table["reading_2"].to_numpy())
    table = (table.set_column(table.schema.get_field_index("ingest_time"), "ingest_time", arrival)
             .set_column(table.schema.get_field_index("reading_2"), "reading_2", pa.array(value, from_pandas=True))
             .sort_by("ingest_time"))
    pq.write_table(table, folder / "current_readings.parquet")

    job = str(tmp_path / "job")
    got = in_two_waves(spark, table, str(tmp_path / "landing"),
                       lambda s: curation.follow_curation(s, history(spark, str(folder)), job), files=4)
    want = duck(str(folder), live.CURATE_LIVE_FEED_SQL)
    assert_same_rows(got, want)
    past = history(spark, str(folder)).where("device_operational_status IS DISTINCT FROM 'CORRUPTED'")
    assert curation.read_silver(spark, job).count() == len(want) + past.count()
