"""The cut-off of the chronological split where very many rows share a time."""

import pytest

from gridsense.ml import features


@pytest.mark.parametrize("n", [1, 4, 7, 11, 17, 24, 30])
def test_common_and_missing_times(spark, monkeypatch, n):
    # Made-up rows: eight without a time, sixteen at one instant, some ids far apart and one id repeated.
    monkeypatch.setattr(features, "_EXACT_ROWS", 3)
    ids = [5, 1 << 50, 7, 1 << 33, 70_000, 6, 9, 8]
    rows = [(i, None) for i in ids] + [(i + 100, 1_000) for i in ids * 2] + [(i, 2_000 + i) for i in range(8)]
    df = spark.createDataFrame(rows, "id long, second long").selectExpr("id", "timestamp_seconds(second) AS reading_time")
    time, tie = features.chronological_cutoff(df, n)
    want = sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[0]))[n - 1]
    assert (tie, time and int(time.timestamp())) == want
