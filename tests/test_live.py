import pytest

from gridsense.plans import live
from tests.compare import assert_same_rows, duck

CASES = [
    (live.stream_running_avg, live.STREAM_RUNNING_AVG_SQL, False),
    (live.stream_sliding_agg, live.STREAM_SLIDING_AGG_SQL, False),
    (live.latest_windows, live.LATEST_WINDOWS_SQL, True),
    (live.stream_plant_agg, live.STREAM_PLANT_AGG_SQL, False),
    (live.stream_plant_dashboard, live.STREAM_PLANT_DASHBOARD_SQL, True),
    (live.stream_enrich_gold, live.STREAM_ENRICH_GOLD_SQL, False),
    (live.stream_upsert_readings, live.STREAM_UPSERT_READINGS_SQL, False),
    (live.stream_dedup_readings, live.STREAM_DEDUP_READINGS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_stream_matches_sql(spark, request, folder, job, sql, ordered):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql), ordered=ordered)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_late_arrival_report(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(live.late_arrival_report(spark, tables_dir), duck(tables_dir, live.LATE_ARRIVAL_REPORT_SQL))


def test_running_avg_is_ordered_by_device_type(spark, sf01):
    types = [r.device_type for r in live.stream_running_avg(spark, sf01).collect()]
    keyed = [(t is not None, t or "") for t in types]
    assert keyed == sorted(keyed)
