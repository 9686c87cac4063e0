import datetime as dt

import pytest

from gridsense.plans import plants
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("job,sql", [
    (plants.device_placement_history, plants.DEVICE_PLACEMENT_HISTORY_SQL),
    (plants.plant_daily_availability, plants.PLANT_DAILY_AVAILABILITY_SQL),
], ids=["device_placement_history", "plant_daily_availability"])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_reports_match_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql))


def test_a_move_and_a_silent_day(spark, tmp_path):
    """Device A moves from plant 1 to plant 2 on the third day; nobody sends on the second."""
    spark.createDataFrame([(1, "A", "2025-03-01", None), (2, "A", "2025-03-03", None)],
                          "plant_id INT, device_id STRING, start_date STRING, end_date STRING") \
        .write.parquet(str(tmp_path / "plants.parquet"))
    utc = dt.timezone.utc
    spark.createDataFrame(
        [(1, dt.datetime(2025, 3, 1, 5, 1, tzinfo=utc), "A", "NOMINAL"), (2, dt.datetime(2025, 3, 1, 5, 2, tzinfo=utc), "A", None),
         (3, dt.datetime(2025, 3, 3, 0, 0, tzinfo=utc), "A", " nominal ")],
        "id LONG, reading_time TIMESTAMP, device_id STRING, device_operational_status STRING") \
        .write.parquet(str(tmp_path / "readings.parquet"))
    day = [dt.date(2025, 3, n) for n in (1, 2, 3)]
    moves = plants.device_placement_history(spark, str(tmp_path)).orderBy("first_day").collect()
    assert [tuple(r) for r in moves] == [("A", 1, day[0], day[1], 2), ("A", 2, day[2], None, 1)]
    found = plants.plant_daily_availability(spark, str(tmp_path)).where("plant_id = 1").orderBy("reading_date").collect()
    assert [tuple(r) for r in found] == [(1, day[0], 2, 0.5, 23), (1, day[1], 0, None, 24), (1, day[2], 1, 1.0, 23)]
