import pytest

from gridsense.plans import curation, history, plants, silver
from tests.compare import assert_same_rows, duck

CASES = [
    (curation.curate_to_gold, curation.CURATE_TO_GOLD_SQL, False),
    (history.daily_counts, history.DAILY_COUNTS_SQL, False),
    (history.status_counts, history.STATUS_COUNTS_SQL, True),
    (history.device_id_rarity, history.DEVICE_ID_RARITY_SQL, True),
    (history.distinct_statuses, history.DISTINCT_STATUSES_SQL, False),
    (history.table_row_counts, history.TABLE_ROW_COUNTS_SQL, False),
    (history.device_exceptions, history.DEVICE_EXCEPTIONS_SQL, False),
    (history.unlabeled_readings, history.UNLABELED_READINGS_SQL, False),
    (history.preview_readings, history.PREVIEW_READINGS_SQL, True),
    (history.sentinel_rows, history.SENTINEL_ROWS_SQL, False),
    (history.delete_corrupted, history.DELETE_CORRUPTED_SQL, False),
    (history.correct_device_ids, history.CORRECT_DEVICE_IDS_SQL, False),
    (history.duplicate_readings, history.DUPLICATE_READINGS_SQL, False),
    (history.sentinel_rate_by_device, history.SENTINEL_RATE_BY_DEVICE_SQL, False),
    (history.device_daily_health, history.DEVICE_DAILY_HEALTH_SQL, False),
    (history.latest_per_device, history.LATEST_PER_DEVICE_SQL, False),
    (plants.gold_detail, plants.GOLD_DETAIL_SQL, False),
    (plants.plant_status_counts, plants.PLANT_STATUS_COUNTS_SQL, False),
    (plants.enrich_left, plants.ENRICH_LEFT_SQL, False),
    (plants.plant_cross_counts, plants.PLANT_CROSS_COUNTS_SQL, False),
    (plants.unknown_devices, plants.UNKNOWN_DEVICES_SQL, False),
    (plants.plant_hourly_load, plants.PLANT_HOURLY_LOAD_SQL, False),
    (plants.plant_as_of_reading, plants.PLANT_AS_OF_READING_SQL, False),
    (silver.backfill_upsert, silver.BACKFILL_UPSERT_SQL, False),
    (silver.backfill_impact_by_date, silver.BACKFILL_IMPACT_BY_DATE_SQL, False),
    (silver.lag_lead, silver.LAG_LEAD_SQL, False),
    (silver.interpolate_sentinels, silver.INTERPOLATE_SENTINELS_SQL, False),
    (silver.repair_silver, silver.REPAIR_SILVER_SQL, False),
    (silver.status_transitions, silver.STATUS_TRANSITIONS_SQL, False),
    (silver.persistence_confusion_counts, silver.PERSISTENCE_CONFUSION_COUNTS_SQL, False),
    (silver.persistence_class_report, silver.PERSISTENCE_CLASS_REPORT_SQL, False),
    (silver.read_as_of_version, silver.READ_AS_OF_VERSION_SQL, False),
    (silver.clone_version, silver.CLONE_VERSION_SQL, False),
    (silver.shallow_clone_version, silver.SHALLOW_CLONE_VERSION_SQL, False),
    (silver.rollback_to_version, silver.ROLLBACK_TO_VERSION_SQL, False),
    (silver.expire_snapshots, silver.EXPIRE_SNAPSHOTS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, job, sql, ordered):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql), ordered=ordered)


def test_quality_jobs_match_sql(spark, sf01):
    from gridsense.plans import quality
    for job, sql in [(quality.constrained_insert, quality.CONSTRAINED_INSERT_SQL),
                     (quality.drop_bad_rows, quality.DROP_BAD_ROWS_SQL),
                     (quality.quality_tiers, quality.QUALITY_TIERS_SQL)]:
        assert_same_rows(job(spark, sf01), duck(sf01, sql))


def test_evolving_append(spark, sf01):
    from gridsense.plans import quality
    out = quality.evolving_append(spark, sf01)
    assert out.columns[-2:] == ["reading_4", "reading_5"]
    n = duck(sf01, "SELECT count(*) AS n FROM (SELECT DISTINCT * FROM readings)")["n"][0]
    assert out.count() == 2 * n
    assert out.where("reading_4 IS NULL AND reading_5 IS NULL").count() == n
    assert out.where("reading_4 >= 0 AND reading_4 < 0.125 AND reading_5 >= 0 AND reading_5 < 1.0/9").count() == n


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_fault_episodes(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(history.fault_episodes(spark, tables_dir), duck(tables_dir, history.FAULT_EPISODES_SQL))
