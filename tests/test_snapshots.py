import datetime as dt

import pytest
from gridsense.plans import curation, silver
from tests.compare import assert_same_rows, duck


@pytest.fixture(scope="module")
def run(spark, sf01, tmp_path_factory):
    return curation.load_silver_history(spark, sf01, str(tmp_path_factory.mktemp("curation")), through=4)


def test_history_versions_operations_and_counts(run, sf01):
    hist = run.silver.history().collect()
    assert [r.version for r in hist] == [4, 3, 2, 1, 0]
    assert [r.operation for r in hist][::-1] == curation.SILVER_OPERATIONS
    times = [r.committed_at for r in hist][::-1]
    assert times == sorted(times)
    n0 = duck(sf01, "SELECT count(*) n FROM (SELECT DISTINCT * FROM readings)")["n"][0]
    n1 = duck(sf01, f"SELECT count(*) n FROM ({silver.BACKFILL_UPSERT_SQL})")["n"][0]
    assert [r.rows for r in hist][::-1][:3] == [n0, n1, n1]
    assert run.report["ids_corrected"] >= 0 and run.report["bronze_rows"] > 0


def test_restore_writes_new_version(run, sf01):
    v = run.silver.restore(1)
    assert v == 5
    assert run.silver.history().first().operation == "RESTORE"
    assert_same_rows(run.silver.read(), duck(sf01, silver.BACKFILL_UPSERT_SQL))
    assert run.silver.read(4).count() > 0
