"""Version differences, quarantine and drift: against SQL, and on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from gridsense.operators.changes import row_changes
from gridsense.operators.metrics import distribution_distance
from gridsense.plans import live, quality, silver
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job,sql", [(silver.silver_version_changes, silver.SILVER_VERSION_CHANGES_SQL),
                                     (quality.quarantine_and_release, quality.QUARANTINE_AND_RELEASE_SQL),
                                     (live.feature_drift_report, live.FEATURE_DRIFT_REPORT_SQL)])
def test_matches_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir), duck(tables_dir, sql))


def test_changes_both_ways(spark):
    schema = "id long, a string, b double"
    old = spark.createDataFrame([(1, "x", 1.0), (2, None, 2.0), (3, "x", None), (4, "x", 4.0)], schema)
    new = spark.createDataFrame([(1, "x", 1.0), (2, "y", 3.0), (3, "X", None), (5, None, None)], schema)
    found = {r["id"]: (r["change"], r["changed_columns"]) for r in row_changes(old, new).collect()}
    assert found == {2: ("update", ["a", "b"]), 3: ("update", ["a"]), 4: ("delete", None), 5: ("insert", None)}
    back = {r["id"]: r["change"] for r in row_changes(new, old).collect()}
    assert back == {2: "update", 3: "update", 4: "insert", 5: "delete"}
    assert row_changes(old, old).isEmpty()


def test_distance_of_small_distributions(spark, tmp_path):
    rows = [("a", v, False) for v in (1.0, 2.0, 3.0, 4.0)] + [("a", v, True) for v in (3.0, 4.0)]
    rows += [("same", v, side) for v in (5.0, 5.0, 6.0) for side in (False, True)]
    rows += [("apart", float(v), v > 500) for v in range(1000)] + [("alone", 1.0, True)]
    values = spark.createDataFrame(rows, "device string, value double, later boolean")
    found = {r["device"]: r["distance"] for r in distribution_distance(values, ["device"], str(tmp_path / "1")).collect()}
    assert found == {"a": 0.5, "same": 0.0, "apart": 1.0, "alone": None}
    swapped = values.withColumn("later", ~F.col("later"))
    assert found == {r["device"]: r["distance"] for r in
                     distribution_distance(swapped, ["device"], str(tmp_path / "2")).collect()}
