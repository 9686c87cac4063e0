"""Failure-prediction jobs: features, training data, encoders, classifiers, the model lifecycle,
scoring and drift monitoring."""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.functions.columns import utc_date
from gridsense.ml import lifecycle as lc
from gridsense.ml.encoding import NUMERIC_FEATURES, CATEGORICAL_FEATURES, fit_feature_spec
from gridsense.ml.encoding import status_index as encode_status
from gridsense.ml.features import (FEATURE_COLUMNS, chronological_split as split_rows,
                                   compute_training_data, enriched_rows, write_feature_table)
from gridsense.ml.warning import fit_warning, warning_rows
from gridsense.operators.changes import drop_verbatim_repeats
from gridsense.operators.snapshots import SnapshotTable
from gridsense.operators.windows import tumbling_means as tumbling, window_features as point_in_time
from gridsense.schemas import CURRENT_READINGS_SCHEMA, READINGS_COLUMNS
from gridsense.session import lasting_workspace, new_workspace
from gridsense.sources.tables import read_table, table_path, write_and_reload
from gridsense.streaming.scoring import follow_predictions
from gridsense.streaming.sources import stream_parquet

LABEL = "device_operational_status"
MODEL_NAME = "failure_classifier"
# Feature order of the classifiers: readings, window means, then the device's type and id.
TRAINING_FEATURES = ["reading_1", "reading_2", "reading_3", "mean_5m_reading_1", "mean_5m_reading_2",
                     "mean_5m_reading_3", "device_type", "device_id"]
# Features of a retrained model.
RETRAIN_FEATURES = ["device_type", "device_id", "reading_1", "reading_2", "reading_3"]
BOOSTED_PARAMS = {"n_estimators": 20, "max_depth": 1, "gamma": 0.0}
RETRAIN_PARAMS = {"n_estimators": 20, "max_depth": 3, "gamma": 0.5}
TRAIN_ROWS = 250_000
TRAIN_FRACTION = 0.75
DRIFT_THRESHOLD = 0.6
# Numbers that a task puts into feature vectors, 256 MB before compression.
VECTOR_NUMBERS_PER_TASK = 1 << 25


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return drop_verbatim_repeats(read_table(spark, tables_dir, "readings"))


# --- features ------------------------------------------------------------------------------------

def tumbling_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each reading per device and five-minute window."""
    return tumbling(_rows(spark, tables_dir))


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "readings")


TUMBLING_MEANS_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings WHERE reading_time IS NOT NULL)
SELECT device_id, time_bucket(INTERVAL 5 MINUTE, timezone('UTC', reading_time), TIMESTAMP '1970-01-01') AS window_start,
  time_bucket(INTERVAL 5 MINUTE, timezone('UTC', reading_time), TIMESTAMP '1970-01-01') + INTERVAL 5 MINUTE AS window_end,
  avg(reading_1) AS mean_5m_reading_1, avg(reading_2) AS mean_5m_reading_2, avg(reading_3) AS mean_5m_reading_3
FROM r GROUP BY 1, 2, 3
"""


def window_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Point-in-time features: each reading gets its device's latest closed window means."""
    return point_in_time(_readings(spark, tables_dir), dedup=True)


_WINDOWS = f"SELECT * FROM ({TUMBLING_MEANS_SQL}) WHERE device_id IS NOT NULL"

WINDOW_FEATURES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM readings WHERE device_id IS NOT NULL AND reading_time IS NOT NULL),
w AS ({_WINDOWS}),
m AS (
  SELECT r.id, w.mean_5m_reading_1, w.mean_5m_reading_2, w.mean_5m_reading_3,
    row_number() OVER (PARTITION BY r.id ORDER BY w.window_end DESC) AS rn
  FROM r JOIN w ON r.device_id = w.device_id AND timezone('UTC', r.reading_time) >= w.window_end)
SELECT id, mean_5m_reading_1, mean_5m_reading_2, mean_5m_reading_3 FROM m WHERE rn = 1
"""


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with their window features; rows without the first feature dropped.

    A reading's feature row is derived from the reading's own window, so the lookup by id is the
    same as keeping the enriched rows (one shuffle instead of a join of two large tables)."""
    return compute_training_data(_readings(spark, tables_dir))[1]


TRAINING_SET_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM readings), f AS ({WINDOW_FEATURES_SQL})
SELECT r.*, f.mean_5m_reading_1, f.mean_5m_reading_2, f.mean_5m_reading_3
FROM r LEFT JOIN f ON r.id = f.id WHERE f.mean_5m_reading_1 IS NOT NULL
"""


@dataclass
class FeatureRefresh:
    workspace: str
    features: SnapshotTable
    features_version: int
    training: SnapshotTable
    training_version: int


def refresh(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> FeatureRefresh:
    """Recomputes the feature table (keyed by id, checked unique) and the training data, each as a new
    version, whose numbers are recorded for the runs they feed.

    Without a workspace of its own the job uses the one that all sessions share for ``tables_dir``, so
    a later session reads the newest features there."""
    ws = workspace or lasting_workspace(spark, "models", tables_dir)
    # Each refresh writes folders of its own, so it can run again in one workspace, also after a stop.
    enriched = write_and_reload(enriched_rows(_readings(spark, tables_dir)), f"{ws}/enriched-{uuid.uuid4().hex[:12]}")
    features, training = SnapshotTable(spark, f"{ws}/window_features"), SnapshotTable(spark, f"{ws}/training_data")
    features_version = write_feature_table(enriched.select("id", *FEATURE_COLUMNS), features)
    version = training.commit(enriched.where(F.col(FEATURE_COLUMNS[0]).isNotNull()), "CREATE OR REPLACE")
    return FeatureRefresh(ws, features, features_version, training, version)


def refresh_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature table and training data rebuilt after the history changed."""
    return refresh(spark, tables_dir).training.read()


REFRESH_FEATURES_SQL = TRAINING_SET_SQL


def status_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class number of every status in the training data, in ascending binary order."""
    return encode_status(refresh(spark, tables_dir).training.read())


STATUS_INDEX_SQL = f"""
SELECT device_operational_status,
  CAST(row_number() OVER (ORDER BY device_operational_status) - 1 AS INTEGER) AS class_index
FROM (SELECT DISTINCT device_operational_status FROM ({TRAINING_SET_SQL}) t
      WHERE device_operational_status IS NOT NULL)
"""


def chronological_split(spark: SparkSession, tables_dir: str, n: int = TRAIN_ROWS) -> DataFrame:
    """'train' for the earliest ``n`` training rows by time then id, 'test' for the rest."""
    data = refresh(spark, tables_dir).training.read()
    return split_rows(data, n=n).select("id", "split")


def _split_sql(n_expr: str, source: str) -> str:
    return f"""
SELECT id, CASE WHEN row_number() OVER (ORDER BY reading_time ASC NULLS FIRST, id) <= {n_expr}
  THEN 'train' ELSE 'test' END AS split FROM ({source}) s
"""


CHRONOLOGICAL_SPLIT_SQL = _split_sql(str(TRAIN_ROWS), TRAINING_SET_SQL)


def feature_vectors(spark: SparkSession, tables_dir: str, n: int = TRAIN_ROWS) -> DataFrame:
    """Model inputs per training row: six numeric features (NULL as NaN), then one-hot device
    type and device id over the categories seen in train rows (unseen values all zeros)."""
    data = split_rows(refresh(spark, tables_dir).training.read(), n=n)
    # A row of the result holds a number per category, so the list of categories is no larger than that.
    spec = fit_feature_spec(data.where(F.col("split") == "train"), NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    # Vectors are many times as large as the rows they come from, so tasks are sized by the vectors.
    tasks = max(1, math.ceil(data.count() * spec.size / VECTOR_NUMBERS_PER_TASK))
    return spec.with_dense_vector(data.repartition(tasks, "id"), "features").select("id", "features")


# --- classifiers ---------------------------------------------------------------------------------

@dataclass
class Prepared:
    refresh: FeatureRefresh
    train: DataFrame
    test: DataFrame
    store: lc.ModelStore


def prepare(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> Prepared:
    """Training data with NULL labels removed, split 75% / 25% by time.  Both parts are filters on the stored
    version, so every fit and score reads the same files.  Runs and models are kept in the workspace's registry."""
    fr = refresh(spark, tables_dir, workspace)
    labeled = fr.training.read(fr.training_version).where(F.col(LABEL).isNotNull())
    split = split_rows(labeled, fraction=TRAIN_FRACTION)
    return Prepared(fr, split.where(F.col("split") == "train").drop("split"),
                    split.where(F.col("split") == "test").drop("split"), lc.ModelStore(spark, f"{fr.workspace}/registry"))


def _classify(spark: SparkSession, tables_dir: str, kind: str, params: dict) -> DataFrame:
    p = prepare(spark, tables_dir)
    run_id, model, _ = lc.train_and_log(p.store, p.train, p.test, kind, params, TRAINING_FEATURES, MODEL_NAME,
                                        1, "training_data", p.refresh.training_version)
    return lc.predict(model, p.test, ["id", F.col(LABEL).alias("label")])


def ridge_classifier(spark: SparkSession, tables_dir: str, alpha: float = 1.0, fit_intercept: bool = True,
                     normalize: bool = False) -> DataFrame:
    """Linear least-squares (ridge) classifier: test rows with label and prediction."""
    return _classify(spark, tables_dir, "ridge",
                     {"alpha": alpha, "fit_intercept": fit_intercept, "normalize": normalize})


def boosted_tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted-tree classifier, 20 trees of depth 1: test rows with label and prediction."""
    return _classify(spark, tables_dir, "boosted_trees", BOOSTED_PARAMS)


def failure_model_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trains the failure classifier, saves it and records a run with parameters, source table
    and version and the test metrics; returns the run."""
    p = prepare(spark, tables_dir)
    run_id, _, _ = lc.train_and_log(p.store, p.train, p.test, "boosted_trees", BOOSTED_PARAMS, TRAINING_FEATURES,
                                    MODEL_NAME, 1, "training_data", p.refresh.training_version)
    return p.store.runs().where(F.col("run_id") == run_id).select(
        "run_id", "features", "label", "source_table", *lc.METRICS)


def tune_hyperparameters(spark: SparkSession, tables_dir: str, trials: int = 20) -> DataFrame:
    """Twenty boosted-tree settings, each scored by weighted F1 on the test rows."""
    p = prepare(spark, tables_dir)
    p.train.persist()
    p.test.persist()
    try:
        return lc.tune(p.store, p.train, p.test, TRAINING_FEATURES, MODEL_NAME, 2, "training_data",
                       p.refresh.training_version, trials=trials)
    finally:
        p.train.unpersist()
        p.test.unpersist()


# --- production model and scoring ----------------------------------------------------------------

def production_store(spark: SparkSession, tables_dir: str, workspace: str | None = None,
                     prepared: Prepared | None = None) -> lc.ModelStore:
    """The registry of the workspace, with a model in Production.

    Only if there is none yet, the failure classifier is trained as in :func:`failure_model_training`, on the
    ``prepared`` data if the caller has them."""
    ws = workspace or lasting_workspace(spark, "models", tables_dir)
    store = lc.ModelStore(spark, f"{ws}/registry")
    if not store.has_production(MODEL_NAME):
        p = prepared or prepare(spark, tables_dir, ws)
        run_id, _, _ = lc.train_and_log(store, p.train, p.test, "boosted_trees", BOOSTED_PARAMS, TRAINING_FEATURES,
                                        MODEL_NAME, 1, "training_data", p.refresh.training_version)
        store.promote(MODEL_NAME, run_id)
    return store


# Settings that compete for Production: (kind, parameters).
CANDIDATES = [("ridge", {"alpha": 1.0, "fit_intercept": True, "normalize": False}),
              ("ridge", {"alpha": 1.0, "fit_intercept": True, "normalize": True}),
              ("ridge", {"alpha": 0.5, "fit_intercept": False, "normalize": True}),
              ("boosted_trees", BOOSTED_PARAMS)]


def model_selection(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Trains the candidate classifiers, records each as a run, and puts the one with the best macro F1
    (ties to the first) into Production, where scoring jobs of later sessions find it."""
    p = prepare(spark, tables_dir, workspace)
    runs = [lc.train_and_log(p.store, p.train, p.test, kind, params, TRAINING_FEATURES, MODEL_NAME, 1,
                             "training_data", p.refresh.training_version) for kind, params in CANDIDATES]
    macro = [metrics["macro_avg__f1_score"] for _, _, metrics in runs]
    best = macro.index(max(macro))
    p.store.promote(MODEL_NAME, runs[best][0])
    rows = [(i + 1, kind, *[params.get(name) for name in ("alpha", "fit_intercept", "normalize", "n_estimators", "max_depth")],
             macro[i], runs[i][2]["weighted_avg__f1_score"], "Production" if i == best else None)
            for i, (kind, params) in enumerate(CANDIDATES)]
    return spark.createDataFrame(rows, "candidate INT, model_type STRING, alpha DOUBLE, fit_intercept BOOLEAN, "
                                       "normalize BOOLEAN, n_estimators INT, max_depth INT, macro_f1 DOUBLE, "
                                       "weighted_f1 DOUBLE, stage STRING")


def first_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live readings, each id once by its first delivery."""
    live = read_table(spark, tables_dir, "current_readings")
    return live.groupBy("id").agg(F.min(F.struct("ingest_time", *READINGS_COLUMNS[1:])).alias("_f")) \
        .select("id", *[F.col(f"_f.{c}").alias(c) for c in READINGS_COLUMNS[1:]])


def live_feature_rows(spark: SparkSession, tables_dir: str, dest: str) -> DataFrame:
    """Features of the live readings: each id taken once (first delivery), with window features
    computed as for training; written to ``dest``."""
    return write_and_reload(compute_training_data(first_deliveries(spark, tables_dir), dedup=False)[1], dest)


def batch_scoring(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Scores every delivered live reading whose id has features with the Production model."""
    model = production_store(spark, tables_dir, workspace).load_production(MODEL_NAME)
    feats = live_feature_rows(spark, tables_dir, new_workspace(spark, "live-features"))
    scored = lc.predict(model, feats, ["id"])
    deliveries = read_table(spark, tables_dir, "current_readings").select("id", "ingest_time")
    return deliveries.join(scored, "id", "inner").select("id", "ingest_time", "prediction")


def sql_scoring_function(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Registers the Production model as the SQL function ``predict_status`` (features passed by
    name) and scores the live readings with a SQL query."""
    model = production_store(spark, tables_dir, workspace).load_production(MODEL_NAME)
    path = new_workspace(spark, "live-features")
    feats = live_feature_rows(spark, tables_dir, path)
    fn = lc.register_scoring_function(spark, model)
    view = "live_features_" + path.rsplit("-", 1)[-1]
    feats.createOrReplaceTempView(view)
    read_table(spark, tables_dir, "current_readings").createOrReplaceTempView(view + "_deliveries")
    args = ", ".join(f"{c} => f.{c}" for c in reversed(model.inputs()))
    return spark.sql(f"SELECT d.id, d.ingest_time, {fn}({args}) AS prediction "
                     f"FROM {view}_deliveries d JOIN {view} f ON d.id = f.id")


def stream_scoring(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """Scores the live stream as rows arrive with the Production model, appending predictions.

    A later call with the same workspace goes on where this one ended."""
    model = production_store(spark, tables_dir).load_production(MODEL_NAME)
    stream = stream_parquet(spark, table_path(tables_dir, "current_readings"), CURRENT_READINGS_SCHEMA)
    return follow_predictions(stream, model, workspace or new_workspace(spark, "stream_scoring"))


def live_model_performance(spark: SparkSession, tables_dir: str, workspace: str | None = None,
                           threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Logs, for each day of the live feed, the weighted F1 of the Production model's predictions."""
    store = production_store(spark, tables_dir, workspace)
    feats = live_feature_rows(spark, tables_dir, new_workspace(spark, "live-features"))
    scored = lc.predict(store.load_production(MODEL_NAME), feats,
                        [utc_date("reading_time").alias("reading_date"), F.col(LABEL).alias("label")])
    return lc.check_live_days(store, MODEL_NAME, scored, threshold)


def model_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows where two saved versions of the classifier disagree: version A is boosted trees
    of depth 1 on eight features, version B the retraining setting (depth 3, five features)."""
    p = prepare(spark, tables_dir, new_workspace(spark, "model-comparison"))
    run_a, _, _ = lc.train_and_log(p.store, p.train, p.test, "boosted_trees", BOOSTED_PARAMS, TRAINING_FEATURES,
                                   MODEL_NAME, 1, "training_data", p.refresh.training_version)
    p.store.promote(MODEL_NAME, run_a)
    run_b, _, _ = lc.train_and_log(p.store, p.train, p.test, "boosted_trees", RETRAIN_PARAMS, RETRAIN_FEATURES,
                                   MODEL_NAME, 1, "training_data", p.refresh.training_version)
    p.store.promote(MODEL_NAME, run_b)
    a, b = p.store.load(run_a), p.store.load(run_b)
    first = lc.predict(a, p.test, p.test.columns).withColumnRenamed("prediction", "prediction_a")
    both = lc.predict(b, first, ["id", F.col(LABEL).alias("label"), "prediction_a"]) \
        .withColumnRenamed("prediction", "prediction_b")
    return both.where(F.col("prediction_a") != F.col("prediction_b"))


def drift_check(spark: SparkSession, tables_dir: str, threshold: float = DRIFT_THRESHOLD,
                workspace: str | None = None) -> DataFrame:
    """Weighted F1 of the Production model on all labeled training rows; flags a retrain below
    the threshold and appends the check to the performance log."""
    ws = workspace or lasting_workspace(spark, "models", tables_dir)
    if lc.ModelStore(spark, f"{ws}/registry").has_production(MODEL_NAME):
        prepared, data = None, training_set(spark, tables_dir)
    else:
        # The model is trained first, and then checked on the same stored rows.
        prepared = prepare(spark, tables_dir, ws)
        data = prepared.refresh.training.read(prepared.refresh.training_version)
    store = production_store(spark, tables_dir, ws, prepared)
    return lc.drift_check(store, MODEL_NAME, data.where(F.col(LABEL).isNotNull()), threshold)


def monitor_and_retrain(store: lc.ModelStore, data: DataFrame, train: DataFrame, test: DataFrame,
                        source_version: int | None, threshold: float = DRIFT_THRESHOLD) -> DataFrame:
    """Checks drift on ``data``; when needed, retrains on five features (depth 3), promotes the
    new model unconditionally and keeps the pre-retrain score in the performance log."""
    check = lc.drift_check(store, MODEL_NAME, data, threshold).first()
    retrained = None
    if check["needed_retrain"]:
        retrained, _, _ = lc.train_and_log(store, train, test, "boosted_trees", RETRAIN_PARAMS, RETRAIN_FEATURES,
                                           MODEL_NAME, 1, "training_data", source_version, note="retrain")
        store.promote(MODEL_NAME, retrained)
    version, run_id = store.production(MODEL_NAME)
    return store.spark.createDataFrame(
        [(bool(check["needed_retrain"]), float(check["score"]), int(check["ts"]), retrained is not None,
          version, run_id)],
        "needed_retrain BOOLEAN, score DOUBLE, ts BIGINT, retrained BOOLEAN, production_version INT, "
        "production_run_id STRING")


def drift_monitor_retrain(spark: SparkSession, tables_dir: str, threshold: float = DRIFT_THRESHOLD,
                          workspace: str | None = None) -> DataFrame:
    """The monitoring job over the current training data and Production model."""
    p = prepare(spark, tables_dir, workspace)
    store = production_store(spark, tables_dir, workspace, p)
    data = p.refresh.training.read().where(F.col(LABEL).isNotNull())
    return monitor_and_retrain(store, data, p.train, p.test, p.refresh.training_version, threshold)


# --- early warning ---------------------------------------------------------------------------------

def fault_early_warning(spark: SparkSession, tables_dir: str, workspace: str | None = None) -> DataFrame:
    """For each of the latest quarter of readings, the probability that its device reports a fault within the
    next hour, and whether it did, so that crews can act before the failure.

    The last hour of the history is left out, as what follows it is unknown.  The model learns from readings
    whose coming hour was over before the first one tested, and is saved under the workspace."""
    ws = workspace or new_workspace(spark, "early_warning")
    readings = _rows(spark, tables_dir)
    hour = F.expr("INTERVAL 1 HOUR")
    end = readings.agg((F.max("reading_time") - hour).alias("end")).first()["end"]
    rows = write_and_reload(warning_rows(readings).where(F.col("reading_time") <= F.lit(end)), f"{ws}/rows")
    parts = write_and_reload(split_rows(rows, fraction=TRAIN_FRACTION), f"{ws}/parts")
    test = parts.where("split = 'test'")
    first = test.agg((F.min("reading_time") - hour).alias("first")).first()["first"]
    train = parts.where((F.col("split") == "train") & (F.col("reading_time") < F.lit(first)))
    model = fit_warning(train)
    model.save(f"{ws}/model")
    return model.probabilities(test)
