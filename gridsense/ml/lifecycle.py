"""Model lifecycle on plain tables: runs, the registry's stage log, model artifacts, scoring
(batch, SQL function, stream), drift checks and the performance log.

A :class:`ModelStore` keeps everything under one folder of the shared storage:
``runs`` (one row per training run), ``model_versions`` (one row per stage change),
``performance`` (one row per drift check) and ``artifacts/<run_id>`` (the fitted models).
"""

from __future__ import annotations

import datetime as dt
import random
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridsense.ml.encoding import CATEGORICAL_FEATURES, FeatureSpec, fit_feature_spec, quote_ident, sorted_distinct
from gridsense.ml.models import (MIN_VALUE_ROWS, WIDE_FEATURE, StatusModel, TrainingVectors, compile_scoring,
                                 fit_boosted, fit_ridge, training_vectors)
from gridsense.operators.metrics import class_report, confusion_counts, daily_weighted_f1, report_metrics
from gridsense.operators.registry import current_stages, production_versions
from gridsense.sources.storage import path_exists

LABEL = "device_operational_status"
METRICS = [f"{a}__{m}" for a in ("macro_avg", "weighted_avg") for m in ("precision", "recall", "f1_score", "support")]

PARAMS_TYPE = T.StructType([
    T.StructField("model_type", T.StringType()), T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()), T.StructField("gamma", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()), T.StructField("fit_intercept", T.BooleanType()),
    T.StructField("normalize", T.BooleanType())])

RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("experiment_id", T.LongType()),
    T.StructField("model_name", T.StringType()), T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()), T.StructField("status", T.StringType()),
    T.StructField("source_table", T.StringType()), T.StructField("source_version", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.StringType())), T.StructField("label", T.StringType()),
    T.StructField("params", PARAMS_TYPE)]
    + [T.StructField(m, T.DoubleType()) for m in METRICS] + [T.StructField("note", T.StringType())])

VERSIONS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()), T.StructField("version", T.IntegerType()),
    T.StructField("run_id", T.StringType()), T.StructField("stage", T.StringType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("description", T.StringType())])

PERFORMANCE_SCHEMA = T.StructType([
    T.StructField("needed_retrain", T.BooleanType()), T.StructField("score", T.DoubleType()),
    T.StructField("ts", T.LongType())])

LIVE_PERFORMANCE_SCHEMA = T.StructType([
    T.StructField("reading_date", T.DateType()), T.StructField("scored", T.LongType()),
    T.StructField("weighted_f1", T.DoubleType()), T.StructField("needed_retrain", T.BooleanType()),
    T.StructField("version", T.IntegerType()), T.StructField("run_id", T.StringType()),
    T.StructField("checked_at", T.TimestampType())])


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def split_features(features: list[str]) -> tuple[list[str], list[str]]:
    cat = [f for f in features if f in CATEGORICAL_FEATURES]
    return [f for f in features if f not in cat], cat


class ModelStore:
    """Runs, registry log, artifacts and performance log under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def artifact(self, run_id: str) -> str:
        return f"{self.root}/artifacts/{run_id}"

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def runs(self) -> DataFrame:
        return self._read("runs", RUNS_SCHEMA)

    def versions(self) -> DataFrame:
        return self._read("model_versions", VERSIONS_SCHEMA)

    def performance(self) -> DataFrame:
        return self._read("performance", PERFORMANCE_SCHEMA).orderBy("ts")

    def live_performance(self) -> DataFrame:
        """Daily checks of live predictions, in the order they were made."""
        return self._read("live_performance", LIVE_PERFORMANCE_SCHEMA).orderBy("checked_at", "reading_date")

    def append(self, name: str, rows: list, schema: T.StructType) -> None:
        self.spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(self.path(name))

    # -- registry ---------------------------------------------------------------------------------
    def promote(self, model_name: str, run_id: str) -> int:
        """Registers ``run_id`` as the next version of ``model_name``, moves it to Production and
        archives the version it replaces.  Returns the new version."""
        versions = self.versions().where(F.col("model_name") == model_name)
        top = versions.agg(F.max("version")).first()[0] or 0
        current = production_versions(versions).first()
        now = _now()
        new = int(top) + 1
        rows = [(model_name, new, run_id, "None", now, None), (model_name, new, run_id, "Production", now, None)]
        if current is not None:
            rows.append((model_name, int(current["version"]), current["run_id"], "Archived",
                         now + dt.timedelta(microseconds=1), None))
        self.append("model_versions", rows, VERSIONS_SCHEMA)
        return new

    def retire(self, model_name: str) -> int:
        """Removes a model from service: every version not yet Archived gets an Archived event.
        The log keeps its history; returns the number of versions archived."""
        current = current_stages(self.versions().where(F.col("model_name") == model_name))
        live = current.where(F.col("stage") != "Archived").select("version", "run_id").collect()
        now = _now()
        self.append("model_versions", [(model_name, int(r.version), r.run_id, "Archived", now, None) for r in live],
                    VERSIONS_SCHEMA)
        return len(live)

    def has_production(self, model_name: str) -> bool:
        return not production_versions(self.versions().where(F.col("model_name") == model_name)).isEmpty()

    def production(self, model_name: str) -> tuple[int, str]:
        row = production_versions(self.versions().where(F.col("model_name") == model_name)).first()
        if row is None:
            raise LookupError(f"{model_name} has no Production version")
        return int(row["version"]), row["run_id"]

    def load(self, run_id: str) -> StatusModel:
        return StatusModel.load(self.spark, self.artifact(run_id))

    def load_production(self, model_name: str) -> StatusModel:
        return self.load(self.production(model_name)[1])


def predict(model: StatusModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``prediction``, computed by the model's SQL expression."""
    return model.with_weights(df).select(*keep, model.prediction().alias("prediction"))


def evaluate(model: StatusModel, df: DataFrame, label: str = LABEL) -> tuple[DataFrame, dict]:
    """Class report of the model on ``df`` and its eight summary metrics."""
    scored = predict(model, df, [F.col(label).alias("label")])
    report = class_report(confusion_counts(scored))
    return report, report_metrics(report)


def encoded_features(train: DataFrame, features: list[str]) -> tuple[FeatureSpec, str | None]:
    """The encoding of all features but the one with any number of values, and that one's name."""
    numeric, categorical = split_features(features)
    wide = WIDE_FEATURE if WIDE_FEATURE in categorical else None
    return fit_feature_spec(train, numeric, [c for c in categorical if c != wide]), wide


def encode_training_rows(train: DataFrame, features: list[str], label: str = LABEL) -> TrainingVectors:
    """The rows that boosted trees are fitted on, encoded once."""
    spec, wide = encoded_features(train, features)
    return training_vectors(train, spec, label, sorted_distinct(train, label), wide)


def tree_setting(params: dict) -> tuple[int, int, float]:
    """Number of trees, depth and least gain of a boosted-tree model."""
    return int(params.get("n_estimators", 20)), int(params.get("max_depth", 1)), float(params.get("gamma", 0.0))


def fit_trees(train: DataFrame, settings: list[dict], features: list[str], label: str = LABEL) -> list[StatusModel]:
    """Boosted-tree models of all ``settings``, fitted together on the same encoded rows."""
    vectors = encode_training_rows(train, features, label)
    vectors.rows.persist()
    try:
        # Encoded before the first pass, so that no task holds two Python workers.
        vectors.rows.count()
        return fit_boosted(vectors, [tree_setting(params) for params in settings])
    finally:
        vectors.rows.unpersist()


def fit_model(train: DataFrame, kind: str, params: dict, features: list[str], label: str = LABEL) -> StatusModel:
    """Fits a model."""
    if kind == "ridge":
        spec, wide = encoded_features(train, features)
        return fit_ridge(train, spec, label, sorted_distinct(train, label), float(params.get("alpha", 1.0)),
                         params.get("fit_intercept", True), params.get("normalize", False), wide,
                         params.get("min_value_rows", MIN_VALUE_ROWS))
    return fit_trees(train, [params], features, label)[0]


def train_and_log(store: ModelStore, train: DataFrame, test: DataFrame, kind: str, params: dict,
                  features: list[str], model_name: str, experiment_id: int, source_table: str,
                  source_version: int | None, label: str = LABEL, note: str | None = None,
                  defer: list | None = None, model: StatusModel | None = None) -> tuple[str, StatusModel, dict]:
    """Fits a model, saves it, scores the test rows and appends a run with parameters, source
    table and version, and the test metrics.  Returns the run id, the model and the metrics.
    With ``defer`` the run row is added to that list instead, for one later append.  A ``model`` that is
    fitted already is taken as it is."""
    run_id = uuid.uuid4().hex
    start = _now()
    model = model or fit_model(train, kind, params, features, label)
    model.save(store.spark, store.artifact(run_id))
    _, metrics = evaluate(model, test, label)
    p = {"model_type": kind, "n_estimators": None, "max_depth": None, "gamma": None, "alpha": None,
         "fit_intercept": None, "normalize": None}
    if kind == "ridge":
        p.update({name: model.params[name] for name in ("alpha", "fit_intercept", "normalize")})
    else:
        p.update(zip(("n_estimators", "max_depth", "gamma"), tree_setting(params)))
    row = (run_id, int(experiment_id), model_name, start, _now(), "FINISHED", source_table,
           None if source_version is None else int(source_version), list(features), label, p,
           *[float(metrics.get(m, 0.0)) for m in METRICS], note)
    if defer is None:
        store.append("runs", [row], RUNS_SCHEMA)
    else:
        defer.append(row)
    return run_id, model, metrics


def tune(store: ModelStore, train: DataFrame, test: DataFrame, features: list[str], model_name: str,
         experiment_id: int, source_table: str, source_version: int | None, trials: int = 20,
         seed: int = 42, concurrent: int = 4) -> DataFrame:
    """Seeded random search over boosted-tree settings (trees 1-14, depth 1-3, minimum gain
    0.01-1); each trial is fitted on the train rows, scored by weighted F1 on the test rows and
    logged as a run.  All are fitted together and scored as concurrent Spark jobs.  The best trial's run is
    noted 'best'."""
    rng = random.Random(seed)
    run_rows: list = []
    settings = [(i + 1, rng.randint(1, 14), rng.randint(1, 3), rng.uniform(0.01, 1.0)) for i in range(trials)]

    params = [{"n_estimators": n, "max_depth": depth, "gamma": gamma} for _, n, depth, gamma in settings]
    models = fit_trees(train, params, features)

    def run_trial(s):
        trial, n, depth, gamma = s
        run_id, _, metrics = train_and_log(store, train, test, "boosted_trees", params[trial - 1],
                                           features, model_name, experiment_id, source_table, source_version,
                                           note=f"trial {trial}", defer=run_rows, model=models[trial - 1])
        return trial, n, depth, gamma, metrics["weighted_avg__f1_score"], run_id

    with ThreadPoolExecutor(max_workers=concurrent) as pool:
        results = list(pool.map(run_trial, settings))
    best = min(results, key=lambda r: (1.0 - r[4], r[0]))
    run_rows = [r[:-1] + (f"{r[-1]}; best",) if r[0] == best[5] else r for r in run_rows]
    store.append("runs", run_rows, RUNS_SCHEMA)
    rows = [(t, n, d, g, f1) for t, n, d, g, f1, _ in results]
    return store.spark.createDataFrame(rows, "trial INT, n_estimators INT, max_depth INT, gamma DOUBLE, "
                                             "weighted_f1 DOUBLE")


def drift_check(store: ModelStore, model_name: str, data: DataFrame, threshold: float = 0.6,
                label: str = LABEL) -> DataFrame:
    """Weighted F1 of the Production model on ``data``; retraining is needed when it is strictly
    below ``threshold``.  The result row is appended to the performance log."""
    model = store.load_production(model_name)
    _, metrics = evaluate(model, data, label)
    score = float(metrics["weighted_avg__f1_score"])
    row = (score < threshold, score, int(time.time()))
    store.append("performance", [row], PERFORMANCE_SCHEMA)
    return store.spark.createDataFrame([row], PERFORMANCE_SCHEMA)


def check_live_days(store: ModelStore, model_name: str, scored: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Weighted F1 per date of live predictions (reading_date, label, prediction), appended to the log.

    Returns one row per date, with the number of its labelled predictions; retraining is needed when F1
    is strictly below ``threshold``."""
    version, run_id = store.production(model_name)
    days = daily_weighted_f1(scored).select(
        "reading_date", "scored", "weighted_f1", (F.col("weighted_f1") < threshold).alias("needed_retrain"),
        F.lit(version).cast("int").alias("version"), F.lit(run_id).alias("run_id"),
        F.lit(_now()).cast("timestamp").alias("checked_at"))
    rows = days.collect()  # one row per date
    store.append("live_performance", rows, LIVE_PERFORMANCE_SCHEMA)
    return store.spark.createDataFrame(rows, LIVE_PERFORMANCE_SCHEMA).select(
        "reading_date", "scored", "weighted_f1", "needed_retrain")


def register_scoring_function(spark: SparkSession, model: StatusModel, name: str = "predict_status") -> str:
    """Registers the model as a session SQL function taking its input features by name.

    What the model knows of single devices is looked up in a temporary view."""
    compile_scoring(spark)
    types = {c: "STRING" for c in model.inputs()} | {c: "DOUBLE" for c in model.spec.numeric}
    args = ", ".join(f"{quote_ident(c)} {types[c]}" for c in model.inputs())
    create = "CREATE OR REPLACE TEMPORARY FUNCTION"
    if model.wide is None:
        spark.sql(f"{create} {name}({args}) RETURNS STRING RETURN {model.prediction_sql()}")
        return name
    model.value_weights.createOrReplaceTempView(f"{name}_weights")
    known = ", ".join(f"{name}.{quote_ident(c)}" for c in model.inputs())
    spark.sql(f"{create} {name}_weighted({args}, value_weights ARRAY<DOUBLE>) RETURNS STRING "
              f"RETURN {model.prediction_sql()}")
    spark.sql(f"{create} {name}({args}) RETURNS STRING RETURN {name}_weighted({known}, "
              f"(SELECT max(w.value_weights) FROM {name}_weights w WHERE w.value = {name}.{quote_ident(model.wide)}))")
    return name
