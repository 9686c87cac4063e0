"""Laws of the classifiers, the run log, the registry, scoring and drift checks."""

import pytest
from pyspark.sql import functions as F

from gridsense.ml import features, lifecycle as lc
from gridsense.operators.metrics import class_report, confusion_counts, report_metrics
from gridsense.plans import ml, registry
from tests.compare import duck


@pytest.fixture(scope="module")
def prepared(spark, sf01, tmp_path_factory):
    return ml.prepare(spark, sf01, str(tmp_path_factory.mktemp("models")))


@pytest.fixture(scope="module")
def boosted(prepared):
    p = prepared
    run_id, model, metrics = lc.train_and_log(p.store, p.train, p.test, "boosted_trees", ml.BOOSTED_PARAMS,
                                              ml.TRAINING_FEATURES, ml.MODEL_NAME, 1, "training_data",
                                              p.refresh.training_version)
    p.store.promote(ml.MODEL_NAME, run_id)
    return run_id, model, metrics


def majority_weighted_f1(train, test):
    top = train.groupBy(ml.LABEL).count().orderBy(F.desc("count"), ml.LABEL).first()[0]
    pairs = test.select(F.col(ml.LABEL).alias("label"), F.lit(top).alias("prediction"))
    return report_metrics(class_report(confusion_counts(pairs)))["weighted_avg__f1_score"]


def check_laws(prepared, model):
    labels = {r[0] for r in prepared.train.select(ml.LABEL).distinct().collect()}
    scored = lc.predict(model, prepared.test, [F.col(ml.LABEL).alias("label")])
    preds = {r[0] for r in scored.select("prediction").distinct().collect()}
    assert preds <= labels
    f1 = report_metrics(class_report(confusion_counts(scored)))["weighted_avg__f1_score"]
    assert f1 >= majority_weighted_f1(prepared.train, prepared.test) - 1e-12


def test_split_is_chronological(prepared):
    last_train = prepared.train.agg(F.max(F.struct("reading_time", "id"))).first()[0]
    first_test = prepared.test.agg(F.min(F.struct("reading_time", "id"))).first()[0]
    assert tuple(last_train) < tuple(first_test)
    n_train, n_test = prepared.train.count(), prepared.test.count()
    assert n_train == int(0.75 * (n_train + n_test))


def test_ridge_laws(prepared):
    check_laws(prepared, lc.fit_model(prepared.train, "ridge", {"alpha": 1.0}, ml.TRAINING_FEATURES))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.1", "odd"])
def test_laws_at_other_scales(spark, data_root, tmp_path, folder):
    p = ml.prepare(spark, f"{data_root}/{folder}", str(tmp_path / "models"))
    for kind, params in (("ridge", {}), ("boosted_trees", ml.BOOSTED_PARAMS)):
        check_laws(p, lc.fit_model(p.train, kind, params, ml.TRAINING_FEATURES))


def test_boosted_laws_and_run_metrics(prepared, boosted):
    run_id, model, metrics = boosted
    check_laws(prepared, model)
    run = prepared.store.runs().where(F.col("run_id") == run_id).first()
    scored = lc.predict(prepared.store.load(run_id), prepared.test, [F.col(ml.LABEL).alias("label")])
    again = report_metrics(class_report(confusion_counts(scored)))
    n_test = prepared.test.count()
    for k, v in again.items():
        assert run[k] == pytest.approx(v)
    assert run["macro_avg__support"] == run["weighted_avg__support"] == n_test
    assert list(run["features"]) == ml.TRAINING_FEATURES and run["source_table"] == "training_data"


def test_scoring_paths_agree(spark, sf01, prepared, boosted, tmp_path):
    model = prepared.store.load_production(ml.MODEL_NAME)
    feats = ml.live_feature_rows(spark, sf01, str(tmp_path / "live"))
    batch = {r.id: r.prediction for r in lc.predict(model, feats, ["id"]).collect()}
    fn = lc.register_scoring_function(spark, model, "predict_status_test")
    feats.createOrReplaceTempView("live_feats_test")
    args = ", ".join(f"{c} => {c}" for c in reversed(model.inputs()))
    via_sql = {r.id: r.p for r in spark.sql(f"SELECT id, {fn}({args}) AS p FROM live_feats_test").collect()}
    assert batch == via_sql
    nulls = spark.sql(f"SELECT {fn}(reading_1 => NULL, reading_2 => NULL, reading_3 => NULL, "
                      "mean_5m_reading_1 => NULL, mean_5m_reading_2 => NULL, mean_5m_reading_3 => NULL, "
                      "device_type => NULL, device_id => NULL) AS p").first().p
    assert nulls in set(model.classes)


def test_drift_flips_at_threshold(prepared, boosted):
    data = prepared.refresh.training.read().where(F.col(ml.LABEL).isNotNull())
    score = lc.drift_check(prepared.store, ml.MODEL_NAME, data, 0.0).first()["score"]
    assert not lc.drift_check(prepared.store, ml.MODEL_NAME, data, score).first()["needed_retrain"]
    assert lc.drift_check(prepared.store, ml.MODEL_NAME, data, score + 1e-9).first()["needed_retrain"]
    assert prepared.store.performance().count() >= 3


def test_retrain_promotes_one_new_production(prepared, boosted):
    data = prepared.refresh.training.read().where(F.col(ml.LABEL).isNotNull())
    before, _ = prepared.store.production(ml.MODEL_NAME)
    out = ml.monitor_and_retrain(prepared.store, data, prepared.train, prepared.test,
                                 prepared.refresh.training_version, threshold=1.01).first()
    assert out["needed_retrain"] and out["retrained"] and out["production_version"] == before + 1
    stages = registry.reg.current_stages(prepared.store.versions()).where("stage = 'Production'")
    assert stages.count() == 1


def test_tuning_logs_each_trial(prepared):
    trials = lc.tune(prepared.store, prepared.train, prepared.test, ml.TRAINING_FEATURES, ml.MODEL_NAME, 7,
                     "training_data", prepared.refresh.training_version, trials=3).collect()
    assert [t.trial for t in trials] == [1, 2, 3]
    assert all(1 <= t.n_estimators <= 14 and 1 <= t.max_depth <= 3 and 0.01 <= t.gamma <= 1 for t in trials)
    runs = prepared.store.runs().where(F.col("experiment_id") == 7).collect()
    assert len(runs) == 3 and sum(r.note.endswith("best") for r in runs) == 1


def test_model_promotion_events(spark, sf01):
    events = registry.model_promotion(spark, sf01).toPandas()
    best = duck(sf01, """
        SELECT model_name, arg_min(run_id, (-macro_avg__f1_score, run_id)) AS run_id FROM runs
        WHERE status = 'FINISHED' AND macro_avg__f1_score IS NOT NULL GROUP BY model_name""")
    top = duck(sf01, "SELECT model_name, max(version) AS v FROM model_versions GROUP BY model_name")
    prod = duck(sf01, registry.PRODUCTION_VERSIONS_SQL)
    for _, b in best.iterrows():
        mine = events[events.model_name == b.model_name]
        new_v = int(top[top.model_name == b.model_name].v.max()) + 1 if (top.model_name == b.model_name).any() else 1
        assert set(mine[mine.version == new_v].stage) == {"None", "Production"}
        assert (mine[mine.version == new_v].run_id == b.run_id).all()
        had = prod[prod.model_name == b.model_name]
        archived = mine[mine.stage == "Archived"]
        assert len(archived) == len(had)
        if len(had):
            assert int(archived.version.iloc[0]) == int(had.version.iloc[0])
            assert archived.event_time.iloc[0] >= mine[mine.stage == "Production"].event_time.iloc[0]


def test_retire_archives_every_version(prepared, boosted):
    from gridsense.operators.registry import current_stages
    store = prepared.store
    store.retire(ml.MODEL_NAME)
    stages = {r.stage for r in current_stages(store.versions()).where(F.col("model_name") == ml.MODEL_NAME).collect()}
    assert stages == {"Archived"}
    with pytest.raises(LookupError):
        store.production(ml.MODEL_NAME)


def test_disagreeing_models_are_both_shown(spark, data_root):
    rows = ml.model_disagreement(spark, f"{data_root}/sf0.001")
    assert rows.columns == ["id", "label", "prediction_a", "prediction_b"]
    assert all(r["prediction_a"] != r["prediction_b"] for r in rows.collect())


def test_parts_are_read_from_the_stored_training_data(prepared):
    files = prepared.train.inputFiles() + prepared.test.inputFiles()
    assert files and all("/training_data/" in f for f in files)


def test_long_model_expressions_are_compiled(spark, prepared, boosted):
    # Java does not compile methods of more than 8000 bytes.
    for use in (lambda: lc.predict(boosted[1], prepared.test, ["id"]), lambda: lc.register_scoring_function(spark, boosted[1])):
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "65535")
        use()
        assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_ridge_keeps_device_weights_as_stored_sums(prepared):
    model = lc.fit_model(prepared.train, "ridge", {}, ["reading_1", "device_id"])
    assert all("/sums/" in f for f in model.value_weights.inputFiles())


@pytest.mark.parametrize("job", [ml.drift_check, ml.drift_monitor_retrain])
def test_first_drift_check_computes_features_once(spark, data_root, tmp_path, monkeypatch, job):
    computed, plain = [], features.window_features
    monkeypatch.setattr(features, "window_features", lambda *args, **kwargs: computed.append(1) or plain(*args, **kwargs))
    job(spark, f"{data_root}/sf0.001", workspace=str(tmp_path / "models"))
    assert len(computed) == 1
