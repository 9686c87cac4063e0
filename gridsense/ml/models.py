"""Classifiers of operational status, trained on Spark and compiled to SQL for scoring.

* Ridge: per class, least squares with an L2 penalty on targets +1 / -1; the score is linear.
  Device ids can be very many, so their weights are never part of a dense system: given the other
  weights, a device's weight follows from its own sums alone.  Spark adds up those sums per device,
  the driver solves a system of the few other features, and the device weights stay a table.
* Boosted trees: one binary model per class, all grown in the same passes; a class's score is the
  boosted margin.  Device ids are ordered by their share of the class and split on that order, so one
  number stands for any number of devices, however rare.

A fitted model is plain data (feature encoding, classes, weights or trees).  It compiles into
one SQL expression that returns the class with the highest score (ties to the first class in
sorted order), so batch scoring, stream scoring and the SQL function are the same expression,
evaluated inside the JVM with code generation instead of a Python UDF.  What a model knows
of single devices is a table, which :meth:`StatusModel.with_weights` joins to the rows first.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridsense.ml.boosting import boost, cut_points, place_blocks
from gridsense.ml.encoding import FeatureSpec, quote_ident, sql_double, sql_string
from gridsense.session import new_workspace
from gridsense.sources.tables import write_and_reload

# The categorical feature that is kept as a table, with numbers for each of its values.
WIDE_FEATURE = "device_id"
# A value's share of a class is mixed with that of as many average rows, so that rare values stay near
# the average.  Training rows take the shares of other rows than their own part.
AVERAGE_ROWS, PARTS = 20, 4
# Training rows that a value of it needs for a weight of its own.  Mistyped ids are seen once or twice;
# a weight would only learn those rows' labels by heart.  Rarer values count as unseen ones do.
MIN_VALUE_ROWS = 30


def compile_scoring(spark: SparkSession) -> None:
    """Lets Spark cut long expressions, such as those of models, into methods that Java compiles.

    Java only interprets methods of more than 8000 bytes, and Spark puts a whole stage into one by default."""
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")


@dataclass
class StatusModel:
    """A fitted classifier: ``kind`` is 'ridge' or 'boosted_trees'.

    ``value_weights`` (value, value_weights: one number per class) holds the ridge weights of the
    values of ``wide``, or their shares of the classes; ``unseen`` has those of any other value."""
    kind: str
    classes: list[str]
    spec: FeatureSpec
    params: dict
    intercepts: list[float] = field(default_factory=list)
    weights: list[list[float]] = field(default_factory=list)
    trees: list[list[tuple[float, dict]]] = field(default_factory=list)
    wide: str | None = None
    value_weights: DataFrame | None = None
    unseen: list[float] = field(default_factory=list)

    def inputs(self) -> list[str]:
        """The columns that a row needs to be scored."""
        return self.spec.inputs() + ([self.wide] if self.wide else [])

    # -- scoring ---------------------------------------------------------------------------------
    def class_score_sql(self, i: int) -> str:
        own = f"coalesce(element_at(value_weights, {i + 1}), {sql_double(self.unseen[i])})" if self.wide else "0.0D"
        if self.kind == "ridge":
            return f"{_linear_sql(self.spec, self.intercepts[i], self.weights[i])} + {own}"
        return _ensemble_sql(self.spec, self.trees[i], own)

    def prediction_sql(self) -> str:
        """SQL expression of the predicted class over the model's named input columns."""
        if len(self.classes) == 1:
            return sql_string(self.classes[0])
        items = ", ".join(f"named_struct('s', {self.class_score_sql(i)}, 'n', {-(i + 1)})"
                          for i in range(len(self.classes)))
        labels = ", ".join(sql_string(c) for c in self.classes)
        return f"element_at(array({labels}), CAST(-array_max(array({items})).n AS INT))"

    def prediction(self) -> Column:
        return F.expr(self.prediction_sql())

    def with_weights(self, df: DataFrame) -> DataFrame:
        """``df`` with what :meth:`prediction` needs besides the features."""
        compile_scoring(df.sparkSession)
        if self.wide is None:
            return df
        weights = self.value_weights.withColumnRenamed("value", "weighted_value")
        return df.join(weights, F.col(quote_ident(self.wide)) == F.col("weighted_value"), "left")

    # -- persistence -----------------------------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps({"kind": self.kind, "classes": self.classes, "spec": json.loads(self.spec.to_json()),
                           "params": self.params, "intercepts": self.intercepts, "weights": self.weights,
                           "trees": self.trees, "wide": self.wide, "unseen": self.unseen})

    @staticmethod
    def from_json(text: str) -> "StatusModel":
        d = json.loads(text)
        d["spec"] = FeatureSpec(**d["spec"])
        d["trees"] = [[(w, t) for w, t in cls] for cls in d["trees"]]
        return StatusModel(**d)

    def save(self, spark, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "model STRING").coalesce(1).write.mode("errorifexists") \
            .json(os.path.join(path, "scorer"))
        if self.wide is not None:
            self.value_weights.write.mode("errorifexists").parquet(os.path.join(path, "value_weights"))
            self.value_weights = spark.read.parquet(os.path.join(path, "value_weights"))

    @staticmethod
    def load(spark, path: str) -> "StatusModel":
        model = StatusModel.from_json(spark.read.json(os.path.join(path, "scorer")).first()["model"])
        if model.wide is not None:
            model.value_weights = spark.read.parquet(os.path.join(path, "value_weights"))
        return model


def _linear_sql(spec: FeatureSpec, intercept: float, weights: list[float]) -> str:
    terms = [sql_double(intercept)]
    for weight, c in zip(weights, spec.numeric):
        terms.append(f"{sql_double(weight)} * {spec.number_sql(c)}")
    pos = len(spec.numeric)
    for c in spec.categorical:
        cats = spec.categories[c]
        if cats:
            # Weight of the row's category, looked up by its position; unseen or NULL gives 0.
            names = ", ".join(sql_string(v) for v in cats)
            ws = ", ".join(sql_double(weights[pos + j]) for j in range(len(cats)))
            terms.append(f"coalesce(element_at(array(0.0D, {ws}), "
                         f"CAST(array_position(array({names}), {quote_ident(c)}) AS INT) + 1), 0.0D)")
        pos += len(cats)
    return "(" + " + ".join(terms) + ")"


def _tree_sql(node: dict, spec: FeatureSpec, share: str) -> str:
    if node.get("leaf"):
        return sql_double(node["value"])
    # The value's share of the class comes after all other features.
    test = (f"{share} <= {sql_double(node['threshold'])}" if node["feature"] == spec.size
            else spec.slot_test_sql(node["feature"], node["threshold"]))
    return f"IF({test}, {_tree_sql(node['left'], spec, share)}, {_tree_sql(node['right'], spec, share)})"


def _ensemble_sql(spec: FeatureSpec, trees: list[tuple[float, dict]], share: str) -> str:
    if not trees:
        return "0.0D"
    return "(" + " + ".join(f"{sql_double(w)} * {_tree_sql(t, spec, share)}" for w, t in trees) + ")"


# --- fitting -------------------------------------------------------------------------------------

def _label_index(label: str, classes: list[str]) -> Column:
    idx = F.lit(None).cast("double")
    for i, c in enumerate(classes):
        idx = F.when(F.col(label) == F.lit(c), F.lit(float(i))).otherwise(idx)
    return idx


def _products(rows: DataFrame, width: int) -> np.ndarray:
    """Sum over rows (x: ``width`` numbers, share) of share * x x', added up by tasks, then by Spark."""

    def partial_sums(batches):
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
                total += x.T @ (x * batch.column("share").to_numpy(zero_copy_only=False)[:, None])
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(total.size), pa.int64()), "v": pa.array(total.ravel())})

    flat = np.zeros(width * width)
    for r in rows.mapInArrow(partial_sums, "i BIGINT, v DOUBLE").groupBy("i").agg(F.sum("v").alias("v")).collect():
        flat[r["i"]] = r["v"]
    return flat.reshape(width, width)


def fit_ridge(train: DataFrame, spec: FeatureSpec, label: str, classes: list[str], alpha: float = 1.0,
              fit_intercept: bool = True, normalize: bool = False, wide: str | None = None,
              min_value_rows: int = MIN_VALUE_ROWS) -> StatusModel:
    """Ridge classifier: per class, minimise ||t - Xw - b||^2 + alpha ||w||^2 with t = +1 for the
    class and -1 otherwise (intercept not penalised); predict the class of highest score.

    ``spec`` holds the features but ``wide``, a categorical one with any number of values, of which
    those with ``min_value_rows`` rows get a weight.
    ``normalize`` penalises weights as if every feature were centred and scaled to length one; it
    needs an intercept and is ignored without one."""
    p, k = spec.size + fit_intercept, len(classes)
    normalize = normalize and fit_intercept
    inputs = [spec.model_input()] + ([F.array(F.lit(1.0))] if fit_intercept else [])
    targets = F.transform(F.array(*[F.lit(c) for c in classes]),
                          lambda c: F.when(F.col(label) == c, 1.0).otherwise(-1.0))
    rows = train.where(F.col(label).isNotNull()).select(
        F.concat(*inputs, targets).alias("x"), F.lit(1.0).alias("share"),
        (F.col(quote_ident(wide)) if wide else F.lit(None).cast("string")).alias("value"))
    total = _products(rows.select("x", "share"), p + k)
    penalty = np.full(p, float(alpha))
    n_rows = total[p - 1, p - 1] if fit_intercept else 0.0
    if normalize and n_rows:
        penalty *= np.diag(total)[:p] - total[p - 1, :p] ** 2 / n_rows
    if fit_intercept:
        penalty[-1] = 0.0
    if wide:
        # Per value: its sums of x, and one over its penalised number of rows.
        own = F.lit(float(alpha)) * ((F.col("n") * (1 - F.col("n") / F.lit(float(n_rows)))) if normalize else F.lit(1.0))
        sums = (rows.where(F.col("value").isNotNull()).groupBy("value")
                .agg(F.count(F.lit(1)).alias("n"), F.array(*[F.sum(F.col("x")[i]) for i in range(p + k)]).alias("x"))
                .where(F.col("n") >= min_value_rows)
                .select("value", "x", (1.0 / (F.col("n") + own)).alias("share")))
        # Stored, as both the system and the weights are made from them.
        sums = write_and_reload(sums, f"{new_workspace(train.sparkSession, 'ridge')}/sums")
        total = total - _products(sums.select("x", "share"), p + k)
    system = total[:p, :p] + np.diag(penalty)
    scale = 1.0 / np.sqrt(np.maximum(np.diag(system), 1e-12))
    coef = scale[:, None] * np.linalg.lstsq(system * np.outer(scale, scale), total[:p, p:] * scale[:, None],
                                            rcond=None)[0]
    model = StatusModel("ridge", classes, spec, {"alpha": alpha, "fit_intercept": fit_intercept, "normalize": normalize},
                        intercepts=[float(v) for v in coef[-1, :]] if fit_intercept else [0.0] * k,
                        weights=[[float(v) for v in coef[:spec.size, j]] for j in range(k)])
    if wide:
        left = [F.col("x")[p + j] - sum((F.col("x")[i] * float(coef[i, j]) for i in range(p)), F.lit(0.0))
                for j in range(k)]
        model.wide, model.unseen = wide, [0.0] * k
        model.value_weights = sums.select("value", F.array(*[v * F.col("share") for v in left]).alias("value_weights"))
    return model


@dataclass
class TrainingVectors:
    """Training rows encoded once for any number of tree fits, as blocks of :func:`place_blocks`: the inputs,
    then the row's ``wide`` value's share of each class; ``cuts`` has the values where trees may split them."""
    spec: FeatureSpec
    classes: list[str]
    rows: DataFrame
    cuts: list[list[float]]
    wide: str | None
    value_weights: DataFrame | None
    unseen: list[float]


def training_vectors(train: DataFrame, spec: FeatureSpec, label: str, classes: list[str],
                     wide: str | None = None) -> TrainingVectors:
    """Encodes training rows; persist ``rows`` while fitting.

    A row's shares come from the rows of other parts, so that a rare value does not give away the row's
    own label.  Only one number per class reaches the driver."""
    rows = train.select(spec.model_input().alias("inputs"), _label_index(label, classes).cast("int").alias("label"),
                        (F.col(quote_ident(wide)) if wide else F.lit(None).cast("string")).alias("value"),
                        F.pmod(F.xxhash64(*[F.col(quote_ident(c)) for c in train.columns]), F.lit(PARTS)).alias("part"))
    rows, k = rows.where(F.col("label").isNotNull()), range(len(classes))
    sizes = dict(rows.groupBy("label").count().collect())
    n_rows = sum(sizes.values())
    average = [sizes.get(i, 0) / n_rows for i in k]

    def shares(counts: str) -> Column:
        known = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b) + AVERAGE_ROWS
        return F.array(*[(F.col(counts)[i] + AVERAGE_ROWS * average[i]) / known for i in k])

    def vectors(encoded: DataFrame, value_weights: DataFrame | None) -> TrainingVectors:
        arrays = {"inputs": spec.size, "shares": len(classes) if wide else 0}
        cuts = cut_points(encoded, arrays)
        return TrainingVectors(spec, classes, place_blocks(encoded, arrays, cuts, n_rows), cuts, wide, value_weights, average)

    if not wide:
        return vectors(rows, None)
    counts = rows.where(F.col("value").isNotNull()).groupBy("value", "part").agg(
        F.array(*[F.count_if(F.col("label") == i) for i in k]).cast("array<double>").alias("own"))
    # Stored, so that Spark knows how small these tables are and need not shuffle the rows to join them.
    ws = new_workspace(train.sparkSession, "shares")
    counts = write_and_reload(counts, f"{ws}/counts")
    totals = counts.groupBy("value").agg(F.array(*[F.sum(F.col("own")[i]) for i in k]).alias("total"))
    others = counts.join(totals, "value").select(
        "value", "part", F.zip_with("total", "own", lambda total, own: total - own).alias("others"))
    others = write_and_reload(others.select("value", "part", shares("others").alias("shares")), f"{ws}/others")
    encoded = rows.join(others, ["value", "part"], "left")
    return vectors(encoded.select("inputs", "label", F.coalesce("shares", F.array(*[F.lit(a) for a in average])).alias("shares")),
                   totals.select("value", shares("total").alias("value_weights")))


def fit_boosted(vectors: TrainingVectors, settings: list[tuple[int, int, float]]) -> list[StatusModel]:
    """For each setting (trees, depth, least gain), gradient-boosted trees that tell each class from the rest.

    All are grown together, so many settings read the rows no more often than the largest one."""
    k, size = len(vectors.classes), vectors.spec.size
    trees = (boost(vectors.rows, k, vectors.cuts[:size], vectors.cuts[size:], settings) if k > 1
             else [[[]] * k for _ in settings])
    return [StatusModel("boosted_trees", vectors.classes, vectors.spec,
                        {"n_estimators": n, "max_depth": depth, "gamma": min_gain}, trees=found,
                        wide=vectors.wide, value_weights=vectors.value_weights, unseen=vectors.unseen)
            for (n, depth, min_gain), found in zip(settings, trees)]
