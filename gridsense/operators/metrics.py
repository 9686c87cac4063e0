"""Classification metrics as aggregations: confusion counts and a per-class report.

The report is computed from the confusion counts, a table of at most (classes x classes) rows,
so the only pass over the scored rows is the partially aggregated count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridsense.functions.columns import safe_divide
from gridsense.operators.ranking import running_totals_within

REPORT_COLUMNS = ["class", "precision", "recall", "f1_score", "support"]


def confusion_counts(df: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair; pairs with a NULL side are left out."""
    return (df.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
            .groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction"))
            .agg(F.count(F.lit(1)).alias("count")))


def class_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, plus 'macro avg' and 'weighted avg' rows.

    Classes are all values seen as label or prediction.  A zero denominator gives 0.  Both average
    rows carry the total number of pairs as support.  Each confusion row is spread into its label's
    and its prediction's tallies in one aggregation; the two average rows are window aggregates
    over the per-class rows, so the scored input is read once.
    """
    tallies = confusion.select(F.explode(F.array(
        F.struct(F.col("label").alias("class"), F.col("count").alias("actual"),
                 F.when(F.col("label") == F.col("prediction"), F.col("count")).otherwise(0).alias("tp"),
                 F.lit(0).cast("long").alias("pred")),
        F.struct(F.col("prediction").alias("class"), F.lit(0).cast("long").alias("actual"),
                 F.lit(0).cast("long").alias("tp"), F.col("count").alias("pred")))).alias("t"))
    per = (tallies.groupBy(F.col("t.class").alias("class"))
           .agg(F.sum("t.tp").alias("_tp"), F.sum("t.actual").alias("_actual"), F.sum("t.pred").alias("_pred")))
    per = per.select("class",
                     safe_divide(F.col("_tp"), F.col("_pred")).alias("precision"),
                     safe_divide(F.col("_tp"), F.col("_actual")).alias("recall"),
                     F.col("_actual").cast("long").alias("support"))
    per = per.withColumn("f1_score", safe_divide(2 * F.col("precision") * F.col("recall"),
                                                 F.col("precision") + F.col("recall")))
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("support").over(everything)
    wide = per.select(
        "class", "precision", "recall", "f1_score", "support",
        F.avg("precision").over(everything).alias("_mp"), F.avg("recall").over(everything).alias("_mr"),
        F.avg("f1_score").over(everything).alias("_mf"),
        safe_divide(F.sum(F.col("precision") * F.col("support")).over(everything), total).alias("_wp"),
        safe_divide(F.sum(F.col("recall") * F.col("support")).over(everything), total).alias("_wr"),
        safe_divide(F.sum(F.col("f1_score") * F.col("support")).over(everything), total).alias("_wf"),
        total.cast("long").alias("_total"))
    rows = F.explode(F.array(
        F.struct(F.col("class"), F.col("precision"), F.col("recall"), F.col("f1_score"), F.col("support"),
                 F.lit(True).alias("_keep")),
        F.struct(F.lit("macro avg").alias("class"), F.col("_mp").alias("precision"), F.col("_mr").alias("recall"),
                 F.col("_mf").alias("f1_score"), F.col("_total").alias("support"), F.lit(False).alias("_keep")),
        F.struct(F.lit("weighted avg").alias("class"), F.col("_wp").alias("precision"),
                 F.col("_wr").alias("recall"), F.col("_wf").alias("f1_score"), F.col("_total").alias("support"),
                 F.lit(False).alias("_keep"))))
    first = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy("class")) == 1
    out = wide.withColumn("_first", first).select(F.col("_first"), rows.alias("r"))
    out = out.where(F.col("r._keep") | F.col("_first"))
    return out.select(*[F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS])


def daily_weighted_f1(pairs: DataFrame, day: str = "reading_date") -> DataFrame:
    """Per day, the number of (label, prediction) pairs and the F1 of :func:`class_report`'s weighted row."""
    counts = (pairs.where(F.col("label").isNotNull() & F.col("prediction").isNotNull())
              .groupBy(day, "label", "prediction").agg(F.count(F.lit(1)).alias("n")))
    right = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)
    tallies = counts.select(day, F.explode(F.array(
        F.struct(F.col("label").alias("class"), F.col("n").alias("actual"), F.lit(0).alias("predicted"), right.alias("right")),
        F.struct(F.col("prediction").alias("class"), F.lit(0).alias("actual"), F.col("n").alias("predicted"),
                 F.lit(0).alias("right")))).alias("t"))
    classes = tallies.groupBy(day, "t.class").agg(F.sum("t.actual").alias("actual"), F.sum("t.predicted").alias("predicted"),
                                                  F.sum("t.right").alias("right"))
    # 2PR / (P + R) is twice the right pairs over all that were labelled or predicted so.
    f1 = safe_divide(2 * F.col("right"), F.col("actual") + F.col("predicted"))
    return classes.groupBy(day).agg(F.sum("actual").alias("scored"),
                                    safe_divide(F.sum(f1 * F.col("actual")), F.sum("actual")).alias("weighted_f1"))


def report_metrics(report: DataFrame) -> dict[str, float]:
    """The eight summary metrics of a class report as a flat dict (a handful of numbers)."""
    out = {}
    for row in report.where(F.col("class").isin("macro avg", "weighted avg")).collect():
        prefix = "macro_avg" if row["class"] == "macro avg" else "weighted_avg"
        for m in ("precision", "recall", "f1_score"):
            out[f"{prefix}__{m}"] = float(row[m])
        out[f"{prefix}__support"] = float(row["support"])
    return out


def class_report_sql(pairs_sql: str) -> str:
    """SQL of :func:`class_report` over a query yielding ``label, prediction, count``."""
    return f"""
WITH c AS ({pairs_sql}),
cls AS (SELECT label AS class FROM c UNION SELECT prediction FROM c),
per AS (
  SELECT cls.class,
    coalesce((SELECT sum(count) FROM c WHERE label = cls.class AND prediction = cls.class), 0) AS tp,
    coalesce((SELECT sum(count) FROM c WHERE label = cls.class), 0) AS actual,
    coalesce((SELECT sum(count) FROM c WHERE prediction = cls.class), 0) AS pred
  FROM cls),
m AS (
  SELECT class,
    CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS precision,
    CASE WHEN actual = 0 THEN 0.0 ELSE tp / actual END AS recall,
    CAST(actual AS BIGINT) AS support
  FROM per),
f AS (
  SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                 ELSE 2 * precision * recall / (precision + recall) END AS f1_score FROM m)
SELECT class, precision, recall, f1_score, support FROM f
UNION ALL
SELECT 'macro avg', avg(precision), avg(recall), avg(f1_score), CAST(sum(support) AS BIGINT) FROM f
UNION ALL
SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
  sum(f1_score * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f
"""


def distribution_distance(values: DataFrame, groups: list[str], work_path: str) -> DataFrame:
    """Per group, the number of values on either side and the greatest distance between their distributions.

    ``values`` has the groups, a non-NULL ``value`` and ``later``, which tells the sides apart.  The distance is
    the greatest difference, over all numbers x, of the shares of values up to x; NULL if a side has none.
    Equal values are counted first, and running totals are taken over slices of a group."""
    counts = values.groupBy(*groups, "value").agg(F.count_if(~F.col("later")).alias("before"),
                                                  F.count_if("later").alias("after"))
    running = running_totals_within(counts, groups, "value", ["before", "after"], work_path)
    totals = counts.groupBy(*groups).agg(F.sum("before").alias("n_before"), F.sum("after").alias("n_after"))
    apart = F.abs(F.try_divide("up_to_before", "n_before") - F.try_divide("up_to_after", "n_after"))
    return running.join(totals, groups).groupBy(*groups).agg(
        F.first("n_before").alias("n_before"), F.first("n_after").alias("n_after"), F.max(apart).alias("distance"))
