"""Quality rules on rows and schemas: constraints that reject a write, expectations that drop
rows, and appends whose schema may only widen on request."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridsense.functions.columns import count_if
from gridsense.sources.storage import path_exists


class ConstraintViolation(ValueError):
    """A write broke one or more table rules; nothing was written."""


class SchemaMismatch(ValueError):
    """An append carries columns the table does not have."""


def _holds(rule: Column) -> Column:
    """A rule holds only when it is true; NULL counts as broken."""
    return F.coalesce(rule, F.lit(False))


def rule_violations(df: DataFrame, rules: dict[str, Column]) -> dict[str, int]:
    """Rows breaking each rule, counted for all rules in one aggregation."""
    row = df.agg(*[count_if(~_holds(r)).alias(n) for n, r in rules.items()]).first()
    return {n: int(row[n]) for n in rules}


def all_rules_hold(rules: dict[str, Column]) -> Column:
    passes = F.lit(True)
    for r in rules.values():
        passes = passes & _holds(r)
    return passes


def expect_or_drop(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Keeps rows that pass every rule (works on batch and streaming frames)."""
    return df.where(all_rules_hold(rules))


def expect_or_drop_observed(df: DataFrame, rules: dict[str, Column],
                            name: str = "expectations") -> tuple[DataFrame, Observation]:
    """Like :func:`expect_or_drop` for batch frames; the returned observation, filled by the first
    action on the kept rows, holds per rule the number of input rows failing it and ``_kept``."""
    obs = Observation(name)
    metrics = [count_if(~_holds(r)).alias(n) for n, r in rules.items()] + \
        [count_if(all_rules_hold(rules)).alias("_kept")]
    return df.observe(obs, *metrics).where(all_rules_hold(rules)), obs


def rule_failure_counts(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row with, per rule, the number of rows failing it."""
    return df.agg(*[count_if(~_holds(r)).alias(n) for n, r in rules.items()])


def broken_rules(rules: dict[str, Column]) -> Column:
    """The names of the rules that a row breaks, in the order of ``rules``."""
    return F.array_compact(F.array(*[F.when(~_holds(rule), F.lit(name)) for name, rule in rules.items()]))


def last_states(rows: DataFrame, rules: dict[str, Column], key: str, order: str) -> DataFrame:
    """Per ``key``, its last row by ``order`` and what the rules say of its rows.

    Returns ``row``, ``held`` (the last row breaks a rule) and ``failed_rules``: those broken by the last row
    that breaks any, NULL if none does.  Both are maxima, so tasks combine rows before the shuffle."""
    judged = rows.withColumn("failed", broken_rules(rules))
    bad = F.size("failed") > 0
    columns = [c for c in rows.columns if c != order]
    last = judged.groupBy(key).agg(F.max(F.struct(order, bad.alias("held"), *columns)).alias("row"),
                                   F.max(F.when(bad, F.struct(order, "failed"))).alias("bad"))
    return last.select(key, F.struct(*[F.col(f"row.{c}").alias(c) for c in columns]).alias("row"),
                       "row.held", F.col("bad.failed").alias("failed_rules"))


class ConstrainedTable:
    """A typed Parquet table with named row rules checked on every insert.

    An insert is checked first in one aggregation over the new rows; if any row breaks any rule,
    the insert is rejected as a whole and nothing is written."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, rules: dict[str, str]):
        self.spark, self.path, self.schema, self.rules = spark, path.rstrip("/"), schema, dict(rules)

    @classmethod
    def create(cls, spark: SparkSession, path: str, schema: StructType, rules: dict[str, str]) -> "ConstrainedTable":
        """Creates the empty table with its declared types and rules."""
        table = cls(spark, path, schema, rules)
        spark.createDataFrame([], schema).write.mode("errorifexists").parquet(f"{table.path}/data")
        spark.createDataFrame([(json.dumps(rules), schema.json())], "rules STRING, schema STRING") \
            .coalesce(1).write.mode("errorifexists").json(f"{table.path}/_rules")
        return table

    def _rule_columns(self) -> dict[str, Column]:
        return {n: F.expr(e) for n, e in self.rules.items()}

    def insert(self, df: DataFrame) -> int:
        """Inserts ``df`` by column position with casts to the declared types; returns rows written."""
        if len(df.columns) != len(self.schema.fields):
            raise SchemaMismatch(f"insert has {len(df.columns)} columns, table has {len(self.schema.fields)}")
        typed = df.select([F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, self.schema.fields)])
        broken = {n: v for n, v in rule_violations(typed, self._rule_columns()).items() if v}
        if broken:
            raise ConstraintViolation(f"rows break rules {broken}; nothing written")
        obs = Observation("insert")
        typed.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(f"{self.path}/data")
        return int(obs.get["rows"])

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/data")


def widened_schema(target: StructType, new: StructType) -> tuple[list[str], list[str]]:
    """Columns of ``new`` missing from ``target``, and columns of ``target`` missing from ``new``."""
    tnames = [f.name for f in target.fields]
    nnames = [f.name for f in new.fields]
    return [c for c in nnames if c not in tnames], [c for c in tnames if c not in nnames]


def append_evolving(spark: SparkSession, path: str, new: DataFrame, merge_schema: bool = False) -> DataFrame:
    """Appends ``new`` to the Parquet table at ``path``.

    Extra columns are refused by default, before anything is written.  With ``merge_schema`` the
    table widens: old rows read NULL in the new columns, which come last.  Returns the table."""
    target = spark.read.parquet(path) if path_exists(spark, path) else None
    if target is None:
        new.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    extra, missing = widened_schema(target.schema, new.schema)
    if extra and not merge_schema:
        raise SchemaMismatch(f"append carries unknown columns {extra}; set merge_schema to widen")
    aligned = new.select(*[F.col(c) if c in new.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)
                           for c in target.columns], *extra)
    aligned.write.mode("append").parquet(path)
    out = spark.read.option("mergeSchema", "true").parquet(path)
    return out.select(*target.columns, *extra)
