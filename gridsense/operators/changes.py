"""Row-level changes re-expressed as transforms that return the table's new state.

Each function returns a DataFrame; the caller writes it as a new snapshot.  Nothing is updated in
place, so a failed job leaves the previous snapshot untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


# Rows that a task should hold at most when it sorts or groups them in memory.
ROWS_PER_TASK = 250_000


class DuplicateKeyError(ValueError):
    """A merge source or keyed table holds one key more than once."""


def all_not_null(cols: list[str]) -> Column:
    cond = F.col(cols[0]).isNotNull()
    for c in cols[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def partition_by_size(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, hash-partitioned on ``keys`` into as many tasks as these need."""
    if rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    # With fewer tasks than usual, a join on the keys would shuffle the rows again.
    return df.repartition(max(-(-rows // ROWS_PER_TASK), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))), *keys)


def drop_verbatim_repeats(df: DataFrame) -> DataFrame:
    """Removes rows that repeat another row in every column."""
    return df.distinct()


def assert_unique(df: DataFrame, keys: list[str], what: str = "table") -> None:
    """Raises :class:`DuplicateKeyError` when a non-NULL key occurs twice.

    The counts are aggregated partially before the shuffle; only one offending key, if any,
    reaches the driver.
    """
    dup = df.where(all_not_null(keys)).groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what} holds key {dup[0].asDict()} more than once")


def merge_upsert(target: DataFrame, source: DataFrame, keys: list[str],
                 check_source: bool = True, observation: Observation | None = None) -> DataFrame:
    """Replaces target rows whose key is in ``source`` with the source row, and adds the rest.

    A matched row takes every source value, NULLs included.  NULL keys never match.  Applying
    the same source twice gives the same result.  With ``check_source`` the merge fails when the
    source holds a key twice, as a merge into a table would.

    The source keys are grouped once; that grouped side drives the anti-join (it is already
    partitioned by key, so only the target moves) and also yields the largest number of copies
    of a key.  With an ``observation`` that number is measured during the write of the result
    (as ``max_copies``) and the caller checks it before publishing; otherwise it is checked
    up front.
    """
    counts = (source.where(all_not_null(keys)).groupBy(*keys)
              .agg(F.count(F.lit(1)).alias("_copies")))
    if observation is not None:
        counts = counts.observe(observation, F.max("_copies").alias("max_copies"))
    elif check_source:
        assert_unique(source, keys, "merge source")
    kept = target.join(counts.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def check_merge_source(observation: Observation, what: str = "merge source") -> None:
    """Raises :class:`DuplicateKeyError` when the observed merge source held a key twice."""
    copies = observation.get.get("max_copies")
    if copies is not None and copies > 1:
        raise DuplicateKeyError(f"{what} holds a key {copies} times")


def merge_columns(target: DataFrame, updates: DataFrame, keys: list[str], cols: list[str],
                  insert_unmatched: bool = False) -> DataFrame:
    """Sets ``cols`` of matched target rows from ``updates``; all other columns stay.

    A match marker, not ``coalesce``, decides, so a NULL in ``updates`` overwrites.  With
    ``insert_unmatched`` the update rows without a target row are added whole.
    """
    upd = updates.select(*keys, *[F.col(c).alias(f"_u_{c}") for c in cols],
                         F.lit(True).alias("_matched"))
    joined = target.join(upd, keys, "left")
    out = joined.select(*[
        F.when(F.col("_matched"), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) if c in cols
        else F.col(c) for c in target.columns])
    if insert_unmatched:
        extra = updates.join(target.select(*keys), keys, "left_anti")
        out = out.unionByName(extra, allowMissingColumns=True).select(*target.columns)
    return out


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Removes rows where ``cond`` is true; a NULL condition keeps the row."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def update_where(df: DataFrame, assignments: dict[str, Column], cond: Column | None = None) -> DataFrame:
    """Sets columns to new expressions on rows where ``cond`` is true (all rows when omitted)."""
    if cond is None:
        return df.withColumns(assignments)
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()})


def row_changes(earlier: DataFrame, later: DataFrame, key: str = "id") -> DataFrame:
    """What changed between two states of a table: one row per key whose row is not the same in both.

    ``change`` is insert, update or delete; ``changed_columns`` names an update's differing columns in table
    order.  NULL equals NULL only.  Both states have the same columns, and each key once."""
    columns = [c for c in later.columns if c != key]
    old = earlier.select(F.col(key).alias("_key"), F.struct(*columns).alias("_old"))
    both = later.select(key, F.struct(*columns).alias("_new")).join(old, F.col(key) == F.col("_key"), "full")
    differing = F.array_compact(F.array(*[F.when(~F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}")), F.lit(c))
                                          for c in columns]))
    change = F.when(F.col("_key").isNull(), "insert").when(F.col(key).isNull(), "delete").otherwise("update")
    return (both.select(F.coalesce(key, "_key").alias(key), change.alias("change"),
                        F.when(change == "update", differing).alias("changed_columns"))
            .where((F.col("change") != "update") | (F.size("changed_columns") > 0)))
