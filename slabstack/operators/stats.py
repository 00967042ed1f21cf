"""Grouped statistics that stay distributed when one group holds a large share of rows.

* :func:`exact_median` - exact median per group without gathering a group in one task.
* :func:`top_n_per_group` - the first N rows per group by a total order, in two stages.
* :func:`bounded_broadcast` - broadcast a side only after its row count is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slabstack.session import checkpoint_dir

# Sub-groups used by the first stage of top_n_per_group; a group's first stage is split
# this many ways, and its second stage sees at most SALT_BUCKETS * n rows.
SALT_BUCKETS = 32


def value_ranks(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None) -> DataFrame:
    """Each distinct non-null ``value`` of a group of ``keys`` with the ranks that it holds.

    A row counts as often as its ``weight`` says, or once.

    Returns ``keys``, ``value`` and three counts: ``_below`` rows of the group hold a smaller
    value, ``_upto`` a smaller or equal one, and ``_n`` any. A group may hold a third of all
    rows, so no task ever sees a whole group:

    1. rows collapse to distinct ``(keys, value)`` pairs with a count (map-side combine);
    2. the pairs are range-partitioned on ``(keys, value)``, so a hot group spans many
       partitions, each a contiguous slice of its sorted values; the result is
       checkpointed so partition ids stay fixed if a stage is recomputed;
    3. a running count inside each ``(group, partition)`` slice plus the total of the
       group's earlier slices gives every value its ranks.
    """
    keys = list(keys)
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("_c")))
    checkpoint_dir(df.sparkSession)
    ranged = (counted.repartitionByRange(*keys, value)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))

    slices = ranged.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_slice"))
    by_group = Window.partitionBy(*keys)
    earlier = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slices
               .withColumn("_offset", F.coalesce(F.sum("_slice").over(earlier), F.lit(0)))
               .withColumn("_n", F.sum("_slice").over(by_group))
               .drop("_slice"))

    within = Window.partitionBy(*keys, "_pid").orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = null_safe_join(ranged.withColumn("_run", F.sum("_c").over(within)),
                            offsets, [*keys, "_pid"])
    upto = F.col("_run") + F.col("_offset")
    return ranked.select(*keys, value, (upto - F.col("_c")).alias("_below"), upto.alias("_upto"), "_n")


def median_of_ranks(ranks: DataFrame, keys: Sequence[str], value: str, alias: str = "median") -> DataFrame:
    """The median of each group from :func:`value_ranks`; only the one or two values that
    hold the middle ranks reach the group-by."""
    lower_mid = F.floor((F.col("_n") + 1) / 2)
    upper_mid = F.floor(F.col("_n") / 2) + 1
    holds_lower = (F.col("_below") < lower_mid) & (lower_mid <= F.col("_upto"))
    holds_upper = (F.col("_below") < upper_mid) & (upper_mid <= F.col("_upto"))
    return (ranks.where(holds_lower | holds_upper).groupBy(*keys)
            .agg(F.max(F.when(holds_lower, F.col(value))).alias("_lower"),
                 F.max(F.when(holds_upper, F.col(value))).alias("_upper"))
            .select(*keys, ((F.col("_lower") + F.col("_upper")) / 2).alias(alias)))


def exact_median(df: DataFrame, keys: Sequence[str], value: str, alias: str = "median",
                 weight: str | None = None) -> DataFrame:
    """Exact median of non-null ``value`` per group of ``keys``; mean of the two middles.

    With ``weight``, a row stands for that many equal ones.

    Groups whose values are all null get no row; join the result back with a left join.
    """
    return median_of_ranks(value_ranks(df, keys, value, weight), keys, value, alias)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null (group keys may be null)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                       for c in right.columns])
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in keys]
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in keys])


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", salt_on: Sequence[str] | None = None) -> DataFrame:
    """Rows ranked 1..n per group by ``order`` (which must be a total order).

    Stage one ranks inside ``(group, salt)`` sub-groups, where the salt hashes
    ``salt_on`` columns, and keeps each sub-group's first n rows; stage two ranks the
    survivors of each group, at most ``SALT_BUCKETS * n`` rows. No task sorts a whole
    large group, whatever the size of n.
    """
    group = list(group)
    if n <= 0:
        return df.withColumn(rank_col, F.lit(0)).where(F.lit(False))
    salt_cols = list(salt_on) if salt_on else [c for c in df.columns if c not in group][:1]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(SALT_BUCKETS)))
    first = Window.partitionBy(*group, "_salt").orderBy(*order)
    survivors = (salted.withColumn("_r1", F.row_number().over(first))
                 .where(F.col("_r1") <= n).drop("_r1", "_salt"))
    second = Window.partitionBy(*group).orderBy(*order)
    return (survivors.withColumn(rank_col, F.row_number().over(second))
            .where(F.col(rank_col) <= n))


# Lists of distinct weeks, pulls or crawls grow with the calendar; beyond this many rows
# they are joined like any other table instead of being broadcast.
MAX_CALENDAR_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` with a broadcast hint when its row count is at most ``max_rows`` (default
    ``MAX_CALENDAR_ROWS``).

    For equi-joins only: past the bound the join falls back to Spark's own choice.
    """
    hinted = bounded_broadcast(df, MAX_CALENDAR_ROWS if max_rows is None else max_rows)
    return hinted if hinted is not None else df


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame | None:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``None``.

    The count is an action; call it on small derived frames (distinct dates, one row per
    week), never on a fact table.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else None
