"""Data-quality checks, each with a report form (a DataFrame of violations) and an
asserting form that fails the job with the violations it found."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstack.sources.schemas import TableContract, check_columns


def column_report(df: DataFrame, contract: TableContract) -> DataFrame:
    """One row per missing or unexpected column: (column_name, problem)."""
    have, want = set(df.columns), contract.columns
    rows = [(c, "missing") for c in want if c not in have] + \
           [(c, "unexpected") for c in sorted(have - set(want))]
    return df.sparkSession.createDataFrame(rows, "column_name string, problem string")


def assert_columns(df: DataFrame, contract: TableContract) -> DataFrame:
    """Fail on missing, then unexpected columns; return ``df`` in contract order and types."""
    return check_columns(df, contract)


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, null_count) for each of ``columns`` holding nulls; NaN counts as null.

    One aggregation pass over ``df``, unpivoted afterwards.
    """
    types = dict(df.dtypes)

    def is_null(c: str) -> F.Column:
        nan = F.isnan(c) if types[c] in ("double", "float") else F.lit(False)
        return F.col(c).isNull() | nan
    counts = df.agg(*[F.count_if(is_null(c)).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
        for i, c in enumerate(columns)])).alias("s"))
    return stacked.select("s.*").where(F.col("null_count") > 0)


def assert_not_null(df: DataFrame, contract: TableContract) -> None:
    """Fail with the counts if a required column of ``contract`` holds nulls."""
    if not contract.required:
        return
    bad = {r.column_name: r.null_count for r in null_counts(df, contract.required).collect()}
    if bad:
        raise ValueError(f"{contract.name}: nulls in required columns {bad}")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row count."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def assert_unique(df: DataFrame, keys: Sequence[str], what: str = "table") -> None:
    """Fail if ``keys`` repeat in ``df`` (the right side of a many-to-one join)."""
    dup = duplicate_keys(df, keys).limit(1).collect()
    if dup:
        raise ValueError(f"{what}: key {tuple(dup[0][k] for k in keys)} repeats")


VIOLATIONS = "table_name string, rule string, column_names array<string>, violations bigint"


def contract_violations(df: DataFrame, contract: TableContract, name: str) -> DataFrame:
    """Every rule of its contract that a table breaks: ``table_name, rule, column_names, violations``.

    ``missing_column`` and ``unexpected_column`` name one column each. ``null`` counts the rows
    without a value in one required column. ``repeated_key`` counts the rows beyond the first
    of each key, where a null equals a null. Rules on missing columns are left out. Nulls are
    counted in one pass and keys are grouped in parallel, so a hot key costs no more than others.
    """
    missing = [(name, "missing_column", [c], 1) for c in contract.columns if c not in df.columns]
    unexpected = [(name, "unexpected_column", [c], 1) for c in df.columns if c not in contract.columns]
    found = df.sparkSession.createDataFrame(missing + unexpected, VIOLATIONS)

    def rule(kind: str, columns: Sequence[str], count: F.Column) -> F.Column:
        return F.struct(F.lit(name).alias("table_name"), F.lit(kind).alias("rule"),
                        F.array(*[F.lit(c) for c in sorted(columns)]).alias("column_names"), count.alias("violations"))
    counted = []
    if required := [c for c in contract.required if c in df.columns]:
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required])
        counted.append(nulls.select(F.explode(F.array(*[rule("null", [c], F.col(c)) for c in required])).alias("r")))
    if contract.key and set(contract.key) <= set(df.columns):
        groups = df.groupBy(*contract.key).agg((F.count(F.lit(1)) - 1).alias("_more"))
        counted.append(groups.agg(F.coalesce(F.sum("_more"), F.lit(0)).alias("_more")).select(
            rule("repeated_key", contract.key, F.col("_more")).alias("r")))
    for counts in counted:
        found = found.unionByName(counts.select("r.*").where("violations > 0"))
    return found
