"""Schema checks and data-quality audits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised once, naming every missing column of every table."""


def trim_column_names(df: DataFrame) -> DataFrame:
    """Strip surrounding whitespace from every column name."""
    return df.toDF(*[c.strip() for c in df.columns])


def require_columns(tables: Mapping[str, DataFrame], expected: Mapping[str, Iterable[str]]) -> None:
    """Fail with one error listing all missing columns; extra columns are allowed. Starts no job."""
    problems = []
    for name, cols in expected.items():
        present = set(tables[name].columns)
        missing = [c for c in cols if c not in present]
        if missing:
            problems.append(f"{name}: missing {', '.join(missing)}")
    if problems:
        raise MissingColumnsError("; ".join(problems))


def select_present(df: DataFrame, ordered: Iterable[str], exclude: Iterable[str] = ()) -> DataFrame:
    """Project to a fixed column order, skipping names the table does not have."""
    skip = set(exclude)
    present = set(df.columns)
    return df.select(*[c for c in ordered if c in present and c not in skip])


def row_count_audit(stages: Mapping[str, DataFrame]) -> DataFrame:
    """One row with the row count of each named stage, computed in a single job per stage."""
    names = list(stages)
    parts = [stage.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("stage"), "n")
             for name, stage in stages.items()]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    # One row per stage in, one row out: pivot the stage names into columns.
    return stacked.groupBy().pivot("stage", names).agg(F.first("n")).select(*names)


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row, ``duplicate_rows``: rows beyond the first per key (null keys compare equal).

    Counted as ``sum(count - 1)`` over a grouped count, so the work is a
    partial-plus-final aggregate and no key set reaches the driver.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def null_profile(df: DataFrame, top: int = 12) -> DataFrame:
    """Type and null count of each column, most nulls first (ties by name), first ``top`` kept.

    One pass computes every column's null count; the per-column rows come
    from unpivoting that single aggregate row.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    stacked = counts.unpivot([], df.columns, "column_name", "null_count")
    type_map = F.create_map(*[x for c in df.columns for x in (F.lit(c), F.lit(types[c]))])
    ranked = stacked.select(
        "column_name",
        type_map[F.col("column_name")].alias("data_type"),
        F.col("null_count").cast("bigint").alias("null_count"),
    )
    w = Window.orderBy(F.desc("null_count"), F.asc("column_name"))
    # The window runs over one row per column of the table: its size is the schema width.
    return (ranked.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= top))


def feature_columns(df: DataFrame, exclude: Iterable[str] = ()) -> tuple[list[str], list[str]]:
    """Model input columns split by type: ``(numeric, categorical)``, without the excluded ones.

    Numbers and booleans are numeric; strings are categorical; timestamps,
    dates and nested types are never features.
    """
    from pyspark.sql import types as T
    skip = set(exclude)
    numeric, categorical = [], []
    for field in df.schema.fields:
        if field.name in skip:
            continue
        if isinstance(field.dataType, (T.NumericType, T.BooleanType)):
            numeric.append(field.name)
        elif isinstance(field.dataType, T.StringType):
            categorical.append(field.name)
    return numeric, categorical
