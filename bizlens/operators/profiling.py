"""Profiling operators: shapes, key audits, null counts and value frequencies.

Each profile is a single aggregation over its table (one scan), with results in
long form (one row per table/column or per value) so they union cleanly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from bizlens.functions.text import short_key


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the row count and the number of top-level columns."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).withColumn("n_columns", F.lit(len(df.columns)))


def columns_by_type(df: DataFrame, dtype: str | None = None, within: Sequence[str] | None = None) -> list[str]:
    """Column names, optionally only those of SQL type ``dtype`` (``string``...).

    ``within`` restricts the search to the listed columns, in their order.
    """
    types = dict(df.dtypes)
    names = list(within) if within is not None else df.columns
    return [n for n in names if dtype is None or types[n] == dtype]


def unpivot_columns(df: DataFrame, columns: dict[str, Column], name: str, value: str) -> DataFrame:
    """Turn the given columns into (name, value) rows in one pass (no shuffle)."""
    pairs = [F.struct(F.lit(k).alias(name), v.alias(value)) for k, v in columns.items()]
    return df.select(F.inline(F.array(*pairs)))


def value_counts(df: DataFrame, columns: dict[str, Column], name: str, value: str, count: str) -> DataFrame:
    """Frequency of each value of each column; null is a value of its own."""
    return unpivot_columns(df, columns, name, value).groupBy(name, value).agg(F.count(F.lit(1)).alias(count))


def _counted_rows(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Each distinct row with its number of copies; long text goes as a digest."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, StringType)} - {key}
    return df.groupBy(*[short_key(_q(c)).alias(c) if c in text else _q(c) for c in columns]).agg(
        F.count(F.lit(1)).alias("_n"))


def key_audit(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct whole rows, non-null keys over distinct rows, distinct keys.

    Identical rows are collapsed by a grouping on every column (nulls equal,
    structs compared field by field), with map-side partial counts.
    """
    distinct_rows = _counted_rows(df, key, df.columns)
    return distinct_rows.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count(_q(key)).alias("n_keys"),
        F.count_distinct(_q(key)).alias("n_distinct_keys"),
    )


def column_paths(schema: StructType) -> list[tuple[str, Column]]:
    """Every top-level column and every field of a struct column, as (name, column)."""
    out = []
    for f in schema.fields:
        out.append((f.name, _q(f.name)))
        if isinstance(f.dataType, StructType):
            for sub in f.dataType.fields:
                out.append((f"{f.name}.{sub.name}", _q(f.name).getField(sub.name)))
    return out


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column and struct field in one pass; a field of a null struct is null."""
    paths = column_paths(df.schema)
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(c.isNull()).alias(f"_c{i}") for i, (_, c) in enumerate(paths)],
    )
    pairs = [
        F.struct(F.lit(name).alias("column"), F.col(f"_c{i}").alias("n_null"))
        for i, (name, _) in enumerate(paths)
    ]
    return wide.select(F.inline(F.array(*pairs)), F.col("_rows").alias("n_rows"))


def rows_differing(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key: all rows and distinct whole rows (nulls equal)."""
    return _counted_rows(df, key, columns).groupBy(_q(key)).agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    )
