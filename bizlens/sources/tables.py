"""Reading the raw inputs with their declared schemas.

Each input is a Parquet table ``<base_dir>/<name>.parquet`` (a file or a folder
of part files).  The files' own schemas are checked against the declared one
before the scan, so a missing column or a changed type raises instead of reading
nulls; the scan itself uses the declared schema, so no inference pass runs and
Catalyst still prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bizlens.sources.schemas import KEEP_EMPTY_ROWS, SCHEMAS


class SchemaMismatch(ValueError):
    """An input does not carry a declared column with its declared type."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_schema(found: StructType, declared: StructType, name: str) -> None:
    """Raise when ``found`` lacks a declared field or stores it with another type."""
    by_name = {f.name: f for f in found.fields}
    for field in declared.fields:
        got = by_name.get(field.name)
        if got is None:
            raise SchemaMismatch(f"{name}: missing column {field.name!r}")
        if isinstance(field.dataType, StructType) and isinstance(got.dataType, StructType):
            check_schema(got.dataType, field.dataType, f"{name}.{field.name}")
        elif got.dataType != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {got.dataType.simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def input_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Path, length and modification time of every file below ``paths``; contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.select("path", "length", "modificationTime")


def input_version(spark: SparkSession, base_dir: str, names: Sequence[str]) -> tuple:
    """A fingerprint of the files of some inputs: it changes when any file does."""
    digest = F.xxhash64("path", "length", "modificationTime")
    return tuple(input_files(spark, [table_path(base_dir, n) for n in names]).agg(
        F.count("*"), F.bit_xor(digest), F.sum(F.shiftrightunsigned(digest, 32))).first())


def written_schemas(spark: SparkSession, path: str) -> list[StructType]:
    """The schemas of the Parquet files below ``path``: one for each write that left files there.

    Spark names the files of one write alike and gives them one schema, so it suffices to
    read the footer of one of them.  Files with other names are read one by one.
    """
    write = F.regexp_replace("path", r"part-\d+-(.+)-c\d+\.", "$1.")
    one_each = input_files(spark, [path]).groupBy(write).agg(F.min("path").alias("path")).select("path")
    with ThreadPool(8) as pool:
        return pool.map(lambda row: spark.read.parquet(row.path).schema, one_each.toLocalIterator())


# Inputs whose files all passed the schema check in this process, with their version.
_VALIDATED: set[tuple] = set()


def check_inputs(spark: SparkSession, base_dir: str, names: Sequence[str]) -> None:
    """Raise unless every file of the named inputs has the declared columns and types.

    Files that have not changed since they last passed are not opened again.
    """
    version = (base_dir, tuple(names), input_version(spark, base_dir, names))
    if version in _VALIDATED:
        return
    for name in names:
        for found in written_schemas(spark, table_path(base_dir, name)):
            check_schema(found, SCHEMAS[name], name)
    _VALIDATED.add(version)


def read_table(spark: SparkSession, base_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Scan one raw input with its declared schema, after a check of its files."""
    if validate:
        check_inputs(spark, base_dir, [name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def all_null(columns: list[str]) -> Column:
    """True when every listed column is null (a struct counts as one value)."""
    return reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNull() for c in columns])


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose every column is null; keeps repeated rows."""
    return df.where(~all_null(df.columns))


class Inputs:
    """Loaded raw inputs, empty rows dropped from all but business.

    Only the tables asked for are read; asking for another one is an error, so a
    job's inputs are explicit.
    """

    def __init__(self, frames: dict[str, DataFrame], raw: dict[str, DataFrame] | None = None):
        self._frames = dict(frames)
        self._raw = dict(raw or frames)

    def get(self, name: str) -> DataFrame:
        try:
            return self._frames[name]
        except KeyError:
            raise KeyError(f"input {name!r} was not loaded") from None

    def keyed(self, name: str, key: str = "business_id") -> DataFrame:
        """Rows of ``name`` whose ``key`` is not null.

        Equal to dropping entirely empty rows and then null keys (a row with a
        key is never empty), but the filter names only the key, so the scan
        reads just the columns a job uses; the empty-row test would make it
        read every column, long review text included.
        """
        self.get(name)
        return self._raw[name].where(F.col(key).isNotNull())

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    @property
    def names(self) -> list[str]:
        return list(self._frames)


def load_inputs(
    spark: SparkSession,
    base_dir: str,
    names: tuple[str, ...] = tuple(SCHEMAS),
    validate: bool = True,
) -> Inputs:
    """Read the named inputs with declared schemas and drop entirely empty rows."""
    if validate:
        check_inputs(spark, base_dir, names)
    frames, raw = {}, {}
    for name in names:
        df = read_table(spark, base_dir, name, validate=False)
        raw[name] = df
        frames[name] = df if name in KEEP_EMPTY_ROWS else drop_empty_rows(df)
    return Inputs(frames, raw)


def load_sources_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per input: rows kept, rows dropped as entirely empty, declared width.

    Every table is validated against its declared schema first.  The counts come
    from one aggregation per table (a single scan each), unioned into one result.
    """
    check_inputs(spark, base_dir, tuple(SCHEMAS))
    parts = []
    for name, schema in SCHEMAS.items():
        raw = read_table(spark, base_dir, name, validate=False)
        empty = F.lit(False) if name in KEEP_EMPTY_ROWS else all_null(raw.columns)
        parts.append(
            raw.agg(
                F.count_if(~empty).alias("n_rows"),
                F.count_if(empty).alias("n_dropped"),
            ).select(
                F.lit(name).alias("table"),
                "n_rows",
                "n_dropped",
                F.lit(len(schema.fields)).alias("n_columns"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def register_views(inputs: Inputs, prefix: str = "") -> None:
    """Expose the cleaned inputs to Spark SQL as session views."""
    for name in inputs.names:
        inputs.get(name).createOrReplaceTempView(f"{prefix}{name}")


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames registered as session views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def nest_flat_fields(df: DataFrame, name: str = "business") -> DataFrame:
    """Rebuild declared struct columns from flat dotted columns (``attributes.X``).

    Tables exported with flat keys carry one column per struct field, named
    with a literal dot.  Each declared struct absent from ``df`` is assembled
    from those columns (null when all of them are null); fields without a
    column read null.  Other columns keep their declared order.
    """
    declared = SCHEMAS[name]
    present = set(df.columns)
    cols = []
    for f in declared.fields:
        if f.name in present or not isinstance(f.dataType, StructType):
            cols.append(F.col(f"`{f.name}`") if f.name in present else F.lit(None).cast(f.dataType).alias(f.name))
            continue
        parts = [
            (F.col(f"`{f.name}.{sub.name}`") if f"{f.name}.{sub.name}" in present else F.lit(None))
            .cast(sub.dataType).alias(sub.name)
            for sub in f.dataType.fields
        ]
        any_set = reduce(lambda a, b: a | b, [p.isNotNull() for p in parts])
        cols.append(F.when(any_set, F.struct(*parts)).alias(f.name))
    return df.select(*cols)
