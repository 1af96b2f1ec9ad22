"""Ingest of raw JSON Lines exports into typed columnar tables.

Each export is read with its table's declared schema (no inference pass).  The
business export may name attribute and hours fields either as nested objects
(``"attributes": {"Alcohol": ...}``) or as flat dotted keys
(``"attributes.Alcohol": ...``); both are read into the declared nested
structs.  Lines that are not JSON objects or whose values do not fit the
declared types, or that go on after the object, are written, as raw text, to a
quarantine folder instead of the table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from bizlens.session import observing_session
from bizlens.sources.schemas import SCHEMAS
from bizlens.sources.tables import table_path

CORRUPT = "_corrupt_record"
# Lines fall into this many buckets by their hash, so that few are parsed twice to find the bad ones.
LINE_BUCKETS = 1024


def _parsed_type(declared: DataType) -> DataType:
    """Text is parsed as a variant, which remembers whether the value was a string."""
    if isinstance(declared, StructType):
        return StructType([StructField(f.name, _parsed_type(f.dataType)) for f in declared.fields])
    return VariantType() if isinstance(declared, StringType) else declared


def parsing_schema(name: str) -> StructType:
    """Declared fields, flat dotted aliases of struct fields and the corrupt column."""
    fields = []
    for f in SCHEMAS[name].fields:
        fields.append(StructField(f.name, _parsed_type(f.dataType)))
        if isinstance(f.dataType, StructType):
            fields += [StructField(f"{f.name}.{sub.name}", _parsed_type(sub.dataType)) for sub in f.dataType.fields]
    return StructType([*fields, StructField(CORRUPT, StringType())])


def _variants(value: Column, kind: StructType) -> list[Column]:
    """Every variant in a parsed struct, nested ones included."""
    found = []
    for f in kind.fields:
        if isinstance(f.dataType, VariantType):
            found.append(value.getField(f.name))
        elif isinstance(f.dataType, StructType):
            found += _variants(value.getField(f.name), f.dataType)
    return found


def _typed(value: Column, declared: DataType) -> Column:
    return F.variant_get(value, "$", "string") if isinstance(declared, StringType) else value


def _declared_column(row: Column, field: StructField) -> Column:
    """One declared column; a struct comes from its object, else from flat dotted keys."""
    if not isinstance(field.dataType, StructType):
        return _typed(row.getField(field.name), field.dataType).alias(field.name)
    subs = field.dataType.fields
    nested = row.getField(field.name)
    flat = [_typed(row.getField(f"{field.name}.{s.name}"), s.dataType) for s in subs]
    any_flat = reduce(lambda a, b: a | b, [c.isNotNull() for c in flat])
    return F.when(
        nested.isNotNull(), F.struct(*[_typed(nested.getField(s.name), s.dataType).alias(s.name) for s in subs])
    ).when(any_flat, F.struct(*[c.alias(s.name) for c, s in zip(flat, subs)])).alias(field.name)


def _is_one_value(line: Column) -> Column:
    """True when a line is a single JSON value and nothing follows it.

    A parser stops at the end of the first value.  Set in brackets or braces, the line
    has to go on as a list or an object would, and no text can pass for both.
    """
    listed = F.json_array_length(F.concat(F.lit("["), line, F.lit("]")))
    named = F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit("}")))
    return F.coalesce((listed == 1) & named.isNotNull(), F.lit(False))


def _line_bucket() -> Column:
    return F.pmod(F.hash("line"), F.lit(LINE_BUCKETS))


def _lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).where(F.trim("value") != "").select(F.col("value").alias("line"))


def parse_export(spark: SparkSession, path: str, name: str, buckets: list[int] | None = None) -> DataFrame:
    """``line``, the parsed ``row`` and whether it ``fits``, for every line that is not blank.

    With ``buckets``, the lines of other buckets are left out before they are parsed.

    A line fits when it is one JSON object and nothing else, and its values have the declared
    types; numbers, booleans and objects are not text.
    """
    schema = parsing_schema(name)
    parsed_line = F.from_json("line", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    # Generated, not selected: Spark would parse a line again wherever a selected row is used.
    lines = _lines(spark, path) if buckets is None else _lines(spark, path).where(_line_bucket().isin(buckets))
    parsed = lines.select("line", F.explode(F.array(parsed_line)).alias("row"))
    row = F.col("row")
    not_text = F.exists(
        F.array(*_variants(row, schema)), lambda v: ~F.schema_of_variant(v).isin("STRING", "VOID"))
    return parsed.select(
        "line", "row",
        (row.getField(CORRUPT).isNull() & ~F.coalesce(not_text, F.lit(False)) & _is_one_value(F.col("line"))).alias("fits"))


def ingest_exports(spark: SparkSession, exports: dict[str, str], out_dir: str) -> DataFrame:
    """Store every export as ``out_dir/<name>.parquet``; quarantine bad lines.

    The other jobs can take ``out_dir`` as their input folder.  It must not hold these
    tables yet: nothing is overwritten.  Returns one row per table: stored rows,
    quarantined lines, declared width.
    """
    rows, observing = [], observing_session(spark)
    for name, path in exports.items():
        declared = SCHEMAS[name].fields
        parsed, seen = parse_export(observing, path, name), Observation()
        # Counted on the way to the table, so that neither the export nor the table is read again for it.
        parsed.observe(
            seen,
            F.count_if("fits").alias("good"),
            F.count_if(~F.col("fits")).alias("bad"),
            F.collect_set(F.when(~F.col("fits"), _line_bucket())).alias("bad_buckets"),
        ).where("fits").select(*[_declared_column(F.col("row"), f) for f in declared]).write.parquet(table_path(out_dir, name))
        found = seen.get
        if found["bad"]:
            suspects = parse_export(spark, path, name, found["bad_buckets"])
            suspects.where("NOT fits").select("line").write.text(f"{out_dir.rstrip('/')}/_quarantine/{name}")
        rows.append((name, found["good"], found["bad"], len(declared)))
    return spark.createDataFrame(rows, "table string, n_rows bigint, n_bad bigint, n_columns int")
