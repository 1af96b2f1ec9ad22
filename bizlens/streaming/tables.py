"""Output tables of streaming jobs and the runner that drives them.

Spark has no transactional upsert sink without an extra table format, so an
upserted table is kept as a change log: every micro-batch writes the rows it
changed to a new folder ``batch=<id>/attempt=<time>-<uuid>``.  A replayed batch
(after a failure between writing and committing the checkpoint) recomputes the
same rows from the same source offsets and state into a newer attempt folder;
readers use only the latest attempt of each batch, so no row is lost or
doubled and nothing is ever deleted.  Readers then take, per key, the row of
the highest batch: an aggregation that scales with the table, and that a
periodic compaction can fold into a single snapshot.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from bizlens.sources.schemas import SCHEMAS
from bizlens.session import job_folder
from bizlens.sources.tables import drop_empty_rows, input_files

BatchFn = Callable[[DataFrame, int], DataFrame | None]

# Suffix of attempt folders that hold a full snapshot rather than changed rows.
_SNAPSHOT = "-snapshot"


def stream_table(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read input ``name`` as a stream of Parquet files at ``path``.

    ``path`` is a folder that files keep arriving in (subfolders included), or
    a single file.  The
    declared schema is required (no inference); entirely empty rows are dropped
    as in the batch jobs.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return drop_empty_rows(reader.parquet(exact_glob(path)))


def exact_glob(path: str) -> str:
    """``path`` as a glob pattern matching only itself.

    The file source treats a plain path as the partition base folder, which
    must be a folder; a glob lifts that requirement, so a single file works as
    well as a folder of arriving files.  Paths that already hold glob
    characters are used as given.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def stream_folder(spark: SparkSession, job: str, *sources: str) -> str:
    """The folder for a stream job's output and checkpoint, the same on every call.

    So a later call goes on where the last one stopped.  A source that is a single file
    cannot grow, only be replaced; a replaced file gets a new folder and starts afresh.
    """
    names = [s.rstrip("/").rsplit("/", 1)[-1] for s in sources]
    single = input_files(spark, sources).where(F.element_at(F.split("path", "/"), -1).isin(names))
    versions = single.select(F.concat_ws(" ", "path", "length", F.unix_micros("modificationTime"))).collect()
    return job_folder(spark, job, *sources, *sorted(v[0] for v in versions))


class ChangeLog:
    """An upserted table stored as per-batch change folders."""

    def __init__(self, path: str, key: Sequence[str], schema: StructType | None = None):
        self.path = path.rstrip("/")
        self.key = list(key)
        self.schema = schema

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's changed rows (idempotent for a replayed batch)."""
        if self.schema is None:
            self.schema = rows.schema
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(f"{self.path}/batch={batch_id}/attempt={attempt}")

    def _all(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        try:
            df = spark.read.option("basePath", self.path).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None  # no batch has been written yet
            raise
        if before is not None:
            df = df.where(F.col("batch") < before)
        df = df.withColumn("attempt", F.col("attempt").cast("string"))
        latest = df.groupBy("batch").agg(F.max("attempt").alias("attempt"))
        # The newest snapshot holds every key as of its batch: older batches are skipped.
        floor = latest.where(F.col("attempt").endswith(_SNAPSHOT)).agg(F.max("batch")).first()[0]
        if floor is not None:
            latest = latest.where(F.col("batch") >= floor)
        # One row per batch.  Joined by key, all rows of a batch would meet in a single task.
        return df.join(F.broadcast(latest), ["batch", "attempt"], "left_semi").drop("attempt")

    def batch_rows(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows written by one batch (its latest attempt)."""
        df = self._all(spark, before=batch_id + 1)
        if df is None:
            return spark.createDataFrame([], self.schema)
        return df.where(F.col("batch") == batch_id).drop("batch")

    def all_rows(self, spark: SparkSession) -> DataFrame:
        """Every row written, one attempt per batch (for append-only logs)."""
        df = self._all(spark)
        if df is None:
            return spark.createDataFrame([], self.schema)
        return df.drop("batch")

    def compact(self, spark: SparkSession) -> None:
        """Write the current table as a snapshot of the latest batch.

        The snapshot is a newer attempt of that batch holding every key, so
        readers use it and skip all earlier batch folders.  Nothing is deleted;
        older folders can be expired by the storage's retention.
        """
        df = self._all(spark)
        if df is None:
            return
        top = df.agg(F.max("batch")).first()[0]
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}{_SNAPSHOT}"
        self.current(spark).write.parquet(f"{self.path}/batch={top}/attempt={attempt}")

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest row of every key (as of batches below ``before`` if given)."""
        df = self._all(spark, before)
        if df is None:
            return spark.createDataFrame([], self.schema)
        cols = [c for c in df.columns if c != "batch"]
        row = F.struct(*[F.col(f"`{c}`") for c in cols if c not in self.key])
        latest = df.groupBy(*self.key).agg(F.max_by(row, F.col("batch")).alias("_row"))
        return latest.select(*self.key, "_row.*").select(*cols)

    def last_batch(self, spark: SparkSession) -> DataFrame:
        """All rows written by the most recent batch (for wholly replaced tables)."""
        df = self._all(spark)
        if df is None:
            return spark.createDataFrame([], self.schema)
        top = df.agg(F.max("batch")).first()[0]
        return df.where(F.col("batch") == top).drop("batch")


COMPACT_EVERY = 100


def upsert_into(
    log: ChangeLog, transform: BatchFn | None = None, compact_every: int | None = -1
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's (transformed) rows to ``log``.

    Every ``compact_every`` batches (default ``COMPACT_EVERY``, read when a
    batch runs; ``None`` never) the log is compacted, so reads stay bounded by
    the table size rather than the stream's age.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        if out is not None:
            log.append(out, batch_id)
            every = COMPACT_EVERY if compact_every == -1 else compact_every
            if every and (batch_id + 1) % every == 0:
                log.compact(batch.sparkSession)

    return write


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``.

    Running again with the same checkpoint resumes after the last committed
    batch, so a stopped job restarts without losing or re-counting rows.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()
