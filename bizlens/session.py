"""Session construction and shared storage locations.

Jobs that persist intermediate or final tables (streams, refreshes, quarantines)
write below the folder the cluster names in ``spark.checkpoint.dir``.  That folder
is shared storage on a cluster; the library only picks its own folder when the
setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import contextlib
import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    app_name: str = "bizlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time and splits skewed join partitions; the session time zone is pinned to
    UTC so timestamp handling never depends on the host.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def observing_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark``, for jobs that observe metrics.

    Spark cannot serialize a session that has observed any, and a fitted forest holds the
    session it was fitted in.  Observing in a session of its own leaves ``spark`` as it was.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.get(key, None) != value:
            # Settings of the whole application are shared already and cannot be set again.
            with contextlib.suppress(AnalysisException):
                own.conf.set(key, value)
    return own


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``, else the folder set with ``setCheckpointDir``.
    When there is neither and Spark runs locally, a folder is created and registered
    once per session; on a cluster that is an error, because a machine-local folder
    is not visible to executors and does not survive their loss.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "before running jobs that persist tables"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bizlens-"))
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/bizlens/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder of ``job`` over the given input paths: the same on every call."""
    digest = hashlib.sha256("\n".join(inputs).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/bizlens/{job}/{digest}"


def write_result(df, job: str, name: str = "result"):
    """Write a job's result below the checkpoint root and return the written table."""
    spark = df.sparkSession
    path = f"{run_folder(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)
