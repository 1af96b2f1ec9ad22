"""The nightly refresh: rebuild and publish the feature table and state reports.

Outputs are published atomically per run.  Each attempt writes every output to
a new folder ``<out>/<output>/run=<run_id>/attempt=<time>-<uuid>``, and only
after every output is complete is the attempt's manifest written to
``<out>/_manifests/run=<run_id>/attempt=...``.  Readers resolve outputs through
the newest manifest, so they never see a partial output; a run stopped
part-way leaves an unreferenced folder and is simply started again, without
duplicates and without deleting anything.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.operators.encoding import collect_levels, indicator_name, storable_names, wide_indicators
from bizlens.plans.cohort import ENCODED_COLUMNS, business_cohort, covid_status_clean, labelled_cohort
from bizlens.plans.encoding import attribute_levels
from bizlens.plans.features import AS_OF, FEATURE_TABLE_COLUMNS, encoded_feature_table
from bizlens.plans.reports import adoption_report, state_review_totals
from bizlens.session import job_folder
from bizlens.sources.tables import load_inputs

OUTPUTS = ("feature_table", "adoption_report", "state_review_totals")


def with_indicators(table: DataFrame, business: DataFrame) -> DataFrame:
    """The encoded feature ``table`` with one 0/1 column per cohort attribute level,
    named ``attribute_level``, in place of the encoded columns and after
    ``num_of_categories`` (see ``storable_names``)."""
    pairs = collect_levels(attribute_levels(business_cohort(business)), ENCODED_COLUMNS)
    names = storable_names([indicator_name(a, lv) for a, lv in pairs])
    indicators = [c.alias(n) for c, n in zip(wide_indicators(table, pairs), names)]
    head = FEATURE_TABLE_COLUMNS[:-1]
    return table.select(*[F.col(c) for c in head], *indicators, F.col("label"))


def feature_table_with_indicators(inputs, as_of: str = AS_OF) -> DataFrame:
    """The feature table rebuilt from ``inputs``, with its indicator block."""
    return with_indicators(encoded_feature_table(inputs, as_of), inputs.business)


def default_run_id(base_dir: str, as_of: str = AS_OF) -> str:
    """A run id fixed by the as-of date and the input folder, so reruns reuse it."""
    digest = hashlib.sha1(base_dir.encode()).hexdigest()[:10]
    return f"{as_of.replace('-', '')}-{digest}"


def nightly_refresh(spark: SparkSession, base_dir: str, out_dir: str, run_id: str | None = None) -> DataFrame:
    """Validate inputs, rebuild the three outputs, publish them; one row per output."""
    run_id = run_id or default_run_id(base_dir)
    out_dir = out_dir.rstrip("/")
    inputs = load_inputs(spark, base_dir)  # checks every input's footer against its schema
    # Both state reports read the labelled members: build them once for the run.
    members = labelled_cohort(business_cohort(inputs.business), covid_status_clean(inputs.keyed("covid"))).join(
        inputs.business.select("business_id", "review_count"), "business_id"
    ).persist()
    results = {
        "feature_table": feature_table_with_indicators(inputs),
        "adoption_report": adoption_report(members),
        "state_review_totals": state_review_totals(members),
    }
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    manifest = []
    for name in OUTPUTS:
        path = f"{out_dir}/{name}/run={run_id}/attempt={attempt}"
        results[name].write.parquet(path)
        manifest.append((name, path, spark.read.parquet(path).count()))
    members.unpersist()
    spark.createDataFrame(manifest, "output string, path string, n_rows bigint").coalesce(1).write.json(
        f"{out_dir}/_manifests/run={run_id}/attempt={attempt}"
    )
    return spark.createDataFrame([(n, c) for n, _, c in manifest], "output string, n_rows bigint")


def read_published(spark: SparkSession, out_dir: str, output: str) -> DataFrame:
    """The newest published version of ``output``."""
    root = f"{out_dir.rstrip('/')}/_manifests"
    manifests = spark.read.option("basePath", root).json(root)
    latest = (
        manifests.where(F.col("output") == output)
        .orderBy(F.col("attempt").cast("string").desc())
        .first()
    )
    return spark.read.parquet(latest["path"])


def published_folder(spark: SparkSession, base_dir: str) -> str:
    """Where ``nightly_refresh_job`` publishes the outputs of ``base_dir``, run after run."""
    return job_folder(spark, "nightly_refresh", base_dir)


def nightly_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the feature table and state reports and publish them over the last ones.

    ``read_published`` with ``published_folder`` always finds the newest.
    """
    return nightly_refresh(spark, base_dir, published_folder(spark, base_dir))
