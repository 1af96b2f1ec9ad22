"""Inputs that change, part files that disagree, raw exports and wide encodings."""

import json

import pytest
from pyspark.sql import functions as F

from bizlens.ml.prepare import assemble
from bizlens.plans import features, modeling
from bizlens.session import observing_session
from bizlens.sources.json_ingest import ingest_exports, parse_export
from bizlens.sources.schemas import CHECKIN, REVIEWS
from bizlens.sources.tables import SchemaMismatch, load_inputs, read_table
from bizlens.streaming.events import review_windows_with_watermark
from bizlens.streaming.rollups import checkin_rollup_stream_job


def test_replaced_files_give_a_new_feature_table(spark, sf001, tmp_path):
    base = str(tmp_path)
    for name in features.FEATURE_INPUTS:
        read_table(spark, sf001, name).write.parquet(f"{base}/{name}.parquet")
    before = features.feature_table_job(spark, base).count()
    gone = features.feature_table_job(spark, base).agg(F.min("business_id")).first()[0]
    read_table(spark, sf001, "covid").where(F.col("business_id") != gone).write.mode("overwrite").parquet(
        f"{base}/covid.parquet")
    after = features.feature_table_job(spark, base)
    assert after.count() == before - 1 and after.where(F.col("business_id") == gone).count() == 0
    assert modeling.assemble_features_job(spark, base).where(F.col("business_id") == gone).count() == 0


@pytest.mark.parametrize("odd_part", ["business_id", "business_id, 2019 AS date"])
def test_every_part_file_is_checked(spark, tmp_path, odd_part):
    path = f"{tmp_path}/checkin.parquet"
    rows = spark.createDataFrame([("a", "2020-01-01 00:00:00")], CHECKIN).coalesce(1)
    rows.write.parquet(path)
    assert read_table(spark, str(tmp_path), "checkin").count() == 1
    rows.selectExpr(*odd_part.split(", ")).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "checkin")


def test_exports_keep_text_and_reject_other_types(spark, tmp_path):
    # Made-up lines for the test: good, blank, an array, numbers and objects as text, a broken one.
    good = [{"business_id": "a", "date": " é\n\"x\" "}, {"business_id": "b"}, {"business_id": "", "date": None}]
    bad = ['[{"business_id": "c"}]', '{"business_id": 5}', '{"business_id": "d", "date": {"y": 1}}', '{"business_id"', "7",
           '{"business_id": "e"} {"business_id": "f"}', '{"business_id": "g"}, {}', '{"business_id": "h"} and more',
           '{"business_id": "i"}]', '{"business_id": "j"}}', '{"business_id": "k"}] []', '{"business_id": "l"}, "m": {}']
    export = tmp_path / "checkin.json"
    export.write_text("\n".join([*map(json.dumps, good), "", *bad]))
    report = ingest_exports(spark, {"checkin": str(export)}, f"{tmp_path}/out").first()
    assert (report.n_rows, report.n_bad) == (len(good), len(bad))
    stored = {(r.business_id, r.date) for r in read_table(spark, f"{tmp_path}/out", "checkin").collect()}
    assert stored == {(g["business_id"], g.get("date")) for g in good}
    kept = {r.value for r in spark.read.text(f"{tmp_path}/out/_quarantine/checkin").collect()}
    assert kept == set(bad)


def test_each_line_is_parsed_once(spark, tmp_path, capsys):
    (tmp_path / "business.json").write_text('{"business_id": "a", "attributes": {"WiFi": "no"}}')
    parse_export(spark, f"{tmp_path}/business.json", "business").where("fits").select("row.*").explain()
    assert capsys.readouterr().out.count("from_json") == 1


def test_only_lines_in_the_buckets_of_bad_ones_are_parsed_again(spark, tmp_path, capsys):
    # Made-up lines for the test: one in ten is cut off, and some of those come twice.
    lines = [f'{{"business_id": "{i}"' + "}" * (i % 10 > 0) for i in range(2000)]
    (tmp_path / "checkin.json").write_text("\n".join(lines + lines[:50]))
    bad = sorted(x for x in lines + lines[:50] if not x.endswith("}"))
    assert ingest_exports(spark, {"checkin": f"{tmp_path}/checkin.json"}, f"{tmp_path}/out").first().n_bad == len(bad)
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/out/_quarantine/checkin").collect()) == bad
    some = parse_export(spark, f"{tmp_path}/checkin.json", "checkin", [1, 2, 3])
    assert 0 < some.count() < 50
    some.explain()
    plan = capsys.readouterr().out
    assert plan.index("Generate explode") < plan.index("hash(value")


def test_an_export_without_bad_lines_is_read_once(spark, tmp_path):
    (tmp_path / "checkin.json").write_text('{"business_id": "a"}\n\n{"business_id": "b"}\n')
    (tmp_path / "tip.json").write_text("")
    spark.sparkContext.setJobGroup(str(tmp_path), "ingest")
    try:
        report = ingest_exports(
            spark, {n: f"{tmp_path}/{n}.json" for n in ("checkin", "tip")}, f"{tmp_path}/out")
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(str(tmp_path))
    finally:
        spark.sparkContext._jsc.clearJobGroup()
    assert len(jobs) <= 2
    assert [(r.table, r.n_rows, r.n_bad) for r in report.collect()] == [("checkin", 2, 0), ("tip", 0, 0)]


def test_an_ingest_leaves_the_session_serializable(spark, tmp_path):
    # Fitted forests hold their session and are sent to the executors with it.
    (tmp_path / "checkin.json").write_text('{"business_id": "a"}')
    ingest_exports(spark, {"checkin": f"{tmp_path}/checkin.json"}, f"{tmp_path}/out")
    java = spark.sparkContext._jvm.java.io
    java.ObjectOutputStream(java.ByteArrayOutputStream()).writeObject(spark._jsparkSession)


def test_observing_keeps_the_settings_of_the_session(spark):
    spark.conf.set("spark.sql.parquet.compression.codec", "gzip")
    type(spark).builder.config("spark.ui.showConsoleProgress", "true").getOrCreate()
    try:
        own = observing_session(spark)
        assert own.conf.get("spark.sql.parquet.compression.codec") == "gzip"
        own.conf.set("spark.sql.parquet.compression.codec", "zstd")
        assert spark.conf.get("spark.sql.parquet.compression.codec") == "gzip"
    finally:
        spark.conf.unset("spark.sql.parquet.compression.codec")


def test_inputs_are_read_by_any_address_that_spark_knows(spark, sf0001):
    # A view of the local disk: only Spark's readers resolve this kind of address.
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.tests.link./data", f"file://{sf0001}")
    base = "viewfs://tests/data"
    assert read_table(spark, base, "checkin").count() == read_table(spark, sf0001, "checkin").count()


def test_nested_and_flat_business_exports_agree(spark, tmp_path):
    # Made-up businesses for the test.
    (tmp_path / "nested.json").write_text('{"business_id": "a", "stars": 4, "attributes": {"WiFi": "no"}}')
    (tmp_path / "flat.json").write_text('{"business_id": "a", "stars": 4, "attributes.WiFi": "no"}')
    tables = []
    for form in ("nested", "flat"):
        ingest_exports(spark, {"business": f"{tmp_path}/{form}.json"}, f"{tmp_path}/{form}")
        tables.append(read_table(spark, f"{tmp_path}/{form}", "business").collect())
    assert tables[0] == tables[1]
    assert (tables[0][0].attributes.WiFi, tables[0][0].stars, tables[0][0].hours) == ("no", 4.0, None)


def test_vectors_have_no_limit_on_levels(spark):
    width = 12_000
    slots = spark.range(width).select(
        F.lit("c").alias("attribute"), F.col("id").cast("string").alias("level"), F.col("id").cast("int").alias("slot"))
    rows = spark.createDataFrame(
        [("a", 1.5, "0", 1), ("b", 2.5, "11999", 0), ("n", 3.5, "new", 0)], "k string, x double, c string, label int")
    got = {r.k: r.features for r in assemble(rows, "k", ["x"], ["c"], slots, width).collect()}
    assert got["a"] == [1.5, 1.0] + [0.0] * (width - 1)
    assert got["b"] == [2.5] + [0.0] * (width - 1) + [1.0]
    assert got["n"] == [3.5] + [0.0] * width


def test_stored_model_scores_businesses_with_unknown_levels(spark, sf001):
    data = modeling.modeling_data(spark, sf001)
    scores = modeling.score_businesses_job(spark, sf001)
    known = modeling.boosted_trees_eval_job(spark, sf001).select("business_id", "prediction", "probability")
    assert known.exceptAll(scores.select(*known.columns)).count() == 0
    assert scores.where("has_status").count() == data.assembled.count() < scores.count()
    rows = features.scoring_rows(load_inputs(spark, sf001, names=features.FEATURE_INPUTS))
    unseen = rows.withColumn("Alcohol", F.lit("unheard of")).withColumn("count_tip", F.lit(10**6))
    assert modeling.score_businesses(spark, data.folder, "boosted_trees", unseen).count() == scores.count()


def test_stream_job_goes_on_with_files_that_arrive(spark, tmp_path):
    path = f"{tmp_path}/checkin.parquet"
    row = spark.createDataFrame([("a", "2020-01-01 00:00:00")], CHECKIN).coalesce(1)
    row.write.parquet(path)
    counts = []
    for _ in range(2):
        counts.append([r.count_checkin for r in checkin_rollup_stream_job(spark, str(tmp_path)).collect()])
        row.write.mode("append").parquet(path)
    assert counts == [[1], [2]]
    assert len(list(tmp_path.glob("checkin.parquet/*.parquet"))) == 3


def test_rows_behind_the_watermark_are_dropped(spark, tmp_path):
    path = f"{tmp_path}/reviews"
    # A micro-batch judges its rows by the watermark that held in the one before it.
    for day in ("2020-01-10", "2020-01-10", "2020-01-01", "2020-01-20"):
        spark.createDataFrame([(day, "u", "b", 4.0, 0, 0, 0, "t", f"{day} 12:00:00")], REVIEWS).coalesce(1).write.mode(
            "append").parquet(path)
    windows = review_windows_with_watermark(
        spark, path, f"{tmp_path}/out", f"{tmp_path}/checkpoint", max_files_per_trigger=1)
    assert [(str(r.day), r.n_reviews) for r in windows.collect()] == [("2020-01-10", 2)]
