"""Streams fed file by file, stopped and restarted, must equal the batch jobs."""

import tempfile

from bizlens.plans import features, reports
from bizlens.plans.cohort import covid_status_clean
from bizlens.sources.schemas import SCHEMAS
from bizlens.sources.tables import load_inputs, read_table
from bizlens.streaming import alerts, events, rollups
from bizlens.streaming import features as stream_features
from bizlens.streaming.tables import ChangeLog


def _split(spark, base, name, parts, folder, only=None):
    """Write ``name`` as ``parts`` files in shuffled order (late rows arrive later)."""
    df = read_table(spark, base, name)
    chunks = df.randomSplit([1.0] * parts, seed=5)
    for i, c in enumerate(chunks):
        if only is None or i in only:
            c.coalesce(1).write.mode("overwrite").parquet(f"{folder}/src/{name}/part-{i:03d}")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rollup_stream_restarts_without_loss_or_double_count(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = f"{folder}/src/reviews", f"{folder}/out", f"{folder}/ckpt"
    _split(spark, odd, "reviews", 4, folder, only={0, 1})
    first = rollups.review_rollup_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    assert first.count() > 0
    # More files arrive; the restarted stream reads only those, from its checkpoint.
    _split(spark, odd, "reviews", 4, folder, only={2, 3})
    result = rollups.review_rollup_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    assert _same(result, features.review_features_job(spark, odd))


def test_status_and_report_streams_follow_late_replacements(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-")
    _split(spark, odd, "covid", 3, folder)
    status = rollups.covid_status_stream(spark, f"{folder}/src/covid", f"{folder}/o1", f"{folder}/c1", 1)
    assert _same(status, covid_status_clean(load_inputs(spark, odd, names=("covid",)).covid))
    business = load_inputs(spark, odd, names=("business",)).business
    report = stream_features.adoption_report_stream(
        spark, f"{folder}/src/covid", business, f"{folder}/o2", f"{folder}/c2", 1
    )
    assert _same(report, reports.adoption_report_job(spark, odd))


def test_feature_table_stream_equals_batch(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-")
    for n in ("checkin", "reviews", "tip", "covid"):
        _split(spark, odd, n, 2, folder)
    sources = {n: f"{folder}/src/{n}" for n in ("checkin", "reviews", "tip", "covid")}
    business = load_inputs(spark, odd, names=("business",)).business
    got = stream_features.feature_table_stream(spark, sources, business, f"{folder}/o", f"{folder}/c", 1)
    assert _same(got, features.feature_table_job(spark, odd))


def test_dedup_streams(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-")
    _split(spark, odd, "reviews", 3, folder)
    _split(spark, odd, "tip", 3, folder)
    got = events.review_stream_dedup(spark, f"{folder}/src/reviews", f"{folder}/o1", f"{folder}/c1", 1)
    reviews = load_inputs(spark, odd, names=("reviews",)).reviews
    # Copies of a review id are identical rows, so distinct rows are the expected output.
    assert _same(got, reviews.where("review_id IS NOT NULL").distinct())
    assert got.count() == got.select("review_id").distinct().count()
    tips = events.tip_stream_dedup(spark, f"{folder}/src/tip", f"{folder}/o2", f"{folder}/c2", 1)
    assert _same(tips, load_inputs(spark, odd, names=("tip",)).tip.distinct())


def test_daily_counts_stream_counts_late_rows(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-")
    _split(spark, odd, "reviews", 3, folder)
    got = events.daily_review_counts_stream(spark, f"{folder}/src/reviews", f"{folder}/o", f"{folder}/c", 1)
    want = events.daily_review_counts(load_inputs(spark, odd, names=("reviews",)).reviews)
    assert _same(got, want)


def test_change_log_compaction_keeps_the_current_table(spark, odd):
    from bizlens.streaming.tables import ChangeLog

    folder = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = f"{folder}/src/tip", f"{folder}/out", f"{folder}/ckpt"
    _split(spark, odd, "tip", 4, folder, only={0, 1})
    rollups.tip_rollup_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    log = ChangeLog(out, ["business_id"])
    before = log.current(spark)
    before_rows = sorted(tuple(r) for r in before.collect())
    log.compact(spark)
    assert sorted(tuple(r) for r in log.current(spark).collect()) == before_rows
    _split(spark, odd, "tip", 4, folder, only={2, 3})
    result = rollups.tip_rollup_stream(spark, src, out, ckpt, max_files_per_trigger=1)
    assert _same(result, features.tip_features_job(spark, odd))


def _log_plan(spark, tmp_path, capsys, read):
    """The plan of reading a log that is too large to be broadcast."""
    log = ChangeLog(f"{tmp_path}/log", ["id"])
    log.append(spark.range(9).selectExpr("id", "id AS n"), 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        read(log).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    return capsys.readouterr().out


def test_rows_of_a_batch_do_not_meet_in_one_task(spark, tmp_path, capsys):
    plan = _log_plan(spark, tmp_path, capsys, lambda log: log.all_rows(spark))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_latest_rows_of_a_log_do_not_meet_in_one_task(spark, tmp_path, capsys):
    plan = _log_plan(spark, tmp_path, capsys, lambda log: log.current(spark, before=1))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_stream_jobs_match_sql(spark, odd):
    from sqlcheck import assert_same_rows, duck

    from bizlens.plans import activity_sql

    for job, sql in (
        (events.daily_review_counts_stream_job, activity_sql.DAILY_REVIEW_COUNTS_SQL),
        (events.review_stream_dedup_job, activity_sql.REVIEW_STREAM_DEDUP_SQL),
        (events.tip_stream_dedup_job, activity_sql.TIP_STREAM_DEDUP_SQL),
    ):
        assert_same_rows(job(spark, odd), duck(odd, sql))


def test_watermarked_windows_emit_each_day_once(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-")
    _split(spark, odd, "reviews", 4, folder)
    got = events.review_windows_with_watermark(
        spark, f"{folder}/src/reviews", f"{folder}/o", f"{folder}/c", max_files_per_trigger=1
    )
    rows = got.collect()
    keys = [(r.business_id, r.day) for r in rows]
    assert len(keys) == len(set(keys))
    full = {(r.business_id, r.day): r.n_reviews for r in events.daily_review_counts(
        load_inputs(spark, odd, names=("reviews",)).reviews).collect()}
    assert rows and all(r.n_reviews <= full[(r.business_id, r.day)] for r in rows)


def test_dedup_stream_restart_with_copies_arriving_later(spark, odd):
    folder = tempfile.mkdtemp(prefix="stream-")
    src, out, ckpt = f"{folder}/src/tip", f"{folder}/o", f"{folder}/c"
    tips = read_table(spark, odd, "tip")
    tips.coalesce(1).write.parquet(f"{src}/part-first")
    first = events.tip_stream_dedup(spark, src, out, ckpt, max_files_per_trigger=1)
    n_first = first.count()
    # The whole table arrives again after a stop: every row is a copy by now.
    tips.coalesce(2).write.parquet(f"{src}/part-again")
    again = events.tip_stream_dedup(spark, src, out, ckpt, max_files_per_trigger=1)
    assert again.count() == n_first
    assert _same(again, load_inputs(spark, odd, names=("tip",)).tip.distinct())


def test_report_stream_moves_counts_when_a_kept_row_is_replaced(spark):
    from bizlens.sources.schemas import ATTRIBUTE_FIELDS, BUSINESS, COVID, HOURS_FIELDS

    def biz(bid, state):
        attrs = tuple("False" if f in ("RestaurantsDelivery", "RestaurantsTakeOut") else None for f in ATTRIBUTE_FIELDS)
        return (bid, "n", "a", "c", state, "0", 0.0, 0.0, 1.0, 1, 1, attrs, None, tuple(None for _ in HOURS_FIELDS))

    # Made-up rows for the test.
    business = spark.createDataFrame([biz("a", "S1"), biz("b", "S1"), biz("c", "S2")], BUSINESS)
    folder = tempfile.mkdtemp(prefix="stream-")
    first = [("a", "x", "FALSE", None, None, None, None, None, None),
             ("b", "x", "TRUE", None, None, None, None, None, None),
             ("c", "x", "TRUE", None, None, None, None, None, None)]
    spark.createDataFrame(first, COVID).coalesce(1).write.parquet(f"{folder}/src/p1")
    out, ckpt = f"{folder}/o", f"{folder}/c"
    r1 = stream_features.adoption_report_stream(spark, f"{folder}/src", business, out, ckpt, 1)
    assert sorted((r.state, r.n_new, r.n_all) for r in r1.collect()) == [("S1", 1, 2), ("S2", 1, 1)]
    # A row for "a" that sorts first ("a" < "x" in highlights) arrives later and flips its label;
    # a row for "c" that sorts last changes nothing.
    later = [("a", "a", "TRUE", None, None, None, None, None, None),
             ("c", "z", "FALSE", None, None, None, None, None, None)]
    spark.createDataFrame(later, COVID).coalesce(1).write.parquet(f"{folder}/src/p2")
    r2 = stream_features.adoption_report_stream(spark, f"{folder}/src", business, out, ckpt, 1)
    assert sorted((r.state, r.n_new, r.n_all, r.rank) for r in r2.collect()) == [("S1", 2, 2, 1), ("S2", 1, 1, 2)]


def test_report_stream_with_compaction_every_batch(spark, odd, monkeypatch):
    monkeypatch.setattr(stream_features, "COMPACT_EVERY", 1)
    folder = tempfile.mkdtemp(prefix="stream-")
    _split(spark, odd, "covid", 3, folder)
    business = load_inputs(spark, odd, names=("business",)).business
    report = stream_features.adoption_report_stream(
        spark, f"{folder}/src/covid", business, f"{folder}/o", f"{folder}/c", 1
    )
    assert _same(report, reports.adoption_report_job(spark, odd))


def test_feature_table_stream_with_compaction_every_batch(spark, odd, monkeypatch):
    from bizlens.streaming import tables

    monkeypatch.setattr(tables, "COMPACT_EVERY", 1)
    folder = tempfile.mkdtemp(prefix="stream-")
    for n in ("checkin", "reviews", "tip", "covid"):
        _split(spark, odd, n, 2, folder)
    sources = {n: f"{folder}/src/{n}" for n in ("checkin", "reviews", "tip", "covid")}
    business = load_inputs(spark, odd, names=("business",)).business
    got = stream_features.feature_table_stream(spark, sources, business, f"{folder}/o", f"{folder}/c", 1)
    assert _same(got, features.feature_table_job(spark, odd))


def test_a_late_event_withdraws_an_alert(spark, tmp_path):
    sources = {name: f"{tmp_path}/{name}" for name in alerts.EVENT_TABLES}
    for name, path in sources.items():
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(path)

    def run():
        found = alerts.silence_alerts_stream(spark, sources, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        return {(str(r.last_active), str(r.resumed), r.days_silent, r.n_active_days) for r in found.collect()}

    def arrive(*dates):
        rows = [("b", f"{d} 10:00:00") for d in dates]
        spark.createDataFrame(rows, SCHEMAS["checkin"]).coalesce(1).write.mode("append").parquet(sources["checkin"])

    arrive(*[f"2020-12-{d:02}" for d in range(1, 13)])
    assert run() == {("2020-12-12", "None", 124, 12)}
    arrive("2021-04-01", "2020-12-12")
    assert run() == {("2020-12-12", "2021-04-01", 110, 12)}
    arrive("2021-02-05")
    assert run() == set()
