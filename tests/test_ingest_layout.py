import json

from pyspark.sql import functions as F

from tickflow import schemas, session
from tickflow.plans import enrichment, ingest, inputs, layout
from tickflow.sources import tables
from tests.compare import rows_of_spark

COLUMNS = schemas.ENRICHED_COLUMNS


def test_ingest_lines_are_stamped_bodies(spark, root):
    log = {r["response_id"]: r for r in ingest.run_ingest_price_responses(spark, root).collect()}
    answers = tables.responses(spark.read.parquet(f"{root}/price_responses.parquet")).collect()
    accepted = 0
    for a in answers:
        try:
            body = json.loads(a["body"]) if a["body"] else None
        except ValueError:
            body = None
        ok = isinstance(body, dict) and "error" not in body and "status" not in body
        assert (a["response_id"] in log) == ok, a["body"]
        if ok:
            accepted += 1
            line = json.loads(log[a["response_id"]]["line"])
            stamp = line.pop("timestamp")
            body.pop("timestamp", None)
            assert line == body
            assert stamp == a["fetched_at"].strftime("%Y-%m-%dT%H:%M:%S.%f")
    assert accepted == len(log)


def test_ingest_twice_appends_nothing(spark, root):
    out = session.work_dir(spark, "raw-log")
    answers = tables.responses(spark.read.parquet(f"{root}/price_responses.parquet"))
    first = ingest.append_to_log(spark, answers, out)
    second = ingest.append_to_log(spark, answers, out)
    assert first["appended"] == first["accepted"] > 0
    assert second["appended"] == 0
    assert spark.read.parquet(out).count() == first["accepted"]


def test_validation_cases(spark):
    # Made-up answer bodies covering each rule.
    bodies = [('{"bitcoin": {"usd": 1}}', "accepted"), ("{}", "accepted"), ('{"bitcoin": {"status": "ok"}}', "accepted"),
              ('{"status": {"error_code": 429}}', "status_key"), ('{"error": null, "bitcoin": {"usd": 1}}', "error_key"),
              ("[1]", "not_object"), ("<html>busy</html>", "not_object"), ("", "no_body"), (None, "no_body"),
              ('{"bitcoin": {"usd":', "not_object")]
    from tickflow.operators import responses
    df = spark.createDataFrame([(i, "f", b) for i, (b, _) in enumerate(bodies)], "response_id long, feed string, body string")
    got = {r["response_id"]: r["reason"] for r in responses.validate(df).collect()}
    assert [got[i] for i in range(len(bodies))] == [r for _, r in bodies]


def test_backfill_replaces_every_day_with_history(spark, root):
    out = layout.run_backfill_days(spark, root)
    hist = enrichment.run_enrich_ticks_history(spark, root)
    latest = enrichment.run_enrich_ticks(spark, root)
    want = hist.where(F.col("timestamp").isNotNull()).unionByName(latest.where(F.col("timestamp").isNull()))
    assert rows_of_spark(out.select(*COLUMNS)) == rows_of_spark(want)
    assert out.where(F.col("tick_date").isNull() != F.col("timestamp").isNull()).count() == 0


def test_backfill_resumes_after_stop(spark, root):
    base = session.work_dir(spark, "backfill")
    dataset, fresh, progress = f"{base}/enriched", f"{base}/fresh", f"{base}/progress"
    enrichment.write_enriched(inputs.enriched_latest(spark, root), dataset)
    enrichment.write_enriched(inputs.enriched_history(spark, root), fresh)
    layout.backfill(spark, fresh, dataset, progress, "2024-01-01", "2024-01-20")
    layout.backfill(spark, fresh, dataset, progress, "2024-01-01", "2024-02-29")
    done = spark.read.parquet(progress)
    assert done.count() == done.select("day").distinct().count() == 60
    want = spark.read.parquet(fresh).where(F.col("tick_date").isNotNull())
    got = spark.read.parquet(dataset).where(F.col("tick_date").isNotNull())
    assert rows_of_spark(got.select(*COLUMNS)) == rows_of_spark(want.select(*COLUMNS))


def test_rewrite_replaces_only_listed_days(spark, root):
    out = layout.run_rewrite_enriched_days(spark, root)
    days = F.col("tick_date").between("2024-02-01", "2024-02-07")
    hist = enrichment.run_enrich_ticks_history(spark, root).withColumn("tick_date", F.to_date("timestamp"))
    latest = enrichment.run_enrich_ticks(spark, root).withColumn("tick_date", F.to_date("timestamp"))
    want = hist.where(days).unionByName(latest.where(~days | F.col("tick_date").isNull()))
    assert rows_of_spark(out) == rows_of_spark(want.select("tick_date", *COLUMNS))


def test_compaction_keeps_every_line_once(spark, root):
    out = layout.run_compact_raw_log(spark, root)
    src = tables.log_lines(spark.read.parquet(f"{root}/tick_log.parquet"))
    assert rows_of_spark(out.select("feed", "line")) == rows_of_spark(src.select("feed", "line"))
    assert out.where(F.col("tick_date").isNull()).count() == layout.compacted(src).where(F.col("tick_date").isNull()).count()


def test_export_writes_microseconds(spark, root, tmp_path):
    from tickflow.sources import files
    df = spark.createDataFrame([(1,)], "x int").select(
        F.to_timestamp(F.lit("2024-01-01 23:59:59.999999")).alias("timestamp"), *[F.lit(None).cast("double").alias(c) for c in COLUMNS[1:6]],
        F.lit(None).cast("string").alias("EXCH_time"))
    files.write_json(df, str(tmp_path / "j"))
    text = "".join(p.read_text() for p in (tmp_path / "j").glob("part-*"))
    assert "2024-01-01T23:59:59.999999" in text
    back = files.read_json(spark, str(tmp_path / "j"), schemas.ENRICHED_SCHEMA).collect()[0]
    assert back["timestamp"].microsecond == 999999 and back["RATE"] is None
