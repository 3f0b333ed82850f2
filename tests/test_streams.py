"""Streams end equal to the batch jobs, whatever the arrival order, and replays change nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from remitscope.operators.quotes import price_quotes
from remitscope.plans.page_quotes import page_quotes
from remitscope.schemas import QUOTE_SNAPSHOTS
from remitscope.sources.tables import read_table
from remitscope.streaming import captures, pricing
from tests.frames import assert_same_rows
from tests.test_pricing import ROWS


def _snapshots(spark, rows):
    return spark.createDataFrame(
        [(s, r, "f.csv", None, a, b, c, t, ts, x, fee) for s, r, a, b, c, t, ts, x, fee in rows], QUOTE_SNAPSHOTS
    )


def test_late_anchor_reprices_earlier_quotes(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    early_anchor = [r for r in ROWS if r[0] == 1]
    first = [r for r in ROWS if r[0] != 1]
    _snapshots(spark, first).write.parquet(landing)
    pricing.price_stream(spark, landing, state)
    mid = {r["seq"]: r for r in pricing.current_priced(spark, state).collect()}
    # Before seq 1 arrives, the lumen quote is priced against the later anchor (rate 90).
    assert mid[2]["bps_status"] == "ok" and mid[2]["bps"] == round(10000 * (90.0 / 83.1234 - 1))
    # The early anchor arrives later, together with another copy of an already seen row.
    _snapshots(spark, early_anchor + [r for r in ROWS if r[0] == 2]).write.mode("append").parquet(landing)
    pricing.price_stream(spark, landing, state)
    final = pricing.current_priced(spark, state)
    assert_same_rows(final.toPandas(), price_quotes(_snapshots(spark, ROWS)).toPandas())


def test_restart_without_new_files_changes_nothing(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _snapshots(spark, ROWS).write.parquet(landing)
    pricing.price_stream(spark, landing, state)
    before = pricing.current_priced(spark, state).toPandas()
    pricing.price_stream(spark, landing, state)
    assert_same_rows(pricing.current_priced(spark, state).toPandas(), before)


def test_replayed_batch_is_written_once(spark, tmp_path):
    handler = pricing.pricing_handler(str(tmp_path / "state"))
    batch = _snapshots(spark, ROWS)
    handler(batch, 0)
    handler(batch, 0)  # the same batch again, as after a crash mid-write
    got = pricing.current_priced(spark, str(tmp_path / "state"))
    assert got.count() == len({r[0] for r in ROWS})
    assert_same_rows(got.toPandas(), price_quotes(batch).toPandas())


def test_failed_capture_arriving_late_removes_its_corridor(spark, small_dir, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    table = read_table(spark, small_dir, "page_captures")
    good, _ = page_quotes(table)
    victim = good.where(F.col("company_name") == "orbit").orderBy("seq").select("run_id", "row_no").first()
    # A made-up failed capture (no page) of a corridor that has quotes, delivered last.
    failed = (
        table.where((F.col("run_id") == victim["run_id"]) & (F.col("row_no") == victim["row_no"]))
        .orderBy("seq").limit(1)
        .withColumns({"seq": F.lit(10**12).cast("bigint"), "html": F.lit(None).cast("string"),
                      "final_url": F.lit(None).cast("string"), "error": F.lit("timed out")})
    )
    table.where(F.col("html").isNotNull()).write.parquet(landing)
    captures.ingest_captures(spark, landing, state)
    early = captures.current_quotes(spark, state).count()
    table.where(F.col("html").isNull()).unionByName(failed).write.mode("append").parquet(landing)
    captures.ingest_captures(spark, landing, state, files_per_batch=1)
    final = captures.current_quotes(spark, state)
    expected, _ = page_quotes(table.unionByName(failed))
    assert_same_rows(final.toPandas(), expected.toPandas())
    assert early > final.count(), "the late failure should have removed its corridor's quotes"
    rejects = captures.current_rejects(spark, state)
    assert rejects.where(F.col("seq") == 10**12).first()["reason"] == "no_page"


def test_pages_are_read_only_as_they_arrive(spark, small_dir, tmp_path):
    """Later batches find the values of earlier pages, not text to be read again."""
    table = read_table(spark, small_dir, "page_captures")
    handler = captures.capture_ingest_handler(str(tmp_path / "state"))
    handler(table, 0)
    landed = spark.read.parquet(handler.landed_path())
    assert landed.count() == table.count()
    assert {"fx_rate_3", "service_fee"} <= set(landed.columns)
    assert not [c for c in landed.columns if c.endswith("_text")]
