"""Stopped and repeated runs: ledger appends, manifest reruns, quarantined batches, text edges."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from legajo.functions import dates
from legajo.plans import manifest_runs, outcomes
from legajo.sources import ledger as L
from legajo.sources.json_reports import scan_payloads
from legajo.sources.tables import Tables
from legajo.streaming.outcomes import run_outcome_ledger_stream


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_stopped_append_is_invisible_and_stored_anew(spark, small_dir):
    work = tempfile.mkdtemp(prefix="legajo-test-")
    results = Tables(spark, small_dir).filing_results
    whole, stopped = os.path.join(work, "whole"), os.path.join(work, "stopped")
    outcomes.record_filing_outcomes(spark, results, "alta", whole)
    outcomes.record_filing_outcomes(spark, results.filter("batch_id % 2 = 0"), "alta", stopped)
    before = rows_of(L.read_filing_ledger(spark, stopped))
    outcomes.record_filing_outcomes(spark, results, "alta", stopped)
    # The stop came before the last load's batch list was stored, and after part of its rows.
    lists = os.path.join(stopped, L.LOADS_FOLDER)
    shutil.rmtree(max((os.path.join(lists, d) for d in os.listdir(lists)), key=os.path.getmtime))
    assert rows_of(L.read_filing_ledger(spark, stopped)) == before
    outcomes.record_filing_outcomes(spark, results, "alta", stopped)
    assert rows_of(L.read_filing_ledger(spark, stopped)) == rows_of(L.read_filing_ledger(spark, whole))


def test_ledger_without_batch_lists_keeps_its_rows_and_batches(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="legajo-test-"), "ledger")
    results = Tables(spark, small_dir).filing_results
    keyed = outcomes.keyed_filing_outcomes(results, "alta", outcomes.DEFAULT_LOADED_AT)
    (keyed.filter("batch_id % 2 = 0").select(*L.FILING_LEDGER_COLUMNS, L.BATCH_COLUMN)
     .write.partitionBy("flujo", "fecha_contrato").parquet(path))
    outcomes.record_filing_outcomes(spark, results, "alta", path)
    assert L.read_filing_ledger(spark, path).count() == keyed.count()


def test_manifest_rerun_for_another_month_matches_a_fresh_folder(spark, small_dir):
    work = tempfile.mkdtemp(prefix="legajo-test-")
    used, fresh = os.path.join(work, "used"), os.path.join(work, "fresh")
    manifest_runs.multi_client_manifest(spark, small_dir, output_path=used)
    again = manifest_runs.multi_client_manifest(spark, small_dir, output_path=used, as_of="2023-05-10")
    new = manifest_runs.multi_client_manifest(spark, small_dir, output_path=fresh, as_of="2023-05-10")
    assert rows_of(again) == rows_of(new)
    assert spark.read.parquet(os.path.join(used, "report=kpr")).count() == 0


def test_quarantine_holds_every_row_of_a_rejected_batch(spark):
    work = tempfile.mkdtemp(prefix="legajo-test-")
    # Made-up batches: batch 2 has a malformed date in one of its two rows.
    posted = spark.createDataFrame(
        [(1, "alta", "2025-01-02", "1-9", "OK", "x"), (2, "alta", "2025-01-02", "2-7", "OK", "x"),
         (2, "alta", "02-01-2025", "3-5", "OK", "x")],
        "batch_id bigint, flujo string, fecha_contrato string, rut string, estado string, detalle string")
    posted.write.parquet(os.path.join(work, "filing_results.parquet"))
    for _ in range(2):
        run_outcome_ledger_stream(spark, work, f"{work}/ledger", f"{work}/quarantine", f"{work}/checkpoint")
    kept = spark.read.parquet(f"{work}/quarantine")
    assert sorted(r.rut for r in kept.collect()) == ["2-7", "3-5"]
    assert kept.first().violaciones[0].valor == "02-01-2025"
    assert L.read_filing_ledger(spark, f"{work}/ledger").count() == 1


@pytest.mark.parametrize("parse, text", [
    (dates.parse_strict_timestamp, "2025-01-15 10:00:00\n"), (dates.parse_posted_date, "2025-01-15\n"),
    (dates.parse_date_lenient, "2025-1-05\nabc"), (dates.parse_iso8601, "2025-01-15T10:00:00+99:99"),
    (dates.parse_iso8601, "2025-01-15\n")])
def test_text_around_a_date_is_refused(spark, parse, text):
    assert spark.range(1).select(parse(F.lit(text))).first()[0] is None


def test_payload_may_start_with_a_line_break(spark):
    payloads = spark.createDataFrame([('\n[{"a":"x"}]',)], "payload string")
    assert [r.a for r in scan_payloads(payloads, ["a"]).collect()] == ["x"]
