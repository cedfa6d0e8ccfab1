"""The daily filing cycle, filing retries and reading landed JSON answers."""

from __future__ import annotations

import datetime as dt

from legajo.plans import filing_cycle, filings, outcomes
from legajo.plans.landed_manifests import run_landed_manifests
from legajo.sources.json_reports import landed_documents, unreadable_payloads
from legajo.sources.ledger import read_filing_ledger

JANUARY = dt.datetime(2026, 1, 10, 8)


def by_kind(receipts):
    return {r["flujo"]: r for r in receipts.collect()}


def test_cycle_records_once_and_offers_the_rest(spark, small_dir, tmp_path):
    ledger, out = str(tmp_path / "ledger"), str(tmp_path / "pending")
    first = by_kind(filing_cycle.run_filing_cycle(spark, small_dir, ledger, out))
    stored = read_filing_ledger(spark, ledger).count()
    again = by_kind(filing_cycle.run_filing_cycle(spark, small_dir, ledger, out))
    assert set(first) == {"alta", "anexo", "baja"}
    assert sum(r["filas_escritas"] for r in first.values()) == stored == read_filing_ledger(spark, ledger).count()
    jobs = {"alta": filings.pending_hires, "anexo": filings.pending_amendments, "baja": filings.pending_terminations}
    for kind, job in jobs.items():
        assert first[kind]["pendientes_antes"] == job(spark, small_dir).count()
        assert first[kind]["pendientes"] <= first[kind]["pendientes_antes"]
        assert again[kind]["filas_escritas"] == 0
        assert again[kind]["pendientes"] == again[kind]["pendientes_antes"] == first[kind]["pendientes"]
        assert again[kind]["lotes_aceptados"] == first[kind]["lotes_aceptados"]


def test_empty_posting_is_refused_and_the_cycle_still_offers_rows(spark, odd_dir, tmp_path, monkeypatch):
    posted = spark.createDataFrame([], "batch_id bigint, flujo string, fecha_contrato string, rut string, "
                                       "estado string, detalle string")
    try:
        outcomes.post_filing_outcomes(spark, posted, str(tmp_path / "none"))
    except outcomes.EmptyPosting:
        pass
    else:
        raise AssertionError("an empty posting was recorded")
    original = filing_cycle.post_filing_outcomes
    monkeypatch.setattr(filing_cycle, "post_filing_outcomes",
                        lambda session, rows, *rest: original(session, rows.limit(0), *rest))
    receipts = by_kind(filing_cycle.run_filing_cycle(spark, odd_dir, str(tmp_path / "l"), str(tmp_path / "p")))
    assert all(r["lotes_aceptados"] == r["filas_escritas"] == 0 for r in receipts.values())
    assert all(r["pendientes"] == r["pendientes_antes"] for r in receipts.values())


def test_retry_needs_a_passing_fault_in_every_row_of_the_latest_load(spark):
    # Ledger rows made up for this test.
    late = JANUARY + dt.timedelta(days=1)
    rows = [("1-1", JANUARY, "Error", "SESIÓN EXPIRADA"),
            ("2-2", JANUARY, "Error", "Tiempo de espera agotado"), ("2-2", late, "Error", "RUT inválido"),
            ("3-3", JANUARY, "Exitoso", "ok"), ("3-3", late, "Error", "sesion expirada"),
            ("4-4", JANUARY, "Error", "RUT inválido"), ("4-4", late, "Error", "sesion expirada"),
            ("5-5", late, "Error", "sesion expirada"), ("5-5", late, "Error", "otro")]
    ledger = spark.createDataFrame(
        [("alta", None, rut, dt.date(2026, 1, 2), state, detail, at) for rut, at, state, detail in rows],
        "flujo string, id string, rut string, fecha_contrato date, estado string, detalle string, "
        "fecha_carga timestamp_ntz")
    found = {r["clave"]: r["intentos"] for r in outcomes.build_retry_candidates(ledger).collect()}
    assert found == {"1-1_2026-01-02": 1, "4-4_2026-01-02": 2}


def test_payloads_that_are_not_objects_give_no_documents(spark):
    # Payloads made up for this test, some of them cut short or damaged on purpose.
    good = ['[]', ' \n[{"R.U.T": "1", "Nº-Día": 2}, {"rut": null}]\t', '{"RUT": "3", "rut": "4"}']
    bad = ['42', '', '<html>', '[1]', '[{"rut": "1"}, 2]', '[{"rut": "1"', '{"rut": "1"} {"rut": "2"}',
           '{"rut": "1"}, {"rut": "2"}', '[null]', 'null', '[[{"rut": "1"}]]', '[{"rut": "1"}],"x":2', '[{"rut": "1"}] x', '[{"rut": "1"}]] x',
           '[{"rut": "1"}]}', '{"rut": "1"}]', '[{"rut": "1"}],[{"rut": "2"}]', '[],[]']
    landed = spark.createDataFrame(list(enumerate(good + bad)), "payload_id int, payload string")
    docs = landed_documents(landed, ["rut", "nº_dia"]).collect()
    assert sorted(tuple(r) for r in docs if r["payload_id"] == 1) == [(1, 0, "1", "2"), (1, 1, None, None)]
    assert [r["rut"] for r in docs if r["payload_id"] == 2] == ["3"]
    assert {r["payload_id"] for r in docs} == {1, 2}
    assert {r["payload"] for r in unreadable_payloads(landed).collect()} == set(bad)


def test_unreadable_payloads_are_stored_with_the_run(spark, small_dir, tmp_path):
    run = run_landed_manifests(spark, small_dir, quarantine_path=str(tmp_path / "unreadable"))
    landed = spark.read.parquet(f"{small_dir}/landed_reports.parquet")
    kept = spark.read.parquet(run.quarantine_path)
    assert kept.count() == unreadable_payloads(landed).count() > 0
    summary = run.summary.first()
    assert (summary["desde"], summary["hasta"]) == (run.desde, run.hasta)
    assert summary["total_registros"] == run.rows.count()
