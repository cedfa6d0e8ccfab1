"""Job-level laws on the landed tables: fan-out, conservation of rows, partitioning
independence, idempotent appends, restarts, approximate-result bounds and plan shape."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import duck_views, rows_of_spark
from conftest import TABLES
from legajo.plans import (contract_checks, document_checks, filings, manifest_runs, manifests,
                          outcomes, rejection_model, round_trip)
from legajo.session import reliable_checkpoint
from legajo.sources.ledger import read_filing_ledger
from legajo.sources.tables import Tables
from legajo.streaming import signatures as stream_signatures


def scratch(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"legajo-{prefix}-")


def test_kits_fan_out_by_six(spark, small_dir):
    t = Tables(spark, small_dir)
    failed = spark.createDataFrame([], "client string")
    base = manifests.drop_failed_clients(
        manifests.signed_candidates(t.signatures, manifests.DEFAULT_AS_OF, (manifests.RISK_KIT,)), failed)
    kits = manifests.build_signed_report(t.signatures, t.requirements, manifests.DEFAULT_AS_OF,
                                         (manifests.RISK_KIT,), failed)
    contracts = manifests.build_signed_report(t.signatures, t.requirements, manifests.DEFAULT_AS_OF,
                                              (manifests.CONTRACT,), failed)
    base_contracts = manifests.signed_candidates(t.signatures, manifests.DEFAULT_AS_OF, (manifests.CONTRACT,))
    assert kits.count() == 6 * base.count() > 0
    assert contracts.count() == 2 * base_contracts.count() > 0


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    t = Tables(spark, odd_dir)
    one = manifests.build_signed_report(t.signatures, t.requirements, "2025-07-10", (manifests.RISK_KIT,))
    many = manifests.build_signed_report(t.signatures.repartition(7), t.requirements, "2025-07-10",
                                         (manifests.RISK_KIT,))
    assert rows_of_spark(one) == rows_of_spark(many)
    inputs = filings.FilingInputs.from_tables(spark, odd_dir)
    shuffled = filings.FilingInputs(inputs.contracts.repartition(5), inputs.employees.repartition(3),
                                    inputs.terminations, inputs.code_lists, inputs.ledger.repartition(4))
    assert rows_of_spark(filings.visible(inputs.pending("alta"))) == \
        rows_of_spark(filings.visible(shuffled.pending("alta")))


def test_failed_client_reports_nothing(spark, odd_dir):
    bad = {r.client for r in document_checks.manifest_timestamp_violations(spark, odd_dir)
           .filter(F.col("source") == "folder").collect()}
    assert bad
    rows = manifests.folder_settlements(spark, odd_dir)
    assert not bad & {r.client for r in rows.select("client").distinct().collect()}


def test_kept_plus_removed_is_input(spark, odd_dir):
    audit = {r.flujo: r for r in filings.filing_audit(spark, odd_dir).collect()}
    for kind, job in [("alta", filings.pending_hires), ("anexo", filings.pending_amendments),
                      ("baja", filings.pending_terminations)]:
        a = audit[kind]
        assert a.filas_antes == a.removidas + a.filas_despues
        assert job(spark, odd_dir).count() == a.filas_despues
    t = Tables(spark, odd_dir)
    kept = contract_checks.exclude_filed(spark, odd_dir).count()
    keys = contract_checks.filing_key(spark, odd_dir)
    assert kept <= keys.count() == t.contracts.count() + t.terminations.count()


def test_preview_is_smallest_keys(spark, small_dir):
    preview = filings.preview_rows(spark, small_dir, n=3).collect()
    for kind, job in [("alta", filings.pending_hires)]:
        inputs = filings.FilingInputs.from_tables(spark, small_dir)
        keys = sorted((r[0] for r in inputs.pending(kind).select(filings.KEY).collect()),
                      key=lambda k: (k is None, (k or "").encode()))
        assert [r.clave for r in preview if r.flujo == kind] == keys[:3]


def test_round_trip_offers_only_unkeyable_rows(spark, odd_dir):
    ledger = os.path.join(scratch("roundtrip"), "ledger")
    first = filings.pending_hires(spark, odd_dir)
    second = round_trip.run_hire_round_trip(spark, odd_dir, ledger)
    a, b = rows_of_spark(first), rows_of_spark(second)
    assert not (b - a), "run 2 holds a row absent from run 1"
    stored = read_filing_ledger(spark, [ledger]).count()
    again = round_trip.run_hire_round_trip(spark, odd_dir, ledger)
    assert read_filing_ledger(spark, [ledger]).count() == stored
    assert rows_of_spark(again) == b


def test_recording_is_idempotent_per_batch(spark, small_dir):
    ledger = os.path.join(scratch("ledger"), "alta")
    first = rows_of_spark(outcomes.record_hire_outcomes(spark, small_dir, ledger_path=ledger))
    second = rows_of_spark(outcomes.record_hire_outcomes(spark, small_dir, ledger_path=ledger))
    stored = rows_of_spark(read_filing_ledger(spark, [ledger], "alta").drop("flujo"))
    assert first == second == stored and sum(first.values()) > 0


def test_missing_ledger_reads_empty_and_other_failures_raise(spark, small_dir):
    empty = read_filing_ledger(spark, [os.path.join(scratch("missing"), "nothing-here")])
    assert empty.count() == 0 and empty.columns[0] == "flujo"
    broken = scratch("broken")
    with open(os.path.join(broken, "part-0.parquet"), "w") as fh:
        fh.write("this is not parquet")  # a deliberately corrupted file, made up for the test
    with pytest.raises(Exception):
        read_filing_ledger(spark, [broken]).count()


def test_records_export_round_trip(spark, small_dir):
    out = os.path.join(scratch("export"), "json")
    records = filings.records_export(spark, small_dir, output_path=out)
    pending = filings.pending_hires(spark, small_dir)
    parsed = [json.loads(line) for line in spark.read.text(out).toPandas()["value"]]
    assert len(parsed) == pending.count() == records.count()
    assert all(set(p) == set(pending.columns) for p in parsed)
    assert any(v is None for p in parsed for v in p.values())
    assert all(isinstance(p["DURACION_JORNADA"], int) for p in parsed)
    names = {p["NOMBRES"] for p in parsed if p["NOMBRES"]}
    assert any("ñ" in n or "é" in n for n in names)


def test_approx_workers_within_five_percent(spark, small_dir):
    con = duck_views(small_dir, TABLES)
    exact = dict(((c, m.isoformat()), n) for c, m, n in con.execute("""
        WITH v AS (SELECT client, rut, flog FROM signatures UNION ALL SELECT client, rut, flog FROM folder)
        SELECT client, CAST(date_trunc('month', try_strptime(flog, '%Y-%m-%d %H:%M:%S')) AS DATE),
               count(DISTINCT regexp_replace(replace(rut, '.', ''), '^\\s+|\\s+$', '', 'g'))
        FROM v WHERE rut IS NOT NULL AND regexp_full_match(flog, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
          AND try_strptime(flog, '%Y-%m-%d %H:%M:%S') IS NOT NULL GROUP BY ALL""").fetchall())
    got = {(r.client, r.mes.isoformat()): r.trabajadores
           for r in document_checks.approx_workers_per_client_month(spark, small_dir).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_top_document_names_brute_force(spark, odd_dir):
    con = duck_views(odd_dir, TABLES)
    counts = {}
    for client, name, n in con.execute("SELECT client, nombre_del_documento, count(*) FROM signatures "
                                       "WHERE nombre_del_documento IS NOT NULL GROUP BY ALL").fetchall():
        counts.setdefault(client, {})[name] = n
    totals = dict(con.execute("SELECT client, count(*) FROM signatures GROUP BY client").fetchall())
    got = {}
    for r in document_checks.approx_top_document_names(spark, odd_dir).collect():
        got.setdefault(r.client, {})[r.nombre_del_documento] = r.frecuencia
    for client, names in counts.items():
        ranked = sorted(names.values(), reverse=True)
        tenth = ranked[min(9, len(ranked) - 1)]
        slack = 0.01 * totals[client]
        listed = got[client]
        assert len(listed) == min(10, len(names))
        for name, freq in listed.items():
            assert abs(freq - names[name]) <= 0.01 * names[name]
            assert names[name] >= tenth - slack
        for name, n in names.items():
            if n > tenth + slack:
                assert name in listed


def test_delay_quantiles_rank_within_one_percent(spark, odd_dir):
    ledger = read_filing_ledger(spark, [os.path.join(odd_dir, "filing_ledger.parquet")])
    marked = outcomes.marked_outcomes(ledger).filter("_ok")
    first = marked.groupBy("flujo", "clave").agg(F.min_by(F.struct("fecha_carga", "fecha_contrato"),
                                                          F.col("fecha_carga")).alias("f"))
    delays = {}
    for r in first.collect():
        d = (r.f.fecha_carga - __import__("datetime").datetime.combine(r.f.fecha_contrato, __import__("datetime").time())).total_seconds() / 86400
        delays.setdefault(r.flujo, []).append(d)
    for r in outcomes.approx_filing_delay_quantiles(spark, odd_dir).collect():
        values = sorted(delays[r.flujo])
        n = len(values)
        assert r.claves == n
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            lo = sum(1 for x in values if x < v - 1e-9)
            hi = sum(1 for x in values if x <= v + 1e-9)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_multi_client_rerun_replaces(spark, small_dir):
    out = os.path.join(scratch("mcm"), "out")
    first = rows_of_spark(manifest_runs.multi_client_manifest(spark, small_dir, output_path=out))
    second = rows_of_spark(manifest_runs.multi_client_manifest(spark, small_dir, output_path=out))
    assert first == second
    kpr = spark.read.parquet(os.path.join(out, "report=kpr")).count()
    assert kpr == manifests.signed_risk_kits(spark, small_dir).count()


def test_manifest_writes_split_a_large_client_over_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(manifest_runs, "WRITE_TASK_BYTES", "64k")
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    rows = spark.range(0, 40_000, 1, 8).select(F.lit("a").alias("client"), F.sha2(F.col("id").cast("string"), 256).alias("texto"))
    counts = manifest_runs._write_partitioned(rows, str(tmp_path / "out"), ["client"], F.lit(True))
    assert [tuple(r) for r in counts.collect()] == [("a", 40_000)]
    assert len(list((tmp_path / "out" / "client=a").glob("*.parquet"))) >= 8
    assert spark.conf.get(key) == before


def test_backfill_resumes_to_same_result(spark, small_dir):
    whole = os.path.join(scratch("bf-whole"), "out")
    parts = os.path.join(scratch("bf-parts"), "out")
    uninterrupted = manifest_runs.monthly_manifest_backfill(spark, small_dir, output_path=whole)
    manifest_runs.monthly_manifest_backfill(spark, small_dir, output_path=parts, last_month="2025-05",
                                            months_per_pass=2)
    resumed = manifest_runs.monthly_manifest_backfill(spark, small_dir, output_path=parts, months_per_pass=4)
    assert rows_of_spark(uninterrupted) == rows_of_spark(resumed)


def test_signature_stream_restart_and_retraction(spark, small_dir):
    landing = scratch("landing")
    work = scratch("stream")
    signatures = Tables(spark, small_dir).signatures
    good = signatures.filter(~F.col("client").isin("residencias_alba"))
    good.filter(F.col("id_documento") % 2 == 0).coalesce(1).write.parquet(os.path.join(landing, "signatures.parquet", "a"))
    os.makedirs(os.path.join(landing, "signatures.parquet", "b"))
    # The stream reads the table folder; the second file lands after the first run.
    src = os.path.join(landing, "signatures.parquet")
    flat = os.path.join(landing, "signatures.parquet")
    for f in os.listdir(os.path.join(src, "a")):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(src, "a", f), os.path.join(flat, "part-a.parquet"))
    shutil.copy(os.path.join(small_dir, "requirements.parquet"), os.path.join(landing, "requirements.parquet"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    stream_signatures.run_signature_manifest_stream(spark, landing, out, ckpt)
    tmp = os.path.join(landing, "later")
    good.filter(F.col("id_documento") % 2 == 1).coalesce(1).write.parquet(tmp)
    for f in os.listdir(tmp):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(tmp, f), os.path.join(flat, "part-b.parquet"))
    stream_signatures.run_signature_manifest_stream(spark, landing, out, ckpt)
    streamed = stream_signatures.current_manifest(spark, out)
    t = Tables(spark, small_dir)
    batch = manifest_runs.signed_reports(good, t.requirements, manifests.DEFAULT_AS_OF,
                                         spark.createDataFrame([], "client string"))
    assert rows_of_spark(streamed) == rows_of_spark(batch.select(*stream_signatures.STREAM_COLUMNS))
    victim = streamed.select("client").first()[0]
    broken = spark.createDataFrame([(10**12, victim, "1-9", "x", "Contrato", "Firmado Colaborador", "31/12/2025")],
                                   "id_documento bigint, client string, rut string, nombre_del_documento string, "
                                   "tipo_del_documento string, firma_del_colaborador string, flog string")
    broken.coalesce(1).write.parquet(os.path.join(landing, "late"))
    for f in os.listdir(os.path.join(landing, "late")):
        if f.endswith(".parquet"):
            shutil.move(os.path.join(landing, "late", f), os.path.join(flat, "part-c.parquet"))
    stream_signatures.run_signature_manifest_stream(spark, landing, out, ckpt)
    after = stream_signatures.current_manifest(spark, out)
    assert after.filter(F.col("client") == victim).count() == 0
    assert after.count() == streamed.filter(F.col("client") != victim).count()


def test_rejection_model_learns_a_planted_signal(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    rows = []
    for i in range(600):
        missing_master = float(i % 3 == 0)
        # Made-up training rows: rejection follows a missing master row, with 10% noise.
        label = missing_master if i % 10 else 1.0 - missing_master
        rows.append((f"k{i}", missing_master, float(i % 2), 0.0, float(i % 5 == 0), 0.0, 0.0, 0.0, 0.0,
                     "Plazo fijo" if i % 4 else "Indefinido", "Completa", "Transferencia", "Diurno", label))
    cols = ["_clave"] + rejection_model.NUMERIC_FEATURES + rejection_model.CATEGORICAL_FEATURES + ["label"]
    df = spark.createDataFrame(rows, cols)
    train, test = df.filter(F.col("_clave").substr(-1, 1) != "7"), df.filter(F.col("_clave").substr(-1, 1) == "7")
    model = rejection_model.fit_rejection_model(train).model
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(model.transform(test))
    assert auc > 0.85


def test_attempts_know_only_what_came_before_them(spark):
    # Ledger rows made up for this test: key 1 fails twice, succeeds, and is filed once more.
    days = [("1-1", 1, "Error"), ("1-1", 2, "Error"), ("1-1", 2, "Error"), ("1-1", 3, "Exitoso"), ("1-1", 4, "Error"),
            ("2-2", 1, "Exitoso")]
    ledger = spark.createDataFrame(
        [("alta", None, rut, dt.date(2025, 1, 1), state, "", dt.datetime(2025, 2, day)) for rut, day, state in days],
        "flujo string, id string, rut string, fecha_contrato date, estado string, detalle string, "
        "fecha_carga timestamp_ntz")
    got = sorted(tuple(r) for r in rejection_model.filing_attempts(ledger).collect())
    assert got == [("1-1_2025-01-01", 0.0, 1.0), ("1-1_2025-01-01", 1.0, 1.0), ("1-1_2025-01-01", 2.0, 0.0),
                   ("2-2_2025-01-01", 0.0, 0.0)]


def test_model_learns_from_the_ledger_that_hires_without_master_data_fail(spark, small_dir):
    inputs = filings.FilingInputs.from_tables(spark, small_dir)
    hires = inputs.prepared("alta").filter("_clave IS NOT NULL").select("_clave", F.col("NOMBRES").isNull().alias("m")).distinct()
    # A ledger made up for this test, in which exactly the hires without master data are rejected.
    inputs.ledger = reliable_checkpoint(hires.select(
        F.lit("alta").alias("flujo"), F.col("_clave").alias("id"), F.lit("x").alias("rut"),
        F.lit(dt.date(2025, 1, 1)).alias("fecha_contrato"), F.when(F.col("m"), "Error").otherwise("Exitoso").alias("estado"),
        F.lit("").alias("detalle"), F.lit("2025-02-01").cast("timestamp_ntz").alias("fecha_carga")))
    auc, share = rejection_model.held_out_auc(inputs, test_fraction=0.5)
    assert 0 < share < 0.5 and auc > 0.9


def test_rejection_model_held_out(spark, small_dir):
    inputs = filings.FilingInputs.from_tables(spark, small_dir)
    auc, share = rejection_model.held_out_auc(inputs)
    assert 0.3 <= auc <= 1.0
    scored = rejection_model.filing_rejection_model(spark, small_dir)
    mean_p = scored.agg(F.avg("probabilidad_rechazo")).first()[0]
    assert abs(mean_p - share) < 0.15
    assert scored.count() == filings.pending_hires(spark, small_dir).count()
    assert scored.filter((F.col("probabilidad_rechazo") < 0) | (F.col("probabilidad_rechazo") > 1)).count() == 0


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_manifest_plan_has_no_python_and_no_report_shuffle(spark, small_dir):
    plan = _plan(manifests.signed_risk_kits(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [manifests.attendance_manifest, manifests.payslip_manifest,
                                 manifests.bank_transfer_manifest, manifests.folder_exit_letters])
def test_manifest_plans_have_no_product_joins(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "SortMergeJoin" not in plan


def test_filing_plan_has_no_python(spark, small_dir):
    plan = _plan(filings.pending_hires(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_and_filing_runs_carry_their_summaries(spark, small_dir):
    run = manifests.run_report(spark, small_dir, "kpr")
    summary = run.summary.first()
    assert summary.total_registros == run.rows.count()
    assert (summary.desde, summary.hasta) == (run.desde, run.hasta)
    assert manifests.run_report(spark, small_dir, "liquidaciones").summary.first().periodo == "Diciembre 2025"
    hires = filings.run_filing(spark, small_dir, "alta")
    audit = hires.audit.first()
    assert audit.filas_despues == hires.rows.count()
    assert hires.preview.count() == min(5, audit.filas_despues)


def test_ingest_streams_match_batch_recording(spark, small_dir):
    from legajo.streaming import outcomes as stream_outcomes
    streamed = stream_outcomes.stream_outcome_ledger_ingest(spark, small_dir)
    parts = [outcomes.record_hire_outcomes(spark, small_dir).withColumn("flujo", F.lit("alta")),
             outcomes.record_amendment_outcomes(spark, small_dir).withColumn("flujo", F.lit("anexo")),
             outcomes.record_termination_outcomes(spark, small_dir).withColumn("flujo", F.lit("baja"))]
    batch = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert rows_of_spark(streamed.drop("fecha_carga")) == \
        rows_of_spark(batch.select(*streamed.columns).drop("fecha_carga"))
    assert streamed.select("fecha_carga").distinct().count() >= 1
    clients = stream_outcomes.stream_client_outcome_ingest(spark, small_dir)
    recorded = outcomes.record_client_outcomes(spark, small_dir)
    assert rows_of_spark(clients.drop("fecha_carga")) == rows_of_spark(recorded.drop("fecha_carga"))


def test_mixed_kind_batch_is_judged_per_kind(spark):
    ledger = os.path.join(scratch("mixed"), "ledger")
    rows = [(1, "alta", "2025-01-15", "1-9", "Exitoso", "ok"), (1, "anexo", "2025-01-16", "1-9", "Exitoso", "ok"),
            (1, "baja", "bad-date", "1-9", "Exitoso", "ok")]
    posted = spark.createDataFrame(rows, "batch_id bigint, flujo string, fecha_contrato string, rut string, "
                                         "estado string, detalle string")
    outcomes.record_filing_outcomes(spark, posted, "alta", ledger)
    outcomes.record_filing_outcomes(spark, posted, ("anexo", "baja"), ledger)
    outcomes.record_filing_outcomes(spark, posted, ("alta", "anexo", "baja"), ledger)
    stored = sorted((r.flujo, r.id) for r in read_filing_ledger(spark, [ledger]).collect())
    assert stored == [("alta", "1-9_2025-01-15"), ("anexo", "1-9_2025-01-16")]


def test_lenient_manifest_mode_keeps_clients_with_bad_rows(spark, odd_dir):
    bad = {r.client for r in document_checks.manifest_timestamp_violations(spark, odd_dir)
           .filter(F.col("source") == "folder").collect()}
    strict = manifests.folder_ppe_delivery(spark, odd_dir)
    lenient = manifests.folder_ppe_delivery(spark, odd_dir, strict=False)
    assert lenient.count() > strict.count()
    assert rows_of_spark(lenient.filter(~F.col("client").isin(list(bad)))) == rows_of_spark(strict)


def test_day_first_and_null_safe_options(spark):
    from legajo.operators.enrich import enrich_with_master
    terms = spark.createDataFrame([("1-9", "02/03/2025")], "rut string, fechafiniquito string") \
        .withColumns({c: F.lit(None).cast("string") for c in
                      ["fechaingreso", "descripcion_causal", "causal_finiquito", "descuento_afc"]})
    month_first = filings.prepare_termination_filing(terms).first()[filings.KEY]
    day_first = filings.prepare_termination_filing(terms, day_first=True).first()[filings.KEY]
    assert (month_first, day_first) == ("1-9_2025-02-03", "1-9_2025-03-02")
    contracts = spark.createDataFrame([(None,)], "rut_trabajador string")
    master = spark.createDataFrame([(None, "R", None, "Ana", "A", "B", "F", "CL")],
                                   "rut_dv string, region1 string, fecha_nacimiento string, nombres string, "
                                   "ap_paterno string, ap_materno string, sexo string, nacionalidad string")
    assert enrich_with_master(contracts, master).first().nombres is None
    assert enrich_with_master(contracts, master, null_safe=True).first().nombres == "Ana"


def test_continuous_hire_stream(spark, small_dir):
    from legajo.streaming import hires as stream_hires
    work = scratch("continuous")
    out = os.path.join(work, "out")
    query = stream_hires.run_pending_hires_stream(spark, small_dir, out, os.path.join(work, "ckpt"),
                                                  processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    emitted = spark.read.schema(filings.pending_hires(spark, small_dir).schema).parquet(out)
    assert rows_of_spark(emitted) == rows_of_spark(filings.pending_hires(spark, small_dir))


def test_key_date_fallback_differs_by_kind(spark, small_dir):
    code_lists = Tables(spark, small_dir).code_lists
    employees = Tables(spark, small_dir).employees
    # Made-up contract rows: an unreadable signing date with a valid start date.
    cols = Tables(spark, small_dir).contracts.columns
    base = {c: None for c in cols}
    rows = [dict(base, flujo=kind, rut_trabajador=" 11.111.111-1 ", fecha_suscrpcion="pendiente",
                 fecha_ini_relaboral="2025-01-15") for kind in ("alta", "anexo")]
    contracts = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                      ", ".join(f"{c} string" for c in cols))
    hire = filings.prepare_contract_filing(contracts, employees, code_lists, "alta").first()
    amendment = filings.prepare_contract_filing(contracts, employees, code_lists, "anexo").first()
    assert hire[filings.KEY] == "11111111-1_2025-01-15"
    assert amendment[filings.KEY] == "11111111-1_"


def test_outcome_stream_resumes_without_repeating(spark, small_dir):
    from legajo.streaming import outcomes as stream_outcomes
    landing = scratch("posted")
    work = scratch("ingest")
    table = os.path.join(landing, "filing_results.parquet")
    results = Tables(spark, small_dir).filing_results
    for part, predicate in (("a", F.col("batch_id") % 2 == 0), ("b", F.col("batch_id") % 2 == 1)):
        staging = os.path.join(landing, f"staging-{part}")
        results.filter(predicate).coalesce(1).write.parquet(staging)
        os.makedirs(table, exist_ok=True)
        for f in os.listdir(staging):
            if f.endswith(".parquet"):
                shutil.move(os.path.join(staging, f), os.path.join(table, f"part-{part}.parquet"))
        stream_outcomes.run_outcome_ledger_stream(spark, landing, os.path.join(work, "ledger"),
                                                  os.path.join(work, "quarantine"),
                                                  os.path.join(work, "ckpt"))
    streamed = read_filing_ledger(spark, [os.path.join(work, "ledger")]).drop("fecha_carga")
    expected = outcomes.record_filing_outcomes(spark, results, ("alta", "anexo", "baja"),
                                               os.path.join(scratch("direct"), "ledger")).appended
    assert rows_of_spark(streamed) == rows_of_spark(expected.select(*streamed.columns))


def test_command_line_runs_a_job(spark, small_dir):
    import subprocess
    import sys
    out = os.path.join(scratch("cli"), "kits")
    env = dict(os.environ)
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env["PYTHONPATH"] = root + os.pathsep + env.get("PYTHONPATH", "")

    def run(*args):
        done = subprocess.run([sys.executable, "-m", "legajo", *args, "--master", "local[2]"], env=env,
                              capture_output=True, timeout=600)
        assert done.returncode == 0, done.stderr[-2000:]
        return json.loads(done.stdout.splitlines()[-1])

    receipt = run("signed_risk_kits", small_dir, out, "--as-of", "2025-07-10")
    rows = spark.read.parquet(out)
    assert receipt["rows"] == rows.count() == manifests.signed_risk_kits(spark, small_dir, "2025-07-10").count()
    assert (receipt["from"], receipt["to"]) == ("2025-06-01 00:00:00", "2025-06-30 23:59:59")
    ledger = os.path.join(scratch("cli_ledger"), "hires")
    run("record_hire_outcomes", small_dir, out + "_recorded", "--ledger", ledger, "--loaded-at", "2026-01-10T08:00:00")
    offered = run("pending_hires", small_dir, out + "_pending", "--ledger", ledger)
    landed = os.path.join(small_dir, "filing_ledger.parquet")
    assert offered["rows"] == filings.pending_hires(spark, small_dir, ledger_paths=[landed, ledger]).count()
    assert offered["rows"] < filings.pending_hires(spark, small_dir).count()


def test_exclude_filed_kept_plus_removed_is_input(spark, odd_dir):
    keyed = contract_checks.filing_key(spark, odd_dir).collect()
    filed = {(r.flujo, r.id) for r in contract_checks.successful_keys(spark, odd_dir).collect()}
    removed = sum(1 for r in keyed if r.clave is not None and (r.flujo, r.clave) in filed)
    kept = contract_checks.exclude_filed(spark, odd_dir)
    assert kept.count() + removed == len(keyed)
    assert kept.filter(F.col("clave").isNull()).count() == sum(1 for r in keyed if r.clave is None)


def test_reading_one_kind_prunes_ledger_partitions(spark, small_dir):
    ledger = os.path.join(scratch("pruned"), "ledger")
    outcomes.record_filing_outcomes(spark, Tables(spark, small_dir).filing_results,
                                    ("alta", "anexo", "baja"), ledger)
    hires = read_filing_ledger(spark, [ledger], "alta")
    plan = hires._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(flujo" in plan and "(flujo#" in plan
    assert hires.filter(F.col("flujo") != "alta").count() == 0
