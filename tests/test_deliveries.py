"""Hire packages, manifest changes and overdue uploads."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import Counter

from pyspark.sql import functions as F

from legajo.plans import contract_checks, filings, landed_manifests as landed
from legajo.plans.filing_package import write_hire_package
from legajo.streaming import uploads
from legajo.sources.tables import Tables


def test_package_holds_every_pending_hire_once(spark, odd_dir, tmp_path):
    package = write_hire_package(spark, odd_dir, str(tmp_path))
    keys = package.keys.collect()
    pending = contract_checks.exclude_filed(spark, odd_dir).filter("flujo = 'alta'")
    assert sum(r["filas"] for r in keys) == pending.count()
    assert len({r["clave"] for r in keys}) == len(keys)
    ready = spark.read.parquet(package.ready_path)
    assert ready.columns == filings.pending_hires(spark, odd_dir).columns
    assert ready.count() == sum(r["lista"] for r in keys) > 0
    assert ready.filter("NOMBRES IS NULL AND SEXO IS NULL AND NACIONALIDAD IS NULL").isEmpty()
    held = spark.read.parquet(package.held_path)
    assert held.count() == sum(r["filas"] for r in keys if not r["lista"])
    assert all(r["problemas"] == ["rut"] for r in keys if r["clave"] is None)


def test_package_names_every_problem(spark, small_dir, tmp_path):
    # Contracts and master rows made up for this test.
    t = Tables(spark, small_dir)
    code = t.code_lists.filter("dictionary = 'turnos'").first()
    rows = {"11111111-1": [("2025-01-20", code["code"])] * 2, "12.345.678-5": [("2025-01-20", code["label"])],
            "22222222-2": [("2025-02-03", None), ("2025-02-03", "raro")], "33333333-4": [("03/02/2025", None)], "44444444-4": [(None, None)]}
    given = spark.createDataFrame([(rut, *v) for rut, many in rows.items() for v in many], "rut string, fecha string, turno string")
    filled = {"flujo": F.lit("alta"), "rut_trabajador": F.col("rut"), "fecha_suscrpcion": F.col("fecha"), "turnos": F.col("turno")}
    given.select(*[filled.get(c, F.lit(None).cast("string")).alias(c) for c in t.contracts.columns]).write.parquet(f"{tmp_path}/contracts.parquet")
    people = spark.createDataFrame([("11.111.111-1", "A"), ("12345678-5", "B"), ("22222222-2", "C"), ("22222222-2", "D")], "rut_dv string, n string")
    people.select("rut_dv", *[F.col("n").alias(c) for c in t.employees.columns if c != "rut_dv"]) \
        .select(t.employees.columns).write.parquet(f"{tmp_path}/employees.parquet")
    for name in ("code_lists", "terminations", "filing_ledger"):
        shutil.copy(f"{small_dir}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    package = write_hire_package(spark, str(tmp_path), f"{tmp_path}/out")
    assert {r["clave"]: (r["filas"], r["problemas"]) for r in package.keys.collect()} == {
        "11111111-1_2025-01-20": (2, []), "12345678-5_2025-01-20": (1, []),
        "22222222-2_2025-02-03": (2, ["contratos", "codigo", "maestro_repetido"]),
        "33333333-4_2025-03-02": (1, ["rut", "fecha", "maestro"]), "44444444-4_": (1, ["fecha", "maestro"])}
    ready = spark.read.parquet(package.ready_path).select("RUT_TRABAJADOR", "NOMBRES", "TURNOS").collect()
    assert sorted(map(tuple, ready)) == [("11111111-1", "A", code["label"]), ("12345678-5", "B", code["label"])]


def test_delivered_rows_plus_changes_are_the_current_rows(spark, small_dir):
    t = Tables(spark, small_dir)
    start = F.lit(dt.date(2025, 12, 1))

    def manifest(payloads):
        documents = landed.current_documents(landed.document_versions(payloads))
        failed = documents.filter(landed.strict_timestamp_violation(F.col("flog"))).select("client", "report").distinct()
        rows = landed.manifest_rows(documents, documents.filter(F.col("mes") == start), t.requirements)
        return Counter(map(tuple, rows.select(landed.MANIFEST_COLUMNS).collect())), set(map(tuple, failed.collect()))

    before, failed_before = manifest(t.landed_reports.filter("landed_at < '2026-01-02'"))
    now, failed_now = manifest(t.landed_reports)

    def delivered(row):
        return (row[1], "firmas" if row[0] in ("kpr", "contrato") else "carpeta") not in failed_before | failed_now
    changes = landed.manifest_changes(spark, small_dir).collect()
    assert changes and all(r["veces"] > 0 for r in changes)
    for r in changes:
        before[tuple(r)[:10]] += r["veces"] if r["cambio"] == "agregado" else -r["veces"]
    assert Counter({r: n for r, n in before.items() if n and delivered(r)}) == Counter({r: n for r, n in now.items() if delivered(r)})


def test_overdue_uploads_survive_a_restart(spark, small_dir, tmp_path):
    # Signatures land in two parts; the second run starts from the first one's checkpoint.
    t = Tables(spark, small_dir)
    for name in ("signatures", "portal_uploads"):
        getattr(t, name).filter("pmod(hash(*), 2) = 0").write.parquet(f"{tmp_path}/{name}.parquet")
    shutil.copy(f"{small_dir}/requirements.parquet", f"{tmp_path}/requirements.parquet")
    paths = f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    uploads.stream_overdue_uploads(spark, str(tmp_path), *paths)
    for name in ("signatures", "portal_uploads"):
        getattr(t, name).filter("pmod(hash(*), 2) = 1").write.mode("append").parquet(f"{tmp_path}/{name}.parquet")
    resumed = uploads.stream_overdue_uploads(spark, str(tmp_path), *paths)
    again = uploads.stream_overdue_uploads(spark, str(tmp_path), *paths)
    whole = uploads.stream_overdue_uploads(spark, small_dir)
    assert Counter(resumed.collect()) == Counter(again.collect()) == Counter(whole.collect())
    events = spark.read.parquet(paths[0]).count()
    assert events == uploads.owed_events(t.signatures, t.requirements).count() + uploads.upload_events(t.portal_uploads).count()
