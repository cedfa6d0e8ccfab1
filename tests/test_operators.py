"""Operators on rows built here: decoding policies, site aliases, catalog fan-out,
filed-key exclusion, batch validation and JSON payload scans."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from legajo.operators.catalog import constant_requirement, fan_out
from legajo.operators.decode import MappingRule, apply_mapping_rules
from legajo.operators.filed import exclude_filed, successful_keys
from legajo.operators.validate import accepted_rows, violations
from legajo.functions.dates import parse_posted_date
from legajo.sources.json_reports import scan_payloads

CODES = "dictionary string, client string, code string, label string"


@pytest.fixture
def code_lists(spark):
    rows = [("comunas", None, "1", "Uno"), ("comunas", None, "12", "Doce"), ("comunas", None, "Ñ1", "Cañada"),
            ("comunas", None, "N1", "Canada"), ("site_alias", "cliente_a", "Planta Sur", "SL-PLANTA-SUR")]
    return spark.createDataFrame(rows, CODES)


def test_decode_policies(spark, code_lists):
    df = spark.createDataFrame([(" 1 ",), ("01",), (None,), ("12.0",), ("Ñ1",)], "comuna string")
    out = apply_mapping_rules(df, code_lists, (
        MappingRule("comuna", "comunas", target="keep"),
        MappingRule("comuna", "comunas", on_miss="none", target="none"),
        MappingRule("comuna", "comunas", normalize=False, target="exact")))
    got = [tuple(r) for r in out.select("comuna", "keep", "none", "exact").collect()]
    assert got == [(" 1 ", "Uno", "Uno", " 1 "), ("01", "01", None, "01"), (None, None, None, None),
                   ("12.0", "12.0", None, "12.0"), ("Ñ1", "Canada", "Canada", "Cañada")]


def test_decode_error_policy(spark, code_lists):
    df = spark.createDataFrame([("1",), ("999",)], "comuna string")
    out = apply_mapping_rules(df, code_lists, (MappingRule("comuna", "comunas", on_miss="error"),))
    with pytest.raises(Exception, match="no code in dictionary comunas"):
        out.collect()


def test_decode_skips_absent_columns(spark, code_lists):
    skipped = []
    df = spark.createDataFrame([("1",)], "comuna string")
    out = apply_mapping_rules(df, code_lists, (MappingRule("faena_comuna", "comunas"),), skipped)
    assert skipped == ["faena_comuna"] and out.columns == ["comuna"]


def test_fan_out_and_constant_join(spark):
    req = spark.createDataFrame(
        [(f"R{i}", "RRHH", "Formatos", "Docs", "KIT") for i in range(6)] + [("A", "OP", "FaceID", "Asistencia", None)],
        "Documentos_subcontrataley string, modulo string, tablero string, documento_cr_carpeta string, "
        "documento_cr_carpeta2 string")
    docs = spark.createDataFrame([("KIT",), ("KIT",), ("otro",)], "t string")
    out = fan_out(docs, req, F.col("t"))
    assert out.filter(F.col("t") == "KIT").count() == 12
    assert out.filter(F.col("t") == "otro").select("modulo").collect()[0][0] is None
    tagged = constant_requirement(docs, req, "tipo", "Asistencia", "documento_cr_carpeta")
    assert tagged.count() == 3 and set(r[0] for r in tagged.select("Documentos_subcontrataley").collect()) == {"A"}


def test_any_success_counts_and_exclusion(spark):
    ledger = spark.createDataFrame(
        [("alta", "1-9_2025-01-01", "1-9", dt.date(2025, 1, 1), "Exitoso", "ok", dt.datetime(2025, 1, 2)),
         ("alta", "1-9_2025-01-01", "1-9", dt.date(2025, 1, 1), "Error", "fallo", dt.datetime(2025, 1, 3)),
         ("baja", "2-7_2025-01-01", "2-7", dt.date(2025, 1, 1), "OK", "ok", dt.datetime(2025, 1, 3))],
        "flujo string, id string, rut string, fecha_contrato date, estado string, detalle string, "
        "fecha_carga timestamp_ntz")
    keys = successful_keys(ledger)
    assert sorted(tuple(r) for r in keys.collect()) == [("alta", "1-9_2025-01-01"), ("baja", "2-7_2025-01-01")]
    rows = spark.createDataFrame([("1-9_2025-01-01",), ("1-9_2025-01-01",), ("2-7_2025-01-01",), (None,)], "k string")
    kept = exclude_filed(rows, F.col("k"), keys, "alta")
    assert sorted(r[0] or "" for r in kept.collect()) == ["", "2-7_2025-01-01"]


def test_batch_rejected_whole(spark):
    rows = [(1, "alta", "2025-01-15", "1-9", "Exitoso", "ok"), (1, "alta", "15-01-2025", "2-7", "Exitoso", "ok"),
            (2, "alta", "2025-1-5", "3-5", "Exitoso", "ok"), (3, "alta", None, "4-3", None, "ok")]
    batch = spark.createDataFrame(rows, "batch_id bigint, flujo string, fecha_contrato string, rut string, "
                                        "estado string, detalle string")
    bad = violations(batch, ["fecha_contrato", "rut", "estado", "detalle"], "fecha_contrato",
                     parse_posted_date, F.col("flujo"))
    assert sorted((r.batch_id, r.campo, r.valor) for r in bad.collect()) == [
        (1, "fecha_contrato", "15-01-2025"), (3, "estado", None), (3, "fecha_contrato", None)]
    assert sorted(r.batch_id for r in accepted_rows(batch, bad).collect()) == [2]


def test_payload_scan(spark):
    payloads = spark.createDataFrame([('[{"a": "x", "b": "ñ"}, {"a": "y"}]',), ('{"a": "z", "b": 1}',), ("[]",)],
                                     "payload string")
    got = sorted(tuple(r) for r in scan_payloads(payloads, ["a", "b"]).collect())
    assert got == [("x", "ñ"), ("y", None), ("z", "1")]
    scalar = spark.createDataFrame([("3",)], "payload string")
    with pytest.raises(Exception, match="not a JSON array or object"):
        scan_payloads(scalar, ["a"]).collect()


def test_landed_payload_files(spark, tmp_path):
    from legajo.sources.json_reports import read_json_reports
    good = tmp_path / "good"
    good.mkdir()
    (good / "a.json").write_text('[{"flujo": "alta", "rut_trabajador": "1-9"}, {"flujo": "anexo", "monto": 12}]',
                                 encoding="utf-8")
    (good / "b.json").write_text('{"flujo": "baja", "rut_trabajador": "Ñandú 2-7"}', encoding="utf-8")
    (good / "c.json").write_text("[]", encoding="utf-8")
    rows = sorted(tuple(r) for r in read_json_reports(spark, str(good), ["flujo", "rut_trabajador", "monto"]).collect())
    assert rows == [("alta", "1-9", None), ("anexo", None, "12"), ("baja", "Ñandú 2-7", None)]
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "d.json").write_text("3", encoding="utf-8")
    with pytest.raises(Exception):
        read_json_reports(spark, str(bad), ["flujo"]).collect()


def test_layout_operators(spark):
    from legajo.operators.layout import (drop_superseded, project_padded, project_present,
                                         project_strict, rename_columns, stamp_constants)
    df = spark.createDataFrame([("1", "a", "x")], "rut string, email string, sexo string")
    assert project_present(df, ["EMAIL", "sexo", "rut"]).columns == ["sexo", "rut"]
    with pytest.raises(Exception):
        project_strict(df, ["rut", "missing"]).columns
    padded = project_padded(df, {"rut": "string", "monto": "decimal(18,2)"})
    assert padded.columns == ["rut", "monto"] and padded.first().monto is None
    assert rename_columns(df, {"EMAIL": "EMAIL_TRABAJADOR", "NADA": "X"}, upper=True).columns == [
        "RUT", "EMAIL_TRABAJADOR", "SEXO"]
    assert drop_superseded(df, ["sexo", "nombres"]).columns == ["rut", "email"]
    stamped = stamp_constants(df, {"sexo": "F", "n": F.lit(44).cast("int")}).first()
    assert (stamped.sexo, stamped.n) == ("F", 44)


def test_empty_report_keeps_declared_schema(spark, tmp_path):
    from legajo.plans import manifests
    from legajo.sources.tables import SCHEMAS
    for name in ("signatures", "requirements"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = manifests.signed_risk_kits(spark, str(tmp_path))
    assert rows.count() == 0
    assert rows.columns == manifests.SIGNED_COLUMNS
