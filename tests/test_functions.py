"""Edge cases of the column functions, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from legajo.functions import dates as D
from legajo.functions import keys as K
from legajo.functions import policy as P
from legajo.functions.text import fold_accents, normalize_rut, strip_ws


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_previous_month_bounds():
    assert D.previous_month("2024-03-31") == (dt.datetime(2024, 2, 1), dt.datetime(2024, 2, 29, 23, 59, 59))
    assert D.previous_month("2024-01-01") == (dt.datetime(2023, 12, 1), dt.datetime(2023, 12, 31, 23, 59, 59))
    assert D.spanish_period_label("2026-01-15") == "Diciembre 2025"


def test_strict_timestamp(spark):
    got = one_col(spark, ["2024-01-31 23:59:59", "2024-02-30 10:00:00", "2024-1-05 10:00:00",
                          "2024-01-05T10:00:00", None, " 2024-01-05 10:00:00"],
                  D.parse_strict_timestamp)
    assert got == [dt.datetime(2024, 1, 31, 23, 59, 59), None, None, None, None, None]
    bad = one_col(spark, ["2024-01-31 23:59:59", "07/07/2025 15:55", None], D.strict_timestamp_violation)
    assert bad == [False, True, False]


def test_lenient_dates(spark):
    values = ["2025/01/15 10:00", "13/01/2025", "02/03/2025", "n/a", "2025-03-04 00:00:00",
              "pendiente", "", None, " 2025-1-5 ", "31/02/2025"]
    assert one_col(spark, values, D.parse_date_lenient) == [
        dt.date(2025, 1, 15), dt.date(2025, 1, 13), dt.date(2025, 2, 3), None, dt.date(2025, 3, 4),
        None, None, None, dt.date(2025, 1, 5), None]
    assert one_col(spark, ["02/03/2025", "13/01/2025"], lambda c: D.parse_date_lenient(c, day_first=True)) == [
        dt.date(2025, 3, 2), dt.date(2025, 1, 13)]


def test_posted_and_iso_dates(spark):
    assert one_col(spark, ["2025-1-5", "15-01-2025", "2025-01-15 ", "2025-02-29"], D.parse_posted_date) == [
        dt.date(2025, 1, 5), None, None, None]
    got = one_col(spark, ["2025-01-15", "2025-01-15T10:20:30", "2025-01-15T10:20:30.5-03:00",
                          "2025-01-15T10:20:30Z", "15/01/2025", "2025-01-15 10:20:30"], D.parse_iso8601)
    assert got == [dt.datetime(2025, 1, 15), dt.datetime(2025, 1, 15, 10, 20, 30),
                   dt.datetime(2025, 1, 15, 10, 20, 30, 500000), dt.datetime(2025, 1, 15, 10, 20, 30),
                   None, None]


def test_spanish_month_text(spark):
    assert one_col(spark, ["January 2024", "in January", None], D.spanish_month_text) == [
        "Enero 2024", "in January", None]


def test_text_helpers(spark):
    assert one_col(spark, [" Ñuñoa ", "Peñalolén", "\tÁlamo\t", None], fold_accents) == [
        "Nunoa", "Penalolen", "Alamo", None]
    # An 'n' followed by a separate combining tilde folds like the precomposed letter.
    assert one_col(spark, ["Nuñoa"], fold_accents) == ["Nunoa"]
    assert one_col(spark, [" 11.111.111-1 ", "\t9.876.543-k", None], normalize_rut) == [
        "11111111-1", "9876543-k", None]
    assert one_col(spark, ["\t a b \n"], strip_ws) == ["a b"]


def test_filing_key(spark):
    df = spark.createDataFrame([(" 11.111.111-1 ", dt.date(2025, 1, 15)), ("2-7", None), (None, dt.date(2025, 1, 1))],
                               "rut string, d date")
    got = [r[0] for r in df.select(K.filing_key(F.col("rut"), F.col("d"))).collect()]
    assert got == ["11111111-1_2025-01-15", "2-7_", None]


def test_success_rule(spark):
    rows = [(" OK ", "x"), ("Error", "... Ya tienes una relación laboral vigente ..."),
            ("error", "Ya tienes una relación laboral vigente"), ("Rechazado", "x"), (None, None),
            ("Terminado", None)]
    df = spark.createDataFrame(rows, "estado string, detalle string")
    got = [r[0] for r in df.select(K.is_successful(F.col("estado"), F.col("detalle"))).collect()]
    assert got == [True, True, False, False, False, True]


def test_ledger_key(spark):
    df = spark.createDataFrame([(" 11.111.111-1_2025-01-15 ", None, None), (None, " 2-7 ", dt.date(2025, 1, 5))],
                               "id string, rut string, f date")
    got = [r[0] for r in df.select(K.ledger_key(F.col("id"), F.col("rut"), F.col("f"))).collect()]
    assert got == ["11111111-1_2025-01-15", "2-7_2025-01-05"]


def test_policy(spark):
    df = spark.createDataFrame([("100", "x", "GUARDIA nocturno", "1"), ("1.000", "", "Contador", "0"),
                                (None, "n.5", None, "1.0")], "a string, b string, cargo string, flag string")
    got = df.select(P.sum_allowances(F.col("a"), F.col("b")), P.article_38(F.col("cargo")),
                    P.working_days(F.col("cargo")), P.recode_flag(F.col("flag"))).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("100.00"), "Si", P.ALL_WEEK, "Si"), (Decimal("1.00"), "No", P.WEEKDAYS, "No"),
        (Decimal("0.00"), "No", P.WEEKDAYS, "1.0")]


def test_concat_surnames_null(spark):
    from legajo.operators.enrich import master_attributes
    df = spark.createDataFrame([("1-9", "r", "1990-01-01", "Ana", "Rojas", None, "F", "Chilena")],
                               "rut_dv string, region1 string, fecha_nacimiento string, nombres string, "
                               "ap_paterno string, ap_materno string, sexo string, nacionalidad string")
    assert master_attributes(df).first()["apellidos"] is None


@pytest.mark.parametrize("header,expected", [("Ap. Paterno", "ap_paterno"), ("RUT-DV", "rut_dv"),
                                             ("N° Días (%)", "n_dias_"), ("Pingüino", "pingüino")])
def test_header_normalisation(header, expected):
    from legajo.sources.headers import normalize_header
    assert normalize_header(header) == expected


def test_strict_timestamp_rejects_impossible_clock_times(spark):
    got = one_col(spark, ["2025-12-31 24:00:00", "2025-12-31 23:60:00", "2025-13-01 00:00:00",
                          "2024-02-29 12:00:00", "2025-12-31 23:59:59 "], D.strict_timestamp_violation)
    assert got == [True, True, True, False, True]


def test_period_label_for_every_month():
    labels = [D.spanish_period_label(f"2026-{m:02d}-10") for m in range(1, 13)]
    assert labels[0] == "Diciembre 2025" and labels[1] == "Enero 2026" and labels[-1] == "Noviembre 2026"
