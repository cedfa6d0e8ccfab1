"""Employment spans, present contract terms and typing errors in tax IDs, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from legajo.functions.text import has_check_digit
from legajo.operators.intervals import merge_periods
from legajo.plans.employment import TERMS, build_contract_terms
from legajo.plans.rut_corrections import build_misspelled_ruts, one_error_apart
from legajo.sources.tables import SCHEMAS


def test_merged_periods_cover_the_same_days(spark):
    rng = random.Random(3)
    rows = [(k, s, s + rng.randint(-2, 9)) for k in range(40) for s in [rng.randint(0, 60) for _ in range(rng.randint(1, 9))]]
    found = merge_periods(spark.createDataFrame(rows, "k int, a int, b int"), "k", "a", "b").collect()
    for key in range(40):
        days = {d for k, a, b in rows if k == key for d in range(a, b + 1)}
        starts = sorted(d for d in days if d - 1 not in days)
        ends = sorted(d for d in days if d + 1 not in days)
        assert sorted((r["a"], r["b"]) for r in found if r["k"] == key) == list(zip(starts, ends))


def test_terms_take_the_latest_filled_value(spark):
    columns = ["flujo", "rut_trabajador", "fecha_suscrpcion", "fecha_ini_relaboral", "cargo", "sueldo_base", "turnos"]
    rows = [("alta", "1.1-1", "2025-01-01", None, "Guardia", "100", "T"), ("alta", "11-1", None, "2025-03-01", "Jefe", "200", None),
            ("anexo", "11-1 ", "2025-03-01", None, " ", "300", None), ("anexo", "11-1", "2025-05-01", None, None, "", None),
            ("anexo", "11-1", "2026-05-01", None, "Futuro", "9", None), ("anexo", "11-1", None, "2025-06-01", "Sin fecha", "9", None),
            ("anexo", "22-2", "2025-05-01", None, "Sin alta", "1", None), ("alta", None, "2025-05-01", None, "Sin rut", "1", None)]
    given = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    contracts = given.select(*columns, *[F.lit(None).cast("string").alias(c) for c in TERMS if c not in columns])
    codes = spark.createDataFrame([], SCHEMAS["code_lists"])
    terms = build_contract_terms(contracts, codes, "2026-01-15").collect()
    assert [(r["rut"], r["fecha_alta"], r["ultimo_anexo"], r["cargo"], r["sueldo_base"], r["turnos"]) for r in terms] \
        == [("11-1", dt.date(2025, 3, 1), dt.date(2025, 5, 1), "Jefe", "300", None)]


def test_check_digits_and_typing_errors(spark):
    ruts = {"11111111-1": True, "12345678-5": True, "12345678-6": False, "6-K": True, "6-k": True, "0-0": True,
            "": False, "-1": False, "1.1-1": False, "11111111-1\n": False, None: False}
    found = spark.createDataFrame([(r,) for r in ruts], "rut string").select("rut", has_check_digit(F.col("rut")).alias("ok"))
    assert {r["rut"]: r["ok"] for r in found.collect()} == ruts
    pairs = {("abcd", "abdc"): True, ("abcd", "bacd"): True, ("abcd", "abcx"): True, ("abcd", "abc"): True, ("", "a"): True,
             ("abcd", "xabcd"): True, ("abcd", "abcd"): False, ("abcd", "cbad"): False, ("abcd", "bcda"): False, ("ab", "ba"): True}
    rows = spark.createDataFrame(list(pairs), "a string, b string").select("a", "b", one_error_apart(F.col("a"), F.col("b")).alias("ok"))
    assert {(r["a"], r["b"]): r["ok"] for r in rows.collect()} == pairs


def test_misspelled_ruts_send_no_master_keys_to_the_driver(spark):
    master = spark.range(100, 120).select(F.concat("id", F.lit("777-1")).alias("rut_dv"))
    reported = spark.range(3).select(F.concat(F.lit("10"), "id", F.lit("77-1")).alias("rut"))
    pairs = build_misspelled_ruts(reported, master)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["rut"], r["rut_maestro"], r["filas"]) for r in pairs.collect()) == [
        (f"10{i}77-1", f"10{i}777-1", 1) for i in range(3)]
