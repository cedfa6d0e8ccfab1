"""Ledger loads: writers, stored keys of filed rows, single scans and compaction."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from legajo.operators.filed import successful_keys
from legajo.plans import outcomes
from legajo.plans.filings import FilingInputs
from legajo.sources import ledger as L
from legajo.sources.tables import Tables, table_path


def files_of(path: str) -> list[str]:
    return glob.glob(os.path.join(path, "flujo=*", "fecha_contrato=*", "*.parquet"))


def recorded(spark, tables_dir: str, loads: int) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="legajo-test-"), "ledger")
    results = Tables(spark, tables_dir).filing_results
    for k in range(loads):
        outcomes.record_filing_outcomes(spark, results.filter(F.col("batch_id") % loads == k), outcomes.FILING_KINDS, path)
    return path


def key_set(df) -> set:
    return {(r["flujo"], r["id"]) for r in df.collect()}


def test_many_tasks_write_a_load_with_many_dates(spark, small_dir):
    files = files_of(recorded(spark, small_dir, 1))
    writers = {os.path.basename(f).split("-")[1] for f in files}
    assert len(writers) > 3
    assert len(files) == len({os.path.dirname(f) for f in files})


def test_a_busy_date_is_split_over_several_files(spark):
    rows = spark.range(100).select(F.lit("alta").alias("flujo"), F.when(F.col("id") < 90, "a").otherwise("b").alias("fecha_contrato"), "id")
    spread = L._spread(rows, ["flujo", "fecha_contrato"], file_rows=20).withColumn("task", F.spark_partition_id())
    tasks = {r["fecha_contrato"]: r["n"] for r in spread.groupBy("fecha_contrato").agg(F.count_distinct("task").alias("n")).collect()}
    assert spread.count() == 100 and tasks["a"] > 1 and tasks["b"] == 1


def test_stored_keys_equal_those_of_all_rows(spark, odd_dir):
    path = recorded(spark, odd_dir, 3)
    landed = table_path(odd_dir, "filing_ledger")
    wanted = successful_keys(L.read_filing_ledger(spark, [landed, path]))
    assert key_set(L.read_filed_keys(spark, [landed, path])) == key_set(wanted)
    inputs = FilingInputs.from_tables(spark, odd_dir, [landed, path])
    for kind in outcomes.FILING_KINDS:
        assert {r["id"] for r in inputs.filed_ids(kind).collect()} == {i for k, i in key_set(wanted) if k == kind}
    plan = L.read_filed_keys(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    assert "estado" not in plan


def test_rows_stored_before_keys_were_kept_still_count(spark, small_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="legajo-test-"), "ledger")
    rows = outcomes.keyed_filing_outcomes(Tables(spark, small_dir).filing_results, "alta", outcomes.DEFAULT_LOADED_AT)
    old = rows.filter("batch_id % 2 = 0").select(*L.FILING_LEDGER_COLUMNS, L.BATCH_COLUMN)
    old.write.partitionBy("flujo", "fecha_contrato").parquet(path)
    assert key_set(L.read_filed_keys(spark, path)) == key_set(successful_keys(old))
    outcomes.record_filing_outcomes(spark, Tables(spark, small_dir).filing_results, "alta", path)
    assert key_set(L.read_filed_keys(spark, path)) == key_set(successful_keys(rows))


def test_a_written_ledger_is_scanned_once(spark, small_dir):
    path = recorded(spark, small_dir, 2)
    plan = L.read_filing_ledger(spark, path)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("estado") and sum("Relation [" in line and "estado" in line for line in plan.splitlines()) == 1


def test_a_compacted_ledger_has_the_same_rows_keys_and_batches(spark, small_dir):
    path = recorded(spark, small_dir, 4)
    target = path + "_compact"
    L.compact_ledger(spark, path, target)
    assert len(files_of(target)) < len(files_of(path))
    assert len(files_of(target)) == len({os.path.dirname(f) for f in files_of(target)})
    before, after = (sorted(map(repr, L.read_filing_ledger(spark, p).collect())) for p in (path, target))
    assert before == after
    assert key_set(L.read_filed_keys(spark, path)) == key_set(L.read_filed_keys(spark, target))
    outcomes.record_filing_outcomes(spark, Tables(spark, small_dir).filing_results, outcomes.FILING_KINDS, target)
    assert L.read_filing_ledger(spark, target).count() == len(before)
