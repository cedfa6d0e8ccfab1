"""Whole-run manifest jobs: every report for every client in one run, written per
client and report, and a resumable month-by-month backfill of the document reports.

Reports that share a source are computed from one scan: the two signed-document
reports from one pass over signatures, the eight folder reports from one pass over
the personnel folders.  Output is written with dynamic partition overwrite, so a
rerun replaces a client's report instead of adding to it; one rebalancing shuffle of
the (small) report rows before each write keeps the file count per partition low.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions.dates import date_literal, parse_strict_timestamp, previous_month, ts_literal
from legajo.operators.catalog import fan_out
from legajo.plans.common import DEFAULT_AS_OF, client_states, drop_failed_clients
from legajo.plans.manifests import (ALL_REPORTS, CUSTOM_ANNEX, FOLDER_COLUMNS, FOLDER_REPORTS,
                                    SIGNED_BY_WORKER, SIGNED_COLUMNS, SIGNED_REPORTS,
                                    build_attendance_manifest, build_bank_transfer_manifest,
                                    build_payslip_manifest, reclassified_type, signed_candidates)
from legajo.session import reliable_checkpoint, session_setting, work_path
from legajo.sources.files import path_exists
from legajo.sources.tables import Tables

STATUS_COLUMNS = ["client", "report", "status", "total_registros", "desde", "hasta"]
BACKFILL_COLUMNS = ["client", "report", "mes", "status", "total_registros"]
DONE_FOLDER = "_months_done"
# Shuffled bytes that one write task sorts.  Report rows repeat their texts, so they take about fifteen
# times as much memory as in the shuffle.
WRITE_TASK_BYTES = "16m"


def report_of_type(type_col: Column, reports) -> Column:
    out = F.lit(None).cast("string")
    for spec in reversed(reports):
        out = F.when(type_col.isin(list(spec.types)), F.lit(spec.name)).otherwise(out)
    return out


def all_types(reports) -> tuple[str, ...]:
    return tuple(t for spec in reports for t in spec.types)


def signed_reports(signatures: DataFrame, requirements: DataFrame, as_of,
                   failed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the kit and contract reports from one scan, with a ``report`` column and the
    source columns named in ``keep``."""
    rows = drop_failed_clients(signed_candidates(signatures, as_of, all_types(SIGNED_REPORTS)), failed)
    rows = fan_out(rows, requirements, F.col("tipo_del_documento")).select(*SIGNED_COLUMNS, *keep)
    return rows.withColumn("report", report_of_type(F.col("tipo_del_documento"), SIGNED_REPORTS))


def folder_reports(folder: DataFrame, requirements: DataFrame, as_of,
                   failed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of the eight folder reports from one scan, with a ``report`` column and the
    source columns named in ``keep``."""
    start, end = previous_month(as_of)
    ts = parse_strict_timestamp(F.col("flog"))
    rows = (folder.filter(F.col("tipo_documento").isin(list(all_types(FOLDER_REPORTS))))
            .filter(F.col("flog").between(start.strftime("%Y-%m-%d %H:%M:%S"),
                                          end.strftime("%Y-%m-%d %H:%M:%S")))
            .withColumn("flog", ts)
            .filter(F.col("flog").between(ts_literal(start), ts_literal(end))))
    rows = drop_failed_clients(rows, failed)
    rows = fan_out(rows, requirements, F.col("tipo_documento")).select(*FOLDER_COLUMNS, *keep)
    return rows.withColumn("report", report_of_type(F.col("tipo_documento"), FOLDER_REPORTS))


def _partition_files(spark: SparkSession, output_path: str, partition_cols: list[str], wanted: Column) -> DataFrame:
    """Files of the partitions that match ``wanted``, with their rows."""
    schema = ", ".join(f"{c} {'date' if c == 'mes' else 'string'}" for c in partition_cols)
    return (spark.read.schema(schema).parquet(output_path).filter(wanted)
            .groupBy(*partition_cols, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n")))


def _write_partitioned(rows: DataFrame, output_path: str, partition_cols: list[str],
                       replaced: Column) -> DataFrame:
    """Write ``rows`` by partition and return how many rows each partition got.

    Partitions of an earlier run that match ``replaced`` and get no rows now are overwritten
    with an empty file, so a rerun leaves nothing stale: they are those that still hold a file
    from before.  The rebalance hint clusters rows by partition value so each gets a few large
    files rather than one file per scan task; AQE splits the partition of a client holding a
    third of the rows across several writers, so that no task sorts much more than ``WRITE_TASK_BYTES``.
    """
    spark = rows.sparkSession
    before = []
    if path_exists(spark, output_path):
        before = [r["file"] for r in _partition_files(spark, output_path, partition_cols, replaced).select("file").collect()]
    with session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", WRITE_TASK_BYTES):
        (rows.hint("rebalance", *partition_cols)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols).parquet(output_path))
    if before:
        kept = {r["file"] for r in _partition_files(spark, output_path, partition_cols, replaced).select("file").collect()}
        for folder in {file.rsplit("/", 1)[0] for file in kept.intersection(before)}:
            rows.drop(*partition_cols).limit(0).write.mode("overwrite").parquet(folder)
    written = _partition_files(spark, output_path, partition_cols, replaced)
    return written.groupBy(*partition_cols).agg(F.sum("n").alias("n"))


def _counts(spark: SparkSession, output_path: str, keys: list[str], schema: str) -> DataFrame:
    """Row counts per output partition, read back from what was written."""
    if not path_exists(spark, output_path):
        return spark.createDataFrame([], schema + ", n bigint")
    written = spark.read.schema(schema).parquet(output_path)
    return written.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def all_clients(*tables: DataFrame) -> DataFrame:
    """Every client value of the given tables; partial aggregation keeps the shuffle tiny."""
    out = None
    for t in tables:
        part = t.select("client").filter(F.col("client").isNotNull())
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def _with_reports(clients: DataFrame, reports) -> DataFrame:
    """Each client once per report name (a literal list of fixed length, not a join)."""
    return clients.withColumn("report", F.explode(F.array(*[F.lit(r.name) for r in reports])))


def write_multi_client_manifest(spark: SparkSession, signatures: DataFrame, folder: DataFrame,
                                attendance: DataFrame, transfers: DataFrame,
                                requirements: DataFrame, code_lists: DataFrame,
                                output_path: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write all thirteen reports under ``report=<name>/client=<client>`` and return one
    status row per client and report."""
    signers, holders = client_states(signatures), client_states(folder)
    sig_failed, fold_failed = (c.filter("failed").select("client") for c in (signers, holders))
    families = [
        signed_reports(signatures, requirements, as_of, sig_failed),
        folder_reports(folder, requirements, as_of, fold_failed),
        build_attendance_manifest(attendance, requirements, code_lists, as_of)
        .withColumn("report", F.lit("asistencia")),
        build_payslip_manifest(attendance, requirements, code_lists, as_of)
        .withColumn("report", F.lit("liquidaciones")),
        build_bank_transfer_manifest(transfers, requirements, code_lists)
        .withColumn("report", F.lit("transferencias")),
    ]
    names = [[r.name for r in SIGNED_REPORTS], [r.name for r in FOLDER_REPORTS],
             ["asistencia"], ["liquidaciones"], ["transferencias"]]
    counts = reduce(DataFrame.unionByName, [
        _write_partitioned(rows, output_path, ["report", "client"], F.col("report").isin(reports))
        for rows, reports in zip(families, names)])

    start, end = previous_month(as_of)
    grid = _with_reports(all_clients(signers, holders, attendance, transfers), ALL_REPORTS)
    failed = (sig_failed.withColumn("_src", F.lit("signatures"))
              .unionByName(fold_failed.withColumn("_src", F.lit("folder")))
              .withColumn("_failed", F.lit(True)))
    source = F.when(F.col("report").isin([r.name for r in SIGNED_REPORTS]), F.lit("signatures")) \
        .when(F.col("report").isin([r.name for r in FOLDER_REPORTS]), F.lit("folder"))
    out = (grid.withColumn("_src", source)
           .join(failed, ["client", "_src"], "left")
           .join(counts, ["client", "report"], "left"))
    is_failed = F.coalesce(F.col("_failed"), F.lit(False))
    return out.select(
        "client", "report",
        F.when(is_failed, F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        F.when(is_failed, F.lit(None)).otherwise(F.coalesce(F.col("n"), F.lit(0)))
        .cast("bigint").alias("total_registros"),
        ts_literal(start).alias("desde"), ts_literal(end).alias("hasta"))


def multi_client_manifest(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                          as_of=DEFAULT_AS_OF) -> DataFrame:
    """All thirteen monthly reports for every client in one run; one status row each."""
    t = Tables(spark, tables_dir)
    output_path = output_path or work_path(spark, "multi_client_manifest")
    status = write_multi_client_manifest(spark, t.signatures, t.folder, t.attendance, t.transfers,
                                         t.requirements, t.code_lists, output_path, as_of)
    return reliable_checkpoint(status)


# ---- month-by-month backfill ------------------------------------------------------

def month_range(first_month: str, last_month: str) -> list[dt.date]:
    y, m = (int(x) for x in first_month.split("-")[:2])
    ly, lm = (int(x) for x in last_month.split("-")[:2])
    out = []
    while (y, m) <= (ly, lm):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def _months_done(spark: SparkSession, output_path: str) -> set[dt.date]:
    done_path = f"{output_path}/{DONE_FOLDER}"
    if not path_exists(spark, done_path):
        return set()
    return {r["mes"] for r in spark.read.schema("mes date").parquet(done_path).collect()}


def backfill_rows(signatures: DataFrame, folder: DataFrame, requirements: DataFrame,
                  months: list[dt.date], sig_failed: DataFrame, fold_failed: DataFrame) -> list[DataFrame]:
    """Report rows of the given months, each stamped with ``mes``; one scan per source."""
    first = dt.datetime(months[0].year, months[0].month, 1)
    after_last = dt.datetime(months[-1].year + (months[-1].month == 12),
                             months[-1].month % 12 + 1, 1)
    lo = first.strftime("%Y-%m-%d %H:%M:%S")
    hi = (after_last - dt.timedelta(seconds=1)).strftime("%Y-%m-%d %H:%M:%S")
    wanted = [date_literal(m) for m in months]

    def in_months(df: DataFrame) -> DataFrame:
        ts = parse_strict_timestamp(F.col("flog"))
        return (df.filter(F.col("flog").between(lo, hi))
                .withColumn("flog", ts)
                .withColumn("mes", F.trunc(F.col("flog"), "month"))
                .filter(F.col("mes").isin(wanted)))

    signed_types = list(all_types(SIGNED_REPORTS))
    sig = (signatures.filter(F.col("firma_del_colaborador") == F.lit(SIGNED_BY_WORKER))
           .filter(F.col("tipo_del_documento").isin(signed_types + [CUSTOM_ANNEX]))
           .withColumn("tipo_del_documento",
                       reclassified_type(F.col("tipo_del_documento"), F.col("nombre_del_documento")))
           .filter(F.col("tipo_del_documento").isin(signed_types)))
    sig = drop_failed_clients(in_months(sig), sig_failed)
    sig = (fan_out(sig, requirements, F.col("tipo_del_documento"))
           .select(*SIGNED_COLUMNS, "mes")
           .withColumn("report", report_of_type(F.col("tipo_del_documento"), SIGNED_REPORTS)))
    fol = folder.filter(F.col("tipo_documento").isin(list(all_types(FOLDER_REPORTS))))
    fol = drop_failed_clients(in_months(fol), fold_failed)
    fol = (fan_out(fol, requirements, F.col("tipo_documento"))
           .select(*FOLDER_COLUMNS, "mes")
           .withColumn("report", report_of_type(F.col("tipo_documento"), FOLDER_REPORTS)))
    return [sig, fol]


def run_monthly_backfill(spark: SparkSession, signatures: DataFrame, folder: DataFrame,
                         requirements: DataFrame, output_path: str, first_month: str = "2025-01",
                         last_month: str = "2025-12", months_per_pass: int | None = None) -> DataFrame:
    """Write the ten document reports for every month of the range and return counts.

    Months already recorded as finished under ``_months_done`` are skipped, so a
    stopped run resumes where it left off.  The remaining months are processed in
    passes of ``months_per_pass`` (all at once by default): each pass scans each
    source once, overwrites its months' partitions and only then records them as
    finished, so a pass cut short is simply redone.
    """
    months = month_range(first_month, last_month)
    signers, holders = client_states(signatures), client_states(folder)
    sig_failed, fold_failed = (c.filter("failed").select("client") for c in (signers, holders))
    done = _months_done(spark, output_path)
    todo = [m for m in months if m not in done]
    step = months_per_pass or max(len(todo), 1)
    for i in range(0, len(todo), step):
        chunk = todo[i:i + step]
        in_pass = F.col("mes").isin([date_literal(m) for m in chunk])
        families = backfill_rows(signatures, folder, requirements, chunk, sig_failed, fold_failed)
        for rows, reports in zip(families, (SIGNED_REPORTS, FOLDER_REPORTS)):
            _write_partitioned(rows, output_path, ["client", "report", "mes"],
                               in_pass & F.col("report").isin([r.name for r in reports]))
        (spark.createDataFrame([(m,) for m in chunk], "mes date")
         .write.mode("append").parquet(f"{output_path}/{DONE_FOLDER}"))

    counts = _counts(spark, output_path, ["client", "report", "mes"],
                     "client string, report string, mes date")
    reports = SIGNED_REPORTS + FOLDER_REPORTS
    grid = (_with_reports(all_clients(signers, holders), reports)
            .withColumn("mes", F.explode(F.array(*[date_literal(m) for m in months]))))
    failed = (sig_failed.withColumn("_src", F.lit("signatures"))
              .unionByName(fold_failed.withColumn("_src", F.lit("folder")))
              .withColumn("_failed", F.lit(True)))
    source = F.when(F.col("report").isin([r.name for r in SIGNED_REPORTS]),
                    F.lit("signatures")).otherwise(F.lit("folder"))
    out = (grid.withColumn("_src", source)
           .join(failed, ["client", "_src"], "left")
           .join(counts, ["client", "report", "mes"], "left"))
    is_failed = F.coalesce(F.col("_failed"), F.lit(False))
    return out.select(
        "client", "report", "mes",
        F.when(is_failed, F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        F.when(is_failed, F.lit(None)).otherwise(F.coalesce(F.col("n"), F.lit(0)))
        .cast("bigint").alias("total_registros"))


def monthly_manifest_backfill(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                              first_month: str = "2025-01", last_month: str = "2025-12",
                              months_per_pass: int | None = None) -> DataFrame:
    """Rebuild the ten document reports for each month of a range, resumably."""
    t = Tables(spark, tables_dir)
    output_path = output_path or work_path(spark, "monthly_manifest_backfill")
    out = run_monthly_backfill(spark, t.signatures, t.folder, t.requirements, output_path,
                               first_month, last_month, months_per_pass)
    return reliable_checkpoint(out)
