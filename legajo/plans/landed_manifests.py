"""Monthly document manifests straight from the HR platform's landed JSON answers.

A document lands again whenever it changes.  Its newest landing counts for the monthly
manifests; all its landings together tell which documents became complete only after their
month's manifest was made, and so were never delivered.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions.dates import parse_strict_timestamp, previous_month, strict_timestamp_violation, ts_literal
from legajo.operators.catalog import fan_out
from legajo.plans.common import DEFAULT_AS_OF
from legajo.plans.manifest_runs import all_types, report_of_type
from legajo.plans.manifests import (FOLDER_REPORTS, SIGNED_BY_WORKER, SIGNED_REPORTS, reclassified_type,
                                    report_summary)
from legajo.session import reliable_checkpoint, work_path
from legajo.sources.json_reports import landed_documents, unreadable_payloads
from legajo.sources.tables import Tables

SIGNATURE_ANSWERS, FOLDER_ANSWERS = "firmas", "carpeta"
FIELDS = ["id_documento", "rut", "flog", "nombre_del_documento", "tipo_del_documento",
          "firma_del_colaborador", "nombre_documento", "tipo_documento"]
# Later landings win; within one payload the later document.
LANDING_ORDER = ["landed_at", "payload_id", "orden"]
MANIFEST_COLUMNS = ["report", "client", "rut", "modulo", "tablero", "documento_cr_carpeta",
                    "tipo_documento", "nombre_documento", "Documentos_subcontrataley", "flog"]
# When last month's manifests were delivered, when the caller does not say.
DEFAULT_DELIVERED_AT = dt.datetime(2026, 1, 2)
LATE_COLUMNS = ["mes", "report", "client", "id_documento", "rut", "Documentos_subcontrataley", "flog",
                "llegada"]


def document_versions(landed: DataFrame) -> DataFrame:
    """Every landing of every document, with its type and name in common columns and, in ``mes``,
    the month whose manifest takes it (null when none does)."""
    docs = landed_documents(landed.filter(F.col("report").isin(SIGNATURE_ANSWERS, FOLDER_ANSWERS)), FIELDS)
    signature = F.col("report") == F.lit(SIGNATURE_ANSWERS)
    docs = docs.withColumns({
        "tipo_documento": F.when(signature, reclassified_type(F.col("tipo_del_documento"), F.col("nombre_del_documento")))
        .otherwise(F.col("tipo_documento")),
        "nombre_documento": F.when(signature, F.col("nombre_del_documento")).otherwise(F.col("nombre_documento"))})
    taken = F.when(signature, (F.col("firma_del_colaborador") == F.lit(SIGNED_BY_WORKER))
                   & F.col("tipo_documento").isin(list(all_types(SIGNED_REPORTS)))) \
        .otherwise(F.col("tipo_documento").isin(list(all_types(FOLDER_REPORTS))))
    month = F.trunc(parse_strict_timestamp(F.col("flog")), "month")
    return docs.select("client", "report", *LANDING_ORDER, "id_documento", "rut", "tipo_documento",
                       "nombre_documento", "flog", F.when(taken, month).alias("mes"))


def current_documents(versions: DataFrame) -> DataFrame:
    """The newest version of each document, and in ``llegada`` when the first of its versions landed
    that the same month's manifest takes.

    Documents without an id all count.  Both steps are plain maxima and minima, combined before the
    shuffle, so a document that landed any number of times costs one row a task.
    """
    nameless = F.when(F.col("id_documento").isNull(), F.struct("payload_id", "orden")).alias("_place")
    newest = F.max(F.struct(*LANDING_ORDER, "rut", "tipo_documento", "nombre_documento", "flog"))
    by_month = versions.groupBy("client", "report", "id_documento", nameless, "mes").agg(
        newest.alias("_version"), F.min("landed_at").alias("llegada"))
    latest = by_month.groupBy("client", "report", "id_documento", "_place").agg(
        F.max(F.struct("_version", "mes", "llegada")).alias("_latest"))
    return latest.select("client", "report", "id_documento", "_latest._version.*", "_latest.mes", "_latest.llegada")


def manifest_rows(current: DataFrame, chosen: DataFrame, requirements: DataFrame) -> DataFrame:
    """``chosen`` documents under their manifest's name, one row per requirement they satisfy.

    Documents of a client are left out where any of its current documents in the same kind of
    answer has a malformed timestamp.
    """
    failed = current.filter(strict_timestamp_violation(F.col("flog"))).select("client", "report").distinct()
    rows = chosen.join(failed, ["client", "report"], "left_anti")
    rows = rows.withColumns({"report": report_of_type(F.col("tipo_documento"), SIGNED_REPORTS + FOLDER_REPORTS),
                             "flog": parse_strict_timestamp(F.col("flog"))})
    return fan_out(rows, requirements, F.col("tipo_documento"))


@dataclass
class LandedRun:
    """The manifest rows with their period, row count and the payloads that could not be read."""
    rows: DataFrame
    desde: dt.datetime
    hasta: dt.datetime
    summary: DataFrame
    quarantine_path: str


def run_landed_manifests(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                         quarantine_path: str | None = None) -> LandedRun:
    """Build last month's ten document manifests from ``landed_reports``.

    Payloads that are no JSON objects are stored whole under ``quarantine_path``, by default a fresh
    folder under the checkpoint folder; a rerun replaces them.
    """
    t = Tables(spark, tables_dir)
    quarantine_path = quarantine_path or work_path(spark, "unreadable_payloads")
    unreadable_payloads(t.landed_reports).write.mode("overwrite").parquet(quarantine_path)
    start, end = previous_month(as_of)
    current = reliable_checkpoint(current_documents(document_versions(t.landed_reports)))
    owed = current.filter(F.col("mes") == F.lit(start.date()))
    rows = manifest_rows(current, owed, t.requirements).select(*MANIFEST_COLUMNS)
    return LandedRun(rows, start, end, report_summary(rows, as_of), quarantine_path)


def landed_json_manifests(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          quarantine_path: str | None = None) -> DataFrame:
    """Last month's ten signed-document and folder manifests from landed JSON answers."""
    return run_landed_manifests(spark, tables_dir, as_of, quarantine_path).rows


def late_document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that their month's manifest would take now but could not when it was made.

    A month's manifest is made during the month after it, so what lands later is too late.
    """
    t = Tables(spark, tables_dir)
    current = reliable_checkpoint(current_documents(document_versions(t.landed_reports)))
    made_by = F.add_months("mes", 2).cast("timestamp_ntz")
    late = current.filter(F.col("id_documento").isNotNull() & (F.col("llegada") >= made_by))
    return manifest_rows(current, late, t.requirements).select(*LATE_COLUMNS)


def build_manifest_changes(landed: DataFrame, requirements: DataFrame, as_of, delivered_at: dt.datetime) -> DataFrame:
    """Manifest rows that the delivered and the present manifests hold a different number of times.

    Payloads are parsed once for both.  Each manifest row counts 1 now and -1 as delivered, and one
    sum, combined before its shuffle, leaves the difference.
    """
    month = F.lit(previous_month(as_of)[0].date())
    versions = reliable_checkpoint(document_versions(landed))
    now = current_documents(versions).withColumn("_n", F.lit(1))
    then = current_documents(versions.filter(F.col("landed_at") < ts_literal(delivered_at))).withColumn("_n", F.lit(-1))
    both = reliable_checkpoint(now.unionByName(then))
    rows = manifest_rows(both, both.filter(F.col("mes") == month), requirements)
    changes = rows.groupBy(*MANIFEST_COLUMNS).agg(F.sum("_n").alias("_n")).filter(F.col("_n") != 0)
    return changes.select(*MANIFEST_COLUMNS, F.when(F.col("_n") > 0, "agregado").otherwise("retirado").alias("cambio"),
                          F.abs("_n").alias("veces"))


def manifest_changes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     delivered_at: dt.datetime = DEFAULT_DELIVERED_AT) -> DataFrame:
    """Rows to add to and withdraw from last month's manifests as delivered at ``delivered_at``."""
    t = Tables(spark, tables_dir)
    return build_manifest_changes(t.landed_reports, t.requirements, as_of, delivered_at)
