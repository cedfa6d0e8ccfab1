"""What each worker and portal has on record across the reports: documents still to upload,
months without a required document, and a worker's file for an inspection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions.dates import date_literal, parse_strict_timestamp, to_date_value
from legajo.functions.keys import SUCCESS_STATES
from legajo.functions.text import normalize_rut, strip_ws
from legajo.operators.catalog import fan_out
from legajo.operators.filed import successful_keys
from legajo.plans.common import DEFAULT_AS_OF, drop_failed_clients, failed_clients
from legajo.plans.filings import HIRE, TERMINATION
from legajo.plans.manifest_runs import all_types, folder_reports, signed_reports
from legajo.plans.manifests import CONTRACT, RISK_KIT, SIGNED_REPORTS, signed_by_worker
from legajo.session import work_path
from legajo.sources.ledger import read_filing_ledger
from legajo.sources.tables import Tables, table_path

UPLOADED, FAILED, PENDING = "cargado", "fallido", "pendiente"
OWED_KEY = ["client", "report", "id_documento", "Documentos_subcontrataley"]
ENROLLED = "SI"
SETTLEMENT = "Finiquito"
# What a worker's file says, in order; each is a fact that some report row establishes.
DOSSIER = ["en_maestro", "contratado", "alta_registrada", "contrato_firmado", "kit_firmado", "enrolado",
           "desvinculado", "baja_registrada", "finiquito"]
OTHER_CONTRACT = "otro_contrato"


# ---- uploads owed to the portals ------------------------------------------------------

def owed_documents(signatures: DataFrame, folder: DataFrame, requirements: DataFrame, as_of) -> DataFrame:
    """Last month's documents of the ten document manifests, one row per requirement they serve."""
    keep = ("id_documento",)
    signed = signed_reports(signatures, requirements, as_of, failed_clients(signatures), keep)
    filed = folder_reports(folder, requirements, as_of, failed_clients(folder), keep)
    columns = [*OWED_KEY, "rut"]
    return signed.select(columns).unionByName(filed.select(columns)).dropDuplicates(OWED_KEY)


def upload_attempts(uploads: DataFrame) -> DataFrame:
    """Attempts, latest attempt and success per client, report, document and requirement."""
    signed = F.col("endpoint").isin([spec.name for spec in SIGNED_REPORTS])
    went_through = F.coalesce(F.lower(strip_ws(F.col("estado"))).isin(SUCCESS_STATES), F.lit(False))
    return (uploads.select(F.col("cliente").alias("client"), F.col("endpoint").alias("report"),
                           F.when(signed, F.col("id_firma")).otherwise(F.col("id_carpeta")).alias("id_documento"),
                           F.col("requisito").alias("Documentos_subcontrataley"), "fecha_subida",
                           went_through.alias("_ok"))
            .groupBy(*OWED_KEY)
            .agg(F.count(F.lit(1)).alias("intentos"), F.max("fecha_subida").alias("ultima_subida"),
                 F.bool_or("_ok").alias("_ok")))


def manifest_upload_status(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each document owed to a client portal last month was uploaded, failed or not tried."""
    t = Tables(spark, tables_dir)
    owed = owed_documents(t.signatures, t.folder, t.requirements, as_of)
    rows = owed.join(upload_attempts(t.portal_uploads), OWED_KEY, "left")
    state = F.when(F.col("_ok"), UPLOADED).when(F.col("intentos") > 0, FAILED).otherwise(PENDING)
    return rows.select("client", "report", "id_documento", "rut", "Documentos_subcontrataley",
                       F.coalesce("intentos", F.lit(0)).cast("bigint").alias("intentos"),
                       "ultima_subida", state.alias("situacion"))


RETRY_COLUMNS = ("cliente string, endpoint string, id_documento bigint, requisito string, intentos bigint, "
                 "ultima_subida timestamp_ntz, detalle string")


def build_upload_retries(uploads: DataFrame) -> DataFrame:
    """Documents and requirements whose uploads all failed, with their latest message.

    Counts and latest uploads are combined before the shuffle.
    """
    signed = F.col("endpoint").isin([spec.name for spec in SIGNED_REPORTS])
    went_through = F.coalesce(F.lower(strip_ws(F.col("estado"))).isin(SUCCESS_STATES), F.lit(False))
    tried = (uploads.withColumn("id_documento", F.when(signed, F.col("id_firma")).otherwise(F.col("id_carpeta")))
             .filter(F.col("id_documento").isNotNull())
             .groupBy("cliente", "endpoint", "id_documento", "requisito")
             .agg(F.count(F.lit(1)).alias("intentos"), F.bool_or(went_through).alias("_ok"),
                  F.max(F.struct("fecha_subida", "upload_id", "detalle")).alias("_latest")))
    return tried.filter(~F.col("_ok")).select(
        "cliente", "endpoint", "id_documento", "requisito", "intentos",
        F.col("_latest.fecha_subida").alias("ultima_subida"), "_latest.detalle")


def upload_retry_plan(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Documents to upload again, written to one folder a portal (``portal=<client>``) under
    ``output_path``, by default a fresh folder under the checkpoint folder; returns what was written."""
    output_path = output_path or work_path(spark, "upload_retry_plan")
    plan = build_upload_retries(Tables(spark, tables_dir).portal_uploads).withColumn("portal", F.col("cliente"))
    plan.hint("rebalance", "portal").write.mode("overwrite").partitionBy("portal").parquet(output_path)
    return spark.read.schema(RETRY_COLUMNS).parquet(output_path).drop("portal")


# ---- months with and without a document ------------------------------------------------

def build_document_history(signatures: DataFrame, requirements: DataFrame, as_of) -> DataFrame:
    """Months satisfied, and months missing since the first, per client, worker and requirement.

    Repeated documents shrink to one row per worker, type and month before anything is joined or
    gathered, so a gathered list never exceeds the number of months.
    """
    day = to_date_value(as_of)
    last = (day.replace(day=1) - dt.timedelta(days=1)).replace(day=1)
    month = F.trunc(parse_strict_timestamp(F.col("flog")), "month")
    signed = signed_by_worker(signatures.filter(F.col("flog") < F.lit(f"{day:%Y-%m}-01")), all_types(SIGNED_REPORTS))
    months = (drop_failed_clients(signed, failed_clients(signatures))
              .select("client", normalize_rut(F.col("rut")).alias("rut"), "tipo_del_documento", month.alias("mes"))
              .filter(F.col("rut").isNotNull() & F.col("mes").isNotNull()).distinct())
    served = fan_out(months, requirements, F.col("tipo_del_documento"))
    history = (served.filter(F.col("Documentos_subcontrataley").isNotNull())
               .groupBy("client", "rut", "Documentos_subcontrataley")
               .agg(F.array_sort(F.collect_set("mes")).alias("meses")))
    since_first = F.sequence(F.col("meses")[0], date_literal(last), F.expr("INTERVAL 1 MONTH"))
    return history.withColumn("faltantes", F.array_except(since_first, F.col("meses")))


def worker_document_history(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Months in which each signed-document requirement was satisfied, and the gaps since."""
    t = Tables(spark, tables_dir)
    return build_document_history(t.signatures, t.requirements, as_of)


# ---- a worker's file ---------------------------------------------------------------------

def _facts(rows: DataFrame, rut: Column, fact: Column | str) -> DataFrame:
    return rows.select(normalize_rut(rut).alias("rut"), (F.lit(fact) if isinstance(fact, str) else fact).alias("hecho"))


def worker_compliance_dossier(spark: SparkSession, tables_dir: str,
                              ledger_paths: list[str] | None = None) -> DataFrame:
    """One row per contracted or terminated worker with what the reports say about them.

    Every report contributes (worker, fact) rows to one aggregation that combines before its
    shuffle, in place of a join per report; a worker with very many documents costs a row a task.
    """
    t = Tables(spark, tables_dir)
    filed = successful_keys(read_filing_ledger(spark, ledger_paths or [table_path(tables_dir, "filing_ledger")],
                                               [HIRE, TERMINATION]))
    signed = signed_by_worker(t.signatures, (CONTRACT, RISK_KIT))
    parts = [
        _facts(t.employees, F.col("rut_dv"), "en_maestro"),
        _facts(t.contracts, F.col("rut_trabajador"),
               F.when(F.col("flujo") == F.lit(HIRE), "contratado").otherwise(OTHER_CONTRACT)),
        _facts(filed.filter(F.col("id").contains("_")), F.regexp_extract("id", r"(?s)^(.*)_", 1),
               F.when(F.col("flujo") == F.lit(HIRE), "alta_registrada").otherwise("baja_registrada")),
        _facts(signed, F.col("rut"),
               F.when(F.col("tipo_del_documento") == F.lit(CONTRACT), "contrato_firmado").otherwise("kit_firmado")),
        _facts(t.attendance.filter(F.col("faceid_enrolado") == F.lit(ENROLLED)), F.col("rut"), "enrolado"),
        _facts(t.terminations, F.col("rut"), "desvinculado"),
        _facts(t.folder.filter(F.col("tipo_documento") == F.lit(SETTLEMENT)), F.col("rut"), "finiquito"),
    ]
    facts = parts[0]
    for part in parts[1:]:
        facts = facts.unionByName(part)
    listed = F.bool_or(F.col("hecho").isin("contratado", OTHER_CONTRACT, "desvinculado"))
    files = (facts.filter(F.col("rut").isNotNull()).groupBy("rut")
             .agg(listed.alias("_listed"), *[F.bool_or(F.col("hecho") == F.lit(name)).alias(name) for name in DOSSIER]))
    return files.filter("_listed").select("rut", *DOSSIER)
