"""Monthly compliance manifests: which worker or site document satisfies which
contractor-portal requirement, for every client in one run.

Signed-document reports (risk kits, contracts) and the eight personnel-folder
reports keep last month's rows of clients whose report timestamps all read
strictly, then fan out to the requirement catalog.  Attendance, payslip and
bank-transfer reports tag rows with a constant requirement and the portal's
site name.  All joins are against small, size-checked, broadcast dimensions, so
the large report tables are scanned once and never shuffled.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions.dates import (parse_strict_timestamp, previous_month, spanish_period_label,
                                    ts_literal)
from legajo.operators.aliases import add_portal_site
from legajo.operators.catalog import constant_requirement, fan_out
from legajo.plans.common import DEFAULT_AS_OF, drop_failed_clients, failed_clients
from legajo.sources.tables import Tables

SIGNED_BY_WORKER = "Firmado Colaborador"
RISK_KIT = "KIT PREVENCION DE RIESGOS"
CUSTOM_ANNEX = "AnexoPersonalizado"
CONTRACT = "Contrato"

SIGNED_COLUMNS = ["client", "rut", "modulo", "tablero", "documento_cr_carpeta",
                  "tipo_del_documento", "nombre_del_documento", "Documentos_subcontrataley", "flog"]
FOLDER_COLUMNS = ["client", "rut", "modulo", "tablero", "documento_cr_carpeta",
                  "tipo_documento", "nombre_documento", "Documentos_subcontrataley", "flog"]
ATTENDANCE_COLUMNS = ["client", "rut", "cliente", "instalacion", "cecos", "tipo_documento",
                      "Documentos_subcontrataley", "modulo", "tablero", "documento_cr_carpeta",
                      "Desde", "Hasta", "instalacion_subcontrataley"]
PAYSLIP_COLUMNS = ["client", "instalacion", "cecos", "modulo", "tablero",
                   "Documentos_subcontrataley", "periodo", "instalacion_subcontrataley"]
TRANSFER_COLUMNS = ["client", "instalacion", "codcecoscr", "modulo", "tablero", "tipo_documento",
                    "nombre_archivo", "Documentos_subcontrataley", "flog",
                    "instalacion_subcontrataley"]


@dataclass(frozen=True)
class ReportSpec:
    """One monthly report: its portal route name, source table and document types."""
    name: str
    source: str
    types: tuple[str, ...] = ()


# The thirteen monthly reports, in the portal's order.
SIGNED_REPORTS = (ReportSpec("kpr", "signatures", (RISK_KIT,)),
                  ReportSpec("contrato", "signatures", (CONTRACT,)))
FOLDER_REPORTS = (ReportSpec("finiquito", "folder", ("Finiquito",)),
                  ReportSpec("epp", "folder", ("Entrega de EPP",)),
                  ReportSpec("os10", "folder", ("Certificado Curso",)),
                  ReportSpec("antecedentes", "folder", ("Certificado Antecedentes",)),
                  ReportSpec("cedula", "folder", ("Cedula Identidad",)),
                  ReportSpec("cdrv", "folder", ("CARTAS DESPIDO", "RENUNCIA VOLUNTARIA")),
                  ReportSpec("cuepp", "folder", ("Capacitacion Uso EPP",)),
                  ReportSpec("anexotraslado", "folder", ("AnexoTraslado",)))
SITE_REPORTS = (ReportSpec("asistencia", "attendance"),
                ReportSpec("liquidaciones", "attendance"),
                ReportSpec("transferencias", "transfers"))
ALL_REPORTS = SIGNED_REPORTS + FOLDER_REPORTS + SITE_REPORTS


def period_filter(flog: Column, as_of) -> tuple[Column, Column]:
    """(parsed timestamp, predicate) for last month.  A plain text range on the raw
    column is added first: strict timestamps sort as text, so it loses no valid row
    and lets Parquet skip row groups outside the month."""
    start, end = previous_month(as_of)
    text_range = flog.between(start.strftime("%Y-%m-%d %H:%M:%S"), end.strftime("%Y-%m-%d %H:%M:%S"))
    ts = parse_strict_timestamp(flog)
    return ts, text_range & ts.between(ts_literal(start), ts_literal(end))


def reclassified_type(tipo: Column, nombre: Column) -> Column:
    """A custom annex named exactly as the risk kit is a risk kit."""
    return F.when((tipo == F.lit(CUSTOM_ANNEX)) & (nombre == F.lit(RISK_KIT)), nombre).otherwise(tipo)


def signed_by_worker(signatures: DataFrame, doc_types: tuple[str, ...]) -> DataFrame:
    """Worker-signed rows whose reclassified type is one of ``doc_types``, of any date."""
    raw_types = list(doc_types) + ([CUSTOM_ANNEX] if RISK_KIT in doc_types else [])
    return (signatures
            .filter(F.col("firma_del_colaborador") == F.lit(SIGNED_BY_WORKER))
            .filter(F.col("tipo_del_documento").isin(raw_types))
            .withColumn("tipo_del_documento",
                        reclassified_type(F.col("tipo_del_documento"), F.col("nombre_del_documento")))
            .filter(F.col("tipo_del_documento").isin(list(doc_types))))


def signed_candidates(signatures: DataFrame, as_of, doc_types: tuple[str, ...]) -> DataFrame:
    """Last month's rows of ``signed_by_worker``, before the failed-client test and the
    fan-out; ``flog`` is parsed."""
    ts, in_period = period_filter(F.col("flog"), as_of)
    return signed_by_worker(signatures.filter(in_period), doc_types).withColumn("flog", ts)


def _failed_or_none(report: DataFrame, strict: bool) -> DataFrame:
    """Clients to drop: those with a malformed timestamp, or none in lenient mode (where a
    malformed row is only left out, since it cannot fall inside the period)."""
    if strict:
        return failed_clients(report)
    return report.sparkSession.createDataFrame([], "client string")


def build_signed_report(signatures: DataFrame, requirements: DataFrame, as_of,
                        doc_types: tuple[str, ...], failed: DataFrame | None = None,
                        strict: bool = True) -> DataFrame:
    """Signed-document report rows.  ``strict`` (the default) fails a client whose
    report holds any malformed timestamp; lenient mode only drops the bad rows."""
    failed = _failed_or_none(signatures, strict) if failed is None else failed
    rows = drop_failed_clients(signed_candidates(signatures, as_of, doc_types), failed)
    return fan_out(rows, requirements, F.col("tipo_del_documento")).select(*SIGNED_COLUMNS)


def build_folder_report(folder: DataFrame, requirements: DataFrame, as_of,
                        doc_types: tuple[str, ...], failed: DataFrame | None = None,
                        strict: bool = True) -> DataFrame:
    failed = _failed_or_none(folder, strict) if failed is None else failed
    ts, in_period = period_filter(F.col("flog"), as_of)
    rows = (folder.filter(F.col("tipo_documento").isin(list(doc_types)))
            .filter(in_period).withColumn("flog", ts))
    rows = drop_failed_clients(rows, failed)
    return fan_out(rows, requirements, F.col("tipo_documento")).select(*FOLDER_COLUMNS)


def month_bounds_text(as_of) -> tuple[str, str]:
    start, end = previous_month(as_of)
    return start.strftime("%d-%m-%Y"), end.strftime("%d-%m-%Y")


def build_attendance_manifest(attendance: DataFrame, requirements: DataFrame,
                              code_lists: DataFrame, as_of) -> DataFrame:
    desde, hasta = month_bounds_text(as_of)
    rows = attendance.filter(F.col("faceid_enrolado") == F.lit("SI"))
    rows = constant_requirement(rows, requirements, "tipo_documento", "Asistencia",
                                "documento_cr_carpeta")
    rows = rows.withColumns({"Desde": F.lit(desde), "Hasta": F.lit(hasta)})
    return add_portal_site(rows, code_lists).select(*ATTENDANCE_COLUMNS)


def build_payslip_manifest(attendance: DataFrame, requirements: DataFrame,
                           code_lists: DataFrame, as_of) -> DataFrame:
    sites = attendance.select("client", "cliente", "instalacion", "cecos").distinct().drop("cliente")
    rows = constant_requirement(sites, requirements, "_tipo", "Liquidaciones", "tablero").drop("_tipo")
    rows = rows.withColumn("periodo", F.lit(spanish_period_label(as_of)))
    return add_portal_site(rows, code_lists).select(*PAYSLIP_COLUMNS)


def build_bank_transfer_manifest(transfers: DataFrame, requirements: DataFrame,
                                 code_lists: DataFrame) -> DataFrame:
    rows = constant_requirement(transfers, requirements, "tipo_documento", "TRANSFERENCIA",
                                "documento_cr_carpeta")
    return add_portal_site(rows, code_lists).select(*TRANSFER_COLUMNS)


def report_summary(rows: DataFrame, as_of, label: str | None = None) -> DataFrame:
    """The period bounds and the total row count of a report, as one row."""
    start, end = previous_month(as_of)
    out = rows.agg(F.count(F.lit(1)).alias("total_registros"))
    out = out.select(ts_literal(start).alias("desde"), ts_literal(end).alias("hasta"),
                     "total_registros")
    return out.withColumn("periodo", F.lit(label)) if label else out


# ---- jobs over a folder of landed tables -------------------------------------------

def signed_risk_kits(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     strict: bool = True) -> DataFrame:
    """Last month's worker-signed risk-prevention kits, one row per satisfied requirement."""
    t = Tables(spark, tables_dir)
    return build_signed_report(t.signatures, t.requirements, as_of, (RISK_KIT,), strict=strict)


def signed_contracts(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                     strict: bool = True) -> DataFrame:
    """Last month's worker-signed employment contracts, one row per satisfied requirement."""
    t = Tables(spark, tables_dir)
    return build_signed_report(t.signatures, t.requirements, as_of, (CONTRACT,), strict=strict)


def _folder_job(types: tuple[str, ...]):
    def job(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF, strict: bool = True) -> DataFrame:
        t = Tables(spark, tables_dir)
        return build_folder_report(t.folder, t.requirements, as_of, types, strict=strict)
    return job


def folder_settlements(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                       strict: bool = True) -> DataFrame:
    """Last month's severance settlements from personnel folders."""
    return _folder_job(("Finiquito",))(spark, tables_dir, as_of, strict)


def folder_ppe_delivery(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        strict: bool = True) -> DataFrame:
    """Last month's protective-equipment delivery records."""
    return _folder_job(("Entrega de EPP",))(spark, tables_dir, as_of, strict)


def folder_guard_course(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        strict: bool = True) -> DataFrame:
    """Last month's guard-course certificates."""
    return _folder_job(("Certificado Curso",))(spark, tables_dir, as_of, strict)


def folder_background_checks(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                             strict: bool = True) -> DataFrame:
    """Last month's criminal-background certificates."""
    return _folder_job(("Certificado Antecedentes",))(spark, tables_dir, as_of, strict)


def folder_identity_cards(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                          strict: bool = True) -> DataFrame:
    """Last month's identity-card copies."""
    return _folder_job(("Cedula Identidad",))(spark, tables_dir, as_of, strict)


def folder_exit_letters(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        strict: bool = True) -> DataFrame:
    """Last month's dismissal letters and voluntary resignations."""
    return _folder_job(("CARTAS DESPIDO", "RENUNCIA VOLUNTARIA"))(spark, tables_dir, as_of, strict)


def folder_ppe_training(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                        strict: bool = True) -> DataFrame:
    """Last month's protective-equipment training records."""
    return _folder_job(("Capacitacion Uso EPP",))(spark, tables_dir, as_of, strict)


def folder_transfer_annexes(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF,
                            strict: bool = True) -> DataFrame:
    """Last month's site-transfer contract annexes."""
    return _folder_job(("AnexoTraslado",))(spark, tables_dir, as_of, strict)


def attendance_manifest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Biometrically enrolled workers per client and site with last month's bounds."""
    t = Tables(spark, tables_dir)
    return build_attendance_manifest(t.attendance, t.requirements, t.code_lists, as_of)


def payslip_manifest(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One payslip requirement row per client, business unit, site and cost centre."""
    t = Tables(spark, tables_dir)
    return build_payslip_manifest(t.attendance, t.requirements, t.code_lists, as_of)


def bank_transfer_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bank transfer file per client and site with the portal's site name."""
    t = Tables(spark, tables_dir)
    return build_bank_transfer_manifest(t.transfers, t.requirements, t.code_lists)



@dataclass
class ReportRun:
    """A monthly report's rows with its period bounds and total row count."""
    name: str
    rows: DataFrame
    desde: dt.datetime
    hasta: dt.datetime
    summary: DataFrame


_REPORT_JOBS = {
    "kpr": signed_risk_kits, "contrato": signed_contracts, "finiquito": folder_settlements,
    "epp": folder_ppe_delivery, "os10": folder_guard_course, "antecedentes": folder_background_checks,
    "cedula": folder_identity_cards, "cdrv": folder_exit_letters, "cuepp": folder_ppe_training,
    "anexotraslado": folder_transfer_annexes, "asistencia": attendance_manifest,
    "liquidaciones": payslip_manifest,
}


def run_report(spark: SparkSession, tables_dir: str, name: str, as_of=DEFAULT_AS_OF) -> ReportRun:
    """Build report ``name`` (a portal route name such as 'kpr' or 'transferencias')."""
    if name == "transferencias":
        rows = bank_transfer_manifest(spark, tables_dir)
    else:
        rows = _REPORT_JOBS[name](spark, tables_dir, as_of)
    start, end = previous_month(as_of)
    label = spanish_period_label(as_of) if name == "liquidaciones" else None
    return ReportRun(name, rows, start, end, report_summary(rows, as_of, label))
