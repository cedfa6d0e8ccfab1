"""Checks over the signing platform, personnel folders and attendance rosters:
timestamp violations, workers missing documents, requirement coverage per site,
unsigned backlog, sites without a portal alias, and approximate volume figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legajo.functions.dates import parse_strict_timestamp, strict_timestamp_violation
from legajo.functions.text import normalize_rut
from legajo.operators.aliases import alias_rows, aliasing_clients
from legajo.plans.common import DEFAULT_AS_OF, drop_failed_clients, failed_clients
from legajo.plans.manifests import (CONTRACT, RISK_KIT, SIGNED_BY_WORKER, period_filter,
                                    signed_candidates)
from legajo.sources.tables import Tables

KINDS = [CONTRACT, RISK_KIT]
# Salt buckets for the per-client top-k, so one client's names spread over many tasks.
TOP_K_SALT = 64


def build_timestamp_violations(signatures: DataFrame, folder: DataFrame) -> DataFrame:
    def one(df: DataFrame, source: str) -> DataFrame:
        return (df.filter(strict_timestamp_violation(F.col("flog")))
                .select(F.lit(source).alias("source"), "client", "id_documento", "flog"))
    return one(signatures, "signatures").unionByName(one(folder, "folder"))


def held_documents(signatures: DataFrame, as_of, failed: DataFrame) -> DataFrame:
    """Distinct (client, normalized rut, kind) of last month's worker-signed kits and contracts."""
    rows = drop_failed_clients(signed_candidates(signatures, as_of, tuple(KINDS)), failed)
    return (rows.select("client", normalize_rut(F.col("rut")).alias("rut"),
                        F.col("tipo_del_documento").alias("documento"))
            .filter(F.col("rut").isNotNull()).distinct())


def enrolled_workers(attendance: DataFrame, with_site: bool) -> DataFrame:
    keys = ["client", "instalacion"] if with_site else ["client"]
    rows = attendance.filter((F.col("faceid_enrolado") == F.lit("SI")) & F.col("rut").isNotNull())
    if with_site:
        rows = rows.filter(F.col("instalacion").isNotNull())
    return rows.select(*keys, normalize_rut(F.col("rut")).alias("rut")).distinct()


def build_missing_worker_documents(attendance: DataFrame, signatures: DataFrame, as_of) -> DataFrame:
    workers = enrolled_workers(attendance, with_site=False)
    wanted = workers.withColumn("documento", F.explode(F.array(*[F.lit(k) for k in KINDS])))
    held = held_documents(signatures, as_of, failed_clients(signatures))
    return wanted.join(held, ["client", "rut", "documento"], "left_anti") \
        .select("client", "rut", "documento")


def build_requirement_coverage(attendance: DataFrame, signatures: DataFrame,
                               requirements: DataFrame, as_of) -> DataFrame:
    enrolled = enrolled_workers(attendance, with_site=True)
    reqs = (requirements.filter(F.col("documento_cr_carpeta2").isin(KINDS))
            .select(F.col("documento_cr_carpeta2").alias("documento"), "Documentos_subcontrataley"))
    sites = enrolled.groupBy("client", "instalacion").agg(F.count(F.lit(1)).alias("enrolled"))
    grid = (sites.withColumn("documento", F.explode(F.array(*[F.lit(k) for k in KINDS])))
            .join(reqs, "documento"))
    held = held_documents(signatures, as_of, failed_clients(signatures))
    covered = (enrolled.join(held, ["client", "rut"])
               .join(reqs, "documento")
               .groupBy("client", "instalacion", "Documentos_subcontrataley")
               .agg(F.count(F.lit(1)).alias("covered")))
    out = grid.join(covered, ["client", "instalacion", "Documentos_subcontrataley"], "left")
    covered_n = F.coalesce(F.col("covered"), F.lit(0)).cast("bigint")
    return out.select("client", "instalacion", "Documentos_subcontrataley",
                      F.col("enrolled").cast("bigint").alias("enrolled"),
                      covered_n.alias("covered"),
                      (covered_n / F.col("enrolled")).cast("double").alias("coverage"))


def build_unsigned_backlog(signatures: DataFrame, as_of) -> DataFrame:
    ts, in_period = period_filter(F.col("flog"), as_of)
    signed = F.col("firma_del_colaborador") == F.lit(SIGNED_BY_WORKER)
    rows = signatures.filter(in_period).filter(~F.coalesce(signed, F.lit(False)))
    rows = drop_failed_clients(rows, failed_clients(signatures))
    return (rows.groupBy("client", "tipo_del_documento", "firma_del_colaborador")
            .agg(F.count_distinct("id_documento").alias("documentos"),
                 F.count_distinct(normalize_rut(F.col("rut"))).alias("trabajadores")))


def build_site_alias_misses(attendance: DataFrame, transfers: DataFrame,
                            code_lists: DataFrame) -> DataFrame:
    sites = (attendance.select("client", "instalacion")
             .unionByName(transfers.select("client", "instalacion"))
             .filter(F.col("instalacion").isNotNull())
             .groupBy("client", "instalacion").agg(F.count(F.lit(1)).alias("filas")))
    clients = aliasing_clients(code_lists)
    codes = alias_rows(code_lists).select("client", F.col("code").alias("instalacion"))
    return (sites.join(clients, "client", "left_semi")
            .join(codes, ["client", "instalacion"], "left_anti")
            .select("client", "instalacion", F.col("filas").cast("bigint").alias("filas")))


def build_approx_workers_per_client_month(signatures: DataFrame, folder: DataFrame,
                                          rsd: float = 0.01) -> DataFrame:
    rows = (signatures.select("client", "rut", "flog")
            .unionByName(folder.select("client", "rut", "flog"))
            .filter(F.col("rut").isNotNull())
            .withColumn("ts", parse_strict_timestamp(F.col("flog")))
            .filter(F.col("ts").isNotNull()))
    return (rows.groupBy("client", F.trunc(F.col("ts"), "month").alias("mes"))
            .agg(F.approx_count_distinct(normalize_rut(F.col("rut")), rsd).cast("double")
                 .alias("trabajadores")))


def build_top_document_names(signatures: DataFrame, k: int = 10) -> DataFrame:
    """Exact top ``k`` names per client, computed without sending a client to one task.

    Counts are aggregated per (client, salt, name) with the salt a hash of the name, so
    each name lives in exactly one bucket; the top ``k`` of each bucket is taken first,
    and only those few rows per bucket meet in the final per-client ranking.
    """
    counts = (signatures.filter(F.col("nombre_del_documento").isNotNull())
              .withColumn("_salt", F.pmod(F.xxhash64("nombre_del_documento"), F.lit(TOP_K_SALT)))
              .groupBy("client", "_salt", "nombre_del_documento")
              .agg(F.count(F.lit(1)).alias("n")))
    by_bucket = Window.partitionBy("client", "_salt").orderBy(F.desc("n"), "nombre_del_documento")
    local = counts.withColumn("_r", F.row_number().over(by_bucket)).filter(F.col("_r") <= k)
    by_client = Window.partitionBy("client").orderBy(F.desc("n"), "nombre_del_documento")
    top = local.withColumn("_r", F.row_number().over(by_client)).filter(F.col("_r") <= k)
    return top.select("client", "nombre_del_documento", F.col("n").cast("double").alias("frecuencia"))


# ---- jobs ---------------------------------------------------------------------------

def manifest_timestamp_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows whose timestamp breaks the strict layout (they fail the client's month)."""
    t = Tables(spark, tables_dir)
    return build_timestamp_violations(t.signatures, t.folder)


def missing_worker_documents(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enrolled workers lacking a signed contract or risk kit last month."""
    t = Tables(spark, tables_dir)
    return build_missing_worker_documents(t.attendance, t.signatures, as_of)


def requirement_coverage_by_site(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enrolled and covered workers per client, site and signed-document requirement."""
    t = Tables(spark, tables_dir)
    return build_requirement_coverage(t.attendance, t.signatures, t.requirements, as_of)


def unsigned_documents_backlog(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Documents sent last month and not signed by the worker, per type and state."""
    t = Tables(spark, tables_dir)
    return build_unsigned_backlog(t.signatures, as_of)


def site_alias_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sites of aliasing clients with no portal alias."""
    t = Tables(spark, tables_dir)
    return build_site_alias_misses(t.attendance, t.transfers, t.code_lists)


def approx_workers_per_client_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct workers with any document per client and month (HLL++)."""
    t = Tables(spark, tables_dir)
    return build_approx_workers_per_client_month(t.signatures, t.folder)


def approx_top_document_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent signing-platform document names per client."""
    t = Tables(spark, tables_dir)
    return build_top_document_names(t.signatures)
