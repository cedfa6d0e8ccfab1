"""Monitoring of posted outcomes against what the pipelines offered.

``filing_outcome_reconciliation`` lists accepted filing outcomes whose key matches no
contract or termination row of the same kind: filings made outside the pipeline, or
RUTs and dates typed differently from the reports.  ``client_upload_summary`` counts
portal upload outcomes per client and report.  Both are grouped aggregates and anti
joins on balanced keys, so no client or key is funnelled into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions.keys import SUCCESS_STATES, ledger_key
from legajo.functions.text import strip_ws
from legajo.plans.common import DEFAULT_LOADED_AT
from legajo.plans.contract_checks import keyed_rows
from legajo.plans.outcomes import keyed_client_outcomes, keyed_filing_outcomes
from legajo.sources.tables import Tables

FILING_KINDS = ("alta", "anexo", "baja")


def build_outcome_reconciliation(results: DataFrame, contracts: DataFrame,
                                 terminations: DataFrame) -> DataFrame:
    posted = keyed_filing_outcomes(results, FILING_KINDS, DEFAULT_LOADED_AT)
    posted = posted.withColumn("clave", ledger_key(F.col("id"), F.col("rut"), F.col("fecha_contrato")))
    offered = (keyed_rows(contracts, terminations).filter(F.col("clave").isNotNull())
               .select(F.col("flujo").alias("_of"), F.col("clave").alias("_oc")).distinct())
    missing = posted.join(offered, (F.col("flujo") == F.col("_of")) & (F.col("clave") == F.col("_oc")),
                          "left_anti")
    return missing.select("flujo", "batch_id", "id", "rut", "fecha_contrato", "estado", "clave")


def build_client_upload_summary(results: DataFrame) -> DataFrame:
    rows = keyed_client_outcomes(results, DEFAULT_LOADED_AT)
    ok = F.lower(strip_ws(F.col("estado"))).isin(SUCCESS_STATES)
    return (rows.groupBy("cliente", "endpoint").agg(
        F.count(F.lit(1)).cast("bigint").alias("cargas"),
        F.count_if(F.coalesce(ok, F.lit(False))).cast("bigint").alias("exitosas"),
        F.count_distinct("id").cast("bigint").alias("documentos"),
        F.min("fecha_referencia").alias("primera_referencia"),
        F.max("fecha_referencia").alias("ultima_referencia"))
        .withColumn("fallidas", F.col("cargas") - F.col("exitosas"))
        .select("cliente", "endpoint", "cargas", "exitosas", "fallidas", "documentos",
                "primera_referencia", "ultima_referencia"))


def filing_outcome_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted filing outcomes whose key matches no contract or termination row."""
    t = Tables(spark, tables_dir)
    return build_outcome_reconciliation(t.filing_results, t.contracts, t.terminations)


def client_upload_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted portal upload outcomes per client and report."""
    return build_client_upload_summary(Tables(spark, tables_dir).client_results)


def build_client_upload_latest_status(results: DataFrame) -> DataFrame:
    """Per (cliente, endpoint, id): attempts, successes, the latest reference time and
    whether an upload at that time succeeded.  One hash aggregate with map-side
    partial aggregation, so a document uploaded many times costs one row per task."""
    rows = keyed_client_outcomes(results, DEFAULT_LOADED_AT)
    ok = F.coalesce(F.lower(strip_ws(F.col("estado"))).isin(SUCCESS_STATES), F.lit(False))
    agg = rows.groupBy("cliente", "endpoint", "id").agg(
        F.count(F.lit(1)).cast("bigint").alias("intentos"),
        F.count_if(ok).cast("bigint").alias("exitos"),
        F.max("fecha_referencia").alias("ultima_referencia"),
        F.max(F.when(ok, F.col("fecha_referencia"))).alias("_ultima_ok"))
    latest_ok = F.coalesce(F.col("_ultima_ok") == F.col("ultima_referencia"), F.lit(False))
    return agg.select("cliente", "endpoint", "id", "intentos", "exitos", "ultima_referencia",
                      latest_ok.alias("ultimo_exitoso"))


def client_upload_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest upload state per client, report and document."""
    return build_client_upload_latest_status(Tables(spark, tables_dir).client_results)
