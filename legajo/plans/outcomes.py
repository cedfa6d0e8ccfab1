"""Outcome ledgers: validate posted outcome batches, key and stamp accepted ones and
append them; read the ledgers back and analyse filing history.

Appends are idempotent per posting batch: each stored row carries its batch id (an
extra file column that the fixed-schema readers never see), and a run first drops
the batches already in the ledger.  Because a batch's rows and id land in the same
files of one write job, a restart after a stop stores every accepted batch once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions import keys as K
from legajo.functions.dates import parse_iso8601, parse_posted_date, ts_literal
from legajo.functions.text import fold_accents, strip_ws
from legajo.operators import validate as V
from legajo.operators.filed import with_ledger_key
from legajo.operators.layout import project_padded, project_strict
from legajo.plans.common import DEFAULT_LOADED_AT
from legajo.session import reliable_checkpoint, work_path
from legajo.sources.files import path_exists
from legajo.sources import ledger as L
from legajo.sources.tables import Tables, table_path

FILING_KINDS = ("alta", "anexo", "baja")
OUTCOME_COLUMNS = ["id", "rut", "fecha_contrato", "estado", "detalle", "fecha_carga"]


def filing_violations(results: DataFrame) -> DataFrame:
    """Every failed check of posted filing outcomes."""
    return V.violations(results, V.FILING_REQUIRED, "fecha_contrato", parse_posted_date,
                        F.col("flujo"))


def client_violations(results: DataFrame) -> DataFrame:
    """Every failed check of posted client upload outcomes."""
    return V.violations(results, V.CLIENT_REQUIRED, "fecha_referencia", parse_iso8601,
                        F.lit("cliente"))


def keyed_filing_outcomes(results: DataFrame, flujo: str | tuple[str, ...], loaded_at) -> DataFrame:
    """Accepted rows of the given kinds, keyed and stamped, with ``flujo`` and ``batch_id``.

    A posting batch is judged per kind: any violation among its rows of one kind
    rejects those rows, never the batch's rows of another kind.
    """
    kinds = [flujo] if isinstance(flujo, str) else list(flujo)
    rows = results.filter(F.col("flujo").isin(kinds))
    rejected = filing_violations(rows).select("flujo", "batch_id").distinct()
    accepted = rows.join(rejected, ["flujo", "batch_id"], "left_anti")
    fecha = parse_posted_date(F.col("fecha_contrato"))
    return accepted.select(
        K.outcome_id(F.col("rut"), fecha).alias("id"), "rut", fecha.alias("fecha_contrato"),
        "estado", "detalle", load_timestamp(loaded_at).alias("fecha_carga"), "flujo", "batch_id")


def keyed_client_outcomes(results: DataFrame, loaded_at) -> DataFrame:
    optional = ["rut", "instalacion", "cecos", "tipo_documento", "nombre_documento", "nombre_archivo", "id"]
    posted = project_padded(results, {**{c: "string" for c in V.CLIENT_REQUIRED}, "batch_id": "bigint",
                                      **{c: "string" for c in optional}})
    accepted = V.accepted_rows(posted, client_violations(posted))
    ref = parse_iso8601(F.col("fecha_referencia"))
    keyed = accepted.withColumns({
        "id": K.client_outcome_id(F.col("id"), F.col("cliente"), F.col("endpoint"), F.col("rut"), ref),
        "fecha_referencia": ref, "fecha_carga": load_timestamp(loaded_at)})
    return project_strict(keyed, L.CLIENT_LEDGER_COLUMNS + ["batch_id"])


def load_timestamp(loaded_at):
    """One load time for the whole batch: the given value, else the current local time."""
    if loaded_at is None:
        return F.localtimestamp().cast("timestamp_ntz")
    if isinstance(loaded_at, dt.datetime):
        return ts_literal(loaded_at)
    return loaded_at


@dataclass
class RecordResult:
    """What a recording run did: rows appended, rows per batch, and rejected batches."""
    appended: DataFrame
    per_batch: DataFrame
    rejected: DataFrame


def record_filing_outcomes(spark: SparkSession, results: DataFrame, flujo: str | tuple[str, ...],
                           ledger_path: str, loaded_at=DEFAULT_LOADED_AT) -> RecordResult:
    """Validate batches of the given kinds and append accepted ones not yet in the ledger.

    The new rows are checkpointed before the append, so the committed-batch test is
    evaluated once, against the ledger as it was before this run wrote to it.
    """
    kinds = (flujo,) if isinstance(flujo, str) else tuple(flujo)
    bad = filing_violations(results.filter(F.col("flujo").isin(list(kinds))))
    new = keyed_filing_outcomes(results, kinds, loaded_at).join(
        L.committed_batches(spark, ledger_path, by_kind=True), ["flujo", L.BATCH_COLUMN], "left_anti")
    new = reliable_checkpoint(new)
    L.append_filing_rows(new, ledger_path)
    per_batch = (new.groupBy("flujo", "batch_id").agg(F.count(F.lit(1)).alias("filas_insertadas"))
                 .withColumnRenamed("flujo", "tabla"))
    cols = OUTCOME_COLUMNS if len(kinds) == 1 else ["flujo"] + OUTCOME_COLUMNS
    return RecordResult(new.select(*cols), per_batch, bad)


class EmptyPosting(ValueError):
    """A posting without rows, which is refused instead of being recorded as nothing."""


def post_filing_outcomes(spark: SparkSession, posted: DataFrame, ledger_path: str,
                         loaded_at=DEFAULT_LOADED_AT) -> RecordResult:
    """Record a posting of outcomes of any filing kinds; see ``record_filing_outcomes``."""
    if posted.isEmpty():
        raise EmptyPosting("the posting holds no outcomes")
    return record_filing_outcomes(spark, posted, FILING_KINDS, ledger_path, loaded_at)


def record_client_outcomes_to(spark: SparkSession, results: DataFrame, ledger_path: str,
                              loaded_at=DEFAULT_LOADED_AT) -> RecordResult:
    bad = client_violations(results)
    new = keyed_client_outcomes(results, loaded_at).join(
        L.committed_batches(spark, ledger_path), L.BATCH_COLUMN, "left_anti")
    new = reliable_checkpoint(new)
    L.append_client_rows(new, ledger_path)
    per_batch = new.groupBy("batch_id").agg(F.count(F.lit(1)).alias("filas_insertadas")) \
        .withColumn("tabla", F.lit("cliente"))
    return RecordResult(new.select(*L.CLIENT_LEDGER_COLUMNS), per_batch, bad)


def _record_job(spark, tables_dir, flujo, ledger_path, loaded_at):
    """Record, then return the stored rows: the rows this run appended when the ledger
    was new, else the whole ledger of that kind read back."""
    results = Tables(spark, tables_dir).filing_results
    fresh = ledger_path is None or not path_exists(spark, ledger_path)
    ledger_path = ledger_path or work_path(spark, f"ledger_{flujo}")
    result = record_filing_outcomes(spark, results, flujo, ledger_path, loaded_at)
    if fresh:
        return result.appended
    return L.read_filing_ledger(spark, [ledger_path], flujo).select(*OUTCOME_COLUMNS)


def record_hire_outcomes(spark: SparkSession, tables_dir: str, ledger_path: str | None = None,
                         loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Validate posted hire outcomes and append accepted batches to the hire ledger."""
    return _record_job(spark, tables_dir, "alta", ledger_path, loaded_at)


def record_amendment_outcomes(spark: SparkSession, tables_dir: str, ledger_path: str | None = None,
                              loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Validate posted amendment outcomes and append accepted batches to their ledger."""
    return _record_job(spark, tables_dir, "anexo", ledger_path, loaded_at)


def record_termination_outcomes(spark: SparkSession, tables_dir: str, ledger_path: str | None = None,
                                loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Validate posted termination outcomes (the termination date arrives as the contract
    date) and append accepted batches to the termination ledger."""
    return _record_job(spark, tables_dir, "baja", ledger_path, loaded_at)


def record_client_outcomes(spark: SparkSession, tables_dir: str, ledger_path: str | None = None,
                           loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Validate posted client upload outcomes and append accepted batches to the client ledger."""
    results = Tables(spark, tables_dir).client_results
    fresh = ledger_path is None or not path_exists(spark, ledger_path)
    ledger_path = ledger_path or work_path(spark, "ledger_cliente")
    result = record_client_outcomes_to(spark, results, ledger_path, loaded_at)
    if fresh:
        return result.appended
    return L.read_client_ledger(spark, ledger_path)


# ---- ledger analytics ---------------------------------------------------------------

def marked_outcomes(ledger: DataFrame) -> DataFrame:
    return with_ledger_key(ledger).withColumn("_ok", K.is_successful(F.col("estado"), F.col("detalle")))


def build_latest_status(ledger: DataFrame) -> DataFrame:
    """Per (flujo, clave): attempts, successes, and whether the latest load succeeded.

    One grouped hash aggregate with map-side partial aggregation, so a key with many
    attempts costs one row per task in the shuffle: the latest attempt succeeded when
    the latest successful load equals the latest load.
    """
    rows = marked_outcomes(ledger)
    return (rows.groupBy("flujo", "clave").agg(
        F.count(F.lit(1)).alias("intentos"),
        F.count_if(F.col("_ok")).alias("exitos"),
        F.max("fecha_carga").alias("ultima_carga"),
        F.max(F.when(F.col("_ok"), F.col("fecha_carga"))).alias("_ultima_ok"))
        .select("flujo", "clave", F.col("intentos").cast("bigint"), F.col("exitos").cast("bigint"),
                (F.col("exitos") > 0).alias("exitoso"),
                F.coalesce(F.col("_ultima_ok") == F.col("ultima_carga"), F.lit(False)).alias("ultimo_exitoso"),
                "ultima_carga"))


def build_repeated_successes(ledger: DataFrame) -> DataFrame:
    ok = marked_outcomes(ledger).filter(F.col("_ok"))
    per = ok.groupBy("flujo", "clave").agg(
        F.count_distinct("fecha_carga").alias("cargas"),
        F.min("fecha_carga").alias("primera"), F.max("fecha_carga").alias("ultima"))
    return per.filter(F.col("cargas") >= 2).select("flujo", "clave", F.col("cargas").cast("bigint"),
                                                   "primera", "ultima")


# Parts of failure messages that name a passing fault, without accents and in lower case.
PASSING_FAULTS = ["sesion expirada", "tiempo de espera agotado"]


def build_retry_candidates(ledger: DataFrame) -> DataFrame:
    """Keys that never succeeded and whose latest load failed with passing faults only.

    One aggregate without a window: the latest load is clean of lasting faults when none of
    them is as late as the latest row.
    """
    message = F.lower(fold_accents(F.col("detalle")))
    passing = F.coalesce(reduce(lambda a, b: a | b, [message.contains(m) for m in PASSING_FAULTS]), F.lit(False))
    per = marked_outcomes(ledger).groupBy("flujo", "clave").agg(
        F.count(F.lit(1)).cast("bigint").alias("intentos"), F.max("fecha_carga").alias("ultima_carga"),
        F.max(F.struct("fecha_carga", "detalle"))["detalle"].alias("detalle"),
        F.bool_or("_ok").alias("_filed"), F.max(F.when(~passing, F.col("fecha_carga"))).alias("_lasting"))
    latest_passes = F.col("_lasting").isNull() | (F.col("_lasting") < F.col("ultima_carga"))
    return per.filter(~F.col("_filed") & latest_passes).select("flujo", "clave", "intentos", "ultima_carga", "detalle")


def build_error_detail_counts(ledger: DataFrame) -> DataFrame:
    bad = marked_outcomes(ledger).filter(~F.col("_ok"))
    return (bad.groupBy("flujo", F.lower(strip_ws(F.col("estado"))).alias("estado"),
                        strip_ws(F.col("detalle")).alias("detalle"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("filas"),
                 F.count_distinct("clave").cast("bigint").alias("claves")))


def build_delay_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of days from contract date to first successful load.

    The first success per key is one ``min``/``min_by`` aggregate; the quantiles use Spark's
    mergeable percentile sketch with relative rank error ``1 / accuracy``.
    """
    ok = marked_outcomes(ledger).filter(F.col("_ok"))
    first = ok.groupBy("flujo", "clave").agg(
        F.min("fecha_carga").alias("_carga"),
        F.min_by("fecha_contrato", "fecha_carga").alias("_contrato"))
    start = F.col("_contrato").cast("timestamp_ntz")
    delay = F.timestamp_diff("MICROSECOND", start, F.col("_carga")) / F.lit(86_400e6)
    days = first.select("flujo", delay.alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (days.groupBy("flujo").agg(F.count(F.lit(1)).cast("bigint").alias("claves"), q.alias("q"))
            .select("flujo", "claves", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def _ledger(spark: SparkSession, tables_dir: str, flujo=None) -> DataFrame:
    return L.read_filing_ledger(spark, [table_path(tables_dir, "filing_ledger")], flujo)


def ledger_scan(spark: SparkSession, tables_dir: str, flujo: str | None = None) -> DataFrame:
    """The filing ledgers with their fixed schema; a ledger not yet created is empty."""
    return _ledger(spark, tables_dir, flujo)


def outcome_batch_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validation failure in posted filing outcome batches."""
    return filing_violations(Tables(spark, tables_dir).filing_results)


def client_outcome_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every validation failure in posted client upload outcome batches."""
    return client_violations(Tables(spark, tables_dir).client_results)


def ledger_latest_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, successes and latest-attempt success per filing kind and key."""
    return build_latest_status(_ledger(spark, tables_dir))


def repeated_successful_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys filed successfully in more than one load."""
    return build_repeated_successes(_ledger(spark, tables_dir))


def filing_retry_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unfiled keys whose latest attempt failed for a passing reason, to file them again."""
    return build_retry_candidates(_ledger(spark, tables_dir))


def error_detail_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed filing outcomes per kind, normalized status and message."""
    return build_error_detail_counts(_ledger(spark, tables_dir))


def approx_filing_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate filing-delay quantiles per filing kind."""
    return build_delay_quantiles(_ledger(spark, tables_dir))

