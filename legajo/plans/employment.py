"""Who was employed when, and on what terms: employment spans from contracts and terminations,
the documents and site enrolments that fall outside them, and each worker's present contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legajo.functions.dates import date_literal, parse_date_lenient, parse_strict_timestamp, previous_month, to_date_value
from legajo.functions.text import normalize_rut, strip_ws
from legajo.operators.decode import apply_mapping_rules
from legajo.operators.intervals import OPEN_DAY, day_number, last_day, merge_periods
from legajo.plans.common import DEFAULT_AS_OF
from legajo.plans.filings import AMENDMENT, HIRE
from legajo.plans.manifests import SIGNED_BY_WORKER
from legajo.sources.tables import Tables

ENROLLED = "SI"
TERMS = ["cargo", "tipo_contrato", "tipo_jornada", "turnos", "sueldo_base", "rem_periodo_pago", "faena_comuna"]


# ---- employment spans -----------------------------------------------------------------

def _day(text: str):
    return day_number(parse_date_lenient(F.col(text)))


def contract_periods(contracts: DataFrame, terminations: DataFrame) -> DataFrame:
    """One period per worker and contract start: to the contract's end or the worker's first
    termination from the start on, whichever is earlier; open when there is neither.

    Starts and termination days of a worker are read in one window over distinct days, so no
    contract is paired with all of its worker's terminations.
    """
    starts = (contracts.select(normalize_rut(F.col("rut_trabajador")).alias("rut"), _day("fecha_ini_relaboral").alias("dia"),
                               F.coalesce(_day("fecha_fin_relaboral"), F.lit(OPEN_DAY)).alias("fin"))
              .groupBy("rut", "dia").agg(F.max("fin").alias("fin")).withColumn("baja", F.lit(None).cast("int")))
    ends = (terminations.select(normalize_rut(F.col("rut")).alias("rut"), _day("fechafiniquito").alias("dia")).distinct()
            .select("rut", "dia", F.lit(None).cast("int").alias("fin"), F.col("dia").alias("baja")))
    days = starts.unionByName(ends).filter(F.col("rut").isNotNull() & F.col("dia").isNotNull())
    later = Window.partitionBy("rut").orderBy("dia").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    return (days.withColumn("baja", F.min("baja").over(later)).filter(F.col("fin").isNotNull())
            .select("rut", F.col("dia").alias("desde"), F.least("fin", "baja").alias("hasta")))


def build_employment_spans(contracts: DataFrame, terminations: DataFrame) -> DataFrame:
    """Spans ``(rut, desde, hasta)`` in day numbers; an open span ends on ``OPEN_DAY``."""
    ended = (terminations.select(normalize_rut(F.col("rut")).alias("rut"), _day("fechaingreso").alias("desde"),
                                 _day("fechafiniquito").alias("hasta")).filter(F.col("rut").isNotNull()))
    return merge_periods(contract_periods(contracts, terminations).unionByName(ended), "rut", "desde", "hasta")


def employment_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The continuous periods in which each worker was employed; ``hasta`` is null while open."""
    t = Tables(spark, tables_dir)
    return build_employment_spans(t.contracts, t.terminations).select(
        "rut", F.date_from_unix_date("desde").alias("desde"), last_day(F.col("hasta")).alias("hasta"))


# ---- records outside employment ---------------------------------------------------------

def build_enrolled_without_employment(attendance: DataFrame, spans: DataFrame, as_of) -> DataFrame:
    start, end = (day_number(date_literal(d.date())) for d in previous_month(as_of))
    places = (attendance.filter((F.col("faceid_enrolado") == F.lit(ENROLLED)) & F.col("rut").isNotNull())
              .select("client", normalize_rut(F.col("rut")).alias("rut"), "instalacion").distinct())
    desde, hasta = F.col("desde"), F.col("hasta")
    workers = spans.groupBy("rut").agg(
        F.bool_or((desde <= end) & (hasta >= start)).alias("_employed"),
        F.max(F.when(hasta < start, hasta)).alias("_last"), F.min(F.when(desde > end, desde)).alias("_next"))
    return (places.join(workers, "rut", "left").filter(~F.coalesce("_employed", F.lit(False)))
            .select("client", "rut", "instalacion", F.date_from_unix_date("_last").alias("ultimo_dia"),
                    F.date_from_unix_date("_next").alias("proximo_inicio")))


def enrolled_without_employment(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Enrolled workers, per client and site, who were not employed on any day of last month."""
    t = Tables(spark, tables_dir)
    return build_enrolled_without_employment(t.attendance, build_employment_spans(t.contracts, t.terminations), as_of)


def build_documents_outside(signatures: DataFrame, spans: DataFrame) -> DataFrame:
    """Worker-signed documents dated outside every span of their worker, with the days to the nearest.

    A worker's spans travel as one list, so a document meets them in a single joined row however many
    there are.  Spans never touch, which bounds the list by the days they cover.
    """
    day = parse_strict_timestamp(F.col("flog")).cast("date")
    signed = (signatures.filter((F.col("firma_del_colaborador") == F.lit(SIGNED_BY_WORKER)) & F.col("rut").isNotNull())
              .select("client", "id_documento", "rut", day.alias("fecha"))
              .filter(F.col("fecha").isNotNull()).dropDuplicates(["id_documento"]))
    workers = spans.groupBy(F.col("rut").alias("_worker")).agg(F.collect_list(F.struct("desde", "hasta")).alias("_spans"))
    n = day_number(F.col("fecha"))
    nearest = F.array_min(F.transform("_spans", lambda s: F.greatest(s["desde"] - n, n - s["hasta"], F.lit(0))))
    return (signed.join(workers, normalize_rut(F.col("rut")) == F.col("_worker"), "left")
            .withColumn("dias", nearest.cast("bigint")).filter(F.col("dias").isNull() | (F.col("dias") > 0))
            .select("client", "id_documento", "rut", "fecha", "dias"))


def documents_outside_employment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signed documents dated when their worker was not employed."""
    t = Tables(spark, tables_dir)
    return build_documents_outside(t.signatures, build_employment_spans(t.contracts, t.terminations))


# ---- present terms ------------------------------------------------------------------------

def build_contract_terms(contracts: DataFrame, code_lists: DataFrame, as_of) -> DataFrame:
    """The latest hire of each worker with all later amendments applied, column by column.

    Rows of a worker, day and kind shrink to their greatest values before the shuffle; what is left
    for the window is a row per day.
    """
    signing, start = parse_date_lenient(F.col("fecha_suscrpcion")), parse_date_lenient(F.col("fecha_ini_relaboral"))
    amends = F.col("flujo") == F.lit(AMENDMENT)
    rows = contracts.filter(F.col("flujo").isin(HIRE, AMENDMENT)).select(
        normalize_rut(F.col("rut_trabajador")).alias("rut"), amends.alias("_anexo"),
        F.coalesce(signing, F.when(~amends, start)).alias("_fecha"), *TERMS)
    rows = rows.filter(F.col("rut").isNotNull() & (F.col("_fecha") <= date_literal(to_date_value(as_of))))
    rows = apply_mapping_rules(rows, code_lists)
    filled = {c: F.when(strip_ws(F.col(c)) != "", F.col(c)) for c in TERMS}
    daily = rows.groupBy("rut", "_fecha", "_anexo").agg(*[F.max(value).alias(c) for c, value in filled.items()])
    hired = F.max(F.when(~F.col("_anexo"), F.col("_fecha"))).over(Window.partitionBy("rut"))
    counting = daily.withColumn("fecha_alta", hired).filter(F.col("_fecha") >= F.col("fecha_alta"))
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("_fecha", "_anexo", c)))[c].alias(c) for c in TERMS]
    return counting.groupBy("rut", "fecha_alta").agg(
        F.max(F.when(F.col("_anexo"), F.col("_fecha"))).alias("ultimo_anexo"), *latest)


def worker_contract_terms(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The terms that each worker's contract has now."""
    t = Tables(spark, tables_dir)
    return build_contract_terms(t.contracts, t.code_lists, as_of)
