"""Row-level views of the filing building blocks and data-quality checks on the
contract, termination and employee-master reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions import keys as K
from legajo.functions import policy as P
from legajo.functions.dates import (parse_date_lenient, prepared_date_text, read_day_first,
                                    read_month_first, read_ymd)
from legajo.functions.text import fold_accents, normalize_rut
from legajo.operators import decode as D
from legajo.operators import filed
from legajo.operators.enrich import master_attributes
from legajo.plans.filings import AMENDMENT, HIRE, TERMINATION
from legajo.sources.ledger import read_filing_ledger
from legajo.sources.tables import Tables, table_path

CODED_COLUMNS = [r.column for r in D.CONTRACT_RULES]


def keyed_rows(contracts: DataFrame, terminations: DataFrame) -> DataFrame:
    """(flujo, rut, fecha, clave) for every contract and termination row."""
    signing = parse_date_lenient(F.col("fecha_suscrpcion"))
    start = parse_date_lenient(F.col("fecha_ini_relaboral"))
    c = contracts.select(
        "flujo", F.col("rut_trabajador").alias("rut"),
        F.when(F.col("flujo") == F.lit(HIRE), F.coalesce(signing, start))
        .when(F.col("flujo") == F.lit(AMENDMENT), signing).alias("fecha"))
    t = terminations.select(F.lit(TERMINATION).alias("flujo"), "rut",
                            parse_date_lenient(F.col("fechafiniquito")).alias("fecha"))
    rows = c.unionByName(t)
    return rows.withColumn("clave", K.filing_key(F.col("rut"), F.col("fecha")))


def build_exclude_filed(contracts: DataFrame, terminations: DataFrame, ledger: DataFrame) -> DataFrame:
    rows = keyed_rows(contracts, terminations)
    keys = filed.successful_keys(ledger).select(F.col("flujo").alias("_kf"), F.col("id").alias("_kid"))
    return (rows.join(keys, (F.col("flujo") == F.col("_kf")) & (F.col("clave") == F.col("_kid")), "left_anti")
            .select("flujo", "rut", "clave"))


def build_employee_enrich(contracts: DataFrame, employees: DataFrame) -> DataFrame:
    joined = contracts.select("flujo", "rut_trabajador").join(
        master_attributes(employees), F.col("rut_trabajador") == F.col("_master_rut"), "left")
    return joined.select("flujo", "rut_trabajador", "nombres", "apellidos", "sexo", "nacionalidad",
                         "fecha_nacimiento", "faena_region")


def build_hire_policy(contracts: DataFrame) -> DataFrame:
    rows = contracts.filter(F.col("flujo") == F.lit(HIRE))
    signing = F.col("fecha_suscrpcion")
    return rows.select(
        "rut_trabajador",
        P.notification_date(F.col("declaracion_discapacidad"), signing).alias("NOTIFICACION_DISCAPACIDAD"),
        P.notification_date(F.col("declaracion_invalidez"), signing).alias("NOTIFICACION_INVALIDEZ"),
        P.recode_flag(F.col("declaracion_discapacidad")).alias("DECLARACION_DISCAPACIDAD"),
        P.recode_flag(F.col("declaracion_invalidez")).alias("DECLARACION_INVALIDEZ"),
        P.recode_flag(F.col("est")).alias("EST"),
        P.recode_flag(F.col("subcontratacion")).alias("SUBCONTRATACION"),
        P.sum_allowances(F.col("monto_2"), F.col("monto_3")).alias("MONTO_NO_IMPONIBLE"),
        P.article_38(F.col("cargo")).alias("ARTICULO_38"),
        P.working_days(F.col("cargo")).alias("DISTRIBUCION_JORNADA"))


def build_lenient_dates(contracts: DataFrame, terminations: DataFrame, day_first: bool = False) -> DataFrame:
    def one(df: DataFrame, column: str) -> DataFrame:
        return df.select(F.lit(column).alias("origen"), F.col(column).alias("valor"),
                         parse_date_lenient(F.col(column), day_first).alias("fecha"))
    return (one(contracts, "fecha_suscrpcion").unionByName(one(contracts, "fecha_ini_relaboral"))
            .unionByName(one(terminations, "fechafiniquito")))


def build_dictionary_decode(contracts: DataFrame, code_lists: DataFrame) -> DataFrame:
    rows = contracts.select("rut_trabajador", "comuna")
    rows = D.apply_mapping_rules(rows, code_lists, (
        D.MappingRule("comuna", "comunas", on_miss="keep", target="decoded_keep"),
        D.MappingRule("comuna", "comunas", on_miss="none", target="decoded_none"),
        D.MappingRule("comuna", "comunas", normalize=False, on_miss="keep", target="decoded_exact")))
    return rows.select("rut_trabajador", "comuna", "decoded_keep", "decoded_none", "decoded_exact")


def build_apply_mapping_rules(contracts: DataFrame, code_lists: DataFrame) -> DataFrame:
    rows = D.apply_mapping_rules(contracts.select("flujo", "rut_trabajador", *CODED_COLUMNS), code_lists)
    return rows.select("flujo", "rut_trabajador", *CODED_COLUMNS)


def build_undecoded_values(contracts: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Raw coded values matching no folded code, per column, with their row counts.

    The contracts are unpivoted to (column, value) and aggregated first, so the
    anti join against the broadcast dictionary sees one row per distinct value.
    """
    rules = D.CONTRACT_RULES
    stacked = contracts.select(F.explode(F.array(*[
        F.struct(F.lit(r.column).alias("columna"), F.lit(r.dictionary).alias("dictionary"),
                 F.col(r.column).alias("valor")) for r in rules])).alias("v")).select("v.*")
    counts = (stacked.filter(F.col("valor").isNotNull())
              .groupBy("columna", "dictionary", "valor").agg(F.count(F.lit(1)).alias("filas")))
    entries = D.dictionary_entries(code_lists, {r.dictionary for r in rules}, True)
    entries = entries.select("dictionary", F.col("key").alias("_key"))
    misses = counts.join(entries, (counts["dictionary"] == entries["dictionary"])
                         & (fold_accents(F.col("valor")) == F.col("_key")), "left_anti")
    return misses.select("columna", "valor", F.col("filas").cast("bigint"))


def build_unmatched_workers(contracts: DataFrame, employees: DataFrame) -> DataFrame:
    raw = employees.select(F.col("rut_dv").alias("_raw")).distinct()
    norm = (employees.select(normalize_rut(F.col("rut_dv")).alias("_norm"))
            .distinct().withColumn("_known", F.lit(True)))
    rows = contracts.select("flujo", "rut_trabajador")
    unmatched = rows.join(raw, F.col("rut_trabajador") == F.col("_raw"), "left_anti")
    out = unmatched.join(norm, normalize_rut(F.col("rut_trabajador")) == F.col("_norm"), "left")
    return out.select("flujo", "rut_trabajador",
                      F.coalesce(F.col("_known"), F.lit(False)).alias("coincide_normalizado"))


def build_rut_crosswalk(signatures: DataFrame, folder: DataFrame, attendance: DataFrame,
                        employees: DataFrame, contracts: DataFrame, terminations: DataFrame,
                        ledger: DataFrame) -> DataFrame:
    """Every raw tax-ID spelling, its normalized form, rows carrying it, and whether the
    master knows the normalized form.  Each source is aggregated before the union
    (partial aggregation), so a worker holding a tenth of all rows costs one row per task."""
    sources = [(signatures, "rut"), (folder, "rut"), (attendance, "rut"), (employees, "rut_dv"),
               (contracts, "rut_trabajador"), (terminations, "rut"), (ledger, "rut")]
    parts = None
    for df, col in sources:
        p = (df.select(F.col(col).alias("rut_raw")).filter(F.col("rut_raw").isNotNull())
             .groupBy("rut_raw").agg(F.count(F.lit(1)).alias("n")))
        parts = p if parts is None else parts.unionByName(p)
    totals = parts.groupBy("rut_raw").agg(F.sum("n").cast("bigint").alias("filas"))
    master = (employees.select(normalize_rut(F.col("rut_dv")).alias("_norm"))
              .filter(F.col("_norm").isNotNull()).distinct().withColumn("_known", F.lit(True)))
    out = (totals.withColumn("rut_normalizado", normalize_rut(F.col("rut_raw")))
           .join(master, F.col("rut_normalizado") == F.col("_norm"), "left"))
    return out.select("rut_raw", "rut_normalizado", "filas",
                      F.coalesce(F.col("_known"), F.lit(False)).alias("en_maestro"))


def build_ambiguous_dates(contracts: DataFrame) -> DataFrame:
    s = prepared_date_text(F.col("fecha_suscrpcion"))
    rows = contracts.select("flujo", "rut_trabajador", "fecha_suscrpcion",
                            read_ymd(s).alias("_iso"),
                            read_month_first(s).alias("fecha_mes_primero"),
                            read_day_first(s).alias("fecha_dia_primero"))
    return (rows.filter(F.col("_iso").isNull() & F.col("fecha_mes_primero").isNotNull()
                        & F.col("fecha_dia_primero").isNotNull()
                        & (F.col("fecha_mes_primero") != F.col("fecha_dia_primero")))
            .drop("_iso"))


def build_duplicate_master(employees: DataFrame, contracts: DataFrame) -> DataFrame:
    """Master RUTs with two or more rows, their distinct full rows and contracts touched.

    Grouping by the whole row first (partial aggregation) turns exact repeats into
    counts, so the per-RUT step sees one row per distinct master row.
    """
    full = employees.groupBy(*employees.columns).agg(F.count(F.lit(1)).alias("_n"))
    dup = (full.groupBy("rut_dv").agg(F.sum("_n").alias("filas"), F.count(F.lit(1)).alias("distintas"))
           .filter(F.col("filas") >= 2))
    touched = (contracts.select(F.col("rut_trabajador").alias("rut_dv"))
               .join(dup.select("rut_dv"), "rut_dv", "left_semi")
               .groupBy("rut_dv").agg(F.count(F.lit(1)).alias("contratos")))
    return dup.join(touched, "rut_dv", "left").select(
        "rut_dv", F.col("filas").cast("bigint"), F.col("distintas").cast("bigint"),
        F.coalesce(F.col("contratos"), F.lit(0)).cast("bigint").alias("contratos"))


def build_terminations_without_hire(terminations: DataFrame, ledger: DataFrame) -> DataFrame:
    hires = (filed.successful_keys(ledger).filter(F.col("flujo") == F.lit(HIRE))
             .select(F.regexp_extract(F.col("id"), r"^(.*)_[^_]*$", 1).alias("_w"),
                     F.col("id").contains("_").alias("_has"))
             .filter(F.col("_has")).select("_w").distinct())
    rows = (terminations.filter(F.col("rut").isNotNull())
            .select("rut", normalize_rut(F.col("rut")).alias("rut_normalizado"),
                    F.col("fechafiniquito").alias("fecharetiro")))
    return rows.join(hires, F.col("rut_normalizado") == F.col("_w"), "left_anti")


# ---- jobs ---------------------------------------------------------------------------

def _ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_filing_ledger(spark, [table_path(tables_dir, "filing_ledger")])


def filing_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filing key of every contract and termination row."""
    t = Tables(spark, tables_dir)
    return keyed_rows(t.contracts, t.terminations)


def successful_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys already filed successfully, per filing kind."""
    return filed.successful_keys(_ledger(spark, tables_dir))


def exclude_filed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contract and termination rows whose key is not yet filed for their kind."""
    t = Tables(spark, tables_dir)
    return build_exclude_filed(t.contracts, t.terminations, _ledger(spark, tables_dir))


def employee_enrich_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-master attributes attached to every contract by raw worker RUT."""
    t = Tables(spark, tables_dir)
    return build_employee_enrich(t.contracts, t.employees)


def hire_policy_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy columns of the hire filing for every hire contract row."""
    return build_hire_policy(Tables(spark, tables_dir).contracts)


def parse_date_lenient_job(spark: SparkSession, tables_dir: str, day_first: bool = False) -> DataFrame:
    """Free-form contract and termination dates read leniently, column by column."""
    t = Tables(spark, tables_dir)
    return build_lenient_dates(t.contracts, t.terminations, day_first)


def dictionary_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality codes decoded with the keep, none and exact-match policies."""
    t = Tables(spark, tables_dir)
    return build_dictionary_decode(t.contracts, t.code_lists)


def apply_mapping_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fourteen coded contract columns decoded in place."""
    t = Tables(spark, tables_dir)
    return build_apply_mapping_rules(t.contracts, t.code_lists)


def undecoded_code_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coded values that match no dictionary code, with their frequency."""
    t = Tables(spark, tables_dir)
    return build_undecoded_values(t.contracts, t.code_lists)


def unmatched_contract_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contracts whose raw worker RUT finds no employee-master row."""
    t = Tables(spark, tables_dir)
    return build_unmatched_workers(t.contracts, t.employees)


def worker_rut_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw tax-ID spelling across the reports and its normalized form."""
    t = Tables(spark, tables_dir)
    return build_rut_crosswalk(t.signatures, t.folder, t.attendance, t.employees, t.contracts,
                               t.terminations, _ledger(spark, tables_dir))


def ambiguous_contract_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Signing dates that read as two different days month-first and day-first."""
    return build_ambiguous_dates(Tables(spark, tables_dir).contracts)


def duplicate_master_workers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee-master RUTs with more than one row and the contracts they touch."""
    t = Tables(spark, tables_dir)
    return build_duplicate_master(t.employees, t.contracts)


def terminations_without_filed_hire(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terminations of workers with no successfully filed hire."""
    t = Tables(spark, tables_dir)
    return build_terminations_without_hire(t.terminations, _ledger(spark, tables_dir))
