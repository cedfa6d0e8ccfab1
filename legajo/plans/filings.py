"""Labour-authority filings: hires, contract amendments and terminations laid out in
the authority's columns, minus what the outcome ledger says is already filed.

Each kind is prepared in one lazy plan: compute the filing key, drop rows already filed
with a left anti join against the ledger's successful keys, decode the coded columns of the
rest against broadcast dictionaries, enrich it from the employee master (a shuffle join on
the worker RUT) and stamp employer constants and policy columns.  The prepared frame keeps
the key and dates in hidden columns so the audit and the preview are computed from the same
plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions import keys as K
from legajo.functions import policy as P
from legajo.functions.dates import parse_date_lenient
from legajo.operators.decode import Lookups, apply_mapping_rules
from legajo.operators.enrich import enrich_with_master
from legajo.operators.filed import exclude_filed, mark_filed, successful_ids, successful_keys
from legajo.operators.layout import project_present, project_strict, rename_columns, stamp_constants
from legajo.session import work_path
from legajo.sources.ledger import read_filed_keys, read_filing_ledger
from legajo.sources.tables import Tables, table_path

HIRE, AMENDMENT, TERMINATION = "alta", "anexo", "baja"


@dataclass(frozen=True)
class Employer:
    """The filing employer's six identity fields (invented defaults)."""
    nombre: str = "Servicios Integrales Cordillera SpA"
    rut: str = "76123456-7"
    rut_rep_leg: str = "12345678-5"
    mail_rep_leg: str = "representante@cordillera.example"
    fono_rep_leg: str = "+56 2 2345 6789"
    domicilio_rep_leg: str = "Avenida Los Aromos 1234, Santiago"

    def columns(self) -> dict[str, Column]:
        return {"NOMBRE_EMPRESA": F.lit(self.nombre), "RUT_EMPRESA": F.lit(self.rut),
                "RUT_REP_LEG": F.lit(self.rut_rep_leg), "MAIL_REP_LEG": F.lit(self.mail_rep_leg),
                "FONO_REP_LEG": F.lit(self.fono_rep_leg),
                "DOMICILIO_REP_LEG": F.lit(self.domicilio_rep_leg)}


DEFAULT_EMPLOYER = Employer()
# Pay text stamped on every hire (invented default).
DEFAULT_PAY_TEXT = "Sueldo base mensual más gratificación legal según contrato"
WEEKLY_HOURS = 44

# The authority's hire layout, in order; amendments use it without the hire-only columns.
HIRE_LAYOUT = [
    "NOMBRE_EMPRESA", "RUT_EMPRESA", "RUT_REP_LEG", "MAIL_REP_LEG", "FONO_REP_LEG",
    "DOMICILIO_REP_LEG", "COMUNA_CELEBRACION", "FECHA_SUSCRPCION", "RUT_TRABAJADOR",
    "DNI_TRABAJADOR", "FECHA_NACIMIENTO", "NOMBRES", "APELLIDOS", "SEXO", "NACIONALIDAD",
    "EMAIL_TRABAJADOR", "TELEFONO", "REGION", "COMUNA", "CALLE", "NUMERO", "DPTO",
    "CAMBIO_DOMICILIO", "DECLARACION_DISCAPACIDAD", "NOTIFICACION_DISCAPACIDAD",
    "DECLARACION_INVALIDEZ", "NOTIFICACION_INVALIDEZ", "CARGO_TRABAJADORES", "FUNCIONES",
    "SUBCONTRATACION", "RUT_EMPRESA_PRINCIPAL", "EST", "RUT_EMPRESA_USUARIA", "FAENA_REGION",
    "FAENA_COMUNA", "FAENA_CALLE", "FAENA_NUMERO", "FAENA_DPTO", "SUELDO_BASE",
    "MONTO_IMPONIBLE", "MONTO_NO_IMPONIBLE", "REM_PERIODO_PAGO", "REM_FORMA_PAGO",
    "GRAT_FORMA_PAGO", "REM_Y_ASIGNACIONES", "TIPO_JORNADA", "ARTICULO_38", "NRO_RESOLUCION",
    "FECHA_RESOLUCION", "DURACION_JORNADA", "TURNOS", "DISTRIBUCION_JORNADA", "DIAS_DIST_JOR",
    "OTRAS_ESTIPULACIONES", "TIPO_CONTRATO", "FECHA_INI_RELABORAL", "FECHA_FIN_RELABORAL"]
HIRE_ONLY = ["MONTO_NO_IMPONIBLE", "ARTICULO_38", "DISTRIBUCION_JORNADA", "REM_Y_ASIGNACIONES",
             "DURACION_JORNADA", "OTRAS_ESTIPULACIONES"]
AMENDMENT_LAYOUT = [c for c in HIRE_LAYOUT if c not in HIRE_ONLY]
TERMINATION_LAYOUT = ["rut_empresa", "rut", "fechaingreso", "fecharetiro", "causal", "comentario",
                      "descuento_afc"]
FLAGS = ["DECLARACION_DISCAPACIDAD", "DECLARACION_INVALIDEZ", "EST", "SUBCONTRATACION"]
RENAMES = {"EMAIL": "EMAIL_TRABAJADOR", "CARGO": "CARGO_TRABAJADORES",
           "NRO_DIAS_DIST_JOR": "DIAS_DIST_JOR"}

# Hidden columns carried by prepared frames.
KEY, KEY_DATE, PRIMARY_TEXT, PRIMARY_DATE = "_clave", "_fecha", "_fecha_texto", "_fecha_principal"


def _has(df: DataFrame, name: str) -> bool:
    return name.lower() in {c.lower() for c in df.columns}


def _col_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if _has(df, name) else F.lit(None).cast("string")


def with_contract_key(contracts: DataFrame, hire: bool, day_first: bool = False) -> DataFrame:
    """Contract rows with their filing key, key date and signing date in hidden columns."""
    signing, start = (_col_or_null(contracts, c) for c in ("fecha_suscrpcion", "fecha_ini_relaboral"))
    primary, fallback = parse_date_lenient(signing, day_first), parse_date_lenient(start, day_first)
    if hire:
        key_date = F.coalesce(primary, fallback)
    else:
        key_date = primary if _has(contracts, "fecha_suscrpcion") else fallback
    rows = contracts.withColumns({PRIMARY_TEXT: signing, PRIMARY_DATE: primary, KEY_DATE: key_date})
    return rows.withColumn(KEY, K.filing_key(_col_or_null(rows, "rut_trabajador"), F.col(KEY_DATE)))


def policy_columns(df: DataFrame, hire: bool) -> DataFrame:
    """Notification dates (from the raw flags), allowances, schedule article, recoded flags."""
    signing = _col_or_null(df, "FECHA_SUSCRPCION")
    out = df.withColumns({
        "NOTIFICACION_DISCAPACIDAD": P.notification_date(_col_or_null(df, "DECLARACION_DISCAPACIDAD"), signing),
        "NOTIFICACION_INVALIDEZ": P.notification_date(_col_or_null(df, "DECLARACION_INVALIDEZ"), signing),
    })
    if hire:
        if "MONTO_2" in df.columns and "MONTO_3" in df.columns:
            out = out.withColumn("MONTO_NO_IMPONIBLE", P.sum_allowances(F.col("MONTO_2"), F.col("MONTO_3")))
        cargo = _col_or_null(df, "CARGO_TRABAJADORES")
        out = out.withColumns({"ARTICULO_38": P.article_38(cargo),
                               "DISTRIBUCION_JORNADA": P.working_days(cargo)})
    return out.withColumns({f: P.recode_flag(F.col(f)) for f in FLAGS if f in df.columns})


def prepare_contract_filing(contracts: DataFrame, employees: DataFrame, code_lists: DataFrame,
                            kind: str, employer: Employer = DEFAULT_EMPLOYER,
                            pay_text: str = DEFAULT_PAY_TEXT, day_first: bool = False,
                            lookups: Lookups | None = None,
                            filed: DataFrame | None = None) -> DataFrame:
    """Hire or amendment rows in the authority's layout, with hidden key, key date and primary
    date columns.  Rows whose key is among the ids of ``filed`` are dropped first, so that only
    the rest is decoded and enriched.  ``day_first`` reads ambiguous dates such as 02/03/2025 as
    2 March instead of February 3."""
    hire = kind == HIRE
    rows = with_contract_key(contracts.filter(F.col("flujo") == F.lit(kind)), hire, day_first)
    if filed is not None:
        rows = exclude_filed(rows, F.col(KEY), filed)
    rows = apply_mapping_rules(rows, code_lists, lookups=lookups)
    rows = enrich_with_master(rows, employees)
    rows = rename_columns(rows, {**RENAMES, **{c.upper(): c for c in hidden_columns()}}, upper=True)
    constants = {**employer.columns(), "CAMBIO_DOMICILIO": "No"}
    if hire:
        constants.update({"REM_Y_ASIGNACIONES": pay_text,
                          "DURACION_JORNADA": F.lit(WEEKLY_HOURS).cast("int"),
                          "OTRAS_ESTIPULACIONES": ""})
    rows = policy_columns(stamp_constants(rows, constants), hire)
    layout = HIRE_LAYOUT if hire else AMENDMENT_LAYOUT
    return project_present(rows, layout, [KEY, KEY_DATE, PRIMARY_TEXT, PRIMARY_DATE])


def prepare_termination_filing(terminations: DataFrame, employer_rut: str = DEFAULT_EMPLOYER.rut,
                               day_first: bool = False) -> DataFrame:
    rows = rename_columns(terminations, {"descripcion_causal": "causal",
                                         "causal_finiquito": "comentario",
                                         "fechafiniquito": "fecharetiro"})
    rows = stamp_constants(rows, {"rut_empresa": employer_rut})
    date = parse_date_lenient(F.col("fecharetiro"), day_first)
    rows = rows.withColumns({PRIMARY_TEXT: F.col("fecharetiro"), PRIMARY_DATE: date, KEY_DATE: date})
    rows = rows.withColumn(KEY, K.filing_key(F.col("rut"), F.col(KEY_DATE)))
    return project_strict(rows, TERMINATION_LAYOUT + [KEY, KEY_DATE, PRIMARY_TEXT, PRIMARY_DATE])


def hidden_columns() -> list[str]:
    return [KEY, KEY_DATE, PRIMARY_TEXT, PRIMARY_DATE]


def pending(prepared: DataFrame, keys: DataFrame, kind: str) -> DataFrame:
    """Prepared rows whose key is not filed successfully for ``kind`` (hidden columns kept)."""
    return exclude_filed(prepared, F.col(KEY), keys, kind)


def visible(df: DataFrame) -> DataFrame:
    return df.drop(*hidden_columns())


@dataclass
class FilingInputs:
    contracts: DataFrame
    employees: DataFrame
    terminations: DataFrame
    code_lists: DataFrame
    ledger: DataFrame
    ledger_paths: list[str] | None = None

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str,
                    ledger_paths: list[str] | None = None) -> "FilingInputs":
        t = Tables(spark, tables_dir)
        paths = ledger_paths or [table_path(tables_dir, "filing_ledger")]
        return cls(t.contracts, t.employees, t.terminations, t.code_lists,
                   read_filing_ledger(spark, paths), paths)

    def keys(self) -> DataFrame:
        """Distinct keys filed successfully, of all kinds."""
        if self.ledger_paths is None:
            return successful_keys(self.ledger)
        return read_filed_keys(self.ledger.sparkSession, self.ledger_paths).distinct()

    def filed_ids(self, kind: str) -> DataFrame:
        """Keys of one kind that were filed successfully; a key may repeat."""
        if self.ledger_paths is None:
            return successful_ids(self.ledger, kind)
        return read_filed_keys(self.ledger.sparkSession, self.ledger_paths, kind).select("id")

    def lookups(self) -> Lookups:
        """Decoding lookups, fetched once and shared by every kind prepared from these inputs."""
        if getattr(self, "_lookups", None) is None:
            self._lookups = Lookups.build(self.code_lists)
        return self._lookups

    def prepared(self, kind: str, employer: Employer = DEFAULT_EMPLOYER,
                 pay_text: str = DEFAULT_PAY_TEXT, filed: DataFrame | None = None) -> DataFrame:
        if kind == TERMINATION:
            rows = prepare_termination_filing(self.terminations, employer.rut)
            return rows if filed is None else exclude_filed(rows, F.col(KEY), filed)
        return prepare_contract_filing(self.contracts, self.employees, self.code_lists, kind,
                                       employer, pay_text, lookups=self.lookups(), filed=filed)

    def pending(self, kind: str, employer: Employer = DEFAULT_EMPLOYER,
                pay_text: str = DEFAULT_PAY_TEXT) -> DataFrame:
        return self.prepared(kind, employer, pay_text, self.filed_ids(kind))


def build_filing_audit(inputs: FilingInputs) -> DataFrame:
    """One row per kind: filed keys, rows before, unparsed dates, rows removed, rows after.

    Computed in one pass per kind: the prepared rows are left-joined to the filed
    keys with a flag instead of being anti-joined and counted twice.
    """
    keys = inputs.keys()
    key_counts = keys.groupBy("flujo").agg(F.count(F.lit(1)).alias("claves_exitosas"))
    parts = []
    for kind in (HIRE, AMENDMENT, TERMINATION):
        marked = mark_filed(inputs.prepared(kind), F.col(KEY), keys, kind)
        parts.append(marked.agg(
            F.count(F.lit(1)).alias("filas_antes"),
            F.count_if(F.col(PRIMARY_DATE).isNull()).alias("fecha_principal_nula"),
            F.count_if(F.col(KEY_DATE).isNull()).alias("fecha_final_nula"),
            F.count_if(F.col("_filed")).alias("removidas"),
        ).withColumn("flujo", F.lit(kind)))
    counts = parts[0].unionByName(parts[1]).unionByName(parts[2])
    out = counts.join(key_counts, "flujo", "left")
    return out.select("flujo",
                      F.coalesce(F.col("claves_exitosas"), F.lit(0)).cast("bigint").alias("claves_exitosas"),
                      F.col("filas_antes").cast("bigint"),
                      F.col("fecha_principal_nula").cast("bigint"),
                      F.col("fecha_final_nula").cast("bigint"),
                      F.col("removidas").cast("bigint"),
                      (F.col("filas_antes") - F.col("removidas")).cast("bigint").alias("filas_despues"))


def build_preview_rows(inputs: FilingInputs, n: int = 5) -> DataFrame:
    """The ``n`` pending rows per kind with the smallest keys (binary order, nulls last).

    Each kind is a global top-n: ``orderBy(...).limit(n)`` plans as a per-task top-n
    followed by a merge of ``n`` rows per task, never a full sort or shuffle.
    """
    parts = []
    for kind in (HIRE, AMENDMENT, TERMINATION):
        rows = inputs.pending(kind).select(
            F.lit(kind).alias("flujo"), F.col(KEY).alias("clave"),
            F.col(PRIMARY_TEXT).alias("fecha_texto"), F.col(KEY_DATE).alias("fecha"))
        parts.append(rows.orderBy(F.col("clave").asc_nulls_last()).limit(n))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def build_backlog_by_month(inputs: FilingInputs) -> DataFrame:
    parts = [inputs.pending(kind).select(F.lit(kind).alias("flujo"),
                                         F.trunc(F.col(KEY_DATE), "month").alias("mes"))
             for kind in (HIRE, AMENDMENT, TERMINATION)]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return rows.groupBy("flujo", "mes").agg(F.count(F.lit(1)).cast("bigint").alias("filas"))


def build_records(pending_rows: DataFrame) -> DataFrame:
    """Each row as one JSON object holding every column, nulls written explicitly."""
    cols = [c for c in pending_rows.columns if not c.startswith("_")]
    return pending_rows.select(
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("registro"))


# ---- jobs ---------------------------------------------------------------------------

def pending_hires(spark: SparkSession, tables_dir: str, employer: Employer = DEFAULT_EMPLOYER,
                  pay_text: str = DEFAULT_PAY_TEXT, ledger_paths: list[str] | None = None) -> DataFrame:
    """Hire contracts decoded, enriched and laid out, minus those already filed."""
    inputs = FilingInputs.from_tables(spark, tables_dir, ledger_paths)
    return visible(inputs.pending(HIRE, employer, pay_text))


def pending_amendments(spark: SparkSession, tables_dir: str, employer: Employer = DEFAULT_EMPLOYER,
                       ledger_paths: list[str] | None = None) -> DataFrame:
    """Contract amendments decoded, enriched and laid out, minus those already filed."""
    inputs = FilingInputs.from_tables(spark, tables_dir, ledger_paths)
    return visible(inputs.pending(AMENDMENT, employer))


def pending_terminations(spark: SparkSession, tables_dir: str, employer: Employer = DEFAULT_EMPLOYER,
                         ledger_paths: list[str] | None = None) -> DataFrame:
    """Terminations in the seven-column layout, minus those already filed."""
    inputs = FilingInputs.from_tables(spark, tables_dir, ledger_paths)
    return visible(inputs.pending(TERMINATION, employer))


def filing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit counts of the three filing runs."""
    return build_filing_audit(FilingInputs.from_tables(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A small ordered sample of each pending filing's keys and dates."""
    return build_preview_rows(FilingInputs.from_tables(spark, tables_dir), n)


def filing_backlog_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending rows per filing kind and month of their key date."""
    return build_backlog_by_month(FilingInputs.from_tables(spark, tables_dir))


def records_export(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Pending hires written as JSON lines (one object per row) to ``output_path`` (a fresh
    folder under the checkpoint folder when none is given); returns the written lines."""
    output_path = output_path or work_path(spark, "records_export")
    build_records(pending_hires(spark, tables_dir)).write.mode("overwrite").text(output_path)
    return spark.read.schema("value string").text(output_path).withColumnRenamed("value", "registro")


@dataclass
class FilingRun:
    """One filing kind's pending rows with its audit row and ordered preview."""
    kind: str
    rows: DataFrame
    audit: DataFrame
    preview: DataFrame


def run_filing(spark: SparkSession, tables_dir: str, kind: str, employer: Employer = DEFAULT_EMPLOYER,
               pay_text: str = DEFAULT_PAY_TEXT, ledger_paths: list[str] | None = None,
               preview_n: int = 5) -> FilingRun:
    """Pending rows of ``kind`` ('alta', 'anexo' or 'baja') with audit and preview."""
    inputs = FilingInputs.from_tables(spark, tables_dir, ledger_paths)
    audit = build_filing_audit(inputs).filter(F.col("flujo") == F.lit(kind))
    preview = build_preview_rows(inputs, preview_n).filter(F.col("flujo") == F.lit(kind))
    return FilingRun(kind, visible(inputs.pending(kind, employer, pay_text)), audit, preview)
