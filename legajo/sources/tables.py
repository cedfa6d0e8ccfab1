"""Declared schemas of the landed report tables and a reader that uses them.

Declaring the schema up front spares Spark a footer read per table and makes a
drifted upstream file fail loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_S = "string"
SCHEMAS: dict[str, str] = {
    "signatures": "id_documento bigint, client string, rut string, nombre_del_documento string, "
                  "tipo_del_documento string, firma_del_colaborador string, flog string",
    "folder": "id_documento bigint, client string, rut string, tipo_documento string, "
              "nombre_documento string, flog string",
    "attendance": "client string, rut string, cliente string, instalacion string, cecos string, "
                  "faceid_enrolado string",
    "transfers": "client string, instalacion string, codcecoscr string, nombre_archivo string, "
                 "flog string",
    "employees": "rut_dv string, region1 string, fecha_nacimiento string, nombres string, "
                 "ap_paterno string, ap_materno string, sexo string, nacionalidad string",
    "contracts": ", ".join(f"{c} {_S}" for c in [
        "flujo", "rut_trabajador", "dni_trabajador", "nombres", "sexo", "fecha_suscrpcion",
        "fecha_ini_relaboral", "fecha_fin_relaboral", "fecha_resolucion", "comuna",
        "comuna_celebracion", "faena_comuna", "rem_periodo_pago", "rem_forma_pago",
        "grat_forma_pago", "rem_afp", "rem_anticipo", "rem_salud", "tipo_jornada", "turnos",
        "tipo_contrato", "categoria_contrato", "afecto_a", "declaracion_discapacidad",
        "declaracion_invalidez", "est", "subcontratacion", "sueldo_base", "monto_imponible",
        "monto_2", "monto_3", "email", "cargo", "nro_dias_dist_jor", "telefono", "region",
        "calle", "numero", "dpto", "funciones", "rut_empresa_principal", "rut_empresa_usuaria",
        "faena_calle", "faena_numero", "faena_dpto", "nro_resolucion"]),
    "terminations": "rut string, fechaingreso string, fechafiniquito string, "
                    "descripcion_causal string, causal_finiquito string, descuento_afc string, "
                    "afc string",
    "filing_ledger": "flujo string, id string, rut string, fecha_contrato date, estado string, "
                     "detalle string, fecha_carga timestamp_ntz",
    "filing_results": "batch_id bigint, flujo string, fecha_contrato string, rut string, "
                      "estado string, detalle string",
    "client_results": "batch_id bigint, cliente string, dominio string, endpoint string, "
                      "rut string, instalacion string, cecos string, tipo_documento string, "
                      "nombre_documento string, fecha_referencia string, nombre_archivo string, "
                      "estado string, detalle string, id string",
    "landed_reports": "payload_id bigint, client string, report string, landed_at timestamp_ntz, "
                      "payload string",
    "portal_uploads": "upload_id bigint, cliente string, endpoint string, id_firma bigint, "
                      "id_carpeta bigint, requisito string, fecha_subida timestamp_ntz, "
                      "estado string, detalle string",
    "requirements": "Documentos_subcontrataley string, Tipo_Flujo string, modulo string, "
                    "tablero string, tablero2 string, tablero3 string, "
                    "documento_cr_carpeta string, documento_cr_carpeta2 string",
    "code_lists": "dictionary string, client string, code string, label string",
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table (a Parquet file or folder named ``<name>.parquet``)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, d).signatures``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
