"""The next hire filing, checked before it is sent: what is ready, and what the authority would
refuse or misread and why."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions.dates import is_ambiguous_date
from legajo.functions.text import has_check_digit, normalize_rut
from legajo.operators.decode import CONTRACT_RULES, Lookups, MappingRule, apply_mapping_rules
from legajo.operators.filed import exclude_filed
from legajo.plans.filings import (HIRE, HIRE_LAYOUT, KEY, KEY_DATE, FilingInputs, hidden_columns,
                                  prepare_contract_filing, visible, with_contract_key)
from legajo.session import work_path

PACKAGE_SCHEMA = "clave string, filas bigint, problemas array<string>, lista boolean"
# The coded columns that the filing sends.
FILED_RULES = tuple(r for r in CONTRACT_RULES if r.column.upper() in HIRE_LAYOUT)


def _differ(row: Column) -> Column:
    """Whether the rows of a group differ, null equal to null."""
    return ~F.min(row).eqNullSafe(F.max(row))


def with_unknown_code(rows: DataFrame, code_lists: DataFrame, lookups: Lookups | None = None) -> DataFrame:
    """``rows`` with ``_codigo``: whether a filed coded column decodes to no label of its dictionary.

    Labels are looked up like codes, in a code list that gives each label for itself.
    """
    labels = code_lists.withColumn("code", F.col("label"))
    as_label = tuple(MappingRule(r.column, r.dictionary, False, "none", f"_label_{r.column}") for r in FILED_RULES)
    found = apply_mapping_rules(apply_mapping_rules(rows, code_lists, FILED_RULES, lookups=lookups), labels, as_label)
    unknown = F.lit(False)
    for rule in as_label:
        unknown = unknown | (F.col(rule.column).isNotNull() & F.col(rule.target).isNull())
    return found.withColumn("_codigo", unknown)


def build_hire_package(inputs: FilingInputs) -> DataFrame:
    """One row per key still to be filed, with its contract rows and everything wrong with them.

    Contract rows are combined by key before the master is joined, and master rows by worker, so
    neither repeated contracts nor repeated master rows multiply.
    """
    contracts = inputs.contracts.filter(F.col("flujo") == F.lit(HIRE))
    others = F.struct(*[c for c in contracts.columns if c != "rut_trabajador"])
    rows = exclude_filed(with_contract_key(contracts.withColumn("_row", others), True), F.col(KEY), inputs.filed_ids(HIRE))
    unclear = F.col(KEY_DATE).isNull() | is_ambiguous_date(F.col("fecha_suscrpcion"))
    rows = rows.withColumns({"_rut": normalize_rut(F.col("rut_trabajador")), "_fecha_mala": unclear})
    claves = with_unknown_code(rows, inputs.code_lists, inputs.lookups()).groupBy(F.col(KEY).alias("clave")).agg(
        F.count(F.lit(1)).alias("filas"), F.min("_rut").alias("_rut"), F.bool_or("_fecha_mala").alias("_fecha_mala"),
        F.bool_or("_codigo").alias("_codigo"), _differ(F.col("_row")).alias("_contratos"))
    master = (inputs.employees.groupBy(normalize_rut(F.col("rut_dv")).alias("_master"))
              .agg(_differ(F.struct(*inputs.employees.columns)).alias("_repetido")))
    found = {"rut": ~has_check_digit(F.col("_rut")), "fecha": F.col("_fecha_mala"), "contratos": F.col("_contratos"),
             "codigo": F.col("_codigo"), "maestro": F.col("_master").isNull(), "maestro_repetido": F.col("_repetido")}
    problems = F.array_compact(F.array(*[F.when(wrong, F.lit(name)) for name, wrong in found.items()]))
    return (claves.join(master, F.col("_rut") == F.col("_master"), "left")
            .withColumn("problemas", F.when(F.col("clave").isNull(), F.array(F.lit("rut"))).otherwise(problems))
            .select("clave", "filas", "problemas", (F.size("problemas") == 0).alias("lista")))


@dataclass
class HirePackage:
    """What a run wrote: one row per key, the hires ready to file and the contracts held back."""
    keys: DataFrame
    ready_path: str
    held_path: str


def write_hire_package(spark: SparkSession, tables_dir: str, output_path: str,
                       ledger_paths: list[str] | None = None) -> HirePackage:
    """Write the package under ``output_path``; a rerun replaces it.

    ``listas`` holds each ready hire once, in the authority's layout and with the master's data
    found by normalized rut; ``retenidas`` the other contract rows with their problems.
    """
    inputs = FilingInputs.from_tables(spark, tables_dir, ledger_paths)
    keys_path, ready_path, held_path = (f"{output_path}/{name}" for name in ("claves", "listas", "retenidas"))
    build_hire_package(inputs).write.mode("overwrite").parquet(keys_path)
    keys = spark.read.schema(PACKAGE_SCHEMA).parquet(keys_path)

    contracts = inputs.contracts.filter(F.col("flujo") == F.lit(HIRE))
    keyed = with_contract_key(contracts, True).withColumn("clave", F.col(KEY)).drop(*hidden_columns())
    ready = (keyed.join(keys.filter("lista").select("clave"), "clave", "left_semi").select(contracts.columns)
             .withColumn("rut_trabajador", normalize_rut(F.col("rut_trabajador"))).distinct())
    master = inputs.employees.withColumn("rut_dv", normalize_rut(F.col("rut_dv"))).distinct()
    visible(prepare_contract_filing(ready, master, inputs.code_lists, HIRE, lookups=inputs.lookups())) \
        .write.mode("overwrite").parquet(ready_path)

    held = keyed.join(keys.filter(~F.col("lista") & F.col("clave").isNotNull()).select("clave", "problemas"), "clave")
    nameless = keyed.filter(F.col("clave").isNull()).withColumn("problemas", F.array(F.lit("rut")))
    held.unionByName(nameless).write.mode("overwrite").parquet(held_path)
    return HirePackage(keys, ready_path, held_path)


def hire_filing_package(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Pending hires sorted into those ready to file and those held back, with every reason.

    Written under ``output_path``, by default a fresh folder under the checkpoint folder.
    """
    return write_hire_package(spark, tables_dir, output_path or work_path(spark, "hire_filing_package")).keys
