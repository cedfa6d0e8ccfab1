"""Employee-master enrichment of contract rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from legajo.operators.layout import drop_superseded


def concat_surnames(paternal, maternal):
    """Paternal surname, a space, maternal surname; null when either is null."""
    return F.concat(paternal, F.lit(" "), maternal)

# Columns the employee master supplies; the contract's own copies are dropped first.
SUPERSEDED = ["sexo", "fecha_nacimiento", "nombres", "apellidos", "nacionalidad"]


def master_attributes(employees: DataFrame) -> DataFrame:
    """``rut_dv`` with names, sex, nationality, birth date and region of each master row."""
    return employees.select(
        F.col("rut_dv").alias("_master_rut"),
        F.col("nombres"),
        concat_surnames(F.col("ap_paterno"), F.col("ap_materno")).alias("apellidos"),
        F.col("sexo"), F.col("nacionalidad"), F.col("fecha_nacimiento"),
        F.col("region1").alias("faena_region"))


def enrich_with_master(contracts: DataFrame, employees: DataFrame,
                       rut_column: str = "rut_trabajador", null_safe: bool = False) -> DataFrame:
    """Left join on the raw worker RUT; the master wins for names, sex, nationality
    and birth date.  A worker with two master rows yields two rows; a null RUT
    matches nothing.  The master grows with the workforce, so it is never forced
    into a broadcast: Spark shuffles both sides on the RUT (or broadcasts it at run
    time when AQE finds it small) and splits a hot RUT on the contract side.
    ``null_safe`` pairs contracts without a RUT with master rows without one.
    """
    left = drop_superseded(contracts, SUPERSEDED)
    key = F.col(rut_column)
    cond = key.eqNullSafe(F.col("_master_rut")) if null_safe else key == F.col("_master_rut")
    joined = left.join(master_attributes(employees), cond, "left")
    return joined.drop("_master_rut")
