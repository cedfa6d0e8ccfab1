"""Already-filed keys and their exclusion from a filing run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legajo.functions.keys import is_successful, ledger_key


def with_ledger_key(ledger: DataFrame, name: str = "clave") -> DataFrame:
    return ledger.withColumn(name, ledger_key(F.col("id"), F.col("rut"), F.col("fecha_contrato")))


def successful_keys(ledger: DataFrame) -> DataFrame:
    """Distinct ``(flujo, id)`` of rows that count as filed; any past success counts.

    No date filter is applied: a stored id need not agree with its partition date.
    """
    return (ledger.filter(is_successful(F.col("estado"), F.col("detalle")))
            .select("flujo", ledger_key(F.col("id"), F.col("rut"), F.col("fecha_contrato")).alias("id"))
            .filter(F.col("id").isNotNull())
            .distinct())


def successful_ids(ledger: DataFrame, flujo: str) -> DataFrame:
    """The keys of one filing kind that count as filed, distributed by ``id`` alone, so that the
    exclusion join uses them where they lie."""
    return successful_keys(ledger.filter(F.col("flujo") == F.lit(flujo)).withColumn("flujo", F.lit(flujo))).select("id")


def exclude_filed(rows: DataFrame, key: Column, keys: DataFrame, flujo: str | None = None) -> DataFrame:
    """Rows whose ``key`` is not among ``keys`` (of ``flujo`` when given); null keys stay.

    A left anti join: both sides shuffle on the key when the key set is large, and
    AQE splits a hot key on the row side.  Repeated rows are kept.
    """
    if flujo is not None:
        keys = keys.filter(F.col("flujo") == F.lit(flujo))
    side = keys.select(F.col("id").alias("_filed_key"))
    return (rows.withColumn("_row_key", key)
            .join(side, F.col("_row_key") == F.col("_filed_key"), "left_anti")
            .drop("_row_key"))


def mark_filed(rows: DataFrame, key: Column, keys: DataFrame, flujo: str | None = None,
               flag: str = "_filed") -> DataFrame:
    """Rows with a boolean ``flag`` telling whether the key is already filed."""
    if flujo is not None:
        keys = keys.filter(F.col("flujo") == F.lit(flujo))
    side = keys.select(F.col("id").alias("_filed_key"), F.lit(True).alias(flag))
    return (rows.withColumn("_row_key", key)
            .join(side, F.col("_row_key") == F.col("_filed_key"), "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
            .drop("_row_key", "_filed_key"))
