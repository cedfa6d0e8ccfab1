"""Batch validation of posted outcomes: every failed check as a row.

A batch is rejected whole when it has any violation row; accepted rows are those
whose batch has none.  Checks are plain column predicates, unpivoted with a fixed
literal array, so validation is one pass over the posted rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILING_REQUIRED = ["fecha_contrato", "rut", "estado", "detalle"]
CLIENT_REQUIRED = ["cliente", "dominio", "endpoint", "fecha_referencia", "estado", "detalle"]


def violations(batch: DataFrame, required: list[str], date_field: str, parse, flujo: Column,
               keep: list[str] = ("batch_id",)) -> DataFrame:
    """``(batch_id, flujo, campo, valor)`` for each null required field and each
    non-null ``date_field`` that ``parse`` cannot read."""
    checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("campo"),
                                                 F.lit(None).cast("string").alias("valor")))
              for c in required]
    checks.append(F.when(F.col(date_field).isNotNull() & parse(F.col(date_field)).isNull(),
                         F.struct(F.lit(date_field).alias("campo"),
                                  F.col(date_field).cast("string").alias("valor"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    rows = batch.select(*keep, flujo.alias("flujo"), F.explode(found).alias("v"))
    return rows.select(*keep, "flujo", "v.campo", "v.valor")


def rejected_batches(violation_rows: DataFrame) -> DataFrame:
    return violation_rows.select("batch_id").distinct()


def accepted_rows(batch: DataFrame, violation_rows: DataFrame) -> DataFrame:
    """Rows of batches without any violation.  Batches hold a few hundred rows, so the
    anti join on the batch id has no hot key."""
    return batch.join(rejected_batches(violation_rows), "batch_id", "left_anti")


def rejected_rows(batch: DataFrame, violation_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Every row of each rejected batch, with all violations of its batch in ``violaciones``.

    Batches hold a few hundred rows, so the list of one batch's violations stays small.
    """
    found = violation_rows.groupBy(*keys).agg(F.collect_list(F.struct("campo", "valor")).alias("violaciones"))
    return batch.join(found, keys)
