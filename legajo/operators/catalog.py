"""The portal requirement catalog: fan-out and constant-type joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REQUIREMENT_COLUMNS = ["Documentos_subcontrataley", "modulo", "tablero", "documento_cr_carpeta"]


def _catalog_side(requirements: DataFrame, catalog_key: str) -> DataFrame:
    """The catalog as a join side.  It is a fixed table of a few dozen rows read from
    its own file, so Spark's planner sizes it from the file and broadcasts it under
    ``spark.sql.autoBroadcastJoinThreshold``; a catalog grown past that is joined by
    shuffle instead, with AQE splitting the report side if one type dominates."""
    side = requirements.select(F.col(catalog_key).alias("_req_key"),
                               *[F.col(c).alias(f"_req_{c}") for c in REQUIREMENT_COLUMNS])
    return side.filter(F.col("_req_key").isNotNull())


def fan_out(docs: DataFrame, requirements: DataFrame, doc_type: Column,
            catalog_key: str = "documento_cr_carpeta2") -> DataFrame:
    """One row per document and requirement whose ``catalog_key`` equals ``doc_type``.

    A left equi-join against the broadcast catalog, so the report side is never
    shuffled.  Keys repeat by design (one kit satisfies six requirements),
    so rows multiply; a type no requirement names keeps one row with null
    requirement columns.
    """
    out = docs.join(_catalog_side(requirements, catalog_key), doc_type == F.col("_req_key"), "left")
    return out.drop("_req_key").withColumnsRenamed({f"_req_{c}": c for c in REQUIREMENT_COLUMNS})


# A constant type matches a handful of catalog rows; past this many it is joined instead.
CONSTANT_MATCH_ROWS = 1_000


def constant_requirement(docs: DataFrame, requirements: DataFrame, type_column: str,
                         value: str, catalog_key: str) -> DataFrame:
    """Stamp ``type_column`` with ``value`` and pair each row with the requirements whose
    ``catalog_key`` is ``value``.

    The matching catalog rows are the same for every document, so they are fetched
    once (at most ``CONSTANT_MATCH_ROWS``) and attached as a literal array with
    ``explode_outer``: no join, and a type no requirement names keeps one row with
    null requirement columns.  A larger match falls back to the catalog join.
    """
    stamped = docs.withColumn(type_column, F.lit(value))
    matches = (requirements.filter(F.col(catalog_key) == F.lit(value))
               .select(*REQUIREMENT_COLUMNS).limit(CONSTANT_MATCH_ROWS + 1).collect())
    if len(matches) > CONSTANT_MATCH_ROWS:
        return fan_out(stamped, requirements, F.col(type_column), catalog_key)
    entries = [F.struct(*[F.lit(r[c]).cast("string").alias(c) for c in REQUIREMENT_COLUMNS])
               for r in matches]
    empty = F.array().cast("array<struct<" + ",".join(f"{c}:string" for c in REQUIREMENT_COLUMNS) + ">>")
    tagged = stamped.withColumn("_req", F.explode_outer(F.array(*entries) if entries else empty))
    return tagged.withColumns({c: F.col(f"_req.{c}") for c in REQUIREMENT_COLUMNS}).drop("_req")
