"""Append-only outcome ledgers.

A filing ledger is Parquet partitioned by ``flujo`` (hire, amendment, termination)
and ``fecha_contrato``; the client ledger is plain Parquet.  Readers always use the
fixed schema, so extra bookkeeping columns stored in the files (the posting batch)
stay invisible.  A ledger that does not exist yet reads as empty; any other failure
propagates.

Appends are all or nothing.  Each load stores its rows under a load id and then, as one
small file under ``_loads``, the list of its batches; only then do readers see its rows.
What a stopped load left behind stays invisible, and its batches are stored anew.  Rows
without a load id count as committed.

Each load of a filing ledger also stores the keys that it filed successfully under ``_filed``, so a filing
run reads these keys instead of every outcome ever recorded.

Loads leave a file for each contract date that they touch.  ``compact_ledger`` copies a ledger
of many small loads into a new folder with few files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.operators.filed import successful_ids, successful_keys
from legajo.sources.files import path_exists

FILING_LEDGER_COLUMNS = ["flujo", "id", "rut", "fecha_contrato", "estado", "detalle", "fecha_carga"]
FILING_LEDGER_SCHEMA = ("flujo string, id string, rut string, fecha_contrato date, estado string, "
                        "detalle string, fecha_carga timestamp_ntz")
CLIENT_LEDGER_COLUMNS = ["id", "cliente", "dominio", "endpoint", "rut", "instalacion", "cecos",
                         "tipo_documento", "nombre_documento", "fecha_referencia",
                         "nombre_archivo", "estado", "detalle", "fecha_carga"]
CLIENT_LEDGER_SCHEMA = ("id string, cliente string, dominio string, endpoint string, rut string, "
                        "instalacion string, cecos string, tipo_documento string, "
                        "nombre_documento string, fecha_referencia timestamp_ntz, "
                        "nombre_archivo string, estado string, detalle string, "
                        "fecha_carga timestamp_ntz")
BATCH_COLUMN = "batch_id"
LOAD_COLUMN = "load_id"
LOADS_FOLDER = "_loads"
KEYS_FOLDER = "_filed"
# Rows of a load that one file of one contract date holds at most, about.
FILE_ROWS = 1_000_000


def read_filing_ledger(spark: SparkSession, paths: list[str] | str,
                       flujo: str | list[str] | None = None) -> DataFrame:
    """All stored rows of the chosen filing kinds, repeated appends included."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    out = None
    for p in paths:
        if not path_exists(spark, p):
            continue
        part = _committed_rows(spark, p, FILING_LEDGER_SCHEMA)
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], FILING_LEDGER_SCHEMA)
    if flujo is not None:
        kinds = [flujo] if isinstance(flujo, str) else list(flujo)
        out = out.filter(F.col("flujo").isin(kinds))
    return out.select(*FILING_LEDGER_COLUMNS)


def read_client_ledger(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], CLIENT_LEDGER_SCHEMA)
    return _committed_rows(spark, path, CLIENT_LEDGER_SCHEMA).select(*CLIENT_LEDGER_COLUMNS)


def _batch_lists(spark: SparkSession, path: str) -> DataFrame | None:
    """Stored batch lists of committed loads, or None for a ledger that has none yet."""
    lists = f"{path.rstrip('/')}/{LOADS_FOLDER}"
    if not path_exists(spark, lists):
        return None
    return (spark.read.schema(f"{LOAD_COLUMN} string, flujo string, {BATCH_COLUMN} bigint")
            .option("recursiveFileLookup", "true").parquet(lists))


def _committed(rows: DataFrame, lists: DataFrame | None) -> DataFrame:
    """``rows`` of committed loads and those without a load id, in one pass over them."""
    if lists is None:
        return rows.filter(F.col(LOAD_COLUMN).isNull())
    none = rows.sparkSession.range(1).select(F.lit("").alias(LOAD_COLUMN))
    loads = lists.select(LOAD_COLUMN).distinct().unionByName(none)
    return rows.withColumn(LOAD_COLUMN, F.coalesce(LOAD_COLUMN, F.lit(""))).join(loads, LOAD_COLUMN, "left_semi")


def _committed_rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    rows = spark.read.schema(f"{schema}, {LOAD_COLUMN} string").parquet(path)
    return _committed(rows, _batch_lists(spark, path)).drop(LOAD_COLUMN)


def read_filed_keys(spark: SparkSession, paths: list[str] | str, flujo: str | None = None) -> DataFrame:
    """``(flujo, id)`` of all filings that succeeded, of one kind if given; a key may repeat.

    Ledgers that store their keys are not scanned themselves; for others, such as a landed table,
    the keys are computed from the rows.
    """
    out = None
    for path in [paths] if isinstance(paths, str) else paths:
        if not path_exists(spark, path):
            continue
        stored = f"{path.rstrip('/')}/{KEYS_FOLDER}"
        lists = _batch_lists(spark, path)
        if lists is not None and path_exists(spark, stored):
            keys = (spark.read.schema(f"{LOAD_COLUMN} string, flujo string, id string")
                    .option("recursiveFileLookup", "true").parquet(stored))
            keys = _committed(keys, lists).select("flujo", "id")
            keys = keys if flujo is None else keys.filter(F.col("flujo") == F.lit(flujo))
        else:
            rows = _committed_rows(spark, path, FILING_LEDGER_SCHEMA)
            keys = successful_keys(rows) if flujo is None else successful_ids(rows, flujo).select(F.lit(flujo).alias("flujo"), "id")
        out = keys if out is None else out.unionByName(keys)
    return spark.createDataFrame([], "flujo string, id string") if out is None else out


def committed_batches(spark: SparkSession, path: str, by_kind: bool = False) -> DataFrame:
    """Posting batches already stored in a ledger folder, one row per batch (per kind and
    batch for a filing ledger when ``by_kind``), from the batch lists of its loads.

    Only a ledger without such lists is searched for the batch ids of its rows.
    """
    cols = ["flujo", BATCH_COLUMN] if by_kind else [BATCH_COLUMN]
    schema = ", ".join(f"{c} {'string' if c == 'flujo' else 'bigint'}" for c in cols)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = _batch_lists(spark, path)
    if stored is None:
        stored = _unlisted_batches(spark, path, schema)
    return stored.filter(F.col(BATCH_COLUMN).isNotNull()).select(*cols).distinct()


def _unlisted_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (spark.read.schema(f"{schema}, {LOAD_COLUMN} string").parquet(path)
            .filter(F.col(LOAD_COLUMN).isNull() & F.col(BATCH_COLUMN).isNotNull()).drop(LOAD_COLUMN).distinct())


def append_filing_rows(rows: DataFrame, path: str) -> None:
    """Append ledger rows (with ``flujo`` and ``batch_id``) partitioned by kind and date.

    ``rows`` is read several times, so callers pass a stored or checkpointed table.
    """
    _append(rows.select(*FILING_LEDGER_COLUMNS, BATCH_COLUMN), path, ["flujo", "fecha_contrato"])


def append_client_rows(rows: DataFrame, path: str) -> None:
    """Append client ledger rows (with ``batch_id``), all or nothing; see ``append_filing_rows``."""
    _append(rows.select(*CLIENT_LEDGER_COLUMNS, BATCH_COLUMN), path, [])


def compact_ledger(spark: SparkSession, path: str, target: str) -> None:
    """Copy all committed rows of a filing ledger to the new folder ``target`` as one load.

    Each contract date then has one file, or several if it is busy, and the batch lists and filed keys of all
    loads lie together.  Batches recorded in ``path`` count as recorded in ``target``.  Nothing
    in ``path`` changes; whoever runs the ledger switches to ``target`` while no load is under way.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"{target} exists already")
    rows = _committed_rows(spark, path, f"{FILING_LEDGER_SCHEMA}, {BATCH_COLUMN} bigint")
    _append(rows.select(*FILING_LEDGER_COLUMNS, BATCH_COLUMN), target, ["flujo", "fecha_contrato"],
            committed_batches(spark, path, by_kind=True))


def _append(rows: DataFrame, path: str, partition_cols: list[str], batches: DataFrame | None = None) -> None:
    spark, path = rows.sparkSession, path.rstrip("/")
    kinds = "flujo" in rows.columns
    is_new = not path_exists(spark, path)
    unlisted = not is_new and _batch_lists(spark, path) is None
    if unlisted:
        # The first listed load takes over the batches and keys that the ledger holds without a list.
        if kinds:
            _store_keys(_committed_rows(spark, path, FILING_LEDGER_SCHEMA), path, "unlisted")
        older = _unlisted_batches(spark, path, ("flujo string, " if kinds else "") + f"{BATCH_COLUMN} bigint")
        _commit(older, path, "unlisted")
    load = uuid.uuid4().hex
    if kinds and (is_new or path_exists(spark, f"{path}/{KEYS_FOLDER}")):
        _store_keys(rows, path, load)
    spread = _spread(rows, partition_cols) if partition_cols else rows.hint("rebalance")
    spread.withColumn(LOAD_COLUMN, F.lit(load)).write.mode("append").partitionBy(*partition_cols).parquet(path)
    if batches is None:
        batches = rows.select(*(["flujo"] if kinds else []), BATCH_COLUMN).distinct()
    _commit(batches, path, load)


def _spread(rows: DataFrame, partition_cols: list[str], file_rows: int | None = None) -> DataFrame:
    """Deal folders out over the session's shuffle partitions, those with many rows over several.

    A task writes its folders one after another, so a load with many dates needs many tasks
    however small it is; that is why Spark may not merge them by size.
    """
    spark, file_rows = rows.sparkSession, file_rows or FILE_ROWS
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    busy = rows.groupBy(*partition_cols).count().filter(F.col("count") > file_rows).collect()
    if not busy:
        return rows.repartition(writers, *partition_cols)
    # One row for every million rows of the load at most.
    folder = F.xxhash64(*partition_cols)
    files = spark.createDataFrame(busy).select(folder.alias("_folder"), F.ceil(F.col("count") / file_rows).alias("_files"))
    salted = (rows.withColumn("_folder", folder).join(files, "_folder", "left")
              .withColumn("_file", F.pmod(F.xxhash64(*rows.columns), F.coalesce("_files", F.lit(1)))))
    return salted.repartition(writers, *partition_cols, "_file").select(rows.columns)


def _store_keys(rows: DataFrame, path: str, load: str) -> None:
    (successful_keys(rows).select(F.lit(load).alias(LOAD_COLUMN), "flujo", "id")
     .write.mode("overwrite").parquet(f"{path}/{KEYS_FOLDER}/{load}"))


def _commit(batches: DataFrame, path: str, load: str) -> None:
    """Store a load's batch list as one file, which appears whole or not at all."""
    flujo = F.col("flujo") if "flujo" in batches.columns else F.lit(None).cast("string")
    (batches.select(F.lit(load).alias(LOAD_COLUMN), flujo.alias("flujo"), BATCH_COLUMN)
     .coalesce(1).write.mode("overwrite").parquet(f"{path}/{LOADS_FOLDER}/{load}"))
