"""Reading corpus tables, cutting lineage through shared storage, and slicing Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from legajo.session import work_path
from legajo.sources.tables import table_path


# Bytes of rows that Spark hands to a Python worker at once.  Executor and worker each hold a batch several
# times over, outside the heap, so Spark's own 64 MB would cost hundreds of megabytes for every core.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

# Folders of the tables that ``stored`` wrote in this run.
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet to a fresh shared folder and read back, which cuts its lineage."""
    path = work_path(df.sparkSession, job)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Free the space of tables from ``stored`` once everything computed from them is stored itself."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session hands rows to Python in batches of at most ``BATCH_BYTES`` from now on; a
    longer row stays whole.  A bound that the session sets itself holds instead."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return df


def text_slices(batches: Iterator[pa.RecordBatch], column: str | int, max_bytes: int = 1 << 20,
                max_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``max_rows`` and about ``max_bytes`` in one column; a longer
    value stays whole."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        full = np.arange(max_rows, batch.num_rows, max_rows)
        cuts = [0, *np.union1d(np.flatnonzero(np.diff(part)) + 1, full).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
