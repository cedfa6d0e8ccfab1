"""File-stream readers over landed tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from legajo.sources.files import is_dir
from legajo.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as an append-only stream of its Parquet files.

    A table folder is streamed as is; a single landed file is streamed from its
    folder with a file-name filter, so new files of other tables never leak in.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, file_name = posixpath.split(path)
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def trigger_options(processing_time: str | None) -> dict:
    """``availableNow`` (process what has landed, then stop) unless a processing-time
    interval such as '1 minute' asks for a continuously running query."""
    return {"processingTime": processing_time} if processing_time else {"availableNow": True}
