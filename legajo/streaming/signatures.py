"""Last month's signed kit and contract manifests, kept current as signature records
arrive.

Each micro-batch appends its manifest rows and the clients whose timestamps break
the strict layout, each under ``batch_id=<n>`` and overwritten on replay, so a
restarted run neither loses nor repeats rows.  The current manifest is the rows
minus every client ever seen with a bad timestamp: a late malformed record
retracts that client's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions.dates import strict_timestamp_violation
from legajo.operators.catalog import fan_out
from legajo.operators.dimensions import broadcast_if_small
from legajo.plans.common import CLIENT_BROADCAST_ROWS, DEFAULT_AS_OF
from legajo.plans.manifest_runs import SIGNED_REPORTS, all_types, report_of_type
from legajo.plans.manifests import SIGNED_COLUMNS, signed_candidates
from legajo.session import work_path
from legajo.sources.files import path_exists
from legajo.sources.streams import stream_table, trigger_options
from legajo.sources.tables import Tables

STREAM_COLUMNS = ["report"] + SIGNED_COLUMNS
ROWS_SCHEMA = ("report string, client string, rut string, modulo string, tablero string, "
               "documento_cr_carpeta string, tipo_del_documento string, "
               "nombre_del_documento string, Documentos_subcontrataley string, flog timestamp_ntz")


def manifest_rows(batch: DataFrame, requirements: DataFrame, as_of) -> DataFrame:
    """Kit and contract manifest rows of one batch, before the failed-client test."""
    rows = signed_candidates(batch, as_of, all_types(SIGNED_REPORTS))
    rows = fan_out(rows, requirements, F.col("tipo_del_documento")).select(*SIGNED_COLUMNS)
    return rows.withColumn("report", report_of_type(F.col("tipo_del_documento"), SIGNED_REPORTS)) \
        .select(*STREAM_COLUMNS)


def current_manifest(spark: SparkSession, output_path: str) -> DataFrame:
    rows_path, bad_path = f"{output_path}/rows", f"{output_path}/bad_clients"
    if not path_exists(spark, rows_path):
        return spark.createDataFrame([], ROWS_SCHEMA)
    rows = spark.read.schema(ROWS_SCHEMA).parquet(rows_path)
    if path_exists(spark, bad_path):
        bad = broadcast_if_small(spark.read.schema("client string").parquet(bad_path).distinct(),
                                 CLIENT_BROADCAST_ROWS)
        rows = rows.join(bad, "client", "left_anti")
    return rows.select(*STREAM_COLUMNS)


def run_signature_manifest_stream(spark: SparkSession, tables_dir: str, output_path: str,
                                  checkpoint_path: str, as_of=DEFAULT_AS_OF,
                                  max_files_per_trigger: int | None = None,
                                  processing_time: str | None = None):
    """Run the signature stream; with ``processing_time`` the running query is returned,
    otherwise it processes what has landed and stops."""
    requirements = Tables(spark, tables_dir).requirements

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        manifest_rows(batch, requirements, as_of).write.mode("overwrite") \
            .parquet(f"{output_path}/rows/batch_id={batch_id}")
        (batch.filter(strict_timestamp_violation(F.col("flog"))).select("client").distinct()
         .write.mode("overwrite").parquet(f"{output_path}/bad_clients/batch_id={batch_id}"))

    query = (stream_table(spark, tables_dir, "signatures", max_files_per_trigger)
             .writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_path)
             .trigger(**trigger_options(processing_time)).start())
    if processing_time:
        return query
    query.awaitTermination()


def stream_signature_manifest(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                              checkpoint_path: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the signature stream over what has landed and return the current manifest."""
    base = work_path(spark, "stream_signature_manifest")
    output_path = output_path or f"{base}/out"
    checkpoint_path = checkpoint_path or f"{base}/checkpoint"
    run_signature_manifest_stream(spark, tables_dir, output_path, checkpoint_path, as_of)
    return current_manifest(spark, output_path)
