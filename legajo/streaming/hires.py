"""Hire filings emitted as contract records arrive.

The contract stream is anti-joined to the successful hire keys, decoded and joined to the
employee master, all static for the run (stream-static joins, so no state
is kept), and written with Spark's exactly-once file sink: a restarted run resumes
after the last committed micro-batch and never emits a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from legajo.plans.filings import HIRE, FilingInputs, prepare_contract_filing, visible
from legajo.session import work_path
from legajo.sources.streams import stream_table, trigger_options


def run_pending_hires_stream(spark: SparkSession, tables_dir: str, output_path: str,
                             checkpoint_path: str, max_files_per_trigger: int | None = None,
                             processing_time: str | None = None):
    """Run the hire stream.  With ``processing_time`` the query keeps running and is
    returned; otherwise it processes what has landed, stops, and the output schema is
    returned."""
    static = FilingInputs.from_tables(spark, tables_dir)
    contracts = stream_table(spark, tables_dir, "contracts", max_files_per_trigger)
    rows = visible(prepare_contract_filing(contracts, static.employees, static.code_lists, HIRE,
                                           filed=static.filed_ids(HIRE)))
    query = (rows.writeStream.format("parquet").option("path", output_path)
             .option("checkpointLocation", checkpoint_path)
             .outputMode("append").trigger(**trigger_options(processing_time)).start())
    if processing_time:
        return query
    query.awaitTermination()
    return rows.schema


def stream_pending_hires(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                         checkpoint_path: str | None = None) -> DataFrame:
    """Run the hire stream over what has landed and return every row emitted so far."""
    base = work_path(spark, "stream_pending_hires")
    output_path = output_path or f"{base}/out"
    checkpoint_path = checkpoint_path or f"{base}/checkpoint"
    schema = run_pending_hires_stream(spark, tables_dir, output_path, checkpoint_path)
    return spark.read.schema(schema).parquet(output_path)
