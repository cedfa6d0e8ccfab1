"""Continuous ingestion of posted outcome batches into the ledgers, exactly once.

Each micro-batch validates its posted batches, quarantines every row of rejected ones with
the batch's violations (overwritten per micro-batch id, so replays do not duplicate them) and
appends accepted ones through the batch-idempotent ledger append: a posted batch
already stored is skipped, so a replayed micro-batch adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from legajo.plans.outcomes import (client_violations, filing_violations, record_client_outcomes_to,
                                   record_filing_outcomes)
from legajo.operators.validate import rejected_rows
from legajo.session import work_path
from legajo.sources import ledger as L
from legajo.sources.streams import stream_table, trigger_options

FILING_KINDS = ("alta", "anexo", "baja")


def run_outcome_ledger_stream(spark: SparkSession, tables_dir: str, ledger_path: str,
                              quarantine_path: str, checkpoint_path: str,
                              max_files_per_trigger: int | None = None,
                                  processing_time: str | None = None):
    """Run the ingestion stream; with ``processing_time`` the running query is returned,
    otherwise it processes what has landed and stops."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            loaded_at = dt.datetime.now().replace(microsecond=0)
            (rejected_rows(batch, filing_violations(batch), ["flujo", "batch_id"]).hint("rebalance")
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}"))
            record_filing_outcomes(spark, batch, FILING_KINDS, ledger_path, loaded_at)
        finally:
            batch.unpersist()

    query = (stream_table(spark, tables_dir, "filing_results", max_files_per_trigger)
             .writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_path)
             .trigger(**trigger_options(processing_time)).start())
    if processing_time:
        return query
    query.awaitTermination()


def stream_outcome_ledger_ingest(spark: SparkSession, tables_dir: str, ledger_path: str | None = None,
                                 checkpoint_path: str | None = None) -> DataFrame:
    """Ingest posted filing outcomes into the ledger of their kind; return what was added."""
    base = work_path(spark, "stream_outcome_ledger_ingest")
    ledger_path = ledger_path or f"{base}/ledger"
    run_outcome_ledger_stream(spark, tables_dir, ledger_path, f"{ledger_path}_quarantine",
                              checkpoint_path or f"{base}/checkpoint")
    return L.read_filing_ledger(spark, [ledger_path])


def run_client_outcome_stream(spark: SparkSession, tables_dir: str, ledger_path: str,
                              quarantine_path: str, checkpoint_path: str,
                              max_files_per_trigger: int | None = None,
                                  processing_time: str | None = None):
    """Run the ingestion stream; with ``processing_time`` the running query is returned,
    otherwise it processes what has landed and stops."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            loaded_at = dt.datetime.now().replace(microsecond=0)
            (rejected_rows(batch, client_violations(batch), ["batch_id"]).hint("rebalance")
             .write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}"))
            record_client_outcomes_to(spark, batch, ledger_path, loaded_at)
        finally:
            batch.unpersist()

    query = (stream_table(spark, tables_dir, "client_results", max_files_per_trigger)
             .writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint_path)
             .trigger(**trigger_options(processing_time)).start())
    if processing_time:
        return query
    query.awaitTermination()


def stream_client_outcome_ingest(spark: SparkSession, tables_dir: str, ledger_path: str | None = None,
                                 checkpoint_path: str | None = None) -> DataFrame:
    """Ingest posted client upload outcomes into the client ledger; return what was added."""
    base = work_path(spark, "stream_client_outcome_ingest")
    ledger_path = ledger_path or f"{base}/ledger"
    run_client_outcome_stream(spark, tables_dir, ledger_path, f"{ledger_path}_quarantine",
                              checkpoint_path or f"{base}/checkpoint")
    return L.read_client_ledger(spark, ledger_path)
