"""Signed kits and contracts that missed their portal deadline, while signatures and uploads arrive.

Signatures and uploads are read as one stream of small events: a document owed for a requirement,
or a successful upload of it.  Spark's file sink stores every event exactly once, so a restarted
run neither loses nor repeats any.  What is overdue follows from the stored events in one
aggregation, whatever order they came in: an upload may arrive long before its signature, and no
watermark drops a late one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions.dates import date_literal, parse_strict_timestamp, to_date_value
from legajo.functions.keys import SUCCESS_STATES
from legajo.functions.text import strip_ws
from legajo.operators.catalog import fan_out
from legajo.plans.manifest_runs import SIGNED_REPORTS, all_types, report_of_type
from legajo.plans.manifests import signed_by_worker
from legajo.session import work_path
from legajo.sources.streams import stream_table, trigger_options
from legajo.sources.tables import Tables

DEFAULT_DEADLINE_DAY = dt.date(2026, 2, 1)
KEY = ["report", "client", "id_documento", "Documentos_subcontrataley"]
EVENT_SCHEMA = ("report string, client string, id_documento bigint, Documentos_subcontrataley string, "
                "rut string, vence date, subida timestamp_ntz")


def owed_events(signatures: DataFrame, requirements: DataFrame) -> DataFrame:
    """A row per signed kit or contract and requirement, due on the first of the second month after."""
    signed = signed_by_worker(signatures, all_types(SIGNED_REPORTS))
    due = F.add_months(F.trunc(parse_strict_timestamp(F.col("flog")), "month"), 2)
    rows = fan_out(signed.withColumn("vence", due).filter(F.col("vence").isNotNull()), requirements, F.col("tipo_del_documento"))
    return rows.select(report_of_type(F.col("tipo_del_documento"), SIGNED_REPORTS).alias("report"), *KEY[1:], "rut",
                       "vence", F.lit(None).cast("timestamp_ntz").alias("subida"))


def upload_events(uploads: DataFrame) -> DataFrame:
    """A row per successful upload of a signed kit or contract."""
    went_through = F.lower(strip_ws(F.col("estado"))).isin(SUCCESS_STATES)
    return uploads.filter(went_through & F.col("endpoint").isin([s.name for s in SIGNED_REPORTS])).select(
        F.col("endpoint").alias("report"), F.col("cliente").alias("client"), F.col("id_firma").alias("id_documento"),
        F.col("requisito").alias("Documentos_subcontrataley"), F.lit(None).cast("string").alias("rut"),
        F.lit(None).cast("date").alias("vence"), F.col("fecha_subida").alias("subida"))


def overdue(events: DataFrame, as_of) -> DataFrame:
    """Documents due by ``as_of`` without a successful upload before they were due."""
    documents = events.groupBy(*KEY).agg(F.max("rut").alias("rut"), F.max("vence").alias("vence"),
                                         F.min("subida").alias("_first"))
    in_time = F.coalesce(F.col("_first") < F.col("vence").cast("timestamp_ntz"), F.lit(False))
    return documents.filter((F.col("vence") <= date_literal(to_date_value(as_of))) & ~in_time) \
        .select("report", "client", "id_documento", "rut", "Documentos_subcontrataley", "vence")


def run_upload_events_stream(spark: SparkSession, tables_dir: str, output_path: str, checkpoint_path: str,
                             max_files_per_trigger: int | None = None, processing_time: str | None = None):
    """Store the events of both streams; with ``processing_time`` the running query is returned,
    otherwise it processes what has landed and stops."""
    signatures, uploads = (stream_table(spark, tables_dir, name, max_files_per_trigger)
                           for name in ("signatures", "portal_uploads"))
    events = owed_events(signatures, Tables(spark, tables_dir).requirements).unionByName(upload_events(uploads))
    query = (events.writeStream.format("parquet").option("path", output_path)
             .option("checkpointLocation", checkpoint_path).outputMode("append")
             .trigger(**trigger_options(processing_time)).start())
    if processing_time:
        return query
    query.awaitTermination()


def stream_overdue_uploads(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                           checkpoint_path: str | None = None, as_of=DEFAULT_DEADLINE_DAY) -> DataFrame:
    """Read what has landed of both streams and return the documents overdue on ``as_of``."""
    base = work_path(spark, "stream_overdue_uploads")
    output_path = output_path or f"{base}/out"
    run_upload_events_stream(spark, tables_dir, output_path, checkpoint_path or f"{base}/checkpoint")
    return overdue(spark.read.schema(EVENT_SCHEMA).parquet(output_path), as_of)
