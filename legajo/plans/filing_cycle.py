"""The day's filing cycle: record what was filed, then offer what is still to be filed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from legajo.operators.filed import mark_filed, successful_keys
from legajo.plans.common import DEFAULT_LOADED_AT
from legajo.plans.filings import DEFAULT_EMPLOYER, DEFAULT_PAY_TEXT, KEY, Employer, FilingInputs, visible
from legajo.plans.outcomes import FILING_KINDS, EmptyPosting, post_filing_outcomes
from legajo.session import work_path
from legajo.sources.tables import Tables, table_path

RECEIPT_SCHEMA = ("flujo string, lotes_aceptados bigint, lotes_rechazados bigint, filas_escritas bigint, "
                  "pendientes_antes bigint, pendientes bigint")
BATCH = ["flujo", "batch_id"]


def _by_kind(rows: DataFrame, value: str = "count") -> dict[str, int]:
    """A per-kind count, fetched: one row for each of the three filing kinds."""
    return {r["flujo"]: r[value] for r in rows.collect()}


def run_filing_cycle(spark: SparkSession, tables_dir: str, ledger_path: str, output_path: str,
                     loaded_at=DEFAULT_LOADED_AT, employer: Employer = DEFAULT_EMPLOYER,
                     pay_text: str = DEFAULT_PAY_TEXT) -> DataFrame:
    """Record the posted outcomes in the ledger folder ``ledger_path`` and write the pending rows
    of each kind to ``output_path/<kind>``; returns one receipt row per kind.

    Earlier filings are the landed ledger and what former cycles stored in ``ledger_path``.  What was
    pending before is prepared once; rows filed today are counted on the way and left out.
    Failed checks of rejected batches go to ``output_path/rechazos``.  A rerun stores no batch
    twice.  A day without outcomes records nothing and still offers what is pending.
    """
    earlier = FilingInputs.from_tables(spark, tables_dir, [table_path(tables_dir, "filing_ledger"), ledger_path])
    waiting = {kind: earlier.pending(kind, employer, pay_text) for kind in FILING_KINDS}
    posted = Tables(spark, tables_dir).filing_results
    accepted, rejected, written = {}, {}, {}
    today = spark.createDataFrame([], "flujo string, id string")
    try:
        result = post_filing_outcomes(spark, posted, ledger_path, loaded_at)
    except EmptyPosting:
        pass
    else:
        result.rejected.write.mode("overwrite").parquet(f"{output_path}/rechazos")
        bad = spark.read.schema(result.rejected.schema).parquet(f"{output_path}/rechazos").select(BATCH).distinct()
        rejected = _by_kind(bad.groupBy("flujo").count())
        accepted = _by_kind(posted.select(BATCH).distinct().join(bad, BATCH, "left_anti").groupBy("flujo").count())
        written = _by_kind(result.appended.groupBy("flujo").count())
        today = successful_keys(result.appended)
    receipts = []
    for kind in FILING_KINDS:
        rows, path = mark_filed(waiting[kind], F.col(KEY), today, kind, flag="_today"), f"{output_path}/{kind}"
        seen = Observation()
        rows = rows.observe(seen, F.count_if("_today").alias("filed"))
        pending = visible(rows.filter(~F.col("_today")).drop("_today"))
        pending.write.mode("overwrite").parquet(path)
        after = spark.read.schema(pending.schema).parquet(path).count()
        receipts.append((kind, *(counts.get(kind, 0) for counts in (accepted, rejected, written)), after + seen.get["filed"], after))
    return spark.createDataFrame(receipts, RECEIPT_SCHEMA)


def daily_filing_cycle(spark: SparkSession, tables_dir: str, ledger_path: str | None = None,
                       output_path: str | None = None, loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Record the day's posted outcomes, then offer what is still to be filed, with a receipt per kind."""
    base = work_path(spark, "filing_cycle")
    return run_filing_cycle(spark, tables_dir, ledger_path or f"{base}/ledger", output_path or f"{base}/pending",
                            loaded_at)
