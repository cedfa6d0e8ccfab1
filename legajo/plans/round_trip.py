"""File, record, refile: the hire cycle end to end.

Run 1 offers pending hires; every offered row that has a worker RUT and a key date
is recorded as filed in a hire ledger folder (through the same validation and
batch-idempotent append as posted outcomes); run 2 reads the original ledger plus
that folder and offers only what could not be keyed.  Rerunning the cycle records
nothing new, because each outcome's batch id is derived from its key and batches
already stored are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from legajo.functions.dates import format_ymd
from legajo.functions.text import normalize_rut
from legajo.plans.common import DEFAULT_LOADED_AT
from legajo.plans.filings import (DEFAULT_EMPLOYER, DEFAULT_PAY_TEXT, HIRE, KEY_DATE, Employer,
                                  FilingInputs, visible)
from legajo.plans.outcomes import record_filing_outcomes
from legajo.session import reliable_checkpoint, work_path
from legajo.sources.tables import table_path

RECORDED_STATE = "Exitoso"
RECORDED_DETAIL = "Carga registrada"


def outcomes_for(pending_rows: DataFrame) -> DataFrame:
    """A posted outcome for each pending row with a RUT and a key date."""
    rows = pending_rows.filter(F.col("RUT_TRABAJADOR").isNotNull() & F.col(KEY_DATE).isNotNull())
    rut = normalize_rut(F.col("RUT_TRABAJADOR"))
    fecha = format_ymd(F.col(KEY_DATE))
    return rows.select(
        F.abs(F.xxhash64(rut, fecha)).alias("batch_id"), F.lit(HIRE).alias("flujo"),
        fecha.alias("fecha_contrato"), rut.alias("rut"),
        F.lit(RECORDED_STATE).alias("estado"), F.lit(RECORDED_DETAIL).alias("detalle"))


def run_hire_round_trip(spark: SparkSession, tables_dir: str, ledger_path: str,
                        loaded_at=DEFAULT_LOADED_AT, employer: Employer = DEFAULT_EMPLOYER,
                        pay_text: str = DEFAULT_PAY_TEXT) -> DataFrame:
    base = table_path(tables_dir, "filing_ledger")
    run1 = FilingInputs.from_tables(spark, tables_dir, [base, ledger_path]).pending(HIRE, employer, pay_text)
    # Recording reads its input more than once; the offer is computed once.
    offered = reliable_checkpoint(outcomes_for(run1))
    record_filing_outcomes(spark, offered, HIRE, ledger_path, loaded_at)
    inputs2 = FilingInputs.from_tables(spark, tables_dir, [base, ledger_path])
    return visible(inputs2.pending(HIRE, employer, pay_text))


def hire_filing_round_trip(spark: SparkSession, tables_dir: str, ledger_path: str | None = None,
                           loaded_at=DEFAULT_LOADED_AT) -> DataFrame:
    """Pending hires after recording the first run's offer as filed."""
    ledger_path = ledger_path or work_path(spark, "hire_round_trip_ledger")
    return reliable_checkpoint(run_hire_round_trip(spark, tables_dir, ledger_path, loaded_at))
