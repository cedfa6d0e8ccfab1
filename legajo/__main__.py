"""Run one job over a folder of landed tables, write its result as Parquet and print a receipt.

    python -m legajo <job> <tables_dir> <output_dir> [--as-of 2026-01-15] [--ledger DIR]
                     [--loaded-at 2026-01-15T12:00:00] [--employer employer.json] [--master local[8]]

Monthly reports cover the month before ``--as-of``, by default today.  Recording jobs store
outcomes in the ``--ledger`` folder; filing jobs leave out what it holds as filed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
from pathlib import Path

from legajo.functions.dates import previous_month
from legajo.jobs import JOBS
from legajo.plans.filings import Employer
from legajo.session import build_session
from legajo.sources.tables import table_path


def job_arguments(args: argparse.Namespace, accepted) -> dict[str, object]:
    """The job's keyword arguments from the options; an option the job has no use for is an error."""
    given = {}
    if "as_of" in accepted:
        given["as_of"] = args.as_of or dt.date.today()
    elif args.as_of:
        raise ValueError("--as-of")
    if "loaded_at" in accepted:
        given["loaded_at"] = args.loaded_at or dt.datetime.now().replace(microsecond=0)
    elif args.loaded_at:
        raise ValueError("--loaded-at")
    if args.ledger and "ledger_path" in accepted:
        given["ledger_path"] = args.ledger
    elif args.ledger and "ledger_paths" in accepted:
        given["ledger_paths"] = [table_path(args.tables_dir, "filing_ledger"), args.ledger]
    elif args.ledger:
        raise ValueError("--ledger")
    if args.employer and "employer" not in accepted:
        raise ValueError("--employer")
    if args.employer:
        given["employer"] = Employer(**json.loads(Path(args.employer).read_text(encoding="utf-8")))
    return given


def main() -> None:
    parser = argparse.ArgumentParser(prog="legajo")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--loaded-at", type=dt.datetime.fromisoformat)
    parser.add_argument("--ledger", help="folder of the outcome ledger that these jobs keep")
    parser.add_argument("--employer", help="JSON file with the employer's identity fields")
    parser.add_argument("--master", default=None)
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args()
    job = JOBS[args.job]
    try:
        given = job_arguments(args, inspect.signature(job).parameters)
    except ValueError as unused:
        parser.error(f"{args.job} does not take {unused}")
    spark = build_session(f"legajo-{args.job}", args.master, args.shuffle_partitions)
    result = job(spark, args.tables_dir, **given)
    result.write.mode("overwrite").parquet(args.output_dir)
    receipt = {"job": args.job, "rows": spark.read.schema(result.schema).parquet(args.output_dir).count()}
    if "as_of" in given:
        start, end = previous_month(given["as_of"])
        receipt |= {"from": str(start), "to": str(end)}
    print(json.dumps(receipt))


if __name__ == "__main__":
    main()
