"""Expected-result SQL shipped beside the jobs.

Each ``<job>.sql`` file next to a job module states, in DuckDB's dialect, what that
job returns for its default parameters over views named after the landed tables.
The test suite runs both and compares the results as multisets.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The expected-result SQL of job ``name`` (a ``.sql`` file in ``legajo.plans``)."""
    return resources.files("legajo.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("legajo.plans").iterdir()
                  if p.name.endswith(".sql"))
