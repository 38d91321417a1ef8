"""Reference SQL for the reports, in DuckDB's dialect, over tables registered
under their own names. Each file states a report's result in a different form
from the Spark plan (distinct counts, ranked windows, correlated lookups) and
is used to test it.

The run date of date-dependent reports is written as ``current_date``.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
