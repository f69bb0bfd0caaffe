"""Expected-result SQL, one file per report, stating in DuckDB's dialect what the report returns.

The tests run each file over the same Parquet tables and compare it with the
Spark job of the same name.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The expected-result SQL of one report."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Reports that have expected-result SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
