"""Reference SQL (DuckDB dialect) for the jobs in ``adlens.plans``.

Each ``NAME.sql`` states, over views named after the input tables, what the
job ``NAME`` returns. Tests run both and compare the results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    """Reference SQL of every job that has one, by job name."""
    return {n: load(n) for n in names()}
