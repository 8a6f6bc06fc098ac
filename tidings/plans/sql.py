"""Expected-result SQL statements that state what some jobs return.

Each ``<query>.sql`` file beside the job modules is a DuckDB statement over
the project's tables registered as views under their own names.  The test
suite runs it and compares the result with the Spark job as a multiset.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(name: str) -> str:
    """The statement stored in ``<name>.sql`` next to the job modules."""
    return resources.files("tidings.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def expected_names() -> list[str]:
    """Names of every stored expected-result statement."""
    folder = resources.files("tidings.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
