"""The analyses. Each function takes the input tables as DataFrames (as returned by
``monthwise.sources.tables.scan_table``) plus parameters, and returns a lazy DataFrame.

``monthwise.plans.jobs`` runs each analysis from a folder of Parquet tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL that states the result of analysis ``name`` over the four tables,
    registered as views ``crime``, ``victim``, ``covid_19`` and ``patient``. The tests
    compare each analysis with it."""
    return resources.files("monthwise.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the analyses that have reference SQL."""
    folder = resources.files("monthwise.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
