"""Reference SQL, one file per result, stating in DuckDB what the Spark jobs return.

Each file reads the stored tables as views under their own names and never sees the page
markup, so it is only given for results that follow from base columns and JSON bodies.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
