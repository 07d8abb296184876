"""Named report jobs over a folder of tables, and reference SQL that states their results.

Each job is a function ``(spark, data_dir) -> DataFrame``. A job whose result
can be written as plain SQL has a ``<job>.sql`` file beside its module; the SQL
reads the same tables, registered as views under their own names, and is used
by the test suite as an independent oracle.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of the job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
