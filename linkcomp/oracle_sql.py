"""DuckDB SQL that states what a job returns, for checking the Spark jobs.

Each ``.sql`` file sits beside the job it describes and is named for what it
computes. The SQL reads the stored tables registered as views under their
own names.
"""

from __future__ import annotations

from importlib import resources


def read_sql(name: str, package: str = "linkcomp.plans") -> str:
    """The text of ``<package>/<name>.sql``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
