"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``<query>.sql`` file here is an independent statement of one query's result over
the raw tables registered as views under their names (``trips``, ``stations``,
``gsod2012`` ... ``gsod2019``).  The tests compare the Spark plans with these.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
