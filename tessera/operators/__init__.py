"""DataFrame operators: each takes and returns DataFrames, with no I/O of its own."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a query's result, kept beside its operator as ``<name>.sql``.

    These statements are written for a single-node SQL engine and serve as
    independent checks of the distributed plans.
    """
    return (_HERE / f"{name}.sql").read_text()
