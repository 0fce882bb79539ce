"""Report, profiling, scoring and model operators over the sales ledger.

Many reports also have their expected result written as DuckDB SQL next to this module
(``<report>.sql``); the test suite runs both and compares the results.
"""

from importlib import resources


def report_sql(name: str) -> str:
    """The SQL (DuckDB dialect) stating a report's expected result, from ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
