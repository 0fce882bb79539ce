"""All jobs by name, for the command line and for scheduling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ventana.plans import learning, loading, refresh, reports, scoring
from ventana.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]

# Functions with the job signature that only build a stream source for other jobs.
_SOURCES = {"ledger_stream"}


def _public_jobs(module) -> dict[str, Job]:
    out = {}
    for name in dir(module):
        fn = getattr(module, name)
        if name.startswith("_") or name in _SOURCES or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
            continue
        code = getattr(fn, "__code__", None)
        returns = getattr(fn, "__annotations__", {}).get("return")
        required = code.co_argcount - len(getattr(fn, "__defaults__", None) or ()) if code is not None else -1
        takes_folder = required == 2 and code.co_varnames[:2] == ("spark", "tables_dir")
        if takes_folder and returns in ("DataFrame", DataFrame):
            out[name] = fn
    return out


def jobs() -> dict[str, Job]:
    """Every job taking ``(spark, tables_dir)``, by name."""
    out: dict[str, Job] = {}
    for module in (reports, scoring, loading, learning, refresh, streams):
        out.update(_public_jobs(module))
    return dict(sorted(out.items()))
