"""Every ready-to-run query by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mrrlake.queries import approx, history, marts, models, raw, streams

_MODULES = (raw, history, marts, approx, models, streams)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Public functions of the query modules taking (spark, data_dir)."""
    out = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith(("_", "run_")) and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "data_dir")):
                out[name] = fn
    return dict(sorted(out.items()))
