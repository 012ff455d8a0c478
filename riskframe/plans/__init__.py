"""Query and job definitions, organised into one package per domain.

Each takes ``(spark, data_dir)``, where ``data_dir`` contains the named Parquet tables, and returns
a DataFrame. Jobs that write data also take ``output``, which defaults to the shared output directory.
"""

from collections.abc import Callable

JOBS: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Register a function as a CLI command, exposing its keyword arguments as options."""
    JOBS[function.__name__] = function
    return function


def stateful_job(function: Callable) -> Callable:
    """Register a ``job`` that builds on its previous output, so the CLI requires an output path."""
    function.keeps_state = True
    return job(function)
