"""Jobs, grouped by topic.

Each topic's modules provide two kinds of function. Those that take DataFrames or a `Catalogue` are composable
building blocks. Those that take `(spark, data)` are entry points that run a job end to end and return its report.
`data` is a directory of input tables, or any object that provides tables by name. Jobs that write data use
`output`, or scratch space if it is not set.

If a job's report can be expressed in SQL, a DuckDB query named after the job is stored next to its module.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import resources


def get_report_sql(job: Callable) -> str | None:
    """Return the DuckDB query equivalent to the job's report, or None if there is none."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
