"""Reference DuckDB queries that define the expected output of each job.

A job's query is `sql/<job name>.sql` in the job's package and runs against views named after the
dataset's tables. `${name}` expands to the shared fragment `operators/sql/<name>.sql`. The tests
compare job output with these queries; the jobs themselves do not depend on them.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_file(job: Callable) -> Traversable:
    package = job.__module__.rpartition(".")[0]
    return files(package) / "sql" / f"{job.__name__}.sql"


def _render_sql(sql_file: Traversable) -> str:
    def render_fragment(placeholder: re.Match) -> str:
        return _render_sql(
            files("starloom.operators") / "sql" / f"{placeholder[1]}.sql"
        )

    return re.sub(r"\$\{(\w+)\}", render_fragment, sql_file.read_text(encoding="utf-8"))


def has_expected_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. Approximate and ML jobs have none."""
    return "." in job.__module__ and _get_sql_file(job).is_file()


def expected_sql(job: Callable) -> str:
    return _render_sql(_get_sql_file(job))
