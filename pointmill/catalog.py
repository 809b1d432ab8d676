"""Registry of jobs by name, and the reference SQL that defines their expected output."""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from pointmill.plans import intake, month_end, quality, reporting, stages, studies
from pointmill.streaming import jobs as streams

Job = Callable[..., DataFrame]

GROUPS = {
    "Month end": month_end,
    "Build steps": stages,
    "Intake": intake,
    "Data quality": quality,
    "Reports": reporting,
    "Studies": studies,
    "Streams": streams,
}


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a job module, in definition order."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = {
    name: job
    for module in GROUPS.values()
    for name, job in get_module_jobs(module).items()
}


def load_reference_sql(job: Job) -> str | None:
    """Load the DuckDB query that computes the job's expected output under default settings.

    The query is stored as `sql/JOB.sql` next to the job and favours readability over speed. Tests
    run it on the input tables and compare the results. Approximate jobs have no query and return
    None. `{{name}}` placeholders expand to the CTEs in `plans/sql/shared/name.sql`.
    """
    path = (
        resources.files(inspect.getmodule(job).__package__)
        / "sql"
        / f"{job.__name__}.sql"
    )
    return _expand_sql_includes(path.read_text("utf-8")) if path.is_file() else None


def _expand_sql_includes(sql: str) -> str:
    shared_dir = resources.files("pointmill.plans") / "sql" / "shared"
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_sql_includes(
            (shared_dir / f"{match[1]}.sql").read_text("utf-8")
        ).strip(),
        sql,
    )
