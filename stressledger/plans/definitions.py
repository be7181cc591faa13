"""Reference SQL for each job's result, stored in `sql/<job>.sql`.

The queries use the DuckDB dialect and read the source tables by name. They favour clarity over
performance, and the tests compare the Spark jobs against them. `{{job}}` inlines another job's
query; a CTE that shadows a source table overrides that input for the inlined query.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def names() -> list[str]:
    """List the jobs that have a reference SQL query."""
    return sorted(
        file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir() if file.is_file()
    )


def load_job_sql(job: str) -> str:
    """Return a job's reference SQL with all `{{job}}` placeholders recursively expanded."""
    template = (_SQL_DIR / f"{job}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{load_job_sql(match[1])})", template
    )
