"""End-to-end jobs: read the stored tables under a root folder and compose operators.

Each query function takes (spark, root, **parameters) and returns a DataFrame;
``run_*`` functions also write their results to caller-given paths.  The ``sql``
folder holds reference SQL (DuckDB dialect, default parameters) for queries
whose result plain SQL can state; tests compare the jobs with it.
"""

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Reference SQL by query name, from the .sql files beside the jobs."""
    folder = resources.files(__package__) / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
