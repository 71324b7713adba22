"""Reference SQL kept beside the jobs: ``<job>.sql`` files that state, in plain
SQL over the feed tables, what a job returns. Tests run them in DuckDB (each
feed table registered as a view under its own name) and compare the results
with the Spark jobs."""

from __future__ import annotations

from importlib import resources

# Package holding .sql files -> module holding the jobs they describe.
_LOCATIONS = {
    "courtline.sources": "loaders",
    "courtline.plans.box": "jobs",
    "courtline.plans.games": "jobs",
    "courtline.plans.standings": "jobs",
    "courtline.plans.teams": "jobs",
    "courtline.plans.features": "jobs",
    "courtline.plans.housing": "jobs",
    "courtline.plans.players": "jobs",
}


def reference_sql_locations() -> dict[str, tuple[str, str]]:
    """job name -> (SQL text, module path of the job function)."""
    out: dict[str, tuple[str, str]] = {}
    for pkg, module in _LOCATIONS.items():
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = (entry.read_text(), f"{pkg}.{module}")
    return out


def reference_sql() -> dict[str, str]:
    return {name: sql for name, (sql, _) in reference_sql_locations().items()}
