"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `<job>.sql` file beside this module computes one job's result from the
raw input tables alone. A file whose first line reads `-- layers: star` or
`-- layers: insight` (or several, comma-separated) continues a WITH list after the shared layer CTEs of
`_star.sql` or `_insight.sql`; the tests compare each Spark job with it.
"""

from __future__ import annotations

from importlib import resources

_PREFIXES = {"star": "_star.sql", "insight": "_insight.sql", "changes": "_changes.sql",
             "silver_suite": "_silver_suite.sql"}


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text()


def job_sql(name: str) -> str:
    """The complete DuckDB query of one job."""
    body = _text(f"{name}.sql")
    first, _, rest = body.partition("\n")
    if first.startswith("-- layers:"):
        layers = [name.strip() for name in first.split(":", 1)[1].split(",")]
        prefix = ",\n".join(_text(_PREFIXES[layer]).strip() for layer in layers)
        return "WITH " + prefix + ",\n" + rest
    return body


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql") and not entry.name.startswith("_"):
            out[entry.name[:-4]] = job_sql(entry.name[:-4])
    return out
