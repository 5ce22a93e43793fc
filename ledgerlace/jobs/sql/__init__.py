"""Reference DuckDB queries that define each job's expected output with default parameters.

``<job>.sql`` reads the source tables by name. A ``-- uses: a, b`` header on the first line prepends
the CTEs in ``shared/a.sql`` and ``shared/b.sql``. Jobs never run these queries; the tests compare
job output against their results.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses: "


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    filenames = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def get_job_sql(job_name: str) -> str:
    """Return a job's reference query, including the shared CTEs it depends on."""
    ctes: dict[str, str] = {}
    query = _load(job_name, ctes)
    if not ctes:
        return query
    return (
        "WITH RECURSIVE\n"
        + ",\n".join(ctes.values())
        + f"\nSELECT * FROM (\n{query}\n)"
    )


def _load(name: str, ctes: dict[str, str]) -> str:
    sql = files(__name__).joinpath(f"{name}.sql").read_text().strip()
    if not sql.startswith(_USES_PREFIX):
        return sql
    header, _, body = sql.partition("\n")
    for dependency in header.removeprefix(_USES_PREFIX).split(", "):
        ctes[dependency] = _load(f"shared/{dependency}", ctes)
    return body
