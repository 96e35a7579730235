"""Reference SQL for the reports, written for DuckDB over the six tables registered as views.

Each file states in plain SQL what one report returns; tests run it beside the Spark report and
compare the rows. Ratios are rounded half away from zero with integer arithmetic on scaled values,
so they do not depend on an engine's floating-point division.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
