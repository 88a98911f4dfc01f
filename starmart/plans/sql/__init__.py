"""Reference SQL for DuckDB that states what each query returns.

``star.sql`` derives the star from the raw feeds as common table
expressions; each ``<query>.sql`` file is the query over that star (or over
the raw feeds directly). ``reference_sql(name)`` joins the two into one
statement that DuckDB runs over views named after the feeds. The tests
compare every Spark job with its statement.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "star.sql"
    )


def reference_sql(name: str) -> str:
    """One DuckDB statement computing query ``name`` from the raw feed views."""
    body = _read(name).strip()
    lines = [ln for ln in body.splitlines() if not ln.lstrip().startswith("--")]
    body = "\n".join(lines).strip()
    star = _read("star").strip()
    if body.upper().startswith("WITH "):
        return f"WITH {star},\n{body[5:]}"
    return f"WITH {star}\n{body}"
