"""Reference SQL that states what some reports return, for checking the Spark plans.

Each ``sql/<name>.sql`` file is a plain SQL statement over the tables named
as they are stored (airport, flight, ...), written for an embedded engine so
that tests can compare a Spark result with an independent computation.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("flightdeck.operators").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("flightdeck.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
