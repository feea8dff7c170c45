"""Named jobs over a folder of parking tables.

Each job takes ``(spark, root)``, where ``root`` is the folder holding one
``<table>.parquet`` per table, reads the tables it needs with their declared
schemas and returns the result DataFrame without collecting it. Jobs that
must write (snapshots, exports, stream sinks) write under the session's
shared folder and return what they wrote.

Some jobs have a reference statement in DuckDB SQL beside their code, in a
``<job>.sql`` file of this folder; it states the same result over views named
after the tables and serves as an independent check of the Spark plan.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL statement of a job, if one exists."""
    f = resources.files(__name__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
