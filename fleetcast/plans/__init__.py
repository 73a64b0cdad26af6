"""End-to-end jobs over a folder of tables, one function per job.

Every job takes ``(spark, data_dir, **parameters)`` and returns a DataFrame.
Jobs whose result can be stated in plain SQL ship that SQL beside their code as
``<job>.sql``; it reads the same tables registered as views under their names
and serves as an independent statement of what the job returns.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name``'s result."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
