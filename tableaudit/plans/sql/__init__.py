"""DuckDB statements that state what some jobs return, used to test them.

Each file is named after the job it checks and reads the stored tables as
views of the same names.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of the statement for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have a statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
