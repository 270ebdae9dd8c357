"""Plain-SQL statements of what some queries return, for checking the Spark plans in DuckDB.

Each ``<name>.sql`` states the result of the query of the same name over the tables, registered as
views under their table names. ``{other}`` inside a statement splices in the statement ``other.sql``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_REF = re.compile(r"\{([a-z_]+)\}")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


@cache
def statement(name: str) -> str:
    """The SQL text of ``name`` with its references to other statements spliced in."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _REF.sub(lambda m: statement(m.group(1)), body)
