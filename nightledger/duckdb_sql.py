"""DuckDB reference SQL used to validate the results of the Spark queries.

Each package stores its statements as ``sql/<name>.sql`` next to its queries. They read the input
and warehouse tables as views, and are written for clarity rather than scale. A ``$name``
placeholder expands to another statement as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_statement(name: str) -> str:
    """Load the named SQL statement with all references expanded."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(sql: str) -> str:
    """Replace every ``$name`` in ``sql`` with the named statement in parentheses."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_statement(match[1])})", sql)
