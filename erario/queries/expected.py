"""Reference DuckDB SQL defining expected query results, over views named after the exported tables.

Each statement is stored in ``sql/<query>.sql``. A ``$name`` placeholder expands to the contents of
``sql/shared/<name>.sql``.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """List the queries that have reference SQL for their exact result."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def sql(name: str) -> str:
    """Load a query's reference SQL with all placeholders expanded."""
    return expand_sql((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))


def expand_sql(statement: str) -> str:
    """Replace the placeholders in ``statement`` with their shared SQL fragments."""
    template = Template(statement.strip())
    return template.substitute(
        {name: sql(f"shared/{name}") for name in template.get_identifiers()}
    )
