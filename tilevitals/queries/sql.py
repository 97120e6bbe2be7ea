"""Load the DuckDB reference SQL stored alongside the queries.

The statements detect NaN only with `isnan` or `isfinite`, because DuckDB optimises comparisons using Parquet
column statistics, which exclude NaN.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def list_statement_names() -> list[str]:
    """List the reference statement names, excluding shared subqueries (prefixed with an underscore)."""
    return sorted(path.stem for path in _SQL_DIR.glob("*/[!_]*.sql"))


def load_statement(name: str) -> str:
    """Read `<name>.sql` and expand its subquery placeholders."""
    (path,) = _SQL_DIR.glob(f"*/{name}.sql")
    return expand_subqueries(path.read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each `$name` placeholder with the named statement, wrapped in parentheses."""
    template = Template(sql)
    return template.safe_substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
