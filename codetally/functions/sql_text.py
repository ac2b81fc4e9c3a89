"""SQL spellings of the text rules, for reference queries in DuckDB."""

from codetally.functions.text import PY_WHITESPACE

# Python's whitespace set as a DuckDB string expression.
DUCKDB_PY_WHITESPACE = "(" + " || ".join(f"chr({ord(c)})" for c in PY_WHITESPACE) + ")"


def duckdb_strip(expr: str) -> str:
    """``str.strip()`` of a DuckDB string expression."""
    return f"trim({expr}, {DUCKDB_PY_WHITESPACE})"
