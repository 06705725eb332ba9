"""Reference implementations of the queries in plain DuckDB SQL, one file per query.

These statements are not designed to scale. Tests use them to check each Spark query against an
independent implementation, running them on views named after the input tables.
"""

from importlib.resources import files


def get_equivalent_sql() -> dict[str, str]:
    """Return the available reference SQL statements, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sorted(files(__name__).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
