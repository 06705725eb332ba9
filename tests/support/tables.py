"""Input tables as plain Python rows and as DuckDB views."""

from functools import cache
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq

from folioflow.sources.tables import SCHEMAS


def _to_namespace(value):
    if isinstance(value, dict):
        return SimpleNamespace(
            **{name: _to_namespace(item) for name, item in value.items()}
        )
    if isinstance(value, list):
        return [_to_namespace(item) for item in value]
    return value


class Tables:
    """Lazily loaded tables from one folder; e.g. `tables.questions` is a list of row objects."""

    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, name):
        if name not in SCHEMAS:
            raise AttributeError(name)
        rows = _to_namespace(pq.read_table(f"{self.folder}/{name}.parquet").to_pylist())
        setattr(self, name, rows)
        return rows

    def sql(self, statement):
        """Run a DuckDB statement against these tables and return its column names and rows."""
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                path = Path(self.folder, f"{name}.parquet")
                if path.exists():
                    connection.execute(
                        f"CREATE VIEW {name} AS FROM read_parquet('{path}')"
                    )
            result = connection.sql(statement)
            return result.columns, result.fetchall()


@cache
def get_rules(tables, kind, *needed):
    """Return the text rules of `kind` whose `needed` fields are non-null, sorted by rule_id."""
    valid_rules = (
        rule
        for rule in tables.text_rules
        if rule.kind == kind and all(getattr(rule, name) is not None for name in needed)
    )
    return sorted(valid_rules, key=lambda rule: rule.rule_id)


@cache
def get_rule_terms(tables, kind):
    return {rule.term for rule in get_rules(tables, kind)}


def group_rows(rows, key, sort_key=None):
    """Group rows into lists by `key`, sorting each group by `sort_key` if given."""
    groups = {}
    for row in sorted(rows, key=sort_key) if sort_key else rows:
        groups.setdefault(key(row), []).append(row)
    return groups
