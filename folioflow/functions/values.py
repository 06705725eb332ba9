"""Column helpers for literals, arrays and maps."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    lit,
    map_entries,
    sort_array,
    transform,
)

from folioflow.functions import ColumnOrName


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value (lists, dicts) to a literal of the given Spark type."""
    return from_json(lit(json.dumps(value)), data_type)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def find_first(items: ColumnOrName, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies `predicate`, or null if none does."""
    return get(F.filter(items, predicate), 0)


def sorted_map_entries(mapping: ColumnOrName) -> Column:
    """Return a map's (key, value) entries sorted by key, since map order is not guaranteed."""
    return sort_array(map_entries(mapping))


def map_values_sorted_by_key(mapping: ColumnOrName) -> Column:
    """Return a map's values sorted by key."""
    return sorted_map_entries(mapping)["value"]
