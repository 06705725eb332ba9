"""Context managers for temporarily overriding settings in tests."""

from contextlib import contextmanager
from unittest.mock import patch

from folioflow.operators import file_order
from folioflow.operators.carts import replay


@contextmanager
def override_session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def simulate_large_tables(spark):
    """Force small tables through the large-table code paths, in a non-UTC session time zone.

    Disables automatic broadcast joins and lowers size limits so files and accounts span tasks.
    """
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    with (
        override_session_settings(spark, settings),
        patch.multiple(file_order, PAGES_PER_BLOCK=2, LINES_PER_BLOCK=16),
        patch.object(replay, "MAX_OPERATIONS_PER_TASK", 3),
    ):
        yield
