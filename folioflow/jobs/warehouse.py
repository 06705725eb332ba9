"""Nightly load of the shop's fact tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from folioflow.concurrency import run_concurrently
from folioflow.operators.shop.events import clean_events
from folioflow.operators.shop.facts import (
    compute_logistics_summary,
    compute_product_performance,
)
from folioflow.sources.catalog_tables import create_database, overwrite_table
from folioflow.sources.event_log import ARRIVAL_DATE, list_archive_dates, read_archive
from folioflow.sources.workspace import materialize, materialization_scope

PRODUCT_FACTS = "fact_product_performance"
LOGISTICS_FACTS = "fact_logistics_summary"


class NothingToLoadError(LookupError):
    """Raised when no data arrived on the candidate load dates. The fact tables are unchanged."""


def pick_load_date(archive: DataFrame, as_of: date) -> date:
    """Return the first arrival date with data, trying the day before `as_of` and then `as_of`."""
    for day in (as_of - timedelta(days=1), as_of):
        if not archive.where(col(ARRIVAL_DATE) == day).isEmpty():
            return day
    raise NothingToLoadError(f"No events arrived on {as_of} or on the day before.")


@materialization_scope()
def load_warehouse(
    spark: SparkSession,
    archive_dir: str,
    database: str,
    as_of: date | None = None,
    location: str | None = None,
) -> date:
    """Overwrite both fact tables with the facts for one arrival date and return that date.

    `as_of` defaults to the latest date in the archive. The database is created at `location` if it
    does not exist. Unreadable files and lines that are not valid events are skipped.
    """
    as_of = as_of or max(list_archive_dates(spark, archive_dir), default=None)
    if as_of is None:
        raise NothingToLoadError(f"The archive at {archive_dir} is empty.")
    archive = read_archive(spark, archive_dir, skip_unreadable=True)
    load_date = pick_load_date(archive, as_of)
    events = materialize(clean_events(archive.where(col(ARRIVAL_DATE) == load_date)))
    create_database(spark, database, location)
    run_concurrently(
        spark,
        lambda: overwrite_table(
            compute_product_performance(events), f"{database}.{PRODUCT_FACTS}"
        ),
        lambda: overwrite_table(
            compute_logistics_summary(events), f"{database}.{LOGISTICS_FACTS}"
        ),
    )
    return load_date
