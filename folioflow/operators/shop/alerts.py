"""Convert trend alerts between keyed records and the string cells of a wide-column table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, struct, unix_millis

from folioflow.functions.clock import format_utc_timestamp
from folioflow.functions.json_values import parse_json_record
from folioflow.operators.frames import evaluate_once
from folioflow.sources.stores import ALERT_COLUMN_FAMILIES

_ALERT_TYPES = {
    "row_key": "STRING",
    "product_id": "STRING",
    "click_count": "BIGINT",
    "window_start": "STRING",
    "window_end": "STRING",
    "alert_trend": "BOOLEAN",
}


def build_alert_records(counts: DataFrame) -> DataFrame:
    """Key each window count by product and window end. A null product ID is written as 'None'."""
    product_id = expr("coalesce(CAST(product_id AS STRING), 'None')")
    return counts.select(
        concat_ws("_", product_id, unix_millis("window_end")).alias("row_key"),
        product_id.alias("product_id"),
        "click_count",
        format_utc_timestamp("window_start").alias("window_start"),
        format_utc_timestamp("window_end").alias("window_end"),
        "alert_trend",
    )


def parse_alerts(lines: DataFrame) -> DataFrame:
    """Replace the JSON `payload` column with its parsed alert fields.

    Malformed or missing values become null.
    """
    parsed = evaluate_once(lines, payload=parse_json_record("payload", _ALERT_TYPES))
    return parsed.select("*", "payload.*").drop("payload")


def filter_complete_alerts(alerts: DataFrame) -> DataFrame:
    """Drop alerts with a null in any alert field."""
    fields = {name: col(name) for name in _ALERT_TYPES}
    return evaluate_once(alerts, **fields).dropna(subset=list(fields))


def alerts_to_rows(alerts: DataFrame) -> DataFrame:
    """Convert each alert to a row of five string cells.

    Incomplete alerts are skipped to avoid writing partial rows.
    """
    families = (
        struct(*(col(name).cast("string").alias(name) for name in qualifiers)).alias(
            family
        )
        for family, qualifiers in ALERT_COLUMN_FAMILIES.items()
    )
    flag = expr("IF(alert_trend, 'True', 'False')")
    return (
        filter_complete_alerts(alerts)
        .withColumn("is_trend", flag)
        .select("row_key", *families)
    )


def rows_to_alerts(rows: DataFrame) -> DataFrame:
    """Convert wide-column rows back to typed alert records."""
    flattened = rows.select(
        "row_key", *(f"{family}.*" for family in ALERT_COLUMN_FAMILIES)
    )
    return flattened.withColumnRenamed("is_trend", "alert_trend").select(
        *(col(name).cast(data_type) for name, data_type in _ALERT_TYPES.items())
    )


def rows_to_cells(rows: DataFrame) -> DataFrame:
    """Unpivot the table to one row per cell: row_key, family, qualifier and cell_value."""
    cells = [
        f"'{family}', '{qualifier}', {family}.{qualifier}"
        for family, qualifiers in ALERT_COLUMN_FAMILIES.items()
        for qualifier in qualifiers
    ]
    return rows.selectExpr(
        "row_key",
        f"stack({len(cells)}, {', '.join(cells)}) AS (family, qualifier, cell_value)",
    )
