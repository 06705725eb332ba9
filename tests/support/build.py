"""Builders for small test inputs. Rows are dicts, and missing columns default to null."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from folioflow.sources.tables import SCHEMAS
from tests.support.tables import Tables

START_TIME = datetime(2026, 3, 1, tzinfo=UTC)


def at(seconds=0, **timedelta_kwargs):
    """Return the timestamp at the given offset from START_TIME, a fixed UTC midnight."""
    return START_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def _to_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(schema, rows):
    """Create a DataFrame from dicts or tuples. `schema` is a DDL string or an input table name."""
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows))


def write_tables(folder, **rows_by_table):
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, rows_by_table.get(name, [])),
            f"{folder}/{name}.parquet",
        )
    return Tables(folder)


def append_file(folder, table_name, rows):
    """Append a Parquet file to an input table's directory, as an upstream job would."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def document(identifier, **members):
    """Build a question document with the required fields. `members` adds or overrides fields."""
    return {
        "id": identifier,
        "ano": 2021,
        "area": "Saúde",
        "curso": "Medicina",
        "componente": "CE",
        "tipo_questao": "objetiva",
        "numero": 1,
        "anulada": False,
        "enunciado": "Assinale a opção correta.",
        "origem": {"pdf": "prova.pdf", "pagina_inicio": 1, "pagina_fim": 2},
        **members,
    }


def message(message_id, payload, **overrides):
    """Build a message log row. A dict payload is serialized as JSON and keyed by its id."""
    is_document = isinstance(payload, dict)
    return {
        "message_id": message_id,
        "topic": "questions",
        "partition_no": 0,
        "offset_no": message_id,
        "sent_at": at(message_id),
        "msg_key": str(payload.get("id")) if is_document else None,
        "payload": json.dumps(payload) if is_document else payload,
        **overrides,
    }
