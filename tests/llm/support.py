"""Synthetic text and edge-case rows for testing the corpus operators."""

import random
from itertools import product

import duckdb
from pyspark.sql.functions import lit

from folioflow.llm.tables import SCHEMAS
from tests.support.build import create_df

_SYLLABLES = ("ba", "ce", "di", "fo", "gu", "la", "mé", "ni", "po", "ru", "sa", "te")
WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block count doc_key fingerprint group host ids kept label labels n_words part rank row score"
    " size start template weight words"
).split()


def generate_text(seed, words=80):
    """Generate deterministic text with the given word count, split into sentences and lines."""
    rng = random.Random(seed)
    separators = [" "] * 8 + [", ", ". ", ".\n"]
    return "".join(
        rng.choice(WORDS) + rng.choice(separators) for _ in range(words)
    ).strip()


def make_edge_case_rows(first_id=9_000):
    """Return (doc_id, text) rows: nulls, blanks, special characters, duplicates and a long text."""
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "one",
        "Two WORDS",
        "İstanbul K ÉCOLE straße no break \x1c\x85 \x00 😀 漢字かな",
        generate_text("long", 150_000),
    ]
    duplicate_row = (first_id - 1, generate_text("twice"))
    same_id_rows = [(first_id - 2, generate_text(seed)) for seed in ("left", "right")]
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        *same_id_rows,
        (None, generate_text("no id")),
    ]


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, "odd.name")}
    )


def documents(rows):
    """Create a DataFrame from (doc_id, text, lang, source) rows; trailing fields are optional."""
    return with_conflicting_columns(create_df(SCHEMAS["documents"], rows))


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the corpus tables in a directory and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := data_dir / f"{name}.parquet").exists():
                files = f"{path}/*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).fetchall()


def write_corpus(data_dir, **table_rows):
    """Write every corpus table as Parquet, leaving unspecified tables empty."""
    for name, schema in SCHEMAS.items():
        create_df(schema, table_rows.get(name, [])).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)
