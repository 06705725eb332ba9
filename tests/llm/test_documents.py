"""Tests for dropping documents by key, including rows with null or duplicate IDs."""

import pytest

from folioflow.llm.documents import document_key, drop_documents
from tests.llm.support import documents
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.metrics import count_shuffled_rows


@pytest.mark.parametrize(("broadcast_keys", "shuffles"), [(3, False), (2, True)])
def test_drops_only_rows_with_matching_keys(spark, broadcast_keys, shuffles):
    rows_to_drop = [(1, "a"), (None, "b"), (2, None)]
    rows_to_keep = [(1, "b"), (None, "a"), (2, "")]
    keys_df = documents(rows_to_drop).select(document_key())
    filtered_df = drop_documents(
        documents([*rows_to_drop, *rows_to_keep] * 2), keys_df, broadcast_keys
    )
    assert_same_rows(
        collect_rows(filtered_df.select("doc_id", "text")), rows_to_keep * 2
    )
    assert bool(count_shuffled_rows(filtered_df)) == shuffles
