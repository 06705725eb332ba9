"""Tests that chunked text processing preserves results and limits memory use on long texts."""

import tracemalloc
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from folioflow.llm import pieces
from folioflow.llm.language import Vectorizer
from folioflow.llm.quality import compute_text_statistics
from folioflow.llm.simhash import fingerprint
from folioflow.llm.toxicity import extract_word_features
from tests.llm.support import generate_text

IS_LETTER = np.array([chr(code_point).isalpha() for code_point in range(0x400)])

parametrize_readers = pytest.mark.parametrize(
    "read",
    [
        fingerprint,
        compute_text_statistics,
        extract_word_features,
        Vectorizer(3, IS_LETTER).counts,
    ],
)


@parametrize_readers
@given(text=st.text("aBéΣ#1 \n\x0b", max_size=60), piece_bytes=st.integers(1, 9))
def test_result_is_independent_of_chunk_size(read, text, piece_bytes):
    expected = read(text.encode())
    with patch.object(pieces, "PIECE_BYTES", piece_bytes):
        np.testing.assert_equal(read(text.encode()), expected)


@parametrize_readers
def test_peak_memory_is_a_small_multiple_of_text_size(read):
    text = generate_text("chapter", 30_000).encode() * 10
    tracemalloc.start()
    read(text)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < (15 if read is compute_text_statistics else 4) * len(text)
