"""Iterate over text in chunks to limit memory usage.

Python word or n-gram objects take dozens of times the size of the raw text: gigabytes for a book.
"""

import re
from collections.abc import Iterator
from itertools import chain

PIECE_BYTES = 1 << 16

_SPACE = re.compile(rb"\s")


def iter_text_chunks(text: bytes) -> Iterator[bytes]:
    """Yield one or more chunks of about `PIECE_BYTES`, split between words on ASCII whitespace."""
    start = 0
    while boundary := _SPACE.search(text, start + PIECE_BYTES):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def iter_words(text: bytes) -> Iterator[bytes]:
    """Lazily split text into words on ASCII whitespace."""
    return chain.from_iterable(map(bytes.split, iter_text_chunks(text)))
