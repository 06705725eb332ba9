"""Page and line ordering within decoded files.

A typical booklet is far smaller than one block. Blocks only matter for unusually large files.
"""

from pyspark.sql import DataFrame

from folioflow.operators.sequences import Sequences

PAGES_PER_BLOCK = 256
LINES_PER_BLOCK = 16_384


def page_order(pages: DataFrame) -> Sequences:
    """Return sequences partitioned by `file_id` and ordered by `page`."""
    return Sequences.numbered(pages, "file_id", "page", PAGES_PER_BLOCK)


def line_order(lines: DataFrame) -> Sequences:
    """Return sequences partitioned by `file_id` and ordered by `line_no`."""
    return Sequences.numbered(lines, "file_id", "line_no", LINES_PER_BLOCK)
