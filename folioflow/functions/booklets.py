"""Detection of question headings, draft pages and page boilerplate in exam booklets."""

from pyspark.sql import Column
from pyspark.sql.functions import equal_null, length, lit, lower, rlike

from folioflow.functions import ColumnOrName
from folioflow.functions.text import regex, trim

# Strict and OCR-tolerant question heading patterns. Group 1 marks an essay question, and group 2
# captures the question number.
HEADING_PATTERN = regex(
    r"^\s*QUEST[ÃA]O\s+(DISCURSIVA\s+)?([0-9]{1,2})(?!\d)(?![A-Za-zÀ-ú]{4})",
    ignore_case=True,
)
OCR_HEADING_PATTERN = regex(
    r"^\s*QUEST[ÃA0]O\s*(DISCURSIVA\s*)?([0-9OSIL|B]{1,3})(?![0-9A-Za-zÀ-ú])",
    ignore_case=True,
)

# A draft page (for the candidate's notes) contains this marker and little other text.
_DRAFT_MARKER_PATTERN = regex(r"\bRASCUNHO\b", ignore_case=True)
MAX_DRAFT_LENGTH = 399

# Matches print codes, blank-area labels and page numbers.
_PAGE_BOILERPLATE_PATTERN = regex(
    r"^\s*+(?:\*R\d+\*|[ÁA]rea livre|RASCUNHO|\d{1,3})?\s*+\z", ignore_case=True
)


def has_draft_marker(text: ColumnOrName) -> Column:
    """Return whether the text contains the draft page marker."""
    return rlike(text, lit(_DRAFT_MARKER_PATTERN))


def is_noise(line: ColumnOrName, header: ColumnOrName) -> Column:
    """Return whether a line is blank, boilerplate or the running header. `header` may be null."""
    trimmed = trim(line)
    # Compare lengths first to skip the expensive case conversion for lines that cannot match.
    same_length = equal_null(length(trimmed), length(header))
    return rlike(line, lit(_PAGE_BOILERPLATE_PATTERN)) | (
        same_length & (lower(trimmed) == lower(header))
    )
