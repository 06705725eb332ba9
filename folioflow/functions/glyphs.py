"""Functions for repairing PDF font artifacts and detecting illegible extracted text."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_replace, replace, rlike, when

from folioflow.functions import ColumnOrName
from folioflow.functions.text import count_characters, regex
from folioflow.functions.values import as_column

# Booklet watermark text, including commonly misread variants.
WATERMARK = r"(?:VALID\s*EX\w?M\s*\d{0,4}|E[XK]AME\s*20\d\d)++"

# Ligature expansions: standard Unicode ligatures, plus two that are misencoded as other letters.
_LIGATURES = {"ﬀ": "ff", "ﬁ": "fi", "ﬂ": "fl", "ﬃ": "ffi", "ﬄ": "ffl"}
_MISENCODED_LIGATURES = {"Ɵ": "ti", "Ʃ": "tt"}

_CONTROL_CHARACTERS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]+"
_REPLACEABLE = r"[\x00-\x1F\xADƟƩﬀ-ﬄ]"

# Removing one gap can form a new ligature before the next gap ('ff i x'). That only happens within
# two letters of the previous match (\G), so the second branch reaches the fixed point in one pass.
_LIGATURE_GAP = regex(
    r"\s(?<=(?:f[ilf]|tt)\s|\w(?:t[ií]|fí)\s)(?=[a-zà-ú])"
    r"|\G(?<=\s)(t[ií]|fí|(?<=f\s)[ilfí]|(?<=t\s)[tií])\s(?=[a-zà-ú])"
)

# Characters typical of fonts without a Unicode mapping, and thresholds for flagging illegible text.
_SUSPICIOUS_CHARACTERS = r"\x{0180}-\x{036F}\x{03E2}-\x{03FF}"
_NON_LATIN_PATTERN = r"[^\x00-\x{017F}]"
MIN_SUSPICIOUS_CHARACTERS = 15
MIN_LETTERS = 40
MAX_FOREIGN_PERCENT = 15


def _expand_ligatures(text: Column, replacements: dict[str, str]) -> Column:
    for glyph, letters in replacements.items():
        text = replace(text, lit(glyph), lit(letters))
    return text


def remove_control_characters(text: ColumnOrName) -> Column:
    """Remove control characters other than tabs and line endings."""
    return regexp_replace(text, _CONTROL_CHARACTERS, "")


def repair_ligatures(text: ColumnOrName) -> Column:
    """Rejoin words split after a ligature ('questi onario') and remove control characters."""
    cleaned = remove_control_characters(
        _expand_ligatures(as_column(text), _MISENCODED_LIGATURES)
    )
    return regexp_replace(cleaned, _LIGATURE_GAP, "$1")


def repair_line(line: ColumnOrName, watermark: str = WATERMARK) -> Column:
    """Replace tabs with spaces, remove soft hyphens and watermarks, and repair ligatures."""
    line = as_column(line)
    watermark_pattern = regex(watermark, ignore_case=True)
    normalized = _expand_ligatures(line, {"\t": " ", "\xad": "", "Ɵ": "ti"})
    full_repair = repair_ligatures(
        _expand_ligatures(regexp_replace(normalized, watermark_pattern, ""), _LIGATURES)
    )
    # Most lines have no characters to replace, so they can skip about a dozen replacement steps.
    fast_path = regexp_replace(
        regexp_replace(line, watermark_pattern, ""), _LIGATURE_GAP, "$1"
    )
    return when(line.rlike(_REPLACEABLE), full_repair).otherwise(fast_path)


class LegibilityMetrics(NamedTuple):
    """Character counts used to detect broken font encodings, and the resulting `illegible` flag."""

    odd_chars: Column
    letters: Column
    foreign_letters: Column
    illegible: Column


def measure_legibility(text: ColumnOrName) -> LegibilityMetrics:
    """Compute legibility metrics, excluding the two misencoded ligatures as they are repairable."""
    ligature_exclusion = f"&&[^{''.join(_MISENCODED_LIGATURES)}]"
    suspicious_count = count_characters(
        text, _SUSPICIOUS_CHARACTERS + ligature_exclusion
    )
    letter_count = count_characters(text, r"\p{L}" + ligature_exclusion)
    non_latin_count = count_characters(
        text, r"\p{L}&&" + _NON_LATIN_PATTERN + ligature_exclusion
    )
    exceeds_non_latin_limit = (
        non_latin_count * 100 > letter_count * MAX_FOREIGN_PERCENT
    ) & (letter_count >= MIN_LETTERS)
    # Nearly all text is plain Latin, so a cheap regex check short-circuits the counting.
    has_non_latin = rlike(text, lit(_NON_LATIN_PATTERN))
    is_illegible = has_non_latin & (
        (suspicious_count >= MIN_SUSPICIOUS_CHARACTERS) | exceeds_non_latin_limit
    )
    return LegibilityMetrics(
        suspicious_count, letter_count, non_latin_count, is_illegible
    )
