"""Normalize text into a template by replacing numbers, units and names with typed placeholders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    substr,
    transform,
    when,
    zip_with,
)

from folioflow.llm.documents import text_or_empty

NUMBER, UNIT, NAME = PLACEHOLDERS = ("<number>", "<unit>", "<name>")

# These scripts are written without spaces, so each character is tokenized as a word.
_CJK_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
# Character classes with many ranges are slow on Java 17, so use at most two and try ASCII first.
_LETTER = rf"[\p{{Alpha}}[\P{{ASCII}}&&[\p{{L}}\p{{M}}\p{{N}}]&&[^{_CJK_RANGES}]]]"
_WORD = rf"{_LETTER}+|[0-9]+(?:[.,/:][0-9]+){{0,5}}|[{_CJK_RANGES}]|[%$€£¥°]"

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency and other quantities.
UNITS = """
    mm cm m km ft yd mi millimeter millimeters centimeter centimeters meter meters metre metres
    kilometer kilometers kilometre kilometres inch inches foot feet yard yards mile miles
    mg g kg oz lb lbs gram grams kilogram kilograms ounce ounces pound pounds ton tons
    ml l liter liters litre litres gallon gallons pint pints cup cups
    ms sec min h hr hrs second seconds minute minutes hour hours day days week weeks month months
    year years mph kph knots
    $ € £ ¥ usd eur gbp dollar dollars cent cents euro euros yen rupee rupees
    % percent ° degree degrees celsius fahrenheit kelvin watt watts volt volts joule joules
    calorie calories byte bytes kb mb gb tb
""".split()

# Common sentence starters, which are not treated as names even when capitalized.
SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can compute did do does each every find
    for from given he her his how i if in is it its let not of on or she so some suppose that the
    their then there these they this those to was we were what when where which while who why will
    with you
""".split()


def canonicalize(texts: DataFrame, key: Column) -> DataFrame:
    """Return `key`, the lowercase `words` of each `text`, and a `template` of the same length.

    Punctuation and whitespace are dropped. A word is treated as a name if only its first letter is
    uppercase and it is not in `SENTENCE_STARTERS`.
    """
    return (
        texts.select(
            key, regexp_extract_all(text_or_empty(), lit(_WORD), 0).alias("written")
        )
        .withColumn("words", transform("written", lambda word: lower(word)))
        .withColumn("template", zip_with("written", "words", _template_word))
        .drop("written")
    )


def is_placeholder(word: Column) -> Column:
    """Return whether a template word is a number, unit or name placeholder."""
    return word.isin(*PLACEHOLDERS)


def _template_word(written: Column, word: Column) -> Column:
    starts_with_digit = (word < ":") & (word >= "0")
    is_capitalized = (written != word) & word.endswith(substr(written, lit(2)))
    return (
        when(starts_with_digit | word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNITS), UNIT)
        .when(is_capitalized & ~word.isin(SENTENCE_STARTERS), NAME)
        .otherwise(word)
    )
