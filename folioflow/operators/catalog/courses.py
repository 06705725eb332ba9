"""Resolve each file's course from the registry, its running header, or its file name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    get,
    initcap,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from folioflow.functions.names import normalize_name, slug, title_case
from folioflow.functions.text import capitalize_first, collapse_space, regex, trim
from folioflow.functions.values import typed_literal
from folioflow.operators.catalog.files import with_normalized_name
from folioflow.operators.frames import evaluate_once
from folioflow.operators.ranking import first_per_key
from folioflow.sources.rules import AreaRule, CourseRule, TextRules

# Degree names and the default area, as spelled in the documents.
BACHELOR = "Bacharelado"
TEACHING = "Licenciatura"
TECHNOLOGIST = "Tecnólogo"
OTHER_AREA = "Outras áreas"

# Header detection skips the cover pages and requires a minimum number of occurrences.
HEADER_PAGES = (3, 16)
MIN_HEADER_VOTES = 4

# Patterns stripped from a file name or title to isolate the course name.
_FILE_NAME_AFFIXES = regex(r"^\d{4}_|(?:_pv(?:_\d+)?)?\.pdf\z", ignore_case=True)
_DEGREE_NOTE = regex(r"\(.*?\)|bacharelado|licenciatura", ignore_case=True)
_TECHNOLOGY_PREFIX = regex(r"^tecnologia\s+(?:em|de|da|do)?\s*", ignore_case=True)

_PAGE_HEADER_PATTERN = regex(r"^\s*+\d++[^\S\n]*+\n\s*+(.++)\s*+\z")


def _first_match(
    name_col: str, rules: Sequence[CourseRule | AreaRule], fields: str
) -> Column:
    """Return the `fields` of the first rule whose pattern matches the name, or null.

    Each pattern is a separate literal, so Spark compiles it once rather than per row.
    """
    name = col(name_col)
    match_indexes = (
        when(name.rlike(regex(rule.pattern)), i) for i, rule in enumerate(rules)
    )
    rule_array = typed_literal(
        [rule._asdict() for rule in rules], f"ARRAY<STRUCT<{fields}>>"
    )
    return get(rule_array, coalesce(*match_indexes, lit(-1)))


def _match_area_rule(name_col: str, rules: TextRules) -> Column:
    fields = "rule_id BIGINT, area STRING"
    default_area = typed_literal({"area": OTHER_AREA}, f"STRUCT<{fields}>")
    return coalesce(_first_match(name_col, rules.areas, fields), default_area)


def classify_area(files: DataFrame, rules: TextRules) -> DataFrame:
    """Return the subject area inferred from each file name and the id of the matching rule."""
    classified = with_normalized_name(files).withColumn(
        "rule", _match_area_rule("norm", rules)
    )
    return classified.select("file_id", "rule.*")


def _with_registry_entry(files: DataFrame, rules: TextRules) -> DataFrame:
    """Add `norm` and `registry`, the registry entry matching the file name (null if none).

    A degree in the file name that differs from the registry's overrides it and is appended to the
    slug.
    """
    fields = "rule_id BIGINT, slug STRING, curso STRING, grau STRING, area STRING"
    matched = evaluate_once(
        with_normalized_name(files),
        registry=_first_match("norm", rules.courses, fields),
    )
    degree_cases = (
        when(col("norm").contains(d.lower()), d) for d in (TEACHING, BACHELOR)
    )
    degree = coalesce(*degree_cases, "registry.grau")
    course_slug = concat_ws(
        "-", "registry.slug", lower(nullif(degree, "registry.grau"))
    )
    entry = col("registry").withField("slug", course_slug).withField("grau", degree)
    return matched.withColumn("registry", entry)


def match_registry(files: DataFrame, rules: TextRules) -> DataFrame:
    """Return files whose name matches the registry, with rule_id, slug, curso, grau and area."""
    matched = _with_registry_entry(files, rules).where("registry IS NOT NULL")
    return matched.select("file_id", "registry.*")


def detect_running_headers(pages: DataFrame, rules: TextRules) -> DataFrame:
    """Detect each booklet's course name as the most frequent text next to the page number."""
    edge_blocks = (
        "concat(slice(texts, 1, 3), slice(texts, greatest(size(texts) - 2, 1), 3))"
    )
    blocks = (
        pages.where((col("kind") == "prova") & col("page").between(*HEADER_PAGES))
        .selectExpr("file_id", "page", "blocks.text AS texts")
        .selectExpr("file_id", "page", f"posexplode({edge_blocks}) AS (at, block)")
    )
    text = col("text")
    header_counts = (
        evaluate_once(
            blocks, text=trim(regexp_extract("block", _PAGE_HEADER_PATTERN, 1))
        )
        .where(length(text).between(3, 70) & text.rlike(regex(r"\D")))
        .groupBy("file_id", "text")
        .agg(count("*").alias("votes"), F.min(struct("page", "at")).alias("first_vote"))
        .where(col("votes") >= MIN_HEADER_VOTES)
        .withColumn("norm", normalize_name(text))
    )
    for noise_pattern in rules.header_noise:
        header_counts = header_counts.where(~col("norm").rlike(regex(noise_pattern)))
    name = collapse_space(text)
    display_name = when(text.rlike(r"\p{Ll}"), name).otherwise(title_case(name))
    top_headers = first_per_key(
        header_counts, ["file_id"], [desc("votes"), "first_vote"]
    )
    return top_headers.select("file_id", display_name.alias("header_name"), "votes")


def _with_inferred_course(files: DataFrame, rules: TextRules) -> DataFrame:
    """Add `guess`, the course inferred from `header_name`, falling back to the file name."""
    file_title = initcap(normalize_name(regexp_replace("name", _FILE_NAME_AFFIXES, "")))
    hints = col("hints")
    degree = (
        when(hints.contains("licenciatura"), TEACHING)
        .when(hints.rlike("tecnolog|tecnico"), TECHNOLOGIST)
        .otherwise(BACHELOR)
    )
    base_title = btrim(regexp_replace("title", _DEGREE_NOTE, ""), lit(" -"))
    subject = nullif(regexp_replace(base_title, _TECHNOLOGY_PREFIX, ""), lit(""))
    course = when(
        col("grau") == TECHNOLOGIST, capitalize_first(coalesce(subject, base_title))
    ).otherwise(base_title)
    teaching_suffix = when(col("grau") == TEACHING, TEACHING.lower())
    inferred_course = struct(
        concat_ws("-", slug("plain_course"), teaching_suffix).alias("slug"),
        "curso",
        "grau",
        _match_area_rule("plain_course", rules)["area"].alias("area"),
    )
    return (
        files.withColumn("title", coalesce("header_name", file_title))
        .withColumn("hints", concat_ws(" ", "norm", normalize_name("title")))
        .withColumn("grau", degree)
        .withColumn("curso", course)
        .withColumn("plain_course", normalize_name("curso"))
        .select(*files.columns, inferred_course.alias("guess"))
    )


def resolve_courses(
    sources: DataFrame, pages: DataFrame, rules: TextRules
) -> DataFrame:
    """Add norm, slug, curso, grau, area and origin to the source files.

    `origin` records where the course name came from. In order of precedence: the registry
    ('registro'), the running header ('cabecalho'), or the file name ('arquivo').
    """
    headers = detect_running_headers(pages, rules)
    enriched = _with_registry_entry(sources, rules).join(headers, "file_id", "left")
    course_columns = ("slug", "curso", "grau", "area")
    return _with_inferred_course(enriched, rules).selectExpr(
        *sources.columns,
        "norm",
        *(
            f"coalesce(registry.{name}, guess.{name}) AS {name}"
            for name in course_columns
        ),
        """CASE WHEN registry IS NOT NULL THEN 'registro'
                WHEN header_name IS NOT NULL THEN 'cabecalho'
                ELSE 'arquivo' END AS origin""",
    )
