"""Pair each booklet with its answer key, rubric and matrix by file name similarity.

Names use a small vocabulary, so a join on shared words would be quadratic in the number of files.
However, a booklet needs only its top two candidates, and among the candidates that contain a given
*subset* of its words, the shortest names are the most similar. Keeping the two shortest candidates
per subset and joining each booklet on its own subsets is therefore exact and scales linearly.
Names with too many subsets are joined on their rarest words instead, which is also exact.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    min_by,
    size,
    when,
)

from folioflow.operators.catalog.files import (
    BOOKLET,
    KEY,
    MATRIX,
    MATRIX_YEAR,
    RUBRIC,
    pairing_tokens,
)
from folioflow.operators.joins import skew_aware_join
from folioflow.operators.ranking import top_per_key
from folioflow.sources.rules import TextRules
from folioflow.sources.workspace import materialize

# Minimum Jaccard similarity for a match, and minimum margin over the second-best candidate.
MIN_SIMILARITY = Fraction(2, 5)
MIN_SCORE_MARGIN = Fraction(1, 20)

# A name with this many words has about 3,000 subsets to look up; a typical name has a dozen.
MAX_SUBSET_WORDS = 12


def _ratio_at_least_sql(numerator: str, denominator: str, bound: Fraction) -> str:
    """Build a SQL predicate for `numerator / denominator >= bound` using integer arithmetic."""
    return f"({numerator}) * {bound.denominator} >= ({denominator}) * {bound.numerator}"


def _filter_booklets(files: DataFrame) -> DataFrame:
    return files.where(col("file_role") == BOOKLET).drop("file_role")


def _filter_candidates(files: DataFrame) -> DataFrame:
    return files.where(col("file_role").isin(KEY, RUBRIC, MATRIX)).withColumnsRenamed(
        {"file_id": "candidate_id", "words": "candidate_words"}
    )


def _pairs_by_subset(names: DataFrame) -> DataFrame:
    subset_masks = "explode(sequence(1, shiftleft(1, size(words)) - 1)) AS mask"
    subset_words = expr("filter(words, (word, i) -> getbit(mask, i) = 1)")
    subsets = (
        names.selectExpr("*", subset_masks)
        .where(_ratio_at_least_sql("bit_count(mask)", "size(words)", MIN_SIMILARITY))
        .withColumn("subset", concat_ws(" ", subset_words))
        .drop("mask")
    )
    candidates = top_per_key(
        _filter_candidates(subsets),
        ["ano", "subset", "file_role"],
        [size("candidate_words"), "candidate_id"],
        limit=2,
    )
    # Spark would estimate the exploded subsets at their pre-explode size and might broadcast them.
    return skew_aware_join(
        _filter_booklets(subsets),
        materialize(candidates),
        ["ano", "subset"],
        "file_id",
        "inner",
    )


def _pairs_by_rare_word(names: DataFrame, max_subset_words: int) -> DataFrame:
    """Generate candidate pairs in which at least one name exceeds `max_subset_words`.

    Uses prefix filtering: two similar names must share at least one of their rarest words.
    """
    words = names.withColumn("word", explode("words"))
    frequencies = words.groupBy("ano", "word").agg(count("*").alias("frequency"))
    min_overlap = ceil(
        size("words") * MIN_SIMILARITY.numerator / MIN_SIMILARITY.denominator
    )
    prefixes = top_per_key(
        skew_aware_join(words, frequencies, ["ano", "word"], "file_id"),
        ["file_id"],
        ["frequency", "word"],
        limit=size("words") - min_overlap + 1,
    )
    prefixes = materialize(prefixes.drop("frequency", "rank"))
    # Candidates with identical words have the same score, so two are enough to detect a tie.
    candidates = top_per_key(
        _filter_candidates(prefixes),
        ["ano", "word", "file_role", "candidate_words"],
        ["candidate_id"],
        2,
    )
    booklets = _filter_booklets(prefixes)
    is_long = size("words") > max_subset_words
    long_candidates = candidates.where(size("candidate_words") > max_subset_words)
    long_name_pairs, short_name_pairs = (
        skew_aware_join(
            booklets.where(condition), right_df, ["ano", "word"], "file_id", "inner"
        )
        for condition, right_df in ((is_long, candidates), (~is_long, long_candidates))
    )
    return long_name_pairs.unionByName(short_name_pairs)


def _find_best_matches(names: DataFrame, max_subset_words: int) -> DataFrame:
    """Return the best match, if any, per booklet and role: candidate_id, score and is_clear."""
    overlap_exprs = (
        "file_id",
        "file_role",
        "candidate_id",
        "size(array_intersect(words, candidate_words)) AS shared",
        "size(array_union(words, candidate_words)) AS joint",
    )
    is_long = size("words") > max_subset_words
    pairs = _pairs_by_subset(names.where(~is_long)).selectExpr(*overlap_exprs)
    if not names.where(is_long).isEmpty():
        long_pairs = (
            _pairs_by_rare_word(names, max_subset_words)
            .selectExpr(*overlap_exprs)
            .distinct()
        )
        sort_order = [expr("shared / joint").desc(), "candidate_id"]
        top_pairs = top_per_key(long_pairs, ["file_id", "file_role"], sort_order, 2)
        pairs = pairs.union(top_pairs.drop("rank"))
    score_struct = "struct(shared / joint AS score, shared, joint, candidate_id)"
    meets_margin = _ratio_at_least_sql(
        "best.shared * second.joint - second.shared * best.joint",
        "best.joint * second.joint",
        MIN_SCORE_MARGIN,
    )
    return (
        pairs.where(_ratio_at_least_sql("shared", "joint", MIN_SIMILARITY))
        .groupBy("file_id", "file_role")
        .agg(expr(f"sort_array(collect_set({score_struct}), false) AS ranking"))
        .selectExpr(
            "file_id", "file_role", "ranking[0] AS best", "get(ranking, 1) AS second"
        )
        .selectExpr(
            "file_id",
            "file_role",
            "best.candidate_id",
            "best.score",
            f"second IS NULL OR {meets_margin} AS is_clear",
        )
    )


def pair_files(
    courses: DataFrame,
    rules: TextRules,
    matrix_year: int = MATRIX_YEAR,
    max_subset_words: int = MAX_SUBSET_WORDS,
) -> DataFrame:
    """Return one row per booklet and companion file role, with `outcome`, `paired_id` and `score`.

    `courses` is the materialized result of `resolve_courses`. An answer key or rubric that the
    registry assigns to the booklet's course takes precedence ('registry'). Otherwise the most
    similar name from the same year is used ('similar'), unless the second-best score is too close
    ('ambiguous') or no candidate meets the threshold ('none'). Matching is conservative because a
    wrong answer key is worse than a missing one.
    """
    roles = array(lit(KEY), lit(RUBRIC), when(col("ano") == matrix_year, MATRIX))
    booklet_roles = _filter_booklets(courses).select(
        "file_id", "ano", "slug", explode(array_compact(roles)).alias("file_role")
    )
    registry_matches = (
        courses.where(
            (col("origin") == "registro") & col("file_role").isin(KEY, RUBRIC)
        )
        .groupBy("ano", "slug", "file_role")
        .agg(min_by("file_id", "name").alias("registered_id"))
    )
    names = courses.select(
        "file_id", "ano", "file_role", pairing_tokens("norm", rules).alias("words")
    ).where("size(words) > 0")
    return (
        skew_aware_join(
            booklet_roles, registry_matches, ["ano", "slug", "file_role"], "file_id"
        )
        .join(
            _find_best_matches(names, max_subset_words),
            ["file_id", "file_role"],
            "left",
        )
        .selectExpr(
            "file_id",
            "file_role",
            """CASE WHEN registered_id IS NOT NULL THEN 'registry'
                    WHEN is_clear THEN 'similar'
                    WHEN NOT is_clear THEN 'ambiguous'
                    ELSE 'none' END AS outcome""",
            "coalesce(registered_id, IF(is_clear, candidate_id, NULL)) AS paired_id",
            "IF(registered_id IS NULL, score, NULL) AS score",
        )
    )
