"""Run a batch of search queries against the stored corpus."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from folioflow.concurrency import run_concurrently
from folioflow.operators.search.batch import SearchBatch
from folioflow.sources.formats import write_json_lines
from folioflow.sources.index_store import IndexStore
from folioflow.sources.rules import TextRules
from folioflow.sources.versions import replace_output
from folioflow.sources.workspace import materialization_scope

ANSWERS = "answers"


class SearchResults(NamedTuple):
    """The four search outputs, each stored under its field name and keyed by `search_id`."""

    hits: DataFrame
    totals: DataFrame
    facets: DataFrame
    highlights: DataFrame


@materialization_scope()
def run_searches(
    searches: DataFrame,
    questions: DataFrame,
    rules: TextRules,
    output_dir: str,
    index_dir: str | None = None,
) -> SearchResults:
    """Run the searches and overwrite the hits, totals, facets and highlights in `output_dir`.

    Scoring uses the stored index at `index_dir` if given; otherwise the corpus is reanalysed.
    """
    spark = questions.sparkSession
    index = IndexStore(spark, index_dir).read() if index_dir else None
    batch = SearchBatch(searches, questions, rules, index)
    builders = (batch.pages, batch.totals, batch.facets, batch.fragments)
    with replace_output(spark, output_dir, ANSWERS) as version_dir:
        paths = (f"{version_dir}/{name}" for name in SearchResults._fields)
        write_tasks = (
            partial(_write, builder, path) for builder, path in zip(builders, paths)
        )
        return SearchResults(*run_concurrently(spark, *write_tasks))


def _write(part: Callable[[], DataFrame], path: str) -> DataFrame:
    return write_json_lines(part(), path)
