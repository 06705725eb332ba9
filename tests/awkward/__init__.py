"""Generate small test tables with edge cases, duplicates and hot keys.

All data is synthetic, and the malformed markup, JSON and text are intentional. Rows are sampled
randomly from hand-picked values so that edge cases also occur in combination.
"""

from random import Random

from tests.awkward import corpus, exams, listings, logs
from tests.support.build import write_tables


def write_edge_case_tables(output_dir, seed):
    """Write all input tables. The rows are deterministic for a given seed."""
    rng = Random(seed)
    files = exams.exam_files(rng)
    questions = corpus.questions(rng)
    tables = {
        "shop_events": logs.shop_events(rng),
        "shop_log": logs.shop_log(rng),
        "api_log": logs.api_log(rng, questions),
        "metric_samples": logs.metric_samples(rng),
        "listing_pages": listings.listing_pages(rng),
        "exam_files": files,
        "exam_lines": exams.exam_lines(rng, files),
        "exam_pages": exams.exam_pages(rng, files),
        "questions": questions,
        "question_feed": corpus.question_feed(rng, questions),
        "searches": corpus.searches(rng),
        "text_rules": corpus.text_rules(),
    }
    rows_by_table = {name: list(table) for name, table in tables.items()}
    return write_tables(
        output_dir,
        **{name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}
    )
