"""Tests for limiting the size of Arrow batches passed to Python workers."""

from folioflow.llm.batches import use_small_batches

ARROW_BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_limits_batch_bytes_and_preserves_user_record_limit(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"size": [batch.nbytes]})

    session = spark.newSession()
    session.conf.set(ARROW_BATCH_SIZE_SETTING, "5000")
    use_small_batches(session)
    texts_df = session.range(300, numPartitions=1).selectExpr("repeat('x', 100000)")
    assert (
        max(
            row.size
            for row in texts_df.mapInArrow(get_batch_sizes, "size BIGINT").collect()
        )
        < 9 * 2**20
    )
    assert session.conf.get(ARROW_BATCH_SIZE_SETTING) == "5000"
