from lotwise.llm.batches import map_columns

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def max_buffer_size(session) -> int:
    texts_df = session.range(400, numPartitions=1).selectExpr("repeat('x', 50000 + id)")
    sizes_df = map_columns(
        texts_df, lambda column: [[column.get_total_buffer_size()]], "size bigint"
    )
    return max(row.size for row in sizes_df.collect())


def test_limits_arrow_batch_size_for_long_texts(spark):
    assert max_buffer_size(spark.newSession()) < 2 << 20


def test_respects_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 8 << 20)
    assert 4 << 20 < max_buffer_size(session) < 9 << 20
