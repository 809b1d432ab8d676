"""Tests for the Spark session configuration that the operators require."""

from pointmill.llm.workers import BATCH_SETTINGS, prepare_workers


def test_long_texts_are_sent_in_small_arrow_batches(spark):
    def get_batch_sizes(batches):
        for batch in batches:
            yield batch.from_pydict({"size": [batch.nbytes]})

    session = spark.newSession()
    prepare_workers(session)
    texts_df = session.range(200, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    sizes = [
        row.size for row in texts_df.mapInArrow(get_batch_sizes, "size long").collect()
    ]
    assert max(sizes) < 5_000_000 and sum(sizes) >= 20_000_000


def test_explicit_batch_size_is_not_overridden(spark):
    session, (config_key,) = spark.newSession(), BATCH_SETTINGS
    session.conf.set(config_key, "1m")
    prepare_workers(session)
    assert session.conf.get(config_key) == "1m"
