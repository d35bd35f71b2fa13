"""Copies of streamed requests are removed at any age, from a state of about one bit per id."""

import os

from pyspark.sql import functions as F

from encore.streaming.copies import RANGE_BITS, first_deliveries


def _arrive(spark, folder, ids):
    """One file of request rows with these ids, made up for the test."""
    rows = spark.createDataFrame([(i, f"line {i}") for i in ids], "id bigint, line string")
    rows.coalesce(1).write.mode("append").parquet(folder)


def _run(spark, folder, out, checkpoint):
    stream = spark.readStream.schema("id bigint, line string").parquet(folder)
    query = (first_deliveries(stream, "id").writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return sorted(((r.id, r.line) for r in spark.read.parquet(out).collect()), key=str)


def test_copies_of_any_age_are_removed_across_restarts(spark, tmp_dir):
    folder, out, checkpoint = (os.path.join(tmp_dir, name) for name in ("in", "out", "checkpoint"))
    far = 1 << 40
    deliveries = [[5, 5, 0, -1, far, None], [5, 6, -1, (1 << RANGE_BITS) + 5, None], [far, far + 1, 0, -(1 << 62)], [5, -1, far]]
    for ids in deliveries:
        _arrive(spark, folder, ids)
        found = _run(spark, folder, out, checkpoint)
    expected = {i for ids in deliveries for i in ids}
    assert found == sorted(((i, f"line {i}") for i in expected), key=str)


def test_state_takes_about_a_bit_per_id(spark, tmp_dir):
    folder, out, checkpoint = (os.path.join(tmp_dir, name) for name in ("in", "out", "checkpoint"))
    n = 400_000
    ids = spark.range(n).where("hash(id) % 2 = 0").select("id", F.lit("x").alias("line"))  # every other id: nothing to compress
    ids.write.parquet(folder)
    ids.write.mode("append").parquet(folder)
    assert len(_run(spark, folder, out, checkpoint)) == ids.count()
    state = spark.read.format("statestore").load(checkpoint)
    size = state.select(F.sum(F.length(F.col("value.groupState.seen")))).first()[0]
    assert size <= n / 8 * 1.1
