"""Staged jobs hand long texts to Python tasks a few at a time."""

import pyarrow as pa

from labelbench.llm.staging import BATCH_BYTES, stage


def test_batches_of_long_texts_stay_small(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    texts = spark.range(0, 40, 1, 1).selectExpr("repeat('word ', 100000) AS text")
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    seen = [row.n for row in stage(texts.mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(seen) == 40
    assert max(seen) * 500_000 <= BATCH_BYTES + 500_000
    assert spark.conf.get(setting) == before
