"""Tests for caching broadcast objects on workers across tasks."""

from pyspark.sql import functions as F

from parcelspec.llm.batches import broadcast_cached, map_text_batches


def test_broadcast_of_non_importable_class_keeps_state_across_tasks(spark):
    class CallCounter:
        count = 0

        def add(self, texts):
            self.count += 1
            return [[self.count] * len(texts)]

    counter = broadcast_cached(spark, CallCounter())
    num_tasks = 16 * spark.sparkContext.defaultParallelism
    count_col = map_text_batches(
        F.col("id").cast("string"), lambda texts: counter.value.add(texts), "visits int"
    )["visits"]
    call_counts = [
        row[0]
        for row in spark.range(num_tasks, numPartitions=num_tasks)
        .select(count_col)
        .collect()
    ]
    assert len(call_counts) == num_tasks and min(call_counts) == 1 < max(call_counts)
