"""Measure the cost of an action using Spark's built-in metrics."""


def measure_shuffle_bytes(spark, action):
    """Run an action and return the total shuffle bytes written by its tasks."""

    def get_total_shuffle_write():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_write()
    action()
    return get_total_shuffle_write() - bytes_before
