"""Helpers for reading shuffle metrics from an executed query plan."""

from pyspark.sql import DataFrame

LARGE_INPUT_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def get_max_shuffle_rows(df: DataFrame) -> int:
    """Return the row count of the largest shuffle. `df` must have been collected under `LARGE_INPUT_SETTINGS`."""
    stack = [df._jdf.queryExecution().executedPlan()]
    max_rows = 0
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            max_rows = max(
                max_rows, node.metrics().apply("shuffleRecordsWritten").value()
            )
        stack += [node.children().apply(i) for i in range(node.children().size())]
    return max_rows
