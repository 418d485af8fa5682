"""Validate raw lines and quarantine the invalid ones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from climaloom.operators.quality import with_rejection_reason
from climaloom.sources.results import ResultStore

log = logging.getLogger(__name__)


class LineCountMismatchError(RuntimeError):
    """Raised when the accepted and quarantined line counts don't sum to the input count."""


def validate_lines(
    lines: DataFrame, element_codes: DataFrame, store: ResultStore
) -> DataFrame:
    """Overwrite `validated_lines`, reconcile its row count with the input, and return the quarantined lines.

    Lines are validated in a single pass. Each `verdict` partition, 'accepted' or 'quarantined', is readable as a table.
    """
    input_metrics = Observation()
    validated = with_rejection_reason(
        lines.observe(input_metrics, count("*").alias("n_lines")), element_codes
    ).selectExpr(
        "line_id",
        "file_name",
        "reason",
        "line_text",
        "IF(reason IS NULL, 'accepted', 'quarantined') AS verdict",
    )
    stored = store.overwrite("validated_lines", validated, partition_by=["verdict"])
    counts = dict(stored.groupBy("verdict").count().collect())
    n_lines = input_metrics.get["n_lines"]
    if sum(counts.values()) != n_lines:
        raise LineCountMismatchError(
            f"{n_lines} lines were read, but the tables hold {counts}"
        )
    log.info("Of %d lines: %s", n_lines, counts)
    return stored.filter("verdict = 'quarantined'").drop("verdict")
