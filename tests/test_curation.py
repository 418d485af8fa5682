"""Tests that curation decodes each line once without losing its flags."""

from climaloom.jobs.curate import curate
from climaloom.operators.lines import parse_lines
from climaloom.sources.results import ResultStore
from tests.builders import make_line, make_line_rows, rows, table


def test_curation_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    texts = [
        make_line(2000, 1, {1: 10, 2: 900, 31: 900}, flags={31: " X "}),
        make_line(2000, 2, [5], flags={1: "T 7"}),
    ]
    raw_df = table(spark, "station_lines", make_line_rows(texts))
    codes_df = table(spark, "element_codes", [("TMAX", "maximum", "°C", 10, -900, 600)])
    summary_df = curate(
        parse_lines(raw_df.mapInArrow(count_rows, raw_df.schema)),
        codes_df,
        ResultStore.scratch(spark),
    )
    assert rows(summary_df, "n_not_daily", "n_implausible", "n_kept", "n_sites") == [
        (1, 1, 2, 1)
    ]
    assert rows_read.value == len(texts)
