"""Tests for incremental refresh of stored lines and baselines with late updates, replays and crashes."""

import pytest

from climaloom.jobs.refresh import (
    LineTable,
    StoredBaseline,
    StoredDecadeCounts,
    batch_by_arrival_time,
)
from tests.builders import timestamp_at, make_line, make_lines_df, rows, table
from tests.faults import crash_after_a_write, only_touching


@pytest.fixture
def updates(spark):
    """Return a factory that builds updates from (issue hour, change type, text) tuples; the hour is also the ID."""
    return lambda *changes: table(
        spark,
        "line_updates",
        [
            (hour, *change, timestamp_at(hour), timestamp_at(hour // 2))
            for hour, *change in changes
        ],
    )


def test_stale_update_does_not_overwrite_newer_line_or_undo_delete(
    spark, tmp_path, updates
):
    line_table = LineTable(spark, str(tmp_path))
    line_table.load(
        make_lines_df(
            spark,
            [
                make_line(2000, 1, [1]),
                make_line(2000, " 1", [2]),
                make_line(2000, 2, [3]),
                "damaged",
            ],
        )
    )
    newer_batch = updates(
        (5, "upsert", make_line(2000, 1, [50])),
        (6, "delete", make_line(2000, 2)[:21]),
        (7, "UPSERT", make_line(2000, 3)),
    )
    older_batch = updates(
        (1, "upsert", make_line(2000, 1, [10])),
        (2, "upsert", make_line(2000, 2, [20])),
        (3, "delete", "short"),
    )
    for batch in (newer_batch, older_batch, newer_batch):
        line_table.merge(batch)
        assert rows(line_table.read(), "line_id", "update_id", "line_text") == [
            (None, 5, make_line(2000, 1, [50])),
            (4, None, "damaged"),
        ]
    assert rows(line_table.quarantine.read(), "update_id", "reason") == [
        (3, "no_line_key"),
        (7, "bad_change_type"),
    ]


def test_baseline_merge_is_atomic_and_idempotent(spark, tmp_path, updates):
    def read_summary():
        return rows(
            baseline.read(),
            "month",
            "day",
            "n_observations",
            "avg_temperature",
            "stddev_temperature",
        )

    baseline = StoredBaseline(spark, str(tmp_path))
    baseline.load(
        make_lines_df(
            spark,
            [
                make_line(2000, 1, [10]),
                *[make_line(2001, 1, [33, 5])] * 2,
                make_line(2000, 2, [7]),
            ],
        )
    )
    initial_summary = read_summary()
    batch = updates(
        (1, "upsert", make_line(2001, 1, {1: 10, 31: 9})),
        (2, "delete", make_line(2000, 2)),
        (3, "upsert", make_line(2020, 1, [99])),
    )
    with crash_after_a_write():
        baseline.merge(batch)
    assert read_summary() == initial_summary
    for _ in range(2):
        baseline.merge(batch)
        assert read_summary() == [(1, 1, 2, 1.0, 0.0), (1, 31, 1, 0.9, None)]


def test_baseline_year_correction_reclassifies_other_years(spark, tmp_path, updates):
    deleted_line = make_line(1970, 1, [1], station="XA000000002")
    lines_df = make_lines_df(
        spark,
        [
            make_line(2000, 1, [10]),
            make_line(2001, 1, [20]),
            make_line(2020, 1, [40]),
            deleted_line,
        ],
    )
    counts = StoredDecadeCounts(spark, str(tmp_path))
    counts.load(lines_df)
    assert rows(
        counts.merge(
            updates(
                (1, "upsert", make_line(2001, 1, [60])), (2, "delete", deleted_line)
            )
        )
    ) == [
        (1970, "normal", 1, 0),
        (2000, "normal", 2, 2),
        (2020, "extreme_heat", 1, 0),
        (2020, "normal", 0, 1),
    ]


def test_backlog_is_batched_without_dropping_or_duplicating_updates(updates):
    backlog = updates(*((hour, "delete", make_line(2000, 1)) for hour in range(20)))
    batches = [
        [update_id for (update_id,) in rows(batch, "update_id")]
        for batch in batch_by_arrival_time(backlog, 3)
    ]
    assert len(batches) == 3 and all(batches)
    assert sum(batches, []) == list(range(20))


def test_counts_recover_from_crash_and_ignore_stale_update(spark, tmp_path, updates):
    counts = StoredDecadeCounts(spark, str(tmp_path))
    counts.load(
        make_lines_df(
            spark,
            [
                make_line(2000, 1, [10]),
                make_line(2001, 1, [20]),
                make_line(2020, 1, [40]),
            ],
        )
    )
    newer_batch = updates((9, "upsert", make_line(2020, 1, [15])))
    older_batch = updates((1, "upsert", make_line(2020, 1, [-90])))
    with crash_after_a_write():
        counts.merge(newer_batch)
    assert rows(counts.read()) == [(2000, "normal", 2), (2020, "extreme_heat", 1)]
    for batch in (newer_batch, older_batch):
        counts.merge(batch)
        assert rows(counts.read()) == [(2000, "normal", 2), (2020, "normal", 1)]


def test_single_update_touches_only_affected_line_and_baseline_partitions(
    spark, tmp_path, updates
):
    baseline = StoredBaseline(spark, str(tmp_path))
    baseline.load(
        make_lines_df(
            spark,
            [
                make_line(year, month, [10])
                for year in range(1981, 2011)
                for month in range(1, 13)
            ],
        )
    )
    with only_touching(tmp_path / "lines", 1990), only_touching(
        tmp_path / "baseline", 5
    ):
        baseline.merge(updates((1, "upsert", make_line(1990, 5, [40]))))
    assert dict(rows(baseline.read(), "month", "avg_temperature")) == {
        **dict.fromkeys(range(1, 13), 1.0),
        5: 1.1,
    }
