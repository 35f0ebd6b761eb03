"""Streaming state reads must scale with the micro-batch, not with the accumulated history."""

from datetime import date, timedelta

from parcelspec.streaming.weekly_log import WeeklyLog, build_week_filter
from tests.comparing import assert_rows_equal
from tests.making import make_df
from tests.stopping import stopped_at


def count_files_read(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numFiles")
        .value()
    )


def test_reads_prune_week_partitions_and_retried_appends_are_idempotent(
    spark, tmp_path
):
    def make_batch(*rows):
        return make_df(spark, "day date, batch int", rows)

    log = WeeklyLog(spark, str(tmp_path / "log"), make_batch().schema, "day")
    history = [
        (date(2025, 1, 2) + timedelta(days=7 * n + day_offset), n)
        for n in range(10)
        for day_offset in (0, 1)
    ]
    for batch_id in range(11):
        batch_df = make_batch(*history[2 * batch_id : 2 * batch_id + 2])
        for after_commit in (False, True) if batch_id == 3 else ():
            with stopped_at(tmp_path, after_commit=after_commit):
                log.append(batch_df, batch_id)
            assert_rows_equal(
                log.read().drop("week"), history[: 2 * (batch_id + after_commit)]
            )
        log.append(batch_df, batch_id)
    assert_rows_equal(log.read().drop("week"), history)

    pruned_df = log.before(
        11, build_week_filter(make_batch(history[0], history[-1], (None, 0)), "day")
    )
    assert_rows_equal(pruned_df, history[:2] + history[-2:])
    assert count_files_read(pruned_df) == 2
    assert_rows_equal(
        log.before(
            5, build_week_filter(make_batch(history[8]), "day", before=1, after=7)
        ),
        history[6:10],
    )
    assert_rows_equal(log.before(11, build_week_filter(make_batch(), "day")), [])
