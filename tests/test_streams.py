"""Streamed keyed upserts: newest row wins, late rows never win, restarts change nothing."""

import datetime as dt
from parlay.session import fresh_work_path
from parlay.streaming import upserts


def _rows(spark, rows):
    schema = "id bigint, status string, homeGoalCount int, awayGoalCount int, fetched_at timestamp, page int"
    return spark.createDataFrame(rows, schema)


def test_restart_and_late_rows(spark):
    landing = fresh_work_path(spark, "landing")
    out = fresh_work_path(spark, "stream")
    t0 = dt.datetime(2024, 1, 1)
    t1 = dt.datetime(2024, 1, 2)
    # Made-up match rows: a scheduled match whose result arrives later, and a
    # late file that carries an older fetch of the same match.
    _rows(spark, [(1, "incomplete", None, None, t0, 1), (2, "complete", 1, 0, t0, 1)]).write.mode("append").parquet(landing)
    order = ["fetched_at", "page"]
    first = upserts.keyed_upsert_job(spark, landing, out, lambda b: b, ["id"], order)
    assert {r.id: r.status for r in first.collect()} == {1: "incomplete", 2: "complete"}

    _rows(spark, [(1, "complete", 2, 2, t1, 1)]).write.mode("append").parquet(landing)
    _rows(spark, [(2, "incomplete", None, None, t0 - dt.timedelta(days=1), 9)]).write.mode("append").parquet(landing)
    second = upserts.keyed_upsert_job(spark, landing, out, lambda b: b, ["id"], order)
    got = {r.id: (r.status, r.homeGoalCount) for r in second.collect()}
    assert got == {1: ("complete", 2), 2: ("complete", 1)}

    again = upserts.keyed_upsert_job(spark, landing, out, lambda b: b, ["id"], order)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, second.collect()))


def test_small_files_are_merged_in_one_batch(spark):
    landing, out = fresh_work_path(spark, "landing"), fresh_work_path(spark, "stream")
    # Made-up match rows, in eight files.
    rows = [(at % 3, "complete", at, 0, dt.datetime(2024, 1, 1 + at), 1) for at in range(8)]
    _rows(spark, rows).repartition(8, "fetched_at").write.parquet(landing)
    found = upserts.keyed_upsert_job(spark, landing, out, lambda b: b, ["id"], ["fetched_at", "page"])
    assert {row.id: row.homeGoalCount for row in found.collect()} == {0: 6, 1: 7, 2: 5}
    assert len(upserts.current_version(spark, f"{out}/table")) == 1
