"""The change-data feed: made-up events that arrive late, repeat, delete rows or name none."""

import datetime as dt
import os
import random

from orderlens.plans import note_status, row_history
from orderlens.sources.schemas import REPORT_REFRESHES, ROW_CHANGES, SCHEMAS
from orderlens.sources.tables import ShopTables


def at(minute):
    return dt.datetime(2024, 12, 1, 8, minute)


def post(status):
    return ("shop_order", status, at(0), None, None, None, None)


def change(event, before, after, order=1, table="posts", meta=None):
    return (event, at(event), table, "update", order, meta, None, before, after)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def test_status_periods_break_at_deletion(spark):
    events = [change(1, post("a"), post("a")), change(2, post("a"), None), change(2, post("a"), None), change(3, None, post("a")),
              change(4, post("a"), post(None)), change(5, None, post("n"), order=2)]
    tables = ShopTables.from_frames(spark, {"row_changes": frame(spark, "row_changes", events), "posts": frame(spark, "posts", [
        (1, at(0), None, "shop_order", 0, at(0)), (3, at(0), "c", "shop_order", 0, at(0)), (4, at(0), "c", "page", 0, at(0))])})
    got = sorted(tuple(row) for row in row_history.order_status_history(tables).collect())
    assert got == [(1, 1, "a", None, at(2)), (1, 2, "a", at(3), at(4)), (1, 3, None, at(4), None),
                   (2, 1, "n", at(5), None), (3, 1, "c", None, None)]


def test_latency_of_overlapping_refreshes(spark):
    events = spark.createDataFrame([change(i, None, None) for i in range(1, 31)], ROW_CHANGES)
    ranges = [(1, 40, "ok", 1, 9), (2, 35, "ok", 5, 20), (3, 30, "failed", 1, 30), (4, 35, "ok", 7, 22), (5, 50, "ok", 25, 24)]
    refreshes = spark.createDataFrame([(i, at(0), at(end), outcome, lo, hi) for i, end, outcome, lo, hi in ranges], REPORT_REFRESHES)
    tables = ShopTables.from_frames(spark, {"row_changes": events, "report_refreshes": refreshes})
    want = {}
    for event in range(1, 31):
        covering = [(end, i) for i, end, outcome, lo, hi in ranges if outcome == "ok" and lo <= event <= hi]
        end, refresh = min(covering, default=(None, None))
        want.setdefault(refresh, []).append(None if end is None else (end - event) * 60.0)
    got = {r.refresh_id: (r.changes, r.mean_seconds, r.max_seconds) for r in row_history.report_refresh_latency(tables).collect()}
    assert got == {k: (len(v), None, None) if k is None else (len(v), sum(v) / len(v), max(v)) for k, v in want.items()}
    # Without any finished refresh, every change still waits.
    tables = tables.with_table("report_refreshes", refreshes.where("outcome = 'failed'"))
    assert [tuple(r) for r in row_history.report_refresh_latency(tables).collect()] == [(None, None, 30, None, None)]


def test_status_when_a_note_was_written(spark):
    """Made-up notes around the changes of one order, on several days and on their very minutes."""
    rng = random.Random(8)
    moments = [at(0) + dt.timedelta(hours=7 * i) for i in range(40)]
    bounds = sorted(rng.sample(moments, 8))
    ends = [*bounds[1:], None]
    del bounds[5], ends[5]  # for a while the order did not exist
    periods = [(1, k + 1, rng.choice(["a", "b", None]), None if k == 0 else lo, hi) for k, (lo, hi) in enumerate(zip(bounds, ends))]
    periods.append((2, 1, "only", None, None))
    notes = [(10 * i, 1, moment, None, None) for i, moment in enumerate(moments)]
    notes += [(10 * i + 1, 1, moment - dt.timedelta(microseconds=1), None, None) for i, moment in enumerate(moments)]
    notes += [(1001, 1, None, "x", None), (1002, 2, at(0), None, None), (1003, 3, at(0), None, None), notes[0]]
    found = note_status.note_order_status(frame(spark, "order_notes", notes), spark.createDataFrame(
        periods, "order_id long, period long, post_status string, valid_from timestamp_ntz, valid_to timestamp_ntz"))
    want = set()
    for note, order, time, *_ in notes:
        valid = [(p, status) for o, p, status, lo, hi in periods if o == order and time and (lo is None or lo <= time) and (hi is None or time < hi)]
        want.add((note, order, time, *max(valid, default=(None, None), key=lambda v: v[0])))
    assert sorted(map(str, (tuple(row) for row in found.collect()))) == sorted(map(str, want))


def test_status_sequences(spark):
    """Made-up statuses of some orders, one period an hour, against a plain matcher."""
    rng, periods = random.Random(2), []
    for order in range(60):
        time, number = None, 0
        for _ in range(rng.randrange(9)):
            end = at(0) + dt.timedelta(hours=rng.randrange(1, 4)) if time is None else time + dt.timedelta(hours=rng.randrange(1, 4))
            if rng.random() < 0.9:  # otherwise the order does not exist for this time
                number += 1
                periods.append((order, number, rng.choice(["a", "b", None]), time, end))
            time = end
    schema = "order_id long, period long, post_status string, valid_from timestamp_ntz, valid_to timestamp_ntz"
    for sequence in (["a", "b"], ["a", "b", "a"]):
        want = []
        for i in range(len(periods)):
            run = periods[i:i + len(sequence)]
            joined = all(x[0] == y[0] and x[4] == y[3] for x, y in zip(run, run[1:]))
            if [p[2] for p in run] == sequence and joined and run[0][3] and run[-1][3] - run[0][3] <= dt.timedelta(hours=4):
                want.append((run[0][0], run[0][1], run[0][3], run[-1][3]))
        found = row_history.order_status_sequences(spark.createDataFrame(periods, schema), sequence, dt.timedelta(hours=4))
        assert want and sorted(tuple(row) for row in found.collect()) == sorted(want)
