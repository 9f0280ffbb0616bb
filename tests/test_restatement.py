"""What late lines changed in earlier marts. Hand-written rows are made up for the tests."""

from __future__ import annotations

import collections
import datetime as dt

from pyspark.sql import functions as F

from builders import line, standard_inputs
from linemart import jobs
from linemart.plans import mart
from linemart.plans.restatement import restatement_changes
from linemart.schemas import FINAL_LINES_COLUMNS
from linemart.sources import load_inputs

DAY = dt.date(2026, 9, 7)
NOON = dt.datetime(2026, 9, 7, 12)
LATE = dt.datetime(2026, 9, 9)


def test_late_lines_add_themselves_and_change_the_ranks_of_their_order(spark, scratch):
    def at(hour, id, order, arrived=NOON, **more):
        time = dt.datetime(2026, 9, 7, hour)
        return line(id, orderid=order, created=time, effectivedate=time, lastupdate=arrived, **more)

    rows = [
        at(9, "2", "early"), at(10, "1", "early"),  # all there that night
        at(9, "4", "late"), at(8, "3", "late", LATE),  # line 3 comes before line 4 in both rankings
        at(9, "5", "copy"), at(9, "5", "copy", LATE),  # delivered again, equal in all that the mart keeps
        at(9, "6", "after"), at(10, "7", "after", LATE),  # ranks behind line 6 and changes nothing else
        at(9, "8", "midnight", dt.datetime(2026, 9, 8)),  # the day's end is too late
        at(9, "9", "unknown", None),
    ]
    got = restatement_changes(spark, standard_inputs(spark, rows), scratch, [DAY]).collect()
    assert sorted((r.run_date, r.order_line_id, r.change, r.changed_columns) for r in got) == [
        (DAY, "3", "added", []), (DAY, "4", "changed", ["rownum", "rownum2"]), (DAY, "5", "changed", ["rownum", "rownum2"]),
        (DAY, "7", "added", []), (DAY, "8", "added", []), (DAY, "9", "added", [])]


def test_equals_two_whole_builds_of_each_day(spark, data_dir):
    root = str(data_dir / "sf0.01")
    src, days = load_inputs(spark, root), mart.month_days(2026, 9)
    in_time = F.col("lastupdate") < F.date_add(F.col("created").cast("date"), 1).cast("timestamp_ntz")
    builds = []
    for lines in (src["order_line"].where(in_time), src["order_line"]):
        values = collections.defaultdict(lambda: [set() for _ in FINAL_LINES_COLUMNS])
        for row in mart.build_days(spark, {**src, "order_line": lines}, jobs.fresh_dir(spark, "test"), days).collect():
            for seen, value in zip(values[row.run_date, row.order_line_id], row):
                seen.add(value)
        builds.append(values)
    first, now = builds
    expected = {}
    for key, values in now.items():
        if key not in first:
            expected[key] = ("added", [])
        elif values != first[key]:
            expected[key] = ("changed", [c for c, a, b in zip(FINAL_LINES_COLUMNS, values, first[key]) if a != b])
    got = {(r.run_date, r.order_line_id): (r.change, r.changed_columns) for r in jobs.mart_restatement_changes(spark, root).collect()}
    assert got == expected and {change for change, _ in got.values()} == {"added", "changed"}
