"""Alarms for overdue lists: raised without the late publisher's next file, ended by it, and kept over a restart."""

from __future__ import annotations

import datetime as dt
import tempfile

from made_tables import ASC, QUARTERLY
from pyspark.sql import functions as F

from codeledger.schemas import INPUT_SCHEMAS
from codeledger.streaming.alarms import overdue_alarms, run_overdue_alarms

START = dt.datetime(2024, 1, 1)


def test_alarms_are_raised_and_ended(spark):
    """Deliveries made up for this test: publisher, kind, file and day of arrival, by arriving file."""
    arrivals = [
        [(1, QUARTERLY, "a", 0), (2, ASC, "x", 0), (3, ASC, "m", 5)],
        [(2, ASC, "x", 80), (3, ASC, "n", 95)],  # x comes again, which doesn't postpone its alarm; n is just in time
        [(1, QUARTERLY, "b", 121)],
        [(2, ASC, "y", 150), (2, ASC, "z", 245)],
    ]
    inbox, out, checkpoint = (tempfile.mkdtemp(prefix="run-") + "/files" for _ in range(3))

    def day(n):
        return START + dt.timedelta(days=n)

    def arrive(i):
        rows = [(10 * i + k, p, kind, file, START.date(), START.date(), day(n), 1) for k, (p, kind, file, n) in enumerate(arrivals[i])]
        spark.createDataFrame(rows, INPUT_SCHEMAS["list_releases"]).coalesce(1).write.mode("append").parquet(inbox)
        run_overdue_alarms(spark, inbox, out, checkpoint)
        times = [F.date_diff(F.col(c), F.lit(START.date())).alias(c) for c in ("last_received_at", "due_at", "ended_at")]
        return {tuple(r) for r in overdue_alarms(spark, out).select("publisher_id", *times).collect()}

    assert arrive(0) == set()
    assert arrive(1) == {(2, 0, 90, None)}
    assert arrive(2) == {(2, 0, 90, None), (1, 0, 120, 121)}
    assert arrive(3) == {(2, 0, 90, 150), (1, 0, 120, 121), (2, 150, 240, 245), (3, 95, 185, None), (1, 121, 241, None)}
