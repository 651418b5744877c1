"""Alarms for publishers whose next list is overdue, raised while deliveries stream in.

The state of each publisher and list kind is its last delivery and the files that have
come so far. A timer runs in the stream's own time, the latest arrival from any
publisher, so an alarm doesn't wait for the late publisher's next file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType

from codeledger.sources.sheets import ASC, QUARTERLY
from codeledger.streaming.deliveries import delivery_stream, read_batches, write_batch

DAY = 86_400_000_000
#: Days from a delivery until the next one is overdue: the publishing rhythm and 30 days of grace.
DUE_DAYS = {QUARTERLY: 120, ASC: 90}
#: Deliveries count as late, and are left out, only when they are older than the latest one by more than this.
DELAY_MS = 1000

EVENTS = StructType([StructField("publisher_id", LongType()), StructField("list_kind", StringType()), *[StructField(n, LongType()) for n in ("last", "due", "ended")]])
STATE = "last long, raised boolean, files array<string>"


def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Alarms of one publisher and list kind: ``ended`` is null while they last, and filled in a second row at their end.

    Times are microseconds. Of a file delivered several times, the first arrival counts.
    """
    wait, events = DUE_DAYS[key[1]] * DAY, []
    last, raised, files = state.get if state.exists else (None, False, [])
    known = set(files)
    if state.hasTimedOut:
        events.append((*key, last, last + wait, None))
        raised = True
    else:
        arrived = pd.concat(list(batches)).sort_values(["at", "release_id"])
        for at, file in zip(arrived["at"].tolist(), arrived["file_path"], strict=True):
            if file in known:
                continue
            known.add(file)
            if last is not None and at > last + wait:
                events.append((*key, last, last + wait, at))
            last, raised = at, False
        timer = (last + wait) // 1000 - DELAY_MS
        if not raised and timer > state.getCurrentWatermarkMs():
            state.setTimeoutTimestamp(timer)
        elif not raised:  # the stream's time is past it already
            events.append((*key, last, last + wait, None))
            raised = True
    state.update((last, raised, sorted(known)))
    yield pd.DataFrame(events, columns=EVENTS.fieldNames()).astype({n: "Int64" for n in ("last", "due", "ended")})


def run_overdue_alarms(spark: SparkSession, inbox: str, out: str, checkpoint: str) -> None:
    """Follow all deliveries that have arrived in the inbox and write the alarms that they raise or end; a restart goes on from there."""
    arrivals = delivery_stream(spark, inbox).where(F.col("list_kind").isin(*DUE_DAYS)).withColumn("time", F.col("received_at").cast("timestamp"))
    arrivals = arrivals.select("publisher_id", "list_kind", "file_path", "release_id", "time", F.unix_micros("time").alias("at")).withWatermark("time", f"{DELAY_MS} milliseconds")
    events = arrivals.groupBy("publisher_id", "list_kind").applyInPandasWithState(follow, EVENTS, STATE, "append", GroupStateTimeout.EventTimeTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(spark, batch, out, batch_id)

    events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def overdue_alarms(spark: SparkSession, out: str) -> DataFrame:
    """``publisher_id, list_kind, last_received_at, due_at, ended_at``: each alarm raised so far, ended or not."""
    alarms = read_batches(spark, out, EVENTS).groupBy("publisher_id", "list_kind", "last", "due").agg(F.max("ended").alias("ended"))
    return alarms.select("publisher_id", "list_kind", *[F.timestamp_micros(c).alias(n) for c, n in (("last", "last_received_at"), ("due", "due_at"), ("ended", "ended_at"))])
