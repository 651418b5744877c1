"""Delivery streams: counts and once-per-file loads survive a stop and restart."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from made_tables import QUARTERLY, delivery, folder, layout, sheet
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from codeledger.plans import lists, releases
from codeledger.sources.tables import CodeListTables
from codeledger.streaming import deliveries


def arrive(spark, releases, inbox, parts):
    """Write the deliveries into the inbox as ``parts`` files in received_at order."""
    ordered = releases.orderBy("received_at", "release_id").collect()
    per = -(-len(ordered) // parts)
    for i in range(parts):
        chunk = ordered[i * per : (i + 1) * per]
        if chunk:
            spark.createDataFrame(chunk, releases.schema).coalesce(1).write.parquet(f"{inbox}/arrival-{i:03d}")


def deliver(folder, inbox):
    """Move the one data file of a staged folder into the inbox, as an arrival."""
    part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    os.rename(f"{folder}/{part}", f"{inbox}/{os.path.basename(folder)}.parquet")


def test_counts_and_loads_survive_restart(spark, tiny):
    base = tempfile.mkdtemp(prefix="run-")
    tables = CodeListTables(spark, tiny)
    rel = tables.list_releases
    # Re-deliver one ASC file under a new id, received later, to check that only the first is loaded.
    extra = rel.where(F.col("list_kind") == "asc").orderBy("release_id").limit(1).withColumns(
        {"release_id": F.col("release_id") + 10**9, "received_at": F.col("received_at") + F.expr("INTERVAL 400 DAYS")}
    )
    inbox = f"{base}/inbox"
    os.makedirs(inbox)
    arrive(spark, rel, f"{base}/staged", 4)
    staged = sorted(os.listdir(f"{base}/staged"))
    for name in staged[:2]:
        deliver(f"{base}/staged/{name}", inbox)
    deliveries.run_delivery_counts(spark, inbox, f"{base}/counts", f"{base}/ck_counts")
    deliveries.run_asc_list_stream(spark, tiny, inbox, f"{base}/asc", f"{base}/ck_asc")
    for name in staged[2:]:
        deliver(f"{base}/staged/{name}", inbox)
    extra.coalesce(1).write.parquet(f"{base}/staged/arrival-late")
    deliver(f"{base}/staged/arrival-late", inbox)
    deliveries.run_delivery_counts(spark, inbox, f"{base}/counts", f"{base}/ck_counts")
    deliveries.run_asc_list_stream(spark, tiny, inbox, f"{base}/asc", f"{base}/ck_asc")
    # A third run with nothing new changes nothing.
    deliveries.run_asc_list_stream(spark, tiny, inbox, f"{base}/asc", f"{base}/ck_asc")

    everything = rel.unionByName(extra)
    want = everything.groupBy("publisher_id", "list_kind", F.trunc("published_on", "month").alias("pub_month")).count()
    got = deliveries.delivery_counts(spark, f"{base}/counts")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))

    loaded = deliveries.loaded_rows(spark, f"{base}/asc", "asc")
    first = everything.withColumn(
        "_n", F.row_number().over(Window.partitionBy("file_path").orderBy("received_at", "release_id"))
    ).where("_n = 1")
    expected = lists.build_asc_list(tables).join(first.select("release_id"), "release_id", "left_semi")
    assert sorted(map(tuple, loaded.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


@pytest.mark.parametrize("stop", ["before the rows", "after the rows"])
def test_a_stopped_batch_neither_loses_nor_repeats_rows(spark, monkeypatch, stop):
    ids = {1: "first.xlsx", 2: "second.xlsx", 3: "first.xlsx"}  # the third delivers the first file again
    rows = [row for i in ids for row in sheet(QUARTERLY, i, [{"A": f"A100{i}"}])]
    root = folder(spark, list_releases=[delivery(i, path=path) for i, path in ids.items()], sheet_layouts=[layout(i) for i in ids], anweb_sheet_rows=rows)
    base = tempfile.mkdtemp(prefix="run-")
    os.makedirs(f"{base}/inbox")
    arrive(spark, CodeListTables(spark, root).list_releases, f"{base}/staged", 3)
    staged = sorted(os.listdir(f"{base}/staged"))

    def run():
        deliveries.run_quarterly_loader(spark, root, f"{base}/inbox", f"{base}/out", f"{base}/checkpoint")

    def stopped(*args):
        if stop == "after the rows":
            write(*args)
        raise RuntimeError("stopped")

    write = deliveries.write_batch
    deliver(f"{base}/staged/{staged[0]}", f"{base}/inbox")
    monkeypatch.setattr(deliveries, "write_batch", stopped)
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.setattr(deliveries, "write_batch", write)
    run()
    for name in staged[1:]:
        deliver(f"{base}/staged/{name}", f"{base}/inbox")
    run()
    found = deliveries.loaded_rows(spark, f"{base}/out", QUARTERLY).select("release_id", "hcpcs_code").collect()
    assert sorted(map(tuple, found)) == [(1, "A1001"), (2, "A1002")]


def test_a_second_resume_loads_only_what_the_first_could_not(spark, monkeypatch):
    bad = [(2, 1, *["wrong header"] * 48)]
    root = folder(
        spark,
        list_releases=[delivery(1), delivery(2), delivery(3)],
        sheet_layouts=[layout(i) for i in (1, 2, 3)],
        anweb_sheet_rows=sheet(QUARTERLY, 1, [{"A": "A1001"}]) + bad + sheet(QUARTERLY, 3, [{"A": "A1003"}]),
        load_runs=[(7, 3, "quarterly_load", event, dt.datetime(2024, 1, 9)) for event in ("started", "committed")],
    )
    place, log_event = releases.resumed_place(spark, root), releases.log_event

    def stopped(runs, event, log):
        if event == "committed":
            raise InterruptedError
        log_event(runs, event, log)

    monkeypatch.setattr(releases, "log_event", stopped)
    with pytest.raises(InterruptedError):  # the rows are written, but their runs never end
        releases.resume_interrupted_loads(spark, root)
    monkeypatch.undo()

    def ends():
        found = releases.logged_runs(spark, f"{place}/log").groupBy("release_id", "event").count().collect()
        return {(r["release_id"], r["event"]): r["count"] for r in found}

    for tries in (1, 2):
        listed = releases.resume_interrupted_loads(spark, root)
        assert sorted(r["release_id"] for r in listed.collect()) == [1, 2]
        assert ends() == {(1, "started"): 2, (1, "committed"): 1, (2, "started"): 1 + tries, (2, "failed"): tries}
        assert [r["hcpcs_code"] for r in releases.resumed_rows(spark, root, QUARTERLY).collect()] == ["A1001"]
