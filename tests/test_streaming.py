"""Streaming jobs over a client export split into ordered files, read one
file per micro-batch and restarted midway; results must equal the batch jobs."""

import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from recordferry.sources.tables import read_table
from recordferry.streaming import jobs as streaming

from compare import rows
from golden import CLIENTS, write_source

OTHER_TABLES = ["net_plan", "group_manager", "servers", "subscription_status",
                "subscription_mode", "disconnection_mode", "connection_type", "subscription"]
CHUNKS = 4


@pytest.fixture(scope="module")
def split_source(spark, small_dir):
    """A source folder whose client table is CHUNKS files in scan order; the
    last two files are held back so a test can add them after a first run."""
    from recordferry.session import new_workspace
    work = new_workspace(spark, "stream-source")
    for name in OTHER_TABLES:
        read_table(spark, small_dir, name).write.parquet(f"{work}/{name}.parquet")
    # a test-only split of a small table: one ordered window is fine here
    clients = read_table(spark, small_dir, "client").withColumn(
        "_chunk", F.ntile(CHUNKS).over(Window.orderBy("src_ord")))
    staged = f"{work}/_chunks"
    clients.write.partitionBy("_chunk").parquet(staged)
    return work, staged, set()


def _add_chunks(spark, source, staged, added, chunks):
    for c in chunks:
        if c in added:
            continue
        added.add(c)
        part = spark.read.parquet(f"{staged}/_chunk={c}").coalesce(1)
        part.write.mode("append").parquet(f"{source}/client.parquet")
        time.sleep(0.05)  # later files get later modification times


def _stream(spark, source):
    return streaming.client_stream(spark, source, max_files_per_trigger=1)


def test_child_tables_follow_their_parents(spark, split_source):
    from recordferry.session import new_workspace
    source, staged, added = split_source
    _add_chunks(spark, source, staged, added, range(1, CHUNKS + 1))
    work = new_workspace(spark, "stream-children")
    streaming.run_normalized_stream(spark, source, work, _stream(spark, source))
    target = f"{work}/target"
    parents = {r["id"] for r in spark.read.parquet(f"{target}/subscription").collect()}
    for child in ["subscriber_detail", "subscription_profile", "subscription_installation"]:
        ids = [r["id"] for r in spark.read.parquet(f"{target}/{child}").collect()]
        assert len(ids) == len(set(ids)) and set(ids) == parents


def test_an_allow_list_leaves_no_trace_of_other_locations(spark, workdir):
    nameless = [dict(src_ord=5, AccountNumber=None, ClientName="Di Go", ServerLocation="SOUTH"),
                dict(src_ord=6, AccountNumber=None, ClientName="Ed Uy", ServerLocation="NORTH")]
    source = write_source(spark, f"{workdir}/source", clients=CLIENTS + nameless)
    work = f"{workdir}/work"
    got = streaming.run_normalized_stream(spark, source, work, allowed=["SOUTH"])
    assert sorted((r.id, r.src_ord) for r in got.collect()) == [("A1", 3), ("A2", 2)]
    rejects = spark.read.parquet(f"{work}/reports/client_rejects").collect()
    assert [(r.src_ord, r.ServerLocation) for r in rejects] == [(5, "SOUTH")]
    assert sorted(r.src_ord for r in spark.read.parquet(f"{work}/reports/import_log").collect()) == [2, 3, 5]
