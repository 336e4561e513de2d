"""Round trips through the readers and writers, on rows that carry the
defects the jobs report: padded text, empty strings, NULLs, newlines."""

import glob


from recordferry.plans import landing
from recordferry.sources import schemas
from recordferry.sources.tables import read_target

# made-up contact rows for the test
ODD_ROWS = [
    ("No_emails", 1, " 000001", "user 1", "Ana  Peña ", None, "0917 000 0001", ""),
    ("No_phone", 2, "000002", "", "line1\nline2", "fb.example.com/x", "N/A", "a@example.com\n"),
    ("No_phone", 3, None, "user\t3", "\"quoted\", name", "", "", None),
]
REPORT_SCHEMA = ("report string, src_ord long, AccountNumber string, AccountName string, "
                 "ClientName string, Facebook string, ContactNumber string, Email string")


def test_landing_keeps_every_byte(spark, small_dir, workdir):
    landed = landing.land_clients(spark, small_dir, f"{workdir}/landed")
    source = read_target(spark, f"{small_dir}/client.parquet", schemas.CLIENT)
    assert landed.exceptAll(source).count() == 0 and source.exceptAll(landed).count() == 0


def test_staging_scope_removes_only_what_it_made(spark, workdir):
    import os

    import pytest

    from recordferry.session import materialize, new_workspace, staging_scope

    def local(path):
        return path.removeprefix("file:")

    outside = materialize(spark.range(3), "kept")
    outside_path = local(outside.inputFiles()[0])
    with staging_scope(spark):
        inside = materialize(spark.range(5), "dropped")
        assert inside.count() == 5
        inside_path = local(inside.inputFiles()[0])
        made = new_workspace(spark, "scratch")
    assert not os.path.exists(inside_path) and not os.path.exists(local(made))
    assert os.path.exists(outside_path) and outside.count() == 3

    with pytest.raises(RuntimeError):
        with staging_scope(spark):
            failed = local(materialize(spark.range(2), "failed").inputFiles()[0])
            raise RuntimeError("job failed")
    assert not os.path.exists(failed)


def test_shuffles_of_a_staged_step_are_deleted(spark):
    import time

    from recordferry.session import materialize

    def shuffles():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in files.split("\n") if "shuffle_" in name}

    before = shuffles()
    counts = materialize(spark.range(20_000).selectExpr("id % 1000 AS k").groupBy("k").count(), "counts")
    end = time.monotonic() + 20  # files go in the background
    while shuffles() - before and time.monotonic() < end:
        time.sleep(0.2)
    assert not shuffles() - before and counts.count() == 1000


def test_texts_of_a_staged_step_reach_python_in_small_batches(spark):
    import pyarrow as pa

    from recordferry.session import materialize

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    texts = spark.range(0, 2000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    found = [r.bytes for r in materialize(texts.mapInArrow(sizes, "bytes long"), "sizes").collect()]
    assert sum(found) >= 20_000_000 and max(found) < 6_000_000
