"""Structured Streaming versions of the audit and migration jobs.

* The contact audit and the import log are stateless per record: they go to
  the file sink, whose commit log gives exactly-once output across restarts.
* The normalized migration keeps "first record per account wins" across
  micro-batches with ``foreachBatch``. Each batch is computed against the stored
  subscriptions plus those that earlier batches inserted, and writes one folder
  per table and batch. A replayed batch overwrites its folders with the same
  rows.
* The wide migration upserts each batch into a subscription state of one folder
  per batch.

The client stream is read in scan order (files in order); the migration
semantics assume later files hold later ``src_ord`` values.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from recordferry.plans import audit, normalized, wide
from recordferry.plans.cleaning import DEFAULT_AS_OF
from recordferry.session import materialize, new_workspace, releases_staging
from recordferry.sources import schemas
from recordferry.sources.sinks import BatchedState, write_table
from recordferry.sources.tables import read_table, read_target, table_path

INSERTED_SCHEMA = T.StructType(
    [f for f in T.StructType([T.StructField("id", T.StringType()),
                              T.StructField("src_ord", T.LongType())]).fields]
    + [f for f in schemas.SUBSCRIPTION.fields if f.name != "id"]
    + [T.StructField("batch", T.LongType())])


REJECT_SCHEMA = "src_ord long, ClientName string, ServerLocation string"


def client_stream(spark: SparkSession, source_dir: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The client export read as a stream with its declared schema.

    The path is given as a glob so that an export that is one file, not a
    folder, is also accepted by the file stream source.
    """
    path = table_path(source_dir, "client")
    reader = spark.readStream.schema(schemas.CLIENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def start_contact_audit(clients: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append each batch's contact audit rows to per-report folders."""
    return (audit.failed_contact_checks(clients).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint_dir).partitionBy("report")
            .trigger(availableNow=True).start(out_dir))


def start_import_log(clients: DataFrame, out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Append each batch's import log rows."""
    return (normalized.import_log(clients).writeStream.format("parquet")
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True).start(out_dir))


class NormalizedBatchWriter:
    """``foreachBatch`` handler of the streaming normalized migration.

    Every table gets one folder per batch, which a replayed batch overwrites
    with the same rows. Only the ids of earlier batches' subscriptions are read.
    """

    def __init__(self, spark: SparkSession, dims: normalized.Dimensions, stored: DataFrame,
                 target_dir: str, reports_dir: str, allowed: Sequence[str] = ()):
        self.spark = spark
        self.dims = dims
        self.stored = stored.select("id")
        self.target_dir = target_dir.rstrip("/")
        self.reports_dir = reports_dir.rstrip("/")
        self.allowed = allowed

    @releases_staging
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        def write(rows: DataFrame, path: str) -> None:
            write_table(rows, f"{path}/batch={batch_id}", mode="overwrite")

        batch = materialize(normalized.keep_allowed(batch, self.allowed), "stream-batch")
        write(normalized.import_log(batch), f"{self.reports_dir}/import_log")
        write(normalized.client_rejects(batch, "ServerLocation"), f"{self.reports_dir}/client_rejects")
        earlier = (read_target(self.spark, f"{self.target_dir}/subscription", INSERTED_SCHEMA)
                   .where(F.col("batch") < batch_id).select("id"))
        subs, records = normalized.new_subscriptions(
            batch, self.stored.unionByName(earlier), self.dims, materialized=True)
        for name, rows in [("subscriber_detail", normalized.detail_rows(records)),
                           ("subscription_profile", normalized.profile_rows(records)),
                           ("subscription_installation", normalized.installation_rows(records)),
                           ("subscription", subs)]:
            write(rows, f"{self.target_dir}/{name}")


def run_normalized_stream(spark: SparkSession, source_dir: str, work_dir: str,
                          clients: DataFrame | None = None, allowed: Sequence[str] = ()) -> DataFrame:
    """Run the streaming normalized migration to the end of the available
    input; return every subscription it inserted, with its ``src_ord``. With
    ``allowed``, records of other server locations leave no trace."""
    clients = clients if clients is not None else client_stream(spark, source_dir)
    dims = normalized.Dimensions.from_source(
        spark, source_dir, plans=materialize(normalized.loaded_plans(spark, source_dir), "plans"))
    writer = NormalizedBatchWriter(spark, dims, read_table(spark, source_dir, "subscription"),
                                   f"{work_dir}/target", f"{work_dir}/reports", allowed)
    query = (clients.writeStream.foreachBatch(writer)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    return read_target(spark, f"{work_dir}/target/subscription", INSERTED_SCHEMA).drop("batch")


class WideBatchWriter:
    """``foreachBatch`` handler of the streaming wide migration."""

    def __init__(self, dims: wide.WideDimensions, state: BatchedState, as_of: dt.datetime):
        self.dims = dims
        self.state = state
        self.as_of = as_of

    @releases_staging
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.state.upsert(wide.latest_subscription_rows(batch, self.dims, self.as_of), batch_id)


def run_wide_stream(spark: SparkSession, source_dir: str, work_dir: str,
                    clients: DataFrame | None = None,
                    as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the streaming wide migration; return the final subscription state."""
    clients = clients if clients is not None else client_stream(spark, source_dir)
    dims = wide.WideDimensions.from_source(spark, source_dir)
    state = BatchedState(spark, f"{work_dir}/subscription", schemas.WIDE_SUBSCRIPTION, ["id"])
    query = (clients.writeStream.foreachBatch(WideBatchWriter(dims, state, as_of))
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    _run(query)
    return state.read()


# --- queries over a source folder ------------------------------------------------

def stream_contact_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contact audit of the client records read as a stream."""
    work = new_workspace(spark, "stream-contact-audit")
    _run(start_contact_audit(client_stream(spark, source_dir), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out").select("report", *audit.REPORT_COLUMNS)


def stream_import_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import log of the client records read as a stream."""
    work = new_workspace(spark, "stream-import-log")
    _run(start_import_log(client_stream(spark, source_dir), f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def stream_normalized_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions inserted by the streaming normalized migration."""
    return run_normalized_stream(spark, source_dir, new_workspace(spark, "stream-normalized"))


def stream_migration_allowed_servers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions and rejected records of a streaming normalized migration
    of two server locations."""
    work = new_workspace(spark, "stream-allowed")
    subs = run_normalized_stream(spark, source_dir, work, allowed=normalized.EXAMPLE_ALLOWED_SERVERS)
    rejects = read_target(spark, f"{work}/reports/client_rejects", REJECT_SCHEMA).select(
        F.lit("reject").alias("target"), "src_ord", F.col("ClientName").alias("name"),
        F.col("ServerLocation").alias("server_name"))
    inserted = subs.select(F.lit("subscription").alias("target"), "*")
    return inserted.unionByName(rejects, allowMissingColumns=True)


def stream_wide_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Final wide subscription state of the streaming wide migration."""
    return run_wide_stream(spark, source_dir, new_workspace(spark, "stream-wide"))
