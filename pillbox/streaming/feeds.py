"""Structured Streaming jobs: page ingest, product upsert and crawl progress.

All three read a folder of Parquet files as a stream (new files become new
micro-batches), keep their state in a checkpoint under the shared folder,
and write each micro-batch into a folder named by its batch id. A replayed
batch after a failure overwrites its own folder, so output is exactly once
even though ``foreachBatch`` is at-least-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pillbox.operators.clean import reject_reason
from pillbox.operators.order import CARD_LATEST
from pillbox.operators.upsert import card_as_product
from pillbox.sources import pages as P
from pillbox.sources.tables import CRAWL_PROGRESS, LISTING_RECORDS, SHOP_PAGES


def read_stream(spark: SparkSession, folder: str, schema: str, file_glob: str | None = None,
                files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A table may be one file or a folder of part files. Only a pattern may name a single
    # file, so the name's last letter is written as a set of one.
    return reader.parquet(f"{folder}/{file_glob[:-1]}[{file_glob[-1]}]" if file_glob else folder)


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session names a provider.

    The de-duplication state holds one key per fetch ever seen (late fetches
    are accepted, so no watermark can expire it), which outgrows executor
    heap on a large feed; RocksDB keeps it on local disk, snapshotted to the
    checkpoint."""
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    if spark.conf.get(STATE_STORE_KEY, default) == default:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def _run(query_builder, checkpoint: str, available_now: bool = True):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------- page ingest

def ingest_pages(spark: SparkSession, source: str, out: str, file_glob: str | None = None,
                 files_per_batch: int | None = None) -> None:
    """Stream the page feed into ``out/pages`` (accepted fetches) and
    ``out/failed`` (failed fetches with their status), each fetch once.

    Re-delivered fetches are dropped by a streaming de-duplication on
    fetch_id whose state lives in the checkpoint. No watermark is set: a
    fetch arriving days late is still accepted, and its copies are still
    recognised.
    """
    use_rocksdb_state(spark)
    stream = read_stream(spark, source, SHOP_PAGES, file_glob, files_per_batch)
    distinct = stream.select("fetch_id", "url", "fetched_at", "status", "content_type").dropDuplicates(["fetch_id"])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ok = batch.where(F.col("status") < 400).select(
            "fetch_id", "url", "fetched_at", "status",
            P.content_type(F.col("content_type")).alias("content_type"),
            P.page_kind(F.col("url"), F.col("content_type")).alias("kind"))
        ok.write.mode("overwrite").parquet(f"{out}/pages/batch_id={batch_id}")
        batch.where(F.col("status") >= 400).select("fetch_id", "url", "fetched_at", "status") \
            .write.mode("overwrite").parquet(f"{out}/failed/batch_id={batch_id}")

    _run(distinct.writeStream.foreachBatch(write_batch), f"{out}/_checkpoint/pages")


def ingested_pages(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/pages").drop("batch_id")


# ---------------------------------------------------------------- product upsert

LISTING_RECORDS_COLUMNS = [c.strip().split(" ")[0] for c in LISTING_RECORDS.split(",")]
PRODUCT_STREAM_COLUMNS = ("url", "name", "slug", "image_url", "price_current", "price_original",
                          "discount_percentage", "in_stock", "prescription_required", "brand",
                          "category_url", "fetched_at")


def upsert_products(spark: SparkSession, source: str, out: str, file_glob: str | None = None,
                    files_per_batch: int | None = None) -> None:
    """Stream listing cards into a product table with one row per URL.

    Cards without a URL or name go to ``out/rejected`` with their reason (a
    file sink, exactly once). Valid cards feed a streaming aggregation that
    keeps, per URL, the latest card by (fetched_at, category_ord, page_no,
    selector_rank, pos, record_id); the state holds one row per product, and
    each batch writes all of it, so ``out/products/batch_id=N`` is the whole
    product table after batch N, also after a restart. Re-delivered cards are
    identical, so they cannot change a winner. A late card loses to a card fetched later.
    """
    use_rocksdb_state(spark)
    stream = read_stream(spark, source, LISTING_RECORDS, file_glob, files_per_batch)
    tagged = reject_reason(stream)
    rejects = tagged.where(~F.col("valid")).drop("valid")
    _run(rejects.writeStream.format("parquet").option("path", f"{out}/rejected"),
         f"{out}/_checkpoint/rejected")

    valid = tagged.where(F.col("valid")).drop("valid", "reason")
    payload = F.struct(*[F.col(c) for c in LISTING_RECORDS_COLUMNS])
    latest = valid.groupBy("url").agg(F.max_by(payload, F.struct(*CARD_LATEST)).alias("card"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = card_as_product(batch.select("card.*")).select(*PRODUCT_STREAM_COLUMNS)
        rows.write.mode("overwrite").parquet(f"{out}/products/batch_id={batch_id}")

    _run(latest.writeStream.outputMode("complete").foreachBatch(write_batch), f"{out}/_checkpoint/products")


def current_products(spark: SparkSession, out: str) -> DataFrame:
    """The product table after the latest batch."""
    snapshots = spark.read.parquet(f"{out}/products")
    latest = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == latest).drop("batch_id")


# ---------------------------------------------------------------- crawl progress

def track_progress(spark: SparkSession, source: str, out: str, file_glob: str | None = None,
                   files_per_batch: int | None = None) -> None:
    """Running count of distinct processed fetches and latest finish time per
    crawl stage. A fetch processed twice counts once (streaming
    de-duplication on stage and fetch); the per-stage counts are streaming
    aggregation state, so they survive a restart from the checkpoint."""
    use_rocksdb_state(spark)
    stream = read_stream(spark, source, CRAWL_PROGRESS, file_glob, files_per_batch)
    firsts = stream.groupBy("stage", "fetch_id").agg(F.max("finished_at").alias("finished_at"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/stage_fetches/batch_id={batch_id}")

    _run(firsts.writeStream.outputMode("update").foreachBatch(write_batch), f"{out}/_checkpoint/progress")


def progress_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per stage: distinct fetches processed and the latest finish time, from
    the latest state of every (stage, fetch) pair."""
    pairs = spark.read.parquet(f"{out}/stage_fetches")
    latest = pairs.groupBy("stage", "fetch_id").agg(F.max("finished_at").alias("finished_at"))
    return latest.groupBy("stage").agg(F.count("*").alias("pages"),
                                       F.max("finished_at").alias("last_finished_at"))
