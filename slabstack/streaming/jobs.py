"""Structured Streaming versions of the staging and summary jobs.

Sources are folders of landed Parquet files read with ``readStream``; every query keeps a
checkpoint, so a stopped run restarts where it left off.

* :func:`stage_listings_stream`, :func:`stage_catalog_stream` - stateless: each landed row
  is screened, scored or staged on arrival and appended through Spark's file sink, which
  commits each micro-batch exactly once. No watermark is set, so rows landing days late
  are staged like any other.
* :func:`market_summary_stream` - each micro-batch appends its confident listings to a
  snapshot table under its own batch folder (a replayed batch overwrites only itself),
  then republishes the summary for the cards the batch touched.
* :func:`crawl_outcomes_stream` - a streaming aggregation keeps each page's final attempt
  in the state store; each micro-batch republishes the per-run outcome counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slabstack.operators import catalog, crawl, listings, market
from slabstack.operators.stats import null_safe_join
from slabstack.session import checkpoint_dir
from slabstack.sources import lake as sinks
from slabstack.sources.schemas import (
    CATALOG_QUARANTINE,
    EBAY_LISTINGS,
    MARKET_SNAPSHOT,
    MARKET_SUMMARY,
    PAGE_FETCH,
    RAW_CATALOG_CARD,
    RAW_LISTING_ITEM,
    TCG_CARD_PRICES,
    TCG_CARDS,
)

SCREENED_LISTINGS = "ebay_listings_screened"
# Hash buckets of card_id that partition the streamed snapshot and summary.
SUMMARY_BUCKETS = 64


def _source(spark: SparkSession, landing: str, schema, files_per_batch: int) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("recursiveFileLookup", "true")
            .parquet(landing))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()):
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(path)


def stage_listings_stream(spark: SparkSession, landing: str, cards: DataFrame, out: str,
                          files_per_batch: int = 1) -> DataFrame:
    """Stage landed listing files as they arrive; returns the staged table.

    One query scores each landed row of a known card once and writes it once, to
    ``<out>/ebay_listings_screened``. That table is partitioned by whether the row is screened
    out and by crawl: the part that is not screened out is the staged table, and both together
    give :func:`stream_screening_counts`. The checkpoint lives under ``<out>/_checkpoints``.
    """
    rows = _source(spark, landing, RAW_LISTING_ITEM, files_per_batch)
    scored = (listings.score(listings.known_card_rows(rows, cards), keep=("is_non_card",))
              .withColumnRenamed("is_non_card", "screened_out"))
    _run(_file_sink(scored, f"{out}/{SCREENED_LISTINGS}", f"{out}/_checkpoints/{SCREENED_LISTINGS}",
                    ("screened_out", *EBAY_LISTINGS.partition_by)))
    return _streamed_listings(spark, out).where(~F.col("screened_out")).select(*EBAY_LISTINGS.columns)


def _streamed_listings(spark: SparkSession, out: str) -> DataFrame:
    schema = StructType([*EBAY_LISTINGS.schema]).add("screened_out", "boolean")
    return spark.read.schema(schema).parquet(f"{out}/{SCREENED_LISTINGS}")


def stream_screening_counts(spark: SparkSession, out: str) -> DataFrame:
    """Kept and screened-out rows per crawl, summed over the streamed batches."""
    return _streamed_listings(spark, out).groupBy(*listings.CRAWL).agg(
        F.count_if(~F.col("screened_out")).alias("kept_count"), F.count_if("screened_out").alias("dropped_count"))


def stage_catalog_stream(spark: SparkSession, landing: str, out: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Stage landed catalogue files in any arrival order; returns the staged card table.

    Three exactly-once file sinks write ``tcg_cards``, ``tcg_card_prices`` and the
    quarantine under ``out``.
    """
    raw = _source(spark, landing, RAW_CATALOG_CARD, files_per_batch)
    outputs = [
        (catalog.stage_cards(raw), TCG_CARDS),
        (catalog.stage_prices(raw), TCG_CARD_PRICES),
        (catalog.quarantine_cards(raw), CATALOG_QUARANTINE),
    ]
    started = [_file_sink(df, f"{out}/{c.name}", f"{out}/_checkpoints/{c.name}", c.partition_by)
               for df, c in outputs]
    for q in started:
        _run(q)
    return spark.read.schema(TCG_CARDS.schema).parquet(f"{out}/{TCG_CARDS.name}").select(*TCG_CARDS.columns)


def _bucket(card_id: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(card_id), F.lit(SUMMARY_BUCKETS)).cast("int")


def market_summary_stream(spark: SparkSession, landing: str, cards: DataFrame,
                          leaderboard: DataFrame, out: str, files_per_batch: int = 1) -> DataFrame:
    """Keep the US-dollar market summary current as listing files land; returns it.

    Snapshot rows and the summary are both partitioned by a hash bucket of ``card_id``.
    Per micro-batch: stage and score the batch and write its confident rows to
    ``<out>/snapshot/batch=<id>/bucket=<b>`` (a replayed batch overwrites only itself);
    then, for the buckets the batch touched only, read their snapshot rows (partition
    pruning skips every other bucket), recompute their summary and overwrite just those
    summary partitions. Work per batch grows with the cards it touched, not with the
    whole stream so far.
    """
    snapshot_path = f"{out}/snapshot"
    summary_path = f"{out}/summary"
    latest_week = leaderboard.agg(F.max("price_date").alias("price_date"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        snap = (listings.market_snapshot_history(listings.stage_listings(batch, cards))
                .withColumn("bucket", _bucket(F.col("card_id"))))
        snap.write.mode("overwrite").partitionBy("bucket").parquet(f"{snapshot_path}/batch={batch_id:09d}")
        written = spark.read.parquet(f"{snapshot_path}/batch={batch_id:09d}")
        touched = [r[0] for r in written.select("bucket").distinct().collect()]  # at most SUMMARY_BUCKETS
        if not touched:
            return
        # batches past this one can only be leftovers of an interrupted run: ignore them
        rows = (spark.read.parquet(snapshot_path)
                .where(F.col("bucket").isin(touched) & (F.col("batch") <= batch_id))
                .select(*MARKET_SNAPSHOT.columns))
        fresh = market.market_summary(rows, latest_week).withColumn("bucket", _bucket(F.col("card_id")))
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(summary_path))

    rows = _source(spark, landing, RAW_LISTING_ITEM, files_per_batch)
    query = (rows.writeStream.foreachBatch(publish)
             .option("checkpointLocation", f"{out}/_checkpoints/summary")
             .trigger(availableNow=True).start())
    _run(query)
    if not sinks.exists(spark, summary_path):
        return spark.createDataFrame([], MARKET_SUMMARY.schema)
    return spark.read.parquet(summary_path).select(*MARKET_SUMMARY.columns)


def crawl_outcomes_stream(spark: SparkSession, landing: str, out: str,
                          files_per_batch: int = 1, watermark: str | None = None) -> DataFrame:
    """Track listing-crawl outcomes as fetch-log files land; returns the latest counts.

    The final attempt of every listing page is streaming state (``max`` of a struct per
    page, so late or repeated attempts update it). Each micro-batch merges its updated
    pages into ``<out>/pages``, partitioned by run, overwriting only the runs it touched;
    the outcome counts are the page walk of that table.
    """
    pages_path = f"{out}/pages"
    fetches = _source(spark, landing, PAGE_FETCH, files_per_batch)
    if watermark is not None:
        # lets the state store forget pages once attempts older than this can no longer land
        fetches = fetches.withWatermark("fetched_at", watermark)
    finals = (fetches.where(F.col("source") == "listings")
              .groupBy("run_id", "query", "page")
              .agg(F.max(F.struct("attempt", "fetched_at", "fetch_id", "status", "item_count")).alias("f")))

    def publish(updated: DataFrame, batch_id: int) -> None:
        runs = [r[0] for r in updated.select("run_id").distinct().collect()]  # runs live this batch
        if not runs:
            return
        merged = updated
        if sinks.exists(spark, pages_path):
            old = spark.read.parquet(pages_path).where(F.col("run_id").isin(runs))
            kept = null_safe_join(old, updated, ["run_id", "query", "page"], "left_anti")
            merged = kept.unionByName(updated)
        merged = merged.checkpoint(eager=True)          # the overwrite below reads these runs
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(pages_path))

    checkpoint_dir(spark)
    query = (finals.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", f"{out}/_checkpoints/pages")
             .trigger(availableNow=True).start())
    _run(query)
    if not sinks.exists(spark, pages_path):
        return spark.createDataFrame([], "run_id string, passed_count bigint, failed_count bigint")
    state = spark.read.parquet(pages_path)
    attempts = state.select("run_id", "query", "page", F.col("f.attempt").alias("attempt"),
                            F.col("f.fetched_at").alias("fetched_at"), F.col("f.fetch_id").alias("fetch_id"),
                            F.col("f.status").alias("status"), F.col("f.item_count").alias("item_count"),
                            F.lit("listings").alias("source"))
    return crawl.crawl_outcomes(crawl.merge_result_pages(attempts))
