"""Pull jobs: the catalogue pull with backfill rounds, and the marketplace listing crawl.

``ingest_catalog`` and ``crawl_listings`` take a ``fetch(key, page) -> (status, payload_json)`` function, the caller's HTTP
client, and run it on the executors through
:func:`~slabstack.operators.crawl.fetch_pages` with the retry policy. Fetch results are
written to the lake before anything reads them twice, because Spark may rerun a task
after an executor is lost and a rerun would fetch again. What is written is never asked for
again: a pull that is started again under its run id goes on where it stopped. The ``recorded`` jobs land responses that were saved
with their bodies, and ``weekly_run`` builds every table from them.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slabstack.operators import crawl, responses
from slabstack.operators.responses import CATALOG_PAGE
from slabstack.plans import jobs
from slabstack.sources import lake as sinks
from slabstack.sources import raw
from slabstack.sources.lake import Lake
from slabstack.sources.schemas import FAILED_PAGE_LEDGER, SEARCH_RESULT

CATALOG_PAGE_SIZE = 50
BACKFILL_ROUNDS = 2
WAVE_PAGES = 10  # requested at once beyond the total that the catalogue states
MOST_PAGES = 200  # requested at once at most, so that a pull which stops loses little


def back_off(attempt: int) -> None:
    """Wait five seconds more after each failed attempt."""
    time.sleep(5 * attempt)


def _fetch_and_keep(spark: SparkSession, requests: DataFrame, fetch, path: str,
                    partitions: int | None, wait=None) -> DataFrame:
    """The answers to ``requests``, from ``path`` if an earlier run has them already."""
    if not sinks.exists(spark, f"{path}/_SUCCESS"):
        crawl.fetch_pages(requests, fetch, partitions, wait=wait or back_off).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _walk_catalog(spark: SparkSession, fetch, run_id: str, root: str, page_size: int,
                  partitions: int | None, wait) -> DataFrame:
    """Fetch pages from 1 up to the first that answers without cards, and keep the answers.

    The total that page 1 states sizes the first wave of requests. It may be outdated, so waves
    of ``WAVE_PAGES`` follow until one holds an empty page, or answers nothing at all.
    """
    answers, start, size = None, 1, 1
    while True:
        wanted = spark.range(start, start + size).select(F.lit(run_id).alias("key"), F.col("id").cast("int").alias("page"))
        wave = _fetch_and_keep(spark, wanted, fetch, f"{root}/pages-{start}", partitions, wait)
        answers = wave if answers is None else answers.unionByName(wave)
        ok = F.coalesce(F.col("status") == 200, F.lit(False))
        page = F.from_json("payload", CATALOG_PAGE)
        seen = wave.where(ok).agg(F.count(F.lit(1)).alias("answered"), F.max(page["totalCount"]).alias("total"), F.min(
            F.when(F.coalesce(F.size(page["data"]), F.lit(0)) <= 0, F.col("page"))).alias("end")).first()
        if seen.end is not None:
            return answers.where(F.col("page") < seen.end)
        if not seen.answered:
            if start == 1:
                raise RuntimeError(f"catalogue pull {run_id}: page 1 failed; cannot size the pull")
            return answers.where(F.col("page") < start)
        start += size
        size = min(MOST_PAGES, max(WAVE_PAGES, math.ceil((seen.total or 0) / page_size) + 2 - start))


def ingest_catalog(spark: SparkSession, fetch, lake: Lake, run_id: str, ingestion_date: str,
                   pages: int | None = None, page_size: int = CATALOG_PAGE_SIZE,
                   backfill_rounds: int = BACKFILL_ROUNDS, partitions: int | None = None,
                   wait=None) -> DataFrame:
    """Pull every catalogue page, land its cards, and backfill failed pages.

    Without ``pages`` the pull ends at the first page without cards. Cards of each
    successful page land as JSON Lines under
    ``raw/catalog/cards/ingestion_date=<d>/<round>/``, readable by
    :func:`~slabstack.sources.raw.read_catalog_json_lines`. The failed-page ledger is
    written after the full round and replaced after each backfill round, which retries
    only the pages still failing and keeps the pull's run id; other runs' records stay.
    ``wait(attempt)`` runs between attempts at a page, by default :func:`back_off`. A pull that
    stopped goes on from its stored answers when it is started again. Returns the
    final ledger (no row when every page arrived).
    """
    root = f"{lake.root.rstrip('/')}/ingestion/catalog/{run_id}"
    cards_root = f"{lake.root.rstrip('/')}/raw/catalog/cards/ingestion_date={ingestion_date}"
    wanted = None if pages is None else spark.range(1, pages + 1).select(
        F.lit(run_id).alias("key"), F.col("id").cast("int").alias("page"))
    for round_no in range(backfill_rounds + 1):
        label = "full" if round_no == 0 else f"backfill-{round_no}"
        results = _walk_catalog(spark, fetch, run_id, root, page_size, partitions, wait) if wanted is None \
            else _fetch_and_keep(spark, wanted, fetch, f"{root}/{label}", partitions, wait)
        cards = (results.where(F.col("status") == 200)
                 .select(F.explode(F.from_json("payload", CATALOG_PAGE)["data"]).alias("c"))
                 .select("c.*"))
        cards.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{cards_root}/{label}")
        failed = results.where(~F.coalesce(F.col("status") == 200, F.lit(False)))
        ledger = (failed.groupBy(F.col("key").alias("run_id"))
                  .agg(F.array_sort(F.collect_set("page")).alias("failed_pages"))
                  .select(F.lit("catalog").alias("source"), "run_id", "failed_pages"))
        _replace_ledger(spark, lake, ledger, [run_id])
        wanted = failed.select("key", "page")
        if wanted.limit(1).count() == 0:
            break
    return _ledger(spark, lake).where(F.col("run_id") == run_id)


def _ledger(spark: SparkSession, lake: Lake) -> DataFrame:
    return sinks.read_versioned(spark, lake.path(FAILED_PAGE_LEDGER), FAILED_PAGE_LEDGER.schema)


def _replace_ledger(spark: SparkSession, lake: Lake, ledger: DataFrame, runs: list[str]) -> None:
    """Replace the ledger records of ``runs``; those of other runs stay."""
    others = _ledger(spark, lake).where(~F.col("run_id").isin(runs))
    sinks.overwrite_table(spark, others.unionByName(ledger), lake.path(FAILED_PAGE_LEDGER))


def land_recorded_pulls(spark: SparkSession, recorded: DataFrame, lake: Lake) -> DataFrame:
    """Land the cards of recorded catalogue pulls and their ledger, as the pulls would have.

    Returns the landed records, each with the path of its file, which names the pull's day. A
    repeat replaces the files of the same days.
    """
    kept = f"{lake.root.rstrip('/')}/ingestion/catalog/recorded"
    responses.pulled_catalog_pages(recorded).write.mode("overwrite").parquet(kept)
    pages = spark.read.parquet(kept)
    runs = [row.run_id for row in pages.select("run_id").distinct().collect()]  # one per pull
    _replace_ledger(spark, lake, responses.still_failing(pages), runs)
    landed = f"{lake.root.rstrip('/')}/raw/catalog/cards"
    sinks.write_json_lines(responses.landed_cards(pages), landed, ["ingestion_date"])
    return raw.read_catalog_json_lines(spark, landed)


def _open_pages(recorded: DataFrame, stored: DataFrame) -> DataFrame:
    """Recorded responses of the pages that each pull has yet to ask for.

    Pages are walked up to the first that answers without cards. Once no such page is left in
    any pull, those that failed are asked for again in mode ``backfill``.
    """
    done = responses.requested_pages(stored)
    walked = done.where("mode = 'full'")
    ends = walked.groupBy("run_id").agg(F.max("page").alias("_walked"),
                                        F.min(F.when(F.col("card_count") == 0, F.col("page"))).alias("_end"))
    pages = recorded.join(ends, "run_id", "left")
    full = pages.where("mode = 'full' AND _end IS NULL AND page > coalesce(_walked, 0)")
    if full.limit(1).count():
        return full.select(*recorded.columns)
    settled = walked.where("card_count IS NOT NULL").select("run_id", "page").unionByName(
        done.where("mode = 'backfill'").select("run_id", "page"))
    return (pages.where("mode = 'backfill' AND (_end IS NULL OR page < _end)")
            .join(settled, ["run_id", "page"], "left_anti").select(*recorded.columns))


def pull_recorded_catalog(spark: SparkSession, recorded: DataFrame, lake: Lake,
                          pages_at_once: int = MOST_PAGES, steps: int | None = None) -> DataFrame:
    """Pull the catalogue from recorded responses, storing them step by step.

    Each step asks for the next ``pages_at_once`` pages of every pull and stores the responses
    in one commit. Where a pull stands follows from what is stored, so after a stop, such as
    that after ``steps`` steps, another call goes on and asks for no stored page again. The
    last step is followed by landing the cards and the ledger of pages still failing.
    Returns the requests so far by run, mode and page.
    """
    root = f"{lake.root.rstrip('/')}/ingestion/catalog/responses"
    schema = responses.taken_responses(recorded).schema
    step = 0
    while True:
        stored = sinks.read_table(spark, root, schema)
        if steps is not None and step == steps:
            return responses.requested_pages(stored)
        wanted = _open_pages(recorded, stored)
        first = wanted.groupBy("run_id").agg(F.min("page").alias("_first"))
        taken = responses.taken_responses(
            wanted.join(first, "run_id").where(F.col("page") < F.col("_first") + pages_at_once).drop("_first"))
        ends = taken.where("mode = 'full' AND card_count = 0").groupBy("run_id").agg(F.min("page").alias("_end"))
        count = Observation()
        (taken.join(ends, "run_id", "left").where("_end IS NULL OR page <= _end").drop("_end")
         .observe(count, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(root))
        if not count.get["rows"]:
            break
        step += 1
    land_recorded_pulls(spark, stored, lake)
    return responses.requested_pages(stored)


def land_recorded_crawls(spark: SparkSession, recorded: DataFrame, lake: Lake) -> DataFrame:
    """Land the items of every complete search of recorded listing crawls; returns them."""
    kept = f"{lake.root.rstrip('/')}/ingestion/listings/recorded"
    responses.search_pages(recorded).write.mode("overwrite").parquet(kept)
    pages = spark.read.parquet(kept)
    landed = f"{lake.root.rstrip('/')}/raw/listings"
    sinks.write_json_lines(responses.landed_listings(pages, responses.merged_searches(pages)), landed,
                           ["price_date", "ingestion_date"])
    return raw.read_listing_json_lines(spark, landed)


def weekly_run(spark: SparkSession, catalog_responses: DataFrame, search_responses: DataFrame,
               lake: Lake) -> DataFrame:
    """The whole weekly job from recorded responses: land both sources, build every table.

    Failed pages and searches land nothing and stop nothing. Returns the market summary; a
    repeat over the same responses leaves every table as it is.
    """
    jobs.full_catalog_build(spark, land_recorded_pulls(spark, catalog_responses, lake), lake)
    jobs.stage_listing_crawls(spark, land_recorded_crawls(spark, search_responses, lake), lake)
    jobs.write_snapshots(spark, lake)
    return jobs.rebuild_summary(spark, lake)


def crawl_listings(spark: SparkSession, fetch, lake: Lake, plan: DataFrame, price_date: str,
                   ingestion_date: str, partitions: int | None = None, wait=None) -> DataFrame:
    """Fetch the planned search pages, merge them by the stop rules, land the results.

    ``plan`` is :func:`~slabstack.operators.crawl.plan_listing_searches` output; ``fetch``
    gets ``(card_id, page)``. Items of the pages a search used land as JSON Lines with
    ``card_id`` as a field under ``price_date=<d>/ingestion_date=<d>``; a search with a
    failed page before its stop page lands nothing. Returns per card: pages used, items
    kept and whether the search completed.
    """
    run = f"{lake.root.rstrip('/')}/ingestion/listings/{price_date}_{ingestion_date}"
    requests = plan.select(F.col("card_id").alias("key"), "page")
    results = _fetch_and_keep(spark, requests, fetch, f"{run}/pages", partitions, wait)
    parsed = results.withColumn("items", F.from_json("payload", SEARCH_RESULT)["itemSummaries"])
    log = parsed.select(
        F.lit("listings").alias("source"), F.lit(f"{price_date}_{ingestion_date}").alias("run_id"),
        F.lit("full").alias("mode"), F.col("key").alias("query"), "page", "attempts",
        F.col("attempts").alias("attempt"), "status", F.size("items").alias("item_count"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(0).cast("long").alias("fetch_id"))
    merged = crawl.merge_result_pages(log).withColumnRenamed("query", "card_id")
    used = (parsed.join(merged.where("complete"), parsed.key == merged.card_id)
            .where(F.col("page") < F.col("pages_used"))
            .select("card_id", "page", F.posexplode("items").alias("pos", "item")))
    taken = (used.withColumn("rank", F.col("page") * crawl.PAGE_SIZE + F.col("pos"))
             .join(merged.select("card_id", "item_total"), "card_id")
             .where((F.col("pos") < crawl.PAGE_SIZE) & (F.col("rank") < F.col("item_total"))))
    rows = taken.select("card_id", F.lit(price_date).cast("date").alias("price_date"),
                        F.lit(ingestion_date).cast("date").alias("ingestion_date"), "item.*",
                        F.current_timestamp().cast("timestamp_ntz").alias("landed_at"))
    sinks.write_json_lines(rows, f"{lake.root.rstrip('/')}/raw/listings", ["price_date", "ingestion_date"])
    return merged.select("card_id", "pages_used", "item_total", "complete")
