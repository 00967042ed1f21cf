"""Recorded answers of the two sources, read as the pull and the crawl would have read them.

A recording holds every response with its body. It may hold more than a run asks for, such as
attempts after a final answer or pages after an empty one; those are left out here, so that
landing a recording gives what the run itself would have landed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabstack.operators import crawl
from slabstack.sources.schemas import LISTING_ITEM_FIELDS, RAW_CATALOG_CARD, SEARCH_RESULT

CARD_FIELDS = RAW_CATALOG_CARD[1:]  # the JSON objects carry no source_file
CATALOG_PAGE = f"struct<data: array<{CARD_FIELDS.simpleString()}>, totalCount: int>"


def settled_pages(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per page of ``keys``: the answer that ended its attempts.

    The first of at most five attempts that is a readable 200 or a status not worth retrying
    ends a page. A 200 whose body is not JSON, as when it was cut short, counts as a network
    error. ``body`` is null for a page that failed. ``fetched_at`` is the time of the answer.
    """
    status = F.col("status")
    readable = F.coalesce(status == 200, F.lit(False)) & F.try_parse_json("body").isNotNull()
    refused = status.isNotNull() & (status != 200) & ~status.isin(*crawl.RETRYABLE)
    final = F.when(readable | refused, F.struct(
        "attempt", "fetched_at", "response_id", F.when(readable, F.col("body")).alias("body")))
    return (responses.where(F.col("attempt") <= crawl.MAX_ATTEMPTS)
            .groupBy(*keys, "page").agg(F.min(final).alias("answer"))
            .select(*keys, "page", "answer.fetched_at", "answer.body"))


def _is_object(body: F.Column) -> F.Column:
    return F.coalesce(F.try_parse_json(body).isNotNull() & F.ltrim(body).startswith("{"), F.lit(False))


def taken_responses(recorded: DataFrame) -> DataFrame:
    """The responses that a catalogue pull gets when it asks for each page until it has an answer.

    A page is asked for at most five times. A JSON object with status 200 answers it, and a
    status not worth retrying ends it. ``card_count`` is the number of cards in an answer and
    null in any other response; ``request`` counts a page's requests from 1.
    """
    status = F.col("status")
    page = Window.partitionBy("run_id", "mode", "page")
    cards = F.greatest(F.size(F.from_json("body", "struct<data: array<string>>")["data"]), F.lit(0))
    answered = F.coalesce(status == 200, F.lit(False)) & _is_object(F.col("body"))
    refused = F.coalesce((status != 200) & ~status.isin(*crawl.RETRYABLE), F.lit(False))
    return (recorded.withColumn("request", F.row_number().over(page.orderBy("attempt", "response_id")))
            .where(F.col("request") <= crawl.MAX_ATTEMPTS)
            .withColumn("card_count", F.when(answered, F.coalesce(cards, F.lit(0))))
            .withColumn("_last", F.min(F.when(answered | refused, F.col("request"))).over(page))
            .where(F.col("_last").isNull() | (F.col("request") <= F.col("_last"))).drop("_last"))


def requested_pages(taken: DataFrame) -> DataFrame:
    """Per page asked for: number of requests, last status and cards (null if it failed)."""
    return taken.groupBy("run_id", "mode", "page").agg(
        F.count(F.lit(1)).cast("int").alias("request_count"),
        F.max(F.struct("request", "status"))["status"].alias("status"),
        F.max("card_count").alias("card_count"))


def pulled_catalog_pages(responses: DataFrame) -> DataFrame:
    """Pages that each catalogue pull asked for, with their cards after the backfill.

    A pull walks its pages up to the first answer without cards, passing over failed ones; the
    backfill asks once more for the pages that failed. ``cards`` is null for a page that
    failed in both.
    """
    run = ["run_id", "ingestion_date"]
    cards = F.coalesce(F.from_json("body", CATALOG_PAGE)["data"], F.array())
    pages = settled_pages(responses, [*run, "mode"]).select(
        *run, "mode", "page", F.when(F.col("body").isNotNull(), cards).alias("cards"))
    full, backfill = (pages.where(F.col("mode") == mode).drop("mode") for mode in ("full", "backfill"))
    ends = full.where(F.size("cards") == 0).groupBy(*run).agg(F.min("page").alias("end"))
    asked = full.join(ends, run, "left").where(F.col("end").isNull() | (F.col("page") < F.col("end")))
    again = backfill.withColumnRenamed("cards", "recovered")
    return asked.join(again, [*run, "page"], "left").select(*run, "page", F.coalesce("cards", "recovered").alias("cards"))


def landed_cards(pages: DataFrame) -> DataFrame:
    """The raw card records of pulled pages, with the day of their pull."""
    return pages.select("ingestion_date", F.explode("cards").alias("card")).select("ingestion_date", "card.*")


def still_failing(pages: DataFrame) -> DataFrame:
    """The ledger of pulled pages: per pull, the sorted pages that never arrived."""
    return (pages.where(F.col("cards").isNull()).groupBy("run_id")
            .agg(F.array_sort(F.collect_set("page")).alias("failed_pages"))
            .select(F.lit("catalog").alias("source"), "run_id", "failed_pages"))


def search_pages(responses: DataFrame) -> DataFrame:
    """The settled pages of each listing search; ``items`` is null for a page that failed."""
    items = F.coalesce(F.from_json("body", SEARCH_RESULT)["itemSummaries"], F.array())
    return settled_pages(responses, ["run_id", "price_date", "ingestion_date", "query"]).select(
        "run_id", "price_date", "ingestion_date", F.col("query").alias("card_id"), "page", "fetched_at",
        F.when(F.col("body").isNotNull(), items).alias("items"))


def merged_searches(pages: DataFrame) -> DataFrame:
    """Per search of :func:`search_pages`: pages used, items taken and whether it completed."""
    log = pages.select(
        F.lit("listings").alias("source"), "run_id", F.col("card_id").alias("query"), "page",
        F.lit(1).alias("attempt"), F.when(F.col("items").isNotNull(), 200).alias("status"),
        F.size("items").alias("item_count"), "fetched_at", F.lit(0).alias("fetch_id"))
    return crawl.merge_result_pages(log).withColumnRenamed("query", "card_id")


def landed_listings(pages: DataFrame, merged: DataFrame) -> DataFrame:
    """Raw listing rows of every complete search: the items of the pages that it used."""
    place = F.col("page") * crawl.PAGE_SIZE + F.col("pos")
    return (pages.join(merged.where("complete"), ["run_id", "card_id"])
            .select("card_id", "price_date", "ingestion_date", "page", "item_total", F.posexplode("items").alias("pos", "item"),
                    F.col("fetched_at").alias("landed_at"))
            .where((F.col("pos") < crawl.PAGE_SIZE) & (place < F.col("item_total")))
            .select("card_id", "price_date", "ingestion_date",
                    *[F.col(f"item.{name}").alias(name) for name, _ in LISTING_ITEM_FIELDS], "landed_at"))
