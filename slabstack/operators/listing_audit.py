"""Audits of the listing crawls: persistence, churn, shared listings, price drops, late rows,
screening, coverage and approximate counts.

Nothing here pairs every listing of a group with every other: shared listings become a
star of edges to the group's smallest card, and groups are the connected components of
those edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabstack.functions import text
from slabstack.operators.components import connected_components
from slabstack.operators.listings import CONFIDENT_TIERS, CRAWL, listing_rows
from slabstack.operators.stats import broadcast_if_small

TOP_K = 20


def listing_persistence(staged: DataFrame) -> DataFrame:
    """Per card and listing: first and last crawl seen, crawls, price range, last price."""
    rows = staged.where(F.col("listing_id").isNotNull())
    per_day = rows.groupBy("card_id", "listing_id", "ingestion_date").agg(
        F.min("price_value").alias("_day_min"), F.max("price_value").alias("_day_max"))
    return per_day.groupBy("card_id", "listing_id").agg(
        F.min("ingestion_date").alias("first_seen"),
        F.max("ingestion_date").alias("last_seen"),
        F.count(F.lit(1)).alias("crawl_count"),
        F.min("_day_min").alias("min_price"),
        F.max("_day_max").alias("max_price"),
        F.max(F.struct("ingestion_date", "_day_min"))["_day_min"].alias("last_price"))


def _crawl_order(staged: DataFrame) -> DataFrame:
    """Distinct crawls ordered by crawl day then week, each with the crawl after it."""
    crawls = staged.select(*CRAWL).distinct()
    w = Window.orderBy("ingestion_date", "price_date")
    return crawls.select(*CRAWL, F.lead(F.struct(*CRAWL)).over(w).alias("_next"))


def new_and_ended_listings(staged: DataFrame) -> DataFrame:
    """Per card and crawl (after the first): listings new, ended and continuing since the
    crawl before."""
    seen = staged.where(F.col("listing_id").isNotNull()).select(
        *CRAWL, "card_id", "listing_id").distinct()
    order = broadcast_if_small(_crawl_order(staged))
    # every sighting counts in its own crawl (as "now") and in the next crawl (as "before")
    now = seen.select(*CRAWL, "card_id", "listing_id", F.lit(1).alias("_now"), F.lit(0).alias("_before"))
    before = (seen.join(order, list(CRAWL)).where(F.col("_next").isNotNull())
              .select(F.col("_next.price_date").alias("price_date"),
                      F.col("_next.ingestion_date").alias("ingestion_date"),
                      "card_id", "listing_id", F.lit(0).alias("_now"), F.lit(1).alias("_before")))
    first = order.agg(F.min(F.struct("ingestion_date", "price_date"))).scalar()
    flags = (now.unionByName(before)
             .where(F.struct("ingestion_date", "price_date") != first)
             .groupBy(*CRAWL, "card_id", "listing_id")
             .agg(F.max("_now").alias("_now"), F.max("_before").alias("_before")))
    return flags.groupBy(*CRAWL, "card_id").agg(
        F.count_if((F.col("_now") == 1) & (F.col("_before") == 0)).alias("new_count"),
        F.count_if((F.col("_now") == 0) & (F.col("_before") == 1)).alias("ended_count"),
        F.count_if((F.col("_now") == 1) & (F.col("_before") == 1)).alias("continuing_count"))


def cross_card_listings(staged: DataFrame) -> DataFrame:
    """Listings one crawl returned for two or more searched cards."""
    pairs = staged.where(F.col("listing_id").isNotNull()).select(
        *CRAWL, "listing_id", "card_id").distinct()
    grouped = pairs.groupBy(*CRAWL, "listing_id").agg(
        F.sort_array(F.collect_list("card_id")).alias("card_ids"))
    return (grouped.withColumn("card_count", F.size("card_ids"))
            .where(F.col("card_count") >= 2))


def shared_listing_card_groups(staged: DataFrame) -> DataFrame:
    """Connected components of the card graph whose edges are listings shared in a crawl.

    A shared listing joins each of its cards to the listing's smallest card, which connects
    the same cards as joining them all to each other.
    """
    pairs = staged.where(F.col("listing_id").isNotNull()).select(*CRAWL, "listing_id", "card_id")
    hubs = pairs.groupBy(*CRAWL, "listing_id").agg(
        F.min("card_id").alias("hub"), F.max("card_id").alias("_last")).where("hub != _last")
    links = pairs.join(hubs, [*CRAWL, "listing_id"]).select("card_id", "hub")
    groups = connected_components(links, "card_id", "hub")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(
        F.col("node").alias("card_id"), F.col("component").alias("group_id"), "group_size")


def listing_price_drops(staged: DataFrame) -> DataFrame:
    """Listings whose lowest price of a crawl day fell from the previous day they were seen."""
    per_day = (staged.where(F.col("listing_id").isNotNull() & F.col("price_value").isNotNull())
               .groupBy("card_id", "listing_id", "ingestion_date")
               .agg(F.min("price_value").alias("price")))
    w = Window.partitionBy("card_id", "listing_id").orderBy("ingestion_date")
    df = per_day.select("card_id", "listing_id", "ingestion_date",
                        F.lag("ingestion_date").over(w).alias("previous_ingestion_date"),
                        F.lag("price").over(w).alias("previous_price"), "price")
    return (df.where(F.col("price") < F.col("previous_price"))
            .withColumn("drop_ratio", 1 - F.col("price") / F.col("previous_price")))


def late_listing_arrivals(raw: DataFrame) -> DataFrame:
    """Per crawl: raw rows, rows landed after the crawl day, and the largest delay in days."""
    delay = F.datediff(F.to_date("landed_at"), F.col("ingestion_date"))
    late = F.col("landed_at") >= F.date_add("ingestion_date", 1).cast("timestamp_ntz")
    return raw.groupBy(*CRAWL).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(late).alias("late_count"),
        F.coalesce(F.max(F.when(late, delay)), F.lit(0)).cast("int").alias("max_delay_days"))


def raw_listing_price_summary(raw: DataFrame) -> DataFrame:
    """Per landed result file (card and crawl): parseable raw prices, any currency."""
    rows = listing_rows(raw)
    return rows.groupBy("card_id", *CRAWL).agg(
        F.count("price_value").alias("price_count"),
        F.min("price_value").alias("min_price"),
        F.max("price_value").alias("max_price"))


def non_card_keyword_hits(raw: DataFrame, cards: DataFrame) -> DataFrame:
    """Titles of known cards caught by each screening word and by the colour-foil rule."""
    titles = (raw.join(cards.select("card_id"), "card_id", "left_semi")
              .select(text.normalize_text(F.coalesce("title", F.lit(""))).alias("t")))
    words = list(text.NON_CARD_KEYWORDS)
    counts = titles.agg(
        *[F.count_if(text.keyword_hit("t", w)).alias(f"_k{i}") for i, w in enumerate(words)],
        F.count_if(text.foil_hit("t")).alias("_foil"))
    labels = [(w, f"_k{i}") for i, w in enumerate(words)] + [(text.FOIL_RULE_LABEL, "_foil")]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(w).alias("keyword"), F.col(c).alias("title_count")) for w, c in labels
    ])).alias("k")).select("k.keyword", "k.title_count")


# Reasons a raw listing row is skipped by staging or breaks the staged contract, in
# ascending order.
def crawl_coverage(leaderboard: DataFrame, staged: DataFrame) -> DataFrame:
    """Per leaderboard card and week: staged, confident and crawl counts of that week."""
    counts = staged.groupBy("card_id", "price_date").agg(
        F.count(F.lit(1)).alias("staged_count"),
        F.count_if(F.col("title_match_confidence").isin(*CONFIDENT_TIERS)).alias("confident_count"),
        F.count_distinct("ingestion_date").alias("crawl_count"))
    zero = F.lit(0).cast("bigint")
    return (leaderboard.select("price_date", "card_id", "rank")
            .join(counts, ["card_id", "price_date"], "left")
            .select("price_date", "card_id", "rank",
                    F.coalesce("staged_count", zero).alias("staged_count"),
                    F.coalesce("confident_count", zero).alias("confident_count"),
                    F.coalesce("crawl_count", zero).alias("crawl_count")))


def approx_distinct_listings(staged: DataFrame) -> DataFrame:
    """Per card: its row count and number of distinct listing ids.

    Rows are first reduced to one for each card and listing, which spreads a card with many
    listings over all tasks, so the exact count costs no more than a sketch of every card.
    """
    pairs = staged.groupBy("card_id", "listing_id").agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy("card_id").agg(F.sum("_rows").alias("row_count"),
                                        F.count("listing_id").alias("distinct_listings"))


def approx_top_listed_cards(staged: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` cards with the most staged rows.

    Per-card counts combine map-side, so the shuffle carries one partial count per card
    and partition; the counts are exact, well inside the allowed error of 0.1% of all
    rows, and the top-k is a bounded ``TakeOrderedAndProject``, not a global sort.
    """
    counts = staged.groupBy("card_id").agg(F.count(F.lit(1)).alias("estimated_count"))
    top = counts.orderBy(F.col("estimated_count").desc(), F.col("card_id").asc()).limit(k)
    w = Window.orderBy(F.col("estimated_count").desc(), F.col("card_id").asc())
    return top.select("card_id", F.row_number().over(w).cast("int").alias("rank"),
                      "estimated_count")
