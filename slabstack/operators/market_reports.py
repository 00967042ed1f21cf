"""How the listing market developed, and what it looks like by the card that listings show."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstack.operators.market import SUMMARY_CURRENCY, count_statistics
from slabstack.operators.stats import exact_median
from slabstack.session import checkpoint_dir


def summaries_as_of(daily: DataFrame, days: Sequence[str], leaderboard: DataFrame) -> DataFrame:
    """The market summary as it stood after each of ``days``.

    ``daily`` has the price counts of every snapshot day (``ingestion_date``). A card appears
    from its first US-dollar listing on, also after days on which no search returned it.
    ``price_date`` is the newest leaderboard week that had begun by then. Counts are added up
    per distinct price, so the work grows with prices and days and not with listings.
    """
    checkpoint_dir(daily.sparkSession)
    later = F.filter(F.array(*[F.lit(day).cast("date") for day in days]), lambda day: day >= F.col("ingestion_date"))
    keys = ["as_of_date", "card_id"]
    counts = (daily.withColumn("as_of_date", F.explode(later))
              .groupBy(*keys, "is_graded", "price_value").agg(F.sum("listing_count").alias("listing_count")).checkpoint())
    weeks = leaderboard.agg(F.collect_set("price_date")).scalar()
    return count_statistics(counts, keys).withColumn("_weeks", weeks).withColumn(
        "price_date", F.array_max(F.filter("_weeks", lambda week: week <= F.col("as_of_date")))).drop("_weeks")


def market_by_shown_card(snapshots: DataFrame, rematched: DataFrame, listed: DataFrame) -> DataFrame:
    """Each card's US-dollar market with every listing counted once, under the card it shows.

    A listing belongs to the card whose searches matched it in ``snapshots``, or to the one that
    ``rematched`` found with its set; if these name several cards it counts nowhere. Its price is
    the lowest of its newest crawl in ``listed``, the flattened items of all searches.
    ``other_search_count`` counts the listings that the card's own searches never matched.
    """
    checkpoint_dir(snapshots.sparkSession)
    own = snapshots.select("listing_id", "card_id", F.lit(True).alias("own"))
    shown = rematched.where("set_match").select("listing_id", "card_id", F.lit(False).alias("own"))
    cards = (own.unionByName(shown).groupBy("listing_id")
             .agg(F.min("card_id").alias("card_id"), F.max("card_id").alias("other"), F.bool_or("own").alias("own"))
             .where(F.col("card_id") == F.col("other")))
    newest = F.min(F.struct((-F.unix_date("ingestion_date")).alias("age"), "price_value"))
    prices = (listed.where((F.col("currency") == SUMMARY_CURRENCY) & F.col("price_value").isNotNull())
              .groupBy("listing_id").agg(newest.getField("price_value").alias("price_value")))
    rows = cards.join(prices, "listing_id").select("card_id", "own", "price_value").checkpoint()
    figures = rows.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("listing_count"), F.count_if(~F.col("own")).alias("other_search_count"),
        F.min("price_value").alias("min_price"), F.max("price_value").alias("max_price"))
    return figures.join(exact_median(rows, ["card_id"], "price_value", "median_price"), "card_id").select(
        "card_id", "listing_count", "other_search_count", "min_price", "median_price", "max_price")
