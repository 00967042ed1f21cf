"""Market aggregates over staged and snapshot listings.

Counts, minima and maxima combine map-side. Exact medians go through
:func:`~slabstack.operators.stats.exact_median`, which never gathers one card's prices in a
single task, because one searched card can hold a tenth of all listing rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstack.operators.listings import CONFIDENT_TIERS, CRAWL
from slabstack.operators.stats import exact_median, median_of_ranks, null_safe_join, value_ranks
from slabstack.session import checkpoint_dir

SUMMARY_CURRENCY = "USD"

# Relative rank error of the approximate median: percentile_approx with this accuracy
# answers within n / APPROX_ACCURACY positions of the true middle.
APPROX_ACCURACY = 10_000


def _usd(snapshot: DataFrame) -> DataFrame:
    return snapshot.where(F.col("currency") == SUMMARY_CURRENCY)


def price_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many rows each group of ``keys`` has at each price, null included.

    These counts hold all that the summaries need, exact medians too, and counts of different
    crawls can be added up.
    """
    return rows.groupBy(*keys, "price_value").agg(F.count(F.lit(1)).alias("listing_count"))


def _latest_week(leaderboard: DataFrame) -> F.Column:
    return leaderboard.agg(F.max("price_date")).scalar()


SUMMARY_COLUMNS = ("card_id", "price_date", "listing_count", "min_price", "median_price",
                   "max_price", "graded_listing_count", "ungraded_listing_count")


COUNT_KEYS = ("card_id", "is_graded")


def snapshot_price_counts(snapshots: DataFrame, *keys: str) -> DataFrame:
    """Price counts of the US-dollar listings in snapshots, by card, graded or not and ``keys``."""
    return price_counts(_usd(snapshots), [*COUNT_KEYS, *keys])


def count_statistics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The summary's figures for each group of ``keys``, from price counts that are read twice."""
    n = F.col("listing_count")
    stats = counts.groupBy(*keys).agg(
        F.sum(n).alias("listing_count"),
        F.min("price_value").alias("min_price"),
        F.max("price_value").alias("max_price"),
        F.sum(F.when(F.col("is_graded"), n).otherwise(0)).alias("graded_listing_count"),
        F.sum(F.when(~F.col("is_graded"), n).otherwise(0)).alias("ungraded_listing_count"))
    medians = exact_median(counts, keys, "price_value", "median_price", weight="listing_count")
    return stats.join(medians, list(keys), "left")


def summary_of_counts(counts: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """The market summary from :func:`snapshot_price_counts`."""
    return (count_statistics(counts, ["card_id"]).withColumn("price_date", _latest_week(leaderboard))
            .select(*SUMMARY_COLUMNS))


def _written(counts: DataFrame) -> DataFrame:
    """Counts that are read twice, computed once."""
    checkpoint_dir(counts.sparkSession)
    return counts.checkpoint()


def market_summary(snapshot_history: DataFrame, leaderboard: DataFrame) -> DataFrame:
    """Per card, US-dollar listings: count, min, exact median, max and graded split.

    Every snapshot row counts, so a listing counts once per crawl it was seen in; null
    prices count as listings but not in the price statistics. ``price_date`` is the
    latest leaderboard week, the same on every row.
    """
    return summary_of_counts(_written(snapshot_price_counts(snapshot_history)), leaderboard)


def approx_market_summary(snapshot_history: DataFrame, leaderboard: DataFrame,
                          accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """:func:`market_summary` with a sketch-based median in one aggregation pass.

    ``percentile_approx`` keeps a mergeable quantile sketch per card, so a hot card costs
    one bounded sketch instead of a sort; its answer is an actual price whose rank is
    within ``n / accuracy`` of the middle.
    """
    rows = _usd(snapshot_history)
    stats = rows.groupBy("card_id").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.min("price_value").alias("min_price"),
        F.percentile_approx("price_value", 0.5, accuracy).alias("median_price"),
        F.max("price_value").alias("max_price"),
        F.count_if(F.col("is_graded")).alias("graded_listing_count"),
        F.count_if(~F.col("is_graded")).alias("ungraded_listing_count"))
    return stats.withColumn("price_date", _latest_week(leaderboard)).select(*SUMMARY_COLUMNS)


def graded_price_ladder(staged: DataFrame) -> DataFrame:
    """Per card and PSA grade (null = ungraded): confident US-dollar listings and prices."""
    keys = ["card_id", "grade_value"]
    prices = _written(price_counts(confident_with_grade(staged), keys))
    counts = prices.groupBy(*keys).agg(
        F.sum("listing_count").alias("listing_count"),
        F.min("price_value").alias("min_price"),
        F.max("price_value").alias("max_price"))
    medians = exact_median(prices, keys, "price_value", "median_price", weight="listing_count")
    return (null_safe_join(counts, medians, keys, "left")
            .select(*keys, "listing_count", "min_price", "median_price", "max_price"))


def confident_with_grade(staged: DataFrame) -> DataFrame:
    rows = staged.where(F.col("title_match_confidence").isin("high", "medium")
                        & F.col("listing_id").isNotNull() & F.col("card_id").isNotNull())
    return _usd(rows).select("card_id", "grade_value", "price_value")


def listing_currency_mix(snapshot_history: DataFrame) -> DataFrame:
    """Per card and currency (null its own group): snapshot rows and priced rows."""
    return snapshot_history.groupBy("card_id", "currency").agg(
        F.count(F.lit(1)).alias("listing_count"),
        F.count("price_value").alias("priced_count"))


def listing_vs_tcg_price(summary: DataFrame, history: DataFrame) -> DataFrame:
    """Median US-dollar listing price against the card's catalogue price in the latest week."""
    latest = history.agg(F.max("price_date")).scalar()
    tcg = (history.where(F.col("price_date") == latest)
           .groupBy("card_id", "price_date").agg(F.max("market_price").alias("tcg_price")))
    listed = summary.where(F.col("median_price").isNotNull()).select(
        "card_id", F.col("median_price").alias("median_listing_price"))
    ratio = F.when(F.col("tcg_price") != 0,
                   F.col("median_listing_price") / F.col("tcg_price") - 1)
    return (listed.join(tcg, "card_id", "inner")
            .select("card_id", "price_date", "tcg_price", "median_listing_price",
                    ratio.alias("premium_ratio")))


def graded_premium(staged: DataFrame, grade: int = 10) -> DataFrame:
    """Per card: median confident US-dollar price of PSA ``grade`` listings against ungraded.

    ``premium_ratio`` is graded median / ungraded median minus 1; null when either side has
    no priced listing or the ungraded median is 0.
    """
    rows = confident_with_grade(staged).where(
        (F.col("grade_value") == grade) | F.col("grade_value").isNull())
    rows = rows.withColumn("side", F.when(F.col("grade_value").isNull(), "ungraded").otherwise("graded"))
    counts = rows.groupBy("card_id").agg(
        F.count_if(F.col("side") == "graded").alias("graded_count"),
        F.count_if(F.col("side") == "ungraded").alias("ungraded_count"))
    medians = exact_median(rows, ["card_id", "side"], "price_value", "median")
    wide = medians.groupBy("card_id").agg(
        F.max(F.when(F.col("side") == "graded", F.col("median"))).alias("graded_median"),
        F.max(F.when(F.col("side") == "ungraded", F.col("median"))).alias("ungraded_median"))
    ratio = F.when(F.col("ungraded_median") != 0, F.col("graded_median") / F.col("ungraded_median") - 1)
    return (counts.join(wide, "card_id", "left")
            .select("card_id", F.lit(grade).alias("grade_value"), "graded_count", "ungraded_count",
                    "graded_median", "ungraded_median", ratio.alias("premium_ratio")))


__all__ = [
    "graded_premium",
    "approx_market_summary",
    "graded_price_ladder",
    "listing_currency_mix",
    "listing_vs_tcg_price",
    "market_summary",
]


def listing_price_vs_peers(staged: DataFrame) -> DataFrame:
    """Each confident US-dollar listing of the latest crawl against its peers: the listings
    of the same card in the same grade, itself included (ungraded counts as a grade).

    Gives the number of peers, their exact median price, the listing's price as a share of
    it (null if it is 0) and how many peers are cheaper. Repeated rows are kept and count.
    Prices are ranked per distinct price, so listings are never paired with each other.
    """
    latest = staged.agg(F.max(F.struct(*CRAWL))).scalar()
    rows = _usd(staged).where(
        (F.struct(*CRAWL) == latest) & F.col("title_match_confidence").isin(*CONFIDENT_TIERS)
        & F.col("listing_id").isNotNull() & F.col("price_value").isNotNull()
    ).select("card_id", "listing_id", "grade_value", "price_value", "listing_url")
    peers = ["card_id", "grade_value"]
    ranks = value_ranks(rows, peers, "price_value")
    medians = median_of_ranks(ranks, peers, "price_value", "peer_median")
    places = null_safe_join(ranks, medians, peers).select(
        *peers, "price_value", F.col("_n").alias("peer_count"), "peer_median",
        F.col("_below").alias("cheaper_count"))
    ratio = F.try_divide("price_value", "peer_median")
    return null_safe_join(rows, places, [*peers, "price_value"]).select(
        *rows.columns, "peer_count", "peer_median", ratio.alias("price_ratio"), "cheaper_count")


def summary_changes(added: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """How snapshot rows that were added changed the summary of the cards they belong to.

    A card without a summary before had 0 listings and no median. Added rows that the
    summary leaves out, such as other currencies, give no card.
    """
    def figures(summary: DataFrame, name: str) -> DataFrame:
        return summary.select("card_id", F.col("listing_count").alias(f"{name}_listing_count"),
                              F.col("median_price").alias(f"{name}_median_price"))

    counts = _usd(added).groupBy("card_id").agg(F.count(F.lit(1)).alias("added_count"))
    return (counts.join(figures(before, "old"), "card_id", "left").join(figures(after, "new"), "card_id", "left")
            .select("card_id", "added_count",
                    F.coalesce("old_listing_count", F.lit(0).cast("long")).alias("old_listing_count"),
                    "new_listing_count", "old_median_price", "new_median_price"))
