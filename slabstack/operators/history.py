"""Analytics over the catalogue: price movements, pivots, indices, and catalogue changes.

Per-key windows here (a variant's weeks, a card's pulls) hold one row per week or pull, so
their partitions grow with the calendar, not with the data volume. Windows over the list
of distinct weeks or pulls are tiny by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabstack.operators.catalog import CARD_ORDER
from slabstack.operators.stats import broadcast_if_small, exact_median, null_safe_join

# Price types laid out side by side by the pivot, with their column names.
PIVOT_TYPES = (
    ("normal", "normal_price"),
    ("holofoil", "holofoil_price"),
    ("reverseHolofoil", "reverse_holofoil_price"),
    ("1stEditionHolofoil", "first_edition_holofoil_price"),
)

STALE_AFTER_DAYS = 7

# Card attributes tracked across pulls (the dimension's columns without id and label).
CARD_ATTRIBUTES = ("card_name", "set_id", "set_name", "set_printedTotal", "number", "rarity",
                   "supertype", "image_small_url", "image_large_url", "release_date")


def _previous_of(dates: DataFrame, column: str, previous: str) -> DataFrame:
    """Each distinct value of ``column`` with the value before it (a tiny global window)."""
    distinct = dates.select(column).distinct()
    return distinct.withColumn(previous, F.lag(column).over(Window.orderBy(column)))


def rank_movement(leaderboard: DataFrame) -> DataFrame:
    """Each leaderboard row with the card's rank in the preceding leaderboard week."""
    weeks = _previous_of(leaderboard, "price_date", "_prev_week")
    prev = leaderboard.select("card_id", F.col("price_date").alias("_prev_week"),
                              F.col("rank").alias("previous_rank"))
    rows = leaderboard.join(broadcast_if_small(weeks), "price_date").join(
        prev, ["card_id", "_prev_week"], "left")
    return rows.select("price_date", "card_id", "rank", "previous_rank",
                       (F.col("previous_rank") - F.col("rank")).alias("rank_change"))


def price_change_week_over_week(history: DataFrame) -> DataFrame:
    """Each variant's price change from its previous price date."""
    w = Window.partitionBy("card_price_variant_id").orderBy("price_date")
    prev_price = F.lag("market_price").over(w)
    df = history.select("card_price_variant_id", "price_date", "card_id", "market_price",
                        F.lag("price_date").over(w).alias("previous_price_date"),
                        prev_price.alias("previous_market_price"))
    ratio = F.when(F.col("previous_market_price") != 0,
                   F.col("market_price") / F.col("previous_market_price") - 1)
    return df.withColumn("change_ratio", ratio)


def price_volatility(history: DataFrame) -> DataFrame:
    """Per variant over all weeks: count, mean, population spread, range, first and last."""
    return history.groupBy("card_price_variant_id", "card_id").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg("market_price").alias("mean_price"),
        F.coalesce(F.stddev_pop("market_price"), F.lit(0.0)).alias("stddev_price"),
        F.min("market_price").alias("min_price"),
        F.max("market_price").alias("max_price"),
        F.min_by("market_price", "price_date").alias("first_price"),
        F.max_by("market_price", "price_date").alias("last_price"))


def price_type_pivot(history: DataFrame, variants: DataFrame) -> DataFrame:
    """Per card and week, the market price of each main price type side by side."""
    typed = history.join(variants.select("card_price_variant_id", "price_type"),
                         "card_price_variant_id")
    known = [t for t, _ in PIVOT_TYPES]
    return typed.groupBy("card_id", "price_date").agg(
        *[F.max(F.when(F.col("price_type") == t, F.col("market_price"))).alias(name)
          for t, name in PIVOT_TYPES],
        F.count_if(~F.col("price_type").isin(*known)).alias("other_type_count"))


def card_prices(history: DataFrame, cards: DataFrame) -> DataFrame:
    """Per catalogued card and week, its highest variant market price."""
    return (history.join(cards.select("card_id"), "card_id", "left_semi")
            .groupBy("card_id", "price_date").agg(F.max("market_price").alias("card_price")))


def set_price_index(history: DataFrame, cards: DataFrame) -> DataFrame:
    """Per set and week: priced cards, total, exact median and the dearest card."""
    priced = card_prices(history, cards).join(cards.select("card_id", "set_id"), "card_id")
    keys = ["set_id", "price_date"]
    stats = priced.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("priced_cards"),
        F.sum("card_price").alias("total_price"),
        F.min(F.struct(-F.col("card_price"), F.col("card_id"))).getField("card_id").alias("top_card_id"))
    medians = exact_median(priced, keys, "card_price", "median_price")
    return (null_safe_join(stats, medians, keys, "left")
            .select(*keys, "priced_cards", "total_price", "median_price", "top_card_id"))


def rarity_price_stats(history: DataFrame, cards: DataFrame) -> DataFrame:
    """Per rarity (null its own group) and week: card count, exact median, highest price."""
    priced = card_prices(history, cards).join(cards.select("card_id", "rarity"), "card_id")
    keys = ["rarity", "price_date"]
    stats = priced.groupBy(*keys).agg(F.count(F.lit(1)).alias("card_count"),
                                      F.max("card_price").alias("max_price"))
    medians = exact_median(priced, keys, "card_price", "median_price")
    return (null_safe_join(stats, medians, keys, "left")
            .select(*keys, "card_count", "median_price", "max_price"))


def priced_card_counts(staged_prices: DataFrame) -> DataFrame:
    """Per pull: staged price rows and distinct priced cards."""
    return staged_prices.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("price_row_count"),
        F.count_distinct("card_id").alias("priced_card_count"))


def duplicate_card_records(staged_cards: DataFrame) -> DataFrame:
    """Cards staged more than once in one pull, and how many distinct versions they have."""
    every = F.struct(*[F.col(c) for c in staged_cards.columns])
    return (staged_cards.groupBy("card_id", "ingestion_date")
            .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct(every).alias("version_count"))
            .where(F.col("row_count") > 1))


def new_cards_per_week(staged_cards: DataFrame) -> DataFrame:
    """Per pull: distinct cards staged and cards seen for the first time."""
    per_pull = staged_cards.select("card_id", "ingestion_date").distinct()
    first = per_pull.groupBy("card_id").agg(F.min("ingestion_date").alias("_first"))
    return (per_pull.join(first, "card_id")
            .groupBy("ingestion_date")
            .agg(F.count(F.lit(1)).alias("card_count"),
                 F.count_if(F.col("ingestion_date") == F.col("_first")).alias("new_card_count")))


def card_records_per_pull(staged_cards: DataFrame) -> DataFrame:
    """Per card and pull, the record the dimension's tie rule picks, in dimension columns."""
    picked = staged_cards.groupBy("card_id", "ingestion_date").agg(
        F.min(F.struct(*CARD_ORDER[1:])).alias("r"))
    r = F.col("r")
    same = ("set_id", "set_name", "set_printedTotal", "number", "rarity", "supertype",
            "image_small_url", "image_large_url")
    return picked.select(
        "card_id", "ingestion_date", r["name"].alias("card_name"),
        *[r[c].alias(c) for c in same], r["set_releaseDate"].alias("release_date"))


def card_renames(staged_cards: DataFrame) -> DataFrame:
    """Every change of a card's name between its consecutive pulls."""
    per_pull = card_records_per_pull(staged_cards)
    w = Window.partitionBy("card_id").orderBy("ingestion_date")
    df = per_pull.select("card_id", "ingestion_date", F.col("card_name").alias("new_name"),
                         F.lag("ingestion_date").over(w).alias("previous_ingestion_date"),
                         F.lag("card_name").over(w).alias("previous_name"))
    return (df.where(F.col("previous_ingestion_date").isNotNull()
                     & ~F.col("new_name").eqNullSafe(F.col("previous_name")))
            .select("card_id", "ingestion_date", "previous_ingestion_date", "previous_name",
                    "new_name"))


def card_master_history(staged_cards: DataFrame) -> DataFrame:
    """Versions of each card's attributes with validity ranges (type-2 history).

    Consecutive pulls with equal attributes (null equal to null) form one version; pulls
    where the card is absent neither end nor start a version.
    """
    return versions_from_records(card_records_per_pull(staged_cards))


def versions_from_records(per_pull: DataFrame) -> DataFrame:
    """Type-2 versions from :func:`card_records_per_pull` rows (one record per card and pull)."""
    w = Window.partitionBy("card_id").orderBy("ingestion_date")
    attrs = F.struct(*CARD_ATTRIBUTES)
    changed = ~attrs.eqNullSafe(F.lag(attrs).over(w))
    versioned = per_pull.withColumn("_change", F.coalesce(changed, F.lit(True)).cast("int")) \
        .withColumn("_version", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = versioned.groupBy("card_id", "_version").agg(
        F.min("ingestion_date").alias("valid_from"),
        F.first(attrs).alias("a"))
    nxt = Window.partitionBy("card_id").orderBy("valid_from")
    return versions.select(
        "card_id", *[F.col("a")[c].alias(c) for c in CARD_ATTRIBUTES], "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def dropped_variants(staged_prices: DataFrame, staged_cards: DataFrame) -> DataFrame:
    """Variants priced in one pull and missing from the next pull."""
    pulls = staged_prices.select("ingestion_date").distinct().withColumn(
        "_next", F.lead("ingestion_date").over(Window.orderBy("ingestion_date")))
    present = staged_prices.select("card_id", "price_type", "ingestion_date").distinct()
    priced_again = F.lead("ingestion_date").over(Window.partitionBy("card_id", "price_type").orderBy("ingestion_date"))
    gone = (present.withColumn("_again", priced_again).join(broadcast_if_small(pulls), "ingestion_date")
            .where(F.col("_next").isNotNull() & ~F.col("_again").eqNullSafe(F.col("_next"))))
    cards_at = staged_cards.select("card_id", F.col("ingestion_date").alias("_next"),
                                   F.lit(True).alias("_card")).distinct()
    return (gone.join(cards_at, ["card_id", "_next"], "left")
            .select(F.col("_next").alias("ingestion_date"), "card_id", "price_type",
                    F.coalesce("_card", F.lit(False)).alias("card_present")))


def stale_tcg_updates(staged_prices: DataFrame, max_age_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Per pull: price rows, rows last updated more than ``max_age_days`` before the pull,
    and the oldest update date."""
    age = F.datediff("ingestion_date", "tcg_update_date")
    return staged_prices.groupBy("ingestion_date").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.count_if(age > max_age_days).alias("stale_rows"),
        F.min("tcg_update_date").alias("oldest_update"))


MOVING_WEEKS = 4


def card_price_moving_average(history: DataFrame, cards: DataFrame, weeks: int = MOVING_WEEKS) -> DataFrame:
    """Per catalogued card and week: its price and the mean over the last ``weeks`` weeks.

    The window is a range of days over the card's own weeks, so weeks a card missed do
    not count; each card's window holds one row per week.
    """
    priced = card_prices(history, cards).withColumn("_day", F.unix_date("price_date"))
    w = Window.partitionBy("card_id").orderBy("_day").rangeBetween(-(7 * weeks - 1), 0)
    return priced.select("card_id", "price_date", "card_price",
                         F.avg("card_price").over(w).alias("moving_avg_price"),
                         F.count(F.lit(1)).over(w).alias("weeks_in_window"))
