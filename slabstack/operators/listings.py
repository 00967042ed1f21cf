"""Listing operators: flatten raw search results, derive title features, score each title
against the card it was searched for, and select crawls and snapshots.

Scoring is an equi-join of listings to the card dimension's matching keys on the searched
``card_id``: a listing is only compared with its own card, never with every card. The
keys are normalised once per card, not once per listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slabstack.functions import (
    base_card_name,
    extract_card_number,
    extract_grade,
    is_non_card,
    normalize_text,
    parse_price,
    parse_whole_number,
)
from slabstack.sources.schemas import EBAY_LISTINGS, MARKET_SNAPSHOT

CONFIDENT_TIERS = ("high", "medium")
CRAWL = ("price_date", "ingestion_date")


def _flat_fields() -> list:
    thumbs = F.col("thumbnailImages")
    return [
        F.col("itemId").alias("listing_id"),
        F.col("card_id"),
        F.col("price_date"),
        F.col("ingestion_date"),
        F.col("image.imageUrl").alias("image_url"),
        F.get(thumbs, 0).getField("imageUrl").alias("thumbnail_url"),
        parse_price(F.col("price.value")).alias("price_value"),
        F.col("price.currency").alias("currency"),
        F.col("condition"),
        parse_whole_number(F.col("conditionId")).alias("condition_id"),
        F.col("itemWebUrl").alias("listing_url"),
    ]


def flatten_listing_items(raw: DataFrame) -> DataFrame:
    """Typed listing fields, one row per raw search result; repeats kept."""
    return raw.select(*_flat_fields())


def _title_fields() -> list:
    title = F.coalesce(F.col("title"), F.lit(""))
    return [
        title.alias("title"),
        normalize_text(title).alias("title_normalized"),
        extract_card_number(title).alias("title_card_number"),
    ]


def listing_title_features(raw: DataFrame) -> DataFrame:
    """Normalised title, card number, PSA grade and non-card flag per raw listing row."""
    base = raw.select(F.col("card_id"), F.col("ingestion_date"),
                      F.col("itemId").alias("listing_id"), *_title_fields())
    return base.select("card_id", "ingestion_date", "listing_id", "title", "title_normalized",
                       "title_card_number",
                       extract_grade("title_normalized").alias("grade_value"),
                       is_non_card("title_normalized").alias("is_non_card"))


def card_match_keys(cards: DataFrame) -> DataFrame:
    """Per card: base name without descriptors, normalised set name, number label."""
    return cards.select("card_id",
                        base_card_name("card_name").alias("base_name"),
                        normalize_text("set_name").alias("set_normalized"),
                        "card_number")


def listing_rows(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows with flattened fields and title features side by side (one narrow pass).

    ``title`` is the raw title with null as ``''``; ``_raw_title`` keeps the null. Columns of
    ``raw`` named in ``keep`` stay as they are.
    """
    df = raw.select(*_flat_fields(), *_title_fields(), F.col("title").alias("_raw_title"), *keep)
    return df.withColumns({
        "grade_value": extract_grade("title_normalized"),
        "is_non_card": is_non_card("title_normalized"),
    })


def known_card_rows(raw: DataFrame, cards: DataFrame) -> DataFrame:
    """Listing rows of catalogued cards, with the card's matching keys attached."""
    return listing_rows(raw).join(card_match_keys(cards), "card_id", "inner")


def match_confidence(name_match: F.Column, number: F.Column, number_match: F.Column,
                     set_match: F.Column) -> F.Column:
    """``reject`` without a name match or with a different number; then high, medium, low."""
    return (F.when(~name_match, "reject")
            .when(number.isNotNull() & ~number_match, "reject")
            .when(number.isNotNull(), "high")
            .when(set_match, "medium")
            .otherwise("low"))


def score(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scored ``ebay_listings`` rows from :func:`known_card_rows` output, plus ``keep``."""
    name_match = F.instr(F.col("title_normalized"), F.col("base_name")) > 0
    set_match = F.coalesce((F.col("set_normalized") != "") & (
        F.instr(F.col("title_normalized"), F.col("set_normalized")) > 0), F.lit(False))
    number_match = F.coalesce(F.col("title_card_number") == F.col("card_number"), F.lit(False))
    grade = F.col("grade_value")
    return rows.select(
        "listing_id", "card_id", "price_date", "ingestion_date", "title", "title_normalized",
        "image_url", "thumbnail_url", "price_value", "currency", "condition", "condition_id",
        "listing_url",
        grade.isNotNull().alias("is_graded"),
        grade,
        F.when(grade.isNotNull(), F.concat(F.lit("PSA "), grade.cast("string"))).alias("parsed_grade"),
        number_match.alias("card_number_match"),
        set_match.alias("set_match"),
        match_confidence(name_match, F.col("title_card_number"), number_match,
                         set_match).alias("title_match_confidence"),
        *keep,
    )


def stage_listings(raw: DataFrame, cards: DataFrame) -> DataFrame:
    """Screen and score listings against their searched card: the ``ebay_listings`` rows.

    Rows of unknown cards and non-card titles are left out; ``reject`` rows stay.
    """
    return score(known_card_rows(raw, cards).where(~F.col("is_non_card"))).select(
        *EBAY_LISTINGS.columns)


QUARANTINE_REASONS = ("non_card", "null_currency", "null_listing_id", "null_listing_url",
                      "null_price_value", "unknown_card")


def screen_listings(raw: DataFrame, cards: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every raw row scored once, in ``ebay_listings`` columns, with what becomes of it.

    ``reasons`` says why staging skips the row or how it breaks the staged contract; rows that
    are ``non_card`` or of an ``unknown_card`` are not staged. ``title_missing`` tells a null
    title from an empty one. Staged rows, quarantine and counts are all cut from this table, so
    a title is read by the regular expressions once. Columns of ``raw`` named in ``keep`` stay.
    """
    known = card_match_keys(cards).withColumn("_known", F.lit(True))
    checks = {
        "non_card": F.col("is_non_card"),
        "null_currency": F.col("currency").isNull(),
        "null_listing_id": F.col("listing_id").isNull(),
        "null_listing_url": F.col("listing_url").isNull(),
        "null_price_value": F.col("price_value").isNull(),
        "unknown_card": F.col("_known").isNull(),
    }
    reasons = F.array_compact(F.array(*[F.when(checks[r], F.lit(r)) for r in QUARANTINE_REASONS]))
    rows = listing_rows(raw, keep).join(known, "card_id", "left").withColumns(
        {"reasons": reasons, "title_missing": F.col("_raw_title").isNull()})
    return score(rows, keep=("reasons", "title_missing", *keep))


def _has(reason: str) -> F.Column:
    return F.array_contains("reasons", reason)


def staged_rows(screened: DataFrame) -> DataFrame:
    """The ``ebay_listings`` rows among screened ones."""
    return screened.where(~_has("non_card") & ~_has("unknown_card")).select(*EBAY_LISTINGS.columns)


def quarantined_rows(screened: DataFrame) -> DataFrame:
    """Screened rows with at least one reason, with their raw title."""
    return screened.where(F.size("reasons") > 0).select(
        "card_id", *CRAWL, "listing_id", F.when(~F.col("title_missing"), F.col("title")).alias("title"), "reasons")


def screening_counts(screened: DataFrame) -> DataFrame:
    """Per crawl: rows kept by staging and rows screened out as non-card listings; rows of
    unknown cards count nowhere."""
    return screened.where(~_has("unknown_card")).groupBy(*CRAWL).agg(
        F.count_if(~_has("non_card")).alias("kept_count"), F.count_if(_has("non_card")).alias("dropped_count"))


def confidence_tier_counts(raw: DataFrame, cards: DataFrame) -> DataFrame:
    """Per crawl and tier, staged rows; screened-out rows form the ``dropped`` tier."""
    scored = score(known_card_rows(raw, cards), keep=("is_non_card",))
    tier = F.when(F.col("is_non_card"), F.lit("dropped")).otherwise(F.col("title_match_confidence"))
    return (scored.groupBy(*CRAWL, tier.alias("tier"))
            .agg(F.count(F.lit(1)).alias("listing_count")))


def latest_crawl(staged: DataFrame) -> DataFrame:
    """The newest pricing week, then the newest crawl day inside that week; one row."""
    latest = staged.agg(F.max(F.struct(*CRAWL)).alias("c"))
    return latest.where(F.col("c").isNotNull()).select("c.price_date", "c.ingestion_date")


def confident(staged: DataFrame) -> DataFrame:
    """Confidently matched rows with both keys present, in snapshot columns."""
    return (staged.where(F.col("title_match_confidence").isin(*CONFIDENT_TIERS)
                         & F.col("listing_id").isNotNull() & F.col("card_id").isNotNull())
            .select(*MARKET_SNAPSHOT.columns))


def market_snapshot(staged: DataFrame) -> DataFrame:
    """Confident rows of the latest crawl: that run's snapshot partition."""
    latest = staged.agg(F.max(F.struct(*CRAWL))).scalar()
    return confident(staged.where(F.struct(*CRAWL) == latest))


def market_snapshot_history(staged: DataFrame) -> DataFrame:
    """Confident rows of every crawl, as weekly runs leave the snapshot table."""
    return confident(staged)


def rematch_rejected(raw: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards that a listing's title shows although its search was for another card.

    Looks at single-card listings whose title was rejected for the searched card, or whose
    searched card is not catalogued. A card matches if its number equals the title's and its
    base name occurs in the title. ``set_match`` tells whether some title behind the match
    names the card's set too. A title without a card number matches nothing.
    """
    known = card_match_keys(cards).withColumn("_known", F.lit(True))
    rows = score(listing_rows(raw).where("NOT is_non_card AND listing_id IS NOT NULL AND title_card_number IS NOT NULL")
                 .join(known, "card_id", "left"), keep=("title_card_number", "_known"))
    # repeats and later crawls of a title add nothing, so they go before the join
    titles = (rows.where(F.col("_known").isNull() | (F.col("title_match_confidence") == "reject"))
              .select("listing_id", F.col("card_id").alias("searched_card_id"), "title_normalized",
                      F.col("title_card_number").alias("card_number")).distinct())
    shown = F.instr(F.col("title_normalized"), F.col("base_name")) > 0
    set_match = (F.col("set_normalized") != "") & (F.instr(F.col("title_normalized"), F.col("set_normalized")) > 0)
    return (titles.join(card_match_keys(cards).where("base_name != ''"), "card_number").where(shown)
            .groupBy("listing_id", "searched_card_id", "card_id")
            .agg(F.coalesce(F.bool_or(set_match), F.lit(False)).alias("set_match")))
