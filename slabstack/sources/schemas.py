"""Schemas of the raw inputs and of every table the lake writes.

One ``StructType`` per table plus its required (never null) columns. File scans make every
column nullable, so ``required`` is enforced as a data check, not by the schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING, INT, LONG, DOUBLE = StringType(), IntegerType(), LongType(), DoubleType()
DATE, BOOL, TIMESTAMP = DateType(), BooleanType(), TimestampNTZType()


def struct(*fields: tuple) -> StructType:
    """A ``StructType`` from ``(name, type)`` pairs; every field nullable."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


@dataclass(frozen=True)
class TableContract:
    name: str
    schema: StructType
    required: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


# ---- raw inputs -----------------------------------------------------------------------

RAW_CATALOG_CARD = struct(
    ("source_file", STRING), ("id", STRING), ("name", STRING), ("supertype", STRING),
    ("number", STRING), ("rarity", STRING),
    ("set", struct(("id", STRING), ("name", STRING), ("printedTotal", INT), ("releaseDate", STRING))),
    ("images", struct(("small", STRING), ("large", STRING))),
    ("tcgplayer", struct(("updatedAt", STRING), ("prices", MapType(STRING, STRING, True)))),
)

IMAGE = struct(("imageUrl", STRING))
LISTING_ITEM_FIELDS = (
    ("itemId", STRING), ("title", STRING),
    ("price", struct(("value", STRING), ("currency", STRING))),
    ("condition", STRING), ("conditionId", STRING), ("itemWebUrl", STRING),
    ("image", IMAGE), ("thumbnailImages", ArrayType(IMAGE, True)),
)

RAW_LISTING_ITEM = struct(
    ("card_id", STRING), ("price_date", DATE), ("ingestion_date", DATE),
    *LISTING_ITEM_FIELDS, ("landed_at", TIMESTAMP),
)

SEARCH_RESULT = struct(("itemSummaries", ArrayType(struct(*LISTING_ITEM_FIELDS), True)))

PAGE_FETCH = struct(
    ("fetch_id", LONG), ("source", STRING), ("run_id", STRING), ("mode", STRING),
    ("query", STRING), ("page", INT), ("attempt", INT), ("status", INT), ("error", STRING),
    ("item_count", INT), ("total_count", INT), ("fetched_at", TIMESTAMP),
)

CATALOG_RESPONSE = struct(
    ("response_id", LONG), ("run_id", STRING), ("ingestion_date", DATE), ("mode", STRING),
    ("page", INT), ("attempt", INT), ("status", INT), ("body", STRING), ("fetched_at", TIMESTAMP),
)

SEARCH_RESPONSE = struct(
    ("response_id", LONG), ("run_id", STRING), ("price_date", DATE), ("ingestion_date", DATE),
    ("query", STRING), ("page", INT), ("attempt", INT), ("status", INT), ("body", STRING),
    ("fetched_at", TIMESTAMP),
)

API_REQUEST = struct(
    ("request_id", LONG), ("requested_at", TIMESTAMP), ("route", STRING), ("q", STRING),
    ("card_id", STRING), ("sort", STRING), ("limit", STRING),
)

# ---- staged, processed and analytics tables ------------------------------------------

TCG_CARDS = TableContract(
    "tcg_cards",
    struct(("card_id", STRING), ("name", STRING), ("supertype", STRING),
           ("set_printedTotal", INT), ("number", STRING), ("rarity", STRING),
           ("set_id", STRING), ("set_name", STRING), ("set_releaseDate", DATE),
           ("image_small_url", STRING), ("image_large_url", STRING), ("ingestion_date", DATE)),
    required=("card_id", "name", "supertype", "set_printedTotal", "number", "set_id",
              "set_name", "ingestion_date"),
    key=("card_id", "ingestion_date"),
    partition_by=("ingestion_date",),
)

TCG_CARD_PRICES = TableContract(
    "tcg_card_prices",
    struct(("card_id", STRING), ("price_type", STRING), ("market", DOUBLE),
           ("tcg_update_date", DATE), ("ingestion_date", DATE)),
    required=("card_id", "price_type", "market", "tcg_update_date", "ingestion_date"),
    key=("card_id", "price_type", "ingestion_date"),
    partition_by=("ingestion_date",),
)

CATALOG_QUARANTINE = TableContract(
    "tcg_cards_quarantine",
    struct(("source_file", STRING), ("card_id", STRING), ("ingestion_date", DATE),
           ("failed_columns", ArrayType(STRING, True))),
    partition_by=("ingestion_date",),
)

CARD_MASTER = TableContract(
    "card_master",
    struct(("card_id", STRING), ("card_name", STRING), ("set_id", STRING),
           ("set_name", STRING), ("set_printedTotal", INT), ("number", STRING),
           ("card_number", STRING), ("rarity", STRING), ("supertype", STRING),
           ("image_small_url", STRING), ("image_large_url", STRING), ("release_date", DATE)),
    required=("card_id", "card_name", "set_id", "set_name", "set_printedTotal", "number"),
    key=("card_id",),
)

VARIANT_MASTER = TableContract(
    "card_price_variant_master",
    struct(("card_price_variant_id", LONG), ("card_id", STRING), ("price_type", STRING)),
    required=("card_price_variant_id", "card_id", "price_type"),
    key=("card_price_variant_id",),
)

PRICE_HISTORY = TableContract(
    "tcg_price_history",
    struct(("card_id", STRING), ("card_price_variant_id", LONG), ("price_date", DATE),
           ("tcg_update_date", DATE), ("market_price", DOUBLE), ("ingestion_date", DATE)),
    required=("card_id", "card_price_variant_id", "price_date", "tcg_update_date",
              "market_price", "ingestion_date"),
    key=("card_price_variant_id", "price_date"),
    partition_by=("price_date",),
)

WEEKLY_TOP_CARDS = TableContract(
    "weekly_top_tcg_cards",
    struct(("price_date", DATE), ("card_id", STRING), ("max_market_price", DOUBLE),
           ("rank", INT), ("ingestion_date", DATE)),
    required=("price_date", "card_id", "max_market_price", "rank", "ingestion_date"),
    key=("price_date", "card_id"),
    partition_by=("price_date",),
)

EBAY_LISTINGS = TableContract(
    "ebay_listings",
    struct(("listing_id", STRING), ("card_id", STRING), ("price_date", DATE),
           ("ingestion_date", DATE), ("title", STRING), ("title_normalized", STRING),
           ("image_url", STRING), ("thumbnail_url", STRING), ("price_value", DOUBLE),
           ("currency", STRING), ("condition", STRING), ("condition_id", INT),
           ("listing_url", STRING), ("is_graded", BOOL), ("grade_value", INT),
           ("parsed_grade", STRING), ("card_number_match", BOOL), ("set_match", BOOL),
           ("title_match_confidence", STRING)),
    required=("listing_id", "card_id", "price_date", "ingestion_date", "title", "title_normalized",
              "price_value", "currency", "listing_url", "is_graded", "card_number_match", "set_match",
              "title_match_confidence"),
    key=("card_id", "listing_id", "ingestion_date", "price_date"),
    partition_by=("price_date", "ingestion_date"),
)

LISTING_QUARANTINE = TableContract(
    "ebay_listings_quarantine",
    struct(("card_id", STRING), ("price_date", DATE), ("ingestion_date", DATE),
           ("listing_id", STRING), ("title", STRING), ("reasons", ArrayType(STRING, True))),
    partition_by=("price_date", "ingestion_date"),
)

MARKET_SNAPSHOT = TableContract(
    "ebay_market_snapshot",
    struct(("listing_id", STRING), ("card_id", STRING), ("price_value", DOUBLE),
           ("currency", STRING), ("condition", STRING), ("is_graded", BOOL),
           ("title_match_confidence", STRING), ("title", STRING), ("listing_url", STRING),
           ("ingestion_date", DATE)),
    required=("listing_id", "card_id", "price_value", "currency", "is_graded", "title_match_confidence",
              "title", "listing_url", "ingestion_date"),
    key=("card_id", "listing_id", "ingestion_date"),
    partition_by=("ingestion_date",),
)

MARKET_SUMMARY = TableContract(
    "ebay_card_market_summary",
    struct(("card_id", STRING), ("price_date", DATE), ("listing_count", LONG),
           ("min_price", DOUBLE), ("median_price", DOUBLE), ("max_price", DOUBLE),
           ("graded_listing_count", LONG), ("ungraded_listing_count", LONG)),
    key=("card_id",),
)

MARKET_SUMMARY_HISTORY = TableContract(
    "ebay_card_market_summary_history",
    StructType([StructField("as_of_date", DATE, True), *MARKET_SUMMARY.schema.fields]),
    key=("as_of_date", "card_id"),
    partition_by=("as_of_date",),
)

FAILED_PAGE_LEDGER = TableContract(
    "failed_page_ledger",
    struct(("source", STRING), ("run_id", STRING), ("failed_pages", ArrayType(INT, True))),
    key=("run_id",),
)


def check_columns(df: DataFrame, contract: TableContract) -> DataFrame:
    """Fail on missing, then on unexpected columns; return the frame in contract order."""
    have = set(df.columns)
    want = contract.columns
    missing = [c for c in want if c not in have]
    if missing:
        raise ValueError(f"{contract.name}: missing columns {missing}")
    extra = sorted(have - set(want))
    if extra:
        raise ValueError(f"{contract.name}: unexpected columns {extra}")
    return df.select(*[df[c].cast(f.dataType).alias(c) for c, f in zip(want, contract.schema)])
