"""Readers of the raw landing zone.

The landed inputs are four tables under one raw folder (``<raw>/<name>.parquet``), or the
original JSON files: catalogue pages as JSON arrays of cards and listing search results
as one JSON object per card. Every reader applies an explicit schema, so a malformed
file fails fast instead of silently widening the schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstack.sources.schemas import (
    API_REQUEST,
    CATALOG_RESPONSE,
    PAGE_FETCH,
    RAW_CATALOG_CARD,
    RAW_LISTING_ITEM,
    SEARCH_RESPONSE,
)


def _table(spark: SparkSession, raw_dir: str, name: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")


def catalog_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One raw card record per landed catalogue file, with its ``source_file`` path."""
    return _table(spark, raw_dir, "catalog_cards", RAW_CATALOG_CARD)


def listing_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One marketplace search result per searched card and crawl."""
    return _table(spark, raw_dir, "listing_items", RAW_LISTING_ITEM)


def page_fetches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One row per request attempt of the catalogue pulls and listing searches."""
    return _table(spark, raw_dir, "page_fetches", PAGE_FETCH)


def catalog_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One recorded response of the catalogue, with its body."""
    return _table(spark, raw_dir, "catalog_pages", CATALOG_RESPONSE)


def search_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One recorded response of the marketplace search, with its body."""
    return _table(spark, raw_dir, "search_pages", SEARCH_RESPONSE)


def api_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One raw read request against the search, card-detail and listings API."""
    return _table(spark, raw_dir, "api_requests", API_REQUEST)


_CARD_JSON = RAW_CATALOG_CARD[1:]  # the JSON objects carry no source_file


def read_catalog_json(spark: SparkSession, path: str) -> DataFrame:
    """Raw catalogue JSON under ``path``, recursively, as ``catalog_cards`` rows.

    Each file holds a JSON array of card objects (a lone object is accepted too). A
    ``multiLine`` file cannot be split, so large pulls should be landed as JSON Lines and
    read with :func:`read_catalog_json_lines`. Malformed JSON fails the read.
    """
    cards = (spark.read.schema(_CARD_JSON)
             .options(multiLine=True, recursiveFileLookup=True, pathGlobFilter="*.json",
                      mode="FAILFAST")
             .json(path))
    return cards.select(F.col("_metadata.file_path").alias("source_file"), *_CARD_JSON.fieldNames())


def read_catalog_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue records landed one JSON object per line; splittable at any size."""
    cards = (spark.read.schema(_CARD_JSON)
             .options(recursiveFileLookup=True, pathGlobFilter="*.json", mode="FAILFAST")
             .json(path))
    return cards.select(F.col("_metadata.file_path").alias("source_file"), *_CARD_JSON.fieldNames())


_ITEM_FIELDS = ("itemId", "title", "price", "condition", "conditionId", "itemWebUrl", "image",
                "thumbnailImages")
_SEARCH_RESULT_JSON = (
    "itemSummaries array<struct<itemId:string, title:string, "
    "price:struct<value:string, currency:string>, condition:string, conditionId:string, "
    "itemWebUrl:string, image:struct<imageUrl:string>, "
    "thumbnailImages:array<struct<imageUrl:string>>>>"
)


def read_listing_json(spark: SparkSession, path: str) -> DataFrame:
    """Listing search results landed as ``price_date=<d>/ingestion_date=<d>/<card_id>.json``.

    One JSON object per file with an ``itemSummaries`` array; the searched card id is the
    file name. Returns ``listing_items`` rows; a file with no items gives no rows and the
    file's modification time stands in for ``landed_at``.
    """
    raw = (spark.read.schema(_SEARCH_RESULT_JSON + ", price_date date, ingestion_date date")
           .options(multiLine=True, basePath=path, mode="FAILFAST")
           .json(f"{path.rstrip('/')}/price_date=*/ingestion_date=*/*.json"))
    name = F.col("_metadata.file_name")
    # file names are URL-encoded except for '+', which must survive the decode
    stem = F.regexp_replace(name, r"\.json$", "")
    card_id = F.url_decode(F.replace(stem, F.lit("+"), F.lit("%2B")))
    items = raw.select(card_id.alias("card_id"), "price_date", "ingestion_date",
                       F.col("_metadata.file_modification_time").alias("landed_at"),
                       F.explode("itemSummaries").alias("item"))
    return items.select("card_id", "price_date", "ingestion_date",
                        *[F.col(f"item.{f}").alias(f) for f in _ITEM_FIELDS],
                        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))


def read_listing_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Listing rows landed as JSON Lines under ``price_date=<d>/ingestion_date=<d>``.

    The crawl dates come from the folder names and ``card_id`` is a field of each line,
    so the files split at any size.
    """
    return (spark.read.schema(RAW_LISTING_ITEM)
            .options(basePath=path, mode="FAILFAST",
                     timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .json(path)
            .select(*RAW_LISTING_ITEM.fieldNames()))
