"""Import of an archive of raw files in their original JSON form.

Catalogue files hold a JSON array of card objects, listing files one search result with its
``itemSummaries``. The dates, and for listings the searched card, stand only in the path:
``.../price_date=<d>/ingestion_date=<d>/<card id>.json``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from slabstack.functions import required_path_date
from slabstack.operators import catalog
from slabstack.plans import jobs
from slabstack.session import checkpoint_dir
from slabstack.sources.lake import Lake, read_table
from slabstack.sources.schemas import EBAY_LISTINGS, RAW_CATALOG_CARD, RAW_LISTING_ITEM, SEARCH_RESULT

_CARDS = ArrayType(RAW_CATALOG_CARD[1:])
_LISTING_FILE = r"price_date=([^/]+)/ingestion_date=([^/]+)/(.+)\.json$"


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``content`` of every JSON file below ``folder``.

    Spark does not list files without a single byte, so they are not in the result.
    """
    files = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.json", wholetext=True).text(folder)
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return files.select(path.alias("path"), F.col("value").alias("content"))


def _parsed(files: DataFrame, schema: DataType) -> DataFrame:
    """``path`` and ``records`` of each file, read once and kept; fails on one that is no JSON."""
    unreadable = F.raise_error(F.concat(F.lit("not readable as JSON: "), "path"))
    records = F.coalesce(F.from_json("content", schema, {"mode": "FAILFAST"}), unreadable)
    return files.select("path", records.alias("records")).checkpoint()


def _path_part(number: int) -> F.Column:
    return F.regexp_extract("path", _LISTING_FILE, number)


def import_archive(spark: SparkSession, catalog_files: DataFrame, listing_files: DataFrame, lake: Lake) -> DataFrame:
    """Stage all files (``path``, ``content``) and account for each of them.

    Writes the staged cards, prices and listings with their quarantines, and the dimensions that
    listings are matched with. All files are parsed first, so one that is not readable as JSON
    stops the import before any table is written. Returns per file how many records it holds
    and how many rows the staging tables got from it.
    """
    checkpoint_dir(spark)
    card_files = _parsed(catalog_files, _CARDS)
    item_files = _parsed(listing_files, SEARCH_RESULT).select(
        _path_part(3).alias("card_id"), _path_part(1).cast("date").alias("price_date"),
        _path_part(2).cast("date").alias("ingestion_date"), F.col("records.itemSummaries").alias("items"))

    cards = card_files.select(F.col("path").alias("source_file"), F.inline("records"))
    items = item_files.select("card_id", "price_date", "ingestion_date", F.inline("items")).withColumn(
        "landed_at", F.lit(None).cast("timestamp_ntz")).select(*RAW_LISTING_ITEM.fieldNames())
    jobs.stage_catalog(spark, cards, lake)
    jobs.rebuild_dimensions(spark, lake)
    jobs.stage_listing_crawls(spark, items, lake)

    def rows(table: DataFrame, keys: list[str], name: str) -> DataFrame:
        return table.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))

    def held(records: str) -> F.Column:
        return F.coalesce(F.size(records), F.lit(0)).cast("long").alias("record_count")

    none = F.lit(0).cast("long")
    catalogue = (card_files.select(F.col("path").alias("source_file"), held("records"))
                 .join(rows(catalog.stage_cards(cards, keep=("source_file",)), ["source_file"], "staged"), "source_file", "left")
                 .join(rows(catalog.stage_prices(cards, keep=("source_file",)), ["source_file"], "prices"), "source_file", "left")
                 .select(F.lit("catalog").alias("kind"), F.col("source_file").alias("name"),
                         F.lit(None).cast("date").alias("price_date"),
                         required_path_date(F.col("source_file")).alias("ingestion_date"), "record_count",
                         F.coalesce("staged", none).alias("staged_count"), F.coalesce("prices", none).alias("price_count")))
    search = ["card_id", "price_date", "ingestion_date"]
    staged = read_table(spark, lake.path(EBAY_LISTINGS), EBAY_LISTINGS.schema)
    listings = (item_files.select(*search, F.when(F.col("items").isNull(), none).otherwise(held("items")).alias("record_count"))
                .join(rows(staged, search, "staged"), search, "left")
                .select(F.lit("listings").alias("kind"), F.col("card_id").alias("name"), "price_date", "ingestion_date",
                        "record_count", F.coalesce("staged", none).alias("staged_count"),
                        F.lit(None).cast("long").alias("price_count")))
    return catalogue.unionByName(listings)
