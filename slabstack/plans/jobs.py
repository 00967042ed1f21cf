"""Table jobs: each reads inputs, validates, and writes lake tables idempotently.

* Staging replaces only the ingestion-date (or crawl) partitions it stages, so rerunning
  a date, or a late backfill file for it, converges to the same table.
* The price fact and new listing crawls append only partitions not yet present, so a
  stopped run resumes without duplicates and a second run adds nothing.
* Dimensions and the summary are replaced whole, as a new version folder.
* ``upsert_*`` merge new pulls into the dimensions with commutative, idempotent merges
  (min of the tie-rule struct; insert-if-absent), so pulls may arrive in any order.

Jobs take a :class:`~slabstack.sources.lake.Lake` and never read the clock: dates are
parameters with data-derived defaults.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from slabstack.functions import required_path_date
from slabstack.operators import catalog, crawl, history, listings, market, market_reports, quality, serving
from slabstack.operators.stats import broadcast_if_small
from slabstack.sources import lake as sinks
from slabstack.sources.lake import Lake
from slabstack.sources.schemas import (
    CARD_MASTER,
    CATALOG_QUARANTINE,
    EBAY_LISTINGS,
    FAILED_PAGE_LEDGER,
    LISTING_QUARANTINE,
    MARKET_SNAPSHOT,
    MARKET_SUMMARY,
    MARKET_SUMMARY_HISTORY,
    PRICE_HISTORY,
    TCG_CARD_PRICES,
    TCG_CARDS,
    VARIANT_MASTER,
    WEEKLY_TOP_CARDS,
    TableContract,
    check_columns,
)

log = logging.getLogger(__name__)

CARD_STATE = "card_master_state"
CARD_PULL_RECORDS = "card_pull_records"
CARD_HISTORY = "card_master_history"
MERGED_PULLS = "card_master_merged_pulls"


def check_not_null(df: DataFrame, contract: TableContract) -> None:
    """Fail with the counts if a required column holds nulls (NaN counts as null)."""
    quality.assert_not_null(df, contract)


def _read(spark: SparkSession, lake: Lake, contract: TableContract) -> DataFrame:
    return sinks.read_table(spark, lake.path(contract), contract.schema)


def _read_dimension(spark: SparkSession, lake: Lake, contract: TableContract) -> DataFrame:
    return sinks.read_versioned(spark, lake.path(contract), contract.schema)


# ---- catalogue chain -----------------------------------------------------------------------

@dataclass
class StagedCounts:
    cards: int
    prices: int
    quarantined: int


def stage_catalog(spark: SparkSession, raw_cards: DataFrame, lake: Lake,
                  ingestion_date: str | None = None) -> StagedCounts:
    """Stage raw catalogue records into ``tcg_cards``, ``tcg_card_prices`` and the quarantine.

    With ``ingestion_date`` only that pull is staged; otherwise every pull in the input.
    Both staged tables are validated before either is written, and each write replaces
    only the ingestion-date partitions it stages.
    """
    raw = raw_cards
    if ingestion_date is not None:
        raw = raw.where(required_path_date(F.col("source_file")) == F.lit(ingestion_date).cast("date"))
    # typed rows are kept between check and write, so dates and prices are parsed once
    candidates = catalog.card_candidates(raw).persist(StorageLevel.MEMORY_AND_DISK)
    prices = check_columns(catalog.stage_prices(raw), TCG_CARD_PRICES).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cards = check_columns(catalog.accepted_cards(candidates), TCG_CARDS)
        quarantine = check_columns(catalog.rejected_cards(candidates), CATALOG_QUARANTINE)
        check_not_null(cards, TCG_CARDS)
        check_not_null(prices, TCG_CARD_PRICES)
        failed = F.size("failed_columns") > 0
        found = candidates.groupBy(F.col("ingestion_date").cast("string").alias("pull")).agg(
            F.count_if(~failed).alias("cards"), F.count_if(failed).alias("quarantined")).collect()
        counts = StagedCounts(sum(r.cards for r in found), prices.count(), sum(r.quarantined for r in found))
        pulls = [(r.pull,) for r in found]
        sinks.replace_partitions(cards, lake.path(TCG_CARDS), TCG_CARDS.partition_by, pulls)
        sinks.replace_partitions(prices, lake.path(TCG_CARD_PRICES), TCG_CARD_PRICES.partition_by, pulls)
        sinks.replace_partitions(quarantine, lake.path(CATALOG_QUARANTINE), CATALOG_QUARANTINE.partition_by, pulls)
    finally:
        candidates.unpersist()
        prices.unpersist()
    log.info("staged catalogue %s: %s", ingestion_date or "all pulls", counts)
    return counts


def rebuild_dimensions(spark: SparkSession, lake: Lake) -> None:
    """Rebuild ``card_master`` and ``card_price_variant_master`` from every staged pull."""
    cards = check_columns(catalog.card_master(_read(spark, lake, TCG_CARDS)), CARD_MASTER)
    variants = check_columns(catalog.variant_master(_read(spark, lake, TCG_CARD_PRICES)), VARIANT_MASTER)
    sinks.overwrite_table(spark, cards, lake.path(CARD_MASTER))
    quality.assert_unique(_read_dimension(spark, lake, CARD_MASTER), CARD_MASTER.key, CARD_MASTER.name)
    sinks.overwrite_table(spark, variants, lake.path(VARIANT_MASTER))
    catalog.assert_unique_ids(_read_dimension(spark, lake, VARIANT_MASTER))


NAME_INDEX = "card_name_index"
INDEXED_NAMES = "card_names_indexed"
NAME_BUCKETS = 128
_INDEX_SCHEMA = "gram string, card_id string, bucket int"


def _gram_bucket() -> F.Column:
    return F.pmod(F.xxhash64("gram"), F.lit(NAME_BUCKETS)).cast("int")


def update_name_index(spark: SparkSession, lake: Lake) -> list[int]:
    """Bring the index of card names up to date with the card dimension.

    The index holds, in folders by a hash of the part, every letter and pair of letters of each
    name. The names that it was made from are kept beside it; only folders with a part of a
    name that is new, changed or gone are written again. Returns those folders' numbers.
    """
    cards = _read_dimension(spark, lake, CARD_MASTER).select("card_id", "card_name")
    names_path = lake.path(INDEXED_NAMES, "processed")
    indexed = sinks.read_versioned(spark, names_path, cards.schema)
    changed = cards.exceptAll(indexed).unionByName(indexed.exceptAll(cards))
    buckets = sorted(r[0] for r in serving.card_name_grams(changed).select(_gram_bucket()).distinct().collect())
    if buckets:
        grams = serving.card_name_grams(cards).withColumn("bucket", _gram_bucket()).where(F.col("bucket").isin(buckets))
        sinks.replace_partitions(grams, lake.path(NAME_INDEX, "processed"), ["bucket"], [(str(b),) for b in buckets])
        sinks.overwrite_table(spark, cards, names_path)
    return buckets


def read_name_index(spark: SparkSession, lake: Lake, grams: DataFrame) -> DataFrame:
    """``gram, card_id`` for the folders of the name index that may hold the given grams."""
    buckets = [r[0] for r in grams.select(_gram_bucket()).distinct().collect()]
    index = sinks.read_table(spark, lake.path(NAME_INDEX, "processed"), StructType.fromDDL(_INDEX_SCHEMA))
    return index.where(F.col("bucket").isin(buckets)).drop("bucket")


def staged_price_dates(spark: SparkSession, lake: Lake) -> list[str]:
    return sinks.partition_values(spark, lake.path(TCG_CARD_PRICES), "ingestion_date")


SLICE_SOURCES = "tcg_price_history_sources"
_SOURCES_SCHEMA = "price_date date, pulls string"


def _pulls_upto(pulls: dict[str, str], price_date: str) -> str:
    """A name for the contents of all staged pulls that a slice is made from."""
    return sha256("\n".join(f"{day} {pulls[day]}" for day in sorted(pulls) if day <= price_date).encode()).hexdigest()


def _record_slices(spark: SparkSession, lake: Lake, pulls: dict[str, str], price_dates: list[str]) -> None:
    """Note what the slices were made from, after they are written."""
    rows = spark.createDataFrame([(d, _pulls_upto(pulls, d)) for d in price_dates], "price_date string, pulls string")
    sinks.replace_partitions(rows.withColumn("price_date", F.col("price_date").cast("date")),
                             lake.path(SLICE_SOURCES, "processed"), ["price_date"])


def _slice_to_carry_on(spark: SparkSession, lake: Lake, pulls: dict[str, str], price_date: str) -> str | None:
    """The date of the slice before, if the pulls it was made from are still the same."""
    earlier = [d for d in sinks.partition_values(spark, lake.path(PRICE_HISTORY), "price_date") if d < price_date]
    if not earlier:
        return None
    last = max(earlier)
    made_from = sinks.read_table(spark, lake.path(SLICE_SOURCES, "processed"), StructType.fromDDL(_SOURCES_SCHEMA)) \
        .where(F.col("price_date") == F.lit(last).cast("date")).first()
    return last if made_from and made_from.pulls == _pulls_upto(pulls, last) else None


def append_price_history(spark: SparkSession, lake: Lake, price_date: str | None = None) -> bool:
    """Append the fact's slice for ``price_date`` (default: the latest staged pull) if absent.

    The slice carries the one before it on, so only the pulls since are read. If an older pull
    was added or staged again in the meantime, all pulls are. The dimensions must have been
    rebuilt since the last pull was staged. Returns whether a slice was written; a rerun for
    the same date writes nothing.
    """
    pulls = sinks.partition_contents(spark, lake.path(TCG_CARD_PRICES), "ingestion_date")
    if price_date is None:
        if not pulls:
            return False
        price_date = max(pulls)
    if price_date in sinks.partition_values(spark, lake.path(PRICE_HISTORY), "price_date"):
        return False
    prices = _read(spark, lake, TCG_CARD_PRICES)
    previous = None
    if last := _slice_to_carry_on(spark, lake, pulls, price_date):
        since = F.lit(last).cast("date")
        prices = prices.where(F.col("ingestion_date") > since)
        previous = _read(spark, lake, PRICE_HISTORY).where(F.col("price_date") == since)
    variants = _read_dimension(spark, lake, VARIANT_MASTER)
    rows = check_columns(catalog.price_history_slice(prices, variants, price_date, previous), PRICE_HISTORY)
    sinks.append_absent_partitions(spark, rows, lake.path(PRICE_HISTORY), PRICE_HISTORY.partition_by)
    _record_slices(spark, lake, pulls, [price_date])
    return True


def backfill_price_history(spark: SparkSession, lake: Lake) -> list[str]:
    """Write one fact slice for every staged pull date still absent; returns those dates.

    The missing slices are computed in one as-of plan and written in one job, so a stop
    before the commit leaves nothing and the restart writes them all; dates already
    present are never rewritten.
    """
    present = set(sinks.partition_values(spark, lake.path(PRICE_HISTORY), "price_date"))
    pulls = sinks.partition_contents(spark, lake.path(TCG_CARD_PRICES), "ingestion_date")
    missing = sorted(set(pulls) - present)
    if not missing:
        return []
    prices = _read(spark, lake, TCG_CARD_PRICES)
    variants = _read_dimension(spark, lake, VARIANT_MASTER)
    dates = spark.createDataFrame([(d,) for d in missing], "price_date string").select(
        F.col("price_date").cast("date").alias("price_date"))
    rows = check_columns(catalog.price_history_all(prices, variants, dates), PRICE_HISTORY)
    sinks.append_absent_partitions(spark, rows, lake.path(PRICE_HISTORY), PRICE_HISTORY.partition_by)
    _record_slices(spark, lake, pulls, missing)
    return missing


def write_leaderboard(spark: SparkSession, lake: Lake, price_date: str | None = None,
                      n: int = catalog.TOP_N) -> None:
    """Replace the leaderboard partition of ``price_date`` (default: every fact week)."""
    variants = _read_dimension(spark, lake, VARIANT_MASTER)
    catalog.assert_unique_ids(variants)
    history = _read(spark, lake, PRICE_HISTORY)
    if price_date is not None:
        history = history.where(F.col("price_date") == F.lit(price_date).cast("date"))
    board = check_columns(catalog.leaderboard(history, variants, _read_dimension(spark, lake, CARD_MASTER), n),
                          WEEKLY_TOP_CARDS)
    sinks.replace_partitions(board, lake.path(WEEKLY_TOP_CARDS), WEEKLY_TOP_CARDS.partition_by)


def latest_pull_date(raw_cards: DataFrame) -> str | None:
    """The latest ingestion date named by the landed catalogue paths."""
    d = raw_cards.agg(F.max(required_path_date(F.col("source_file")))).first()[0]
    return d.isoformat() if d is not None else None


def weekly_catalog_refresh(spark: SparkSession, raw_cards: DataFrame, lake: Lake,
                           ingestion_date: str | None = None, n: int = catalog.TOP_N) -> DataFrame:
    """Stage one pull, rebuild both dimensions, append its price slice, write its leaderboard.

    A first run (nothing staged yet) stages every pull. Returns the leaderboard rows of
    the pull's week; a rerun for the same date leaves every table unchanged.
    """
    d = ingestion_date or latest_pull_date(raw_cards)
    first_run = not staged_price_dates(spark, lake) and not sinks.exists(spark, lake.path(TCG_CARDS))
    stage_catalog(spark, raw_cards, lake, None if first_run else d)
    rebuild_dimensions(spark, lake)
    update_name_index(spark, lake)
    append_price_history(spark, lake, d)
    write_leaderboard(spark, lake, d, n)
    return _read(spark, lake, WEEKLY_TOP_CARDS).where(F.col("price_date") == F.lit(d).cast("date"))


def full_catalog_build(spark: SparkSession, raw_cards: DataFrame, lake: Lake,
                       n: int = catalog.TOP_N) -> None:
    """Stage every pull, build both dimensions, the whole fact and every leaderboard week."""
    stage_catalog(spark, raw_cards, lake)
    rebuild_dimensions(spark, lake)
    update_name_index(spark, lake)
    backfill_price_history(spark, lake)
    write_leaderboard(spark, lake, None, n)


# ---- incremental dimensions -----------------------------------------------------------------

_STATE_SCHEMA = "card_id string, r struct<" + ", ".join(
    f"{c}:{t}" for c, t in (
        ("ingestion_date", "date"), ("name", "string"), ("supertype", "string"),
        ("set_printedTotal", "int"), ("number", "string"), ("rarity", "string"),
        ("set_id", "string"), ("set_name", "string"), ("set_releaseDate", "date"),
        ("image_small_url", "string"), ("image_large_url", "string"))) + ">"


def upsert_card_master(spark: SparkSession, lake: Lake, ingestion_dates: list[str]) -> DataFrame:
    """Merge staged pulls into the card dimension; returns the dimension afterwards.

    The state keeps each card's chosen record with its ingestion date; merging takes the
    minimum under the dimension's tie rule, which is commutative and idempotent, so pulls
    merge in any order or grouping, a late older pull wins, and a repeat changes nothing.
    """
    state_path = lake.path(CARD_STATE, "processed")
    state = sinks.read_versioned(spark, state_path, StructType.fromDDL(_STATE_SCHEMA))
    dates = [F.lit(d).cast("date") for d in ingestion_dates]
    staged = _read(spark, lake, TCG_CARDS).where(F.col("ingestion_date").isin(*dates))
    incoming = staged.groupBy("card_id").agg(F.min(F.struct(*catalog.CARD_ORDER)).alias("r"))
    merged = (state.unionByName(incoming).groupBy("card_id").agg(F.min("r").alias("r")))
    sinks.overwrite_table(spark, merged, state_path)
    current = sinks.read_versioned(spark, state_path, StructType.fromDDL(_STATE_SCHEMA))
    master = check_columns(current.select(*catalog.master_columns()), CARD_MASTER)
    sinks.overwrite_table(spark, master, lake.path(CARD_MASTER))
    log_path = lake.path(MERGED_PULLS, "processed")
    spark.createDataFrame([(d,) for d in ingestion_dates], "ingestion_date string").select(
        F.col("ingestion_date").cast("date")).write.mode("append").parquet(log_path)
    return _read_dimension(spark, lake, CARD_MASTER)


def upsert_variant_master(spark: SparkSession, lake: Lake, ingestion_dates: list[str]) -> DataFrame:
    """Insert unseen (card_id, price_type) pairs with their ids; existing rows never change."""
    current = _read_dimension(spark, lake, VARIANT_MASTER)
    dates = [F.lit(d).cast("date") for d in ingestion_dates]
    staged = _read(spark, lake, TCG_CARD_PRICES).where(F.col("ingestion_date").isin(*dates))
    new = catalog.variant_master(staged).join(current, ["card_id", "price_type"], "left_anti")
    merged = check_columns(current.unionByName(new), VARIANT_MASTER)
    catalog.assert_unique_ids(merged)
    sinks.overwrite_table(spark, merged, lake.path(VARIANT_MASTER))
    return _read_dimension(spark, lake, VARIANT_MASTER)


def merge_card_history(spark: SparkSession, lake: Lake, ingestion_dates: list[str]) -> DataFrame:
    """Merge staged pulls into the type-2 card history; returns the history afterwards.

    Each merged pull's tie-rule record per card is appended to ``card_pull_records`` (a
    pull already recorded is skipped). Only the cards those pulls touch get their versions
    rebuilt from their records, which closes versions whose attributes changed and opens
    new ones, in any merge order; every other card's versions are carried over as they are.
    """
    dates = [F.lit(d).cast("date") for d in ingestion_dates]
    staged = _read(spark, lake, TCG_CARDS).where(F.col("ingestion_date").isin(*dates))
    records = history.card_records_per_pull(staged)
    records_path = lake.path(CARD_PULL_RECORDS, "processed")
    sinks.append_absent_partitions(spark, records, records_path, ["ingestion_date"])
    every = spark.read.parquet(records_path)
    touched = records.select("card_id").distinct()
    rebuilt = history.versions_from_records(every.join(touched, "card_id", "left_semi"))
    history_path = lake.path(CARD_HISTORY, "processed")
    current = sinks.current_version(spark, history_path)
    if current is not None:
        kept = spark.read.parquet(current).join(touched, "card_id", "left_anti")
        rebuilt = kept.unionByName(rebuilt)
    sinks.overwrite_table(spark, rebuilt, history_path)
    return spark.read.parquet(sinks.current_version(spark, history_path))


# ---- listing chain ---------------------------------------------------------------------------

def _only_crawls(spark: SparkSession, rows: DataFrame, crawls: list[tuple[str, str]]) -> DataFrame:
    """Rows of the given (price_date, ingestion_date) crawls, as a semi-join to a crawl list.

    The days are also given as plain values, by which partition folders are skipped.
    """
    days = [F.lit(day).cast("date") for day in sorted({day for _, day in crawls})]
    rows = rows.where(F.col("ingestion_date").isin(*days))
    wanted = spark.createDataFrame(crawls, "price_date string, ingestion_date string").select(
        F.col("price_date").cast("date"), F.col("ingestion_date").cast("date"))
    return rows.join(broadcast_if_small(wanted), ["price_date", "ingestion_date"], "left_semi")


def raw_crawls(raw_listings: DataFrame) -> list[tuple[str, str]]:
    """Distinct (price_date, ingestion_date) crawls of the landed listings (a small list)."""
    rows = raw_listings.select("price_date", "ingestion_date").distinct().collect()
    return sorted((r[0].isoformat(), r[1].isoformat()) for r in rows)


SCREENED_LISTINGS = "ebay_listings_screened"
_SCREENED_SCHEMA = (StructType([*EBAY_LISTINGS.schema]).add("reasons", ArrayType(StringType())).add("title_missing", "boolean")
                    .add("row_hash", "long").add("late", "integer").add("cards_version", "string"))


def is_late() -> F.Column:
    """Whether a raw listing row landed after the day of its crawl had ended."""
    return F.col("landed_at") >= F.date_add("ingestion_date", 1).cast("timestamp_ntz")


def _cards_version(spark: SparkSession, lake: Lake) -> str:
    """The name of the card dimension's current version."""
    return (sinks.current_version(spark, lake.path(CARD_MASTER)) or "none").rsplit("/", 1)[-1]


def _landed(raw_listings: DataFrame) -> DataFrame:
    """Raw rows with a hash of all their fields, and 1 for late ones or 0."""
    return raw_listings.withColumns({"row_hash": F.xxhash64(*sorted(raw_listings.columns)),
                                     "late": F.coalesce(is_late(), F.lit(False)).cast("int")})


def _screened(spark: SparkSession, landed: DataFrame, lake: Lake) -> DataFrame:
    """Landed rows as the screened table holds them: scored, with their hash and the version of
    the card dimension that they were scored against."""
    return listings.screen_listings(landed, _read_dimension(spark, lake, CARD_MASTER), keep=("row_hash", "late")) \
        .withColumn("cards_version", F.lit(_cards_version(spark, lake)))


def _screened_on_time(spark: SparkSession, raw_listings: DataFrame, lake: Lake,
                      crawls: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Those of the given crawls whose rows that landed in time are stored as screened already.

    The same rows must be there, scored against the cards as they are now.
    """
    path, landed = lake.path(SCREENED_LISTINGS), _landed(raw_listings)
    if not crawls or not sinks.exists(spark, path):
        return []
    version = _cards_version(spark, lake)
    stored = sinks.read_table(spark, path, _SCREENED_SCHEMA)

    def contents(rows: DataFrame, cards_version: F.Column) -> DataFrame:
        return _only_crawls(spark, rows.where("late = 0"), crawls).groupBy(*listings.CRAWL).agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(F.hash("row_hash").cast("long")).alias("checksum"),
            F.min(cards_version).alias("oldest_cards"), F.max(cards_version).alias("newest_cards"))

    now = contents(landed, F.lit(version))
    return raw_crawls(now.join(contents(stored, F.col("cards_version")), now.columns, "left_semi"))


def _screen_crawls(spark: SparkSession, raw_listings: DataFrame, lake: Lake, crawls: list[tuple[str, str]],
                   on_time: Sequence[tuple[str, str]] = ()) -> DataFrame:
    """Score the raw rows of the given crawls once, write them and return them as written.

    Of the crawls in ``on_time`` only the late rows are scored; the others are stored already.
    The quarantine is cut from the written rows right away.
    """
    path, landed = lake.path(SCREENED_LISTINGS), _landed(raw_listings)
    whole = [crawl for crawl in crawls if crawl not in on_time]
    for rows, part, folders in ((landed, whole, "01"), (landed.where("late = 1"), list(on_time), "1")):
        if part:
            sinks.replace_partitions(_screened(spark, _only_crawls(spark, rows, part), lake), path,
                                     [*EBAY_LISTINGS.partition_by, "late"],
                                     [(*crawl, late) for crawl in part for late in folders])
    written = _only_crawls(spark, sinks.read_table(spark, path, _SCREENED_SCHEMA), crawls)
    report = check_columns(listings.quarantined_rows(written), LISTING_QUARANTINE)
    sinks.replace_partitions(report, lake.path(LISTING_QUARANTINE), LISTING_QUARANTINE.partition_by, crawls, gather=False)
    return written


def stage_listing_crawls(spark: SparkSession, raw_listings: DataFrame, lake: Lake,
                         crawls: list[tuple[str, str]] | None = None) -> DataFrame:
    """Stage and score the given crawls (default: all), replacing their partitions.

    Every raw row is scored once; the staged rows, the quarantine report beside them and the
    counts of kept and screened-out rows, which are logged and returned, are cut from the
    result. A crawl with no kept rows writes nothing.
    """
    crawls = raw_crawls(raw_listings) if crawls is None else crawls
    return _stage_screened(_screen_crawls(spark, raw_listings, lake, crawls), lake, crawls)


def _stage_screened(screened: DataFrame, lake: Lake, crawls: list[tuple[str, str]]) -> DataFrame:
    """Replace the staged partitions of the given crawls by their screened rows; returns the counts."""
    staged = check_columns(listings.staged_rows(screened), EBAY_LISTINGS)
    sinks.replace_partitions(staged, lake.path(EBAY_LISTINGS), EBAY_LISTINGS.partition_by, crawls, gather=False)
    counts = listings.screening_counts(screened)
    _log_screening(counts)
    return counts


def _log_screening(counts: DataFrame) -> None:
    """Log kept and screened-out rows per crawl (one small row per crawl)."""
    for row in counts.collect():
        log.info("crawl %s/%s: kept %d, screened out %d", row.price_date, row.ingestion_date,
                 row.kept_count, row.dropped_count)


def stage_new_crawls(spark: SparkSession, raw_listings: DataFrame, lake: Lake) -> DataFrame:
    """Stage only crawls absent from ``ebay_listings`` and return the whole staged table.

    Each new crawl partition is written in the same job, so it lands whole or not at
    all; a repeated or resumed run stages nothing twice.
    """
    path = lake.path(EBAY_LISTINGS)
    present = set(sinks.nested_partition_values(spark, path, ["price_date", "ingestion_date"]))
    new = [c for c in raw_crawls(raw_listings) if c not in present]
    if new:
        screened = _screen_crawls(spark, raw_listings, lake, new)
        staged = check_columns(listings.staged_rows(screened), EBAY_LISTINGS)
        sinks.append_absent_partitions(spark, staged, path, EBAY_LISTINGS.partition_by, gather=False)
        _log_screening(listings.screening_counts(screened))
    return _read(spark, lake, EBAY_LISTINGS)


def write_snapshots(spark: SparkSession, lake: Lake, latest_only: bool = False) -> list[str]:
    """Write the snapshot partition of each staged crawl day that lacks one.

    A day with several crawls is always rewritten from all of them, as a snapshot does not
    tell which of them it holds.

    With ``latest_only`` the latest crawl's partition is replaced instead, as one weekly
    run does. Returns the crawl days written.
    """
    staged = _read(spark, lake, EBAY_LISTINGS)
    path = lake.path(MARKET_SNAPSHOT)
    if latest_only:
        snap = check_columns(listings.market_snapshot(staged), MARKET_SNAPSHOT)
        sinks.replace_partitions(snap, path, MARKET_SNAPSHOT.partition_by)
        return [r[0].isoformat() for r in snap.select("ingestion_date").distinct().collect()]
    days = [day for _, day in sinks.nested_partition_values(
        spark, lake.path(EBAY_LISTINGS), ["price_date", "ingestion_date"])]
    have = set(sinks.partition_values(spark, path, "ingestion_date"))
    missing = sorted({day for day in days if day not in have or days.count(day) > 1})
    replace_snapshots(spark, lake, missing)
    return missing


def replace_snapshots(spark: SparkSession, lake: Lake, days: list[str]) -> None:
    """Rewrite the snapshot partitions of the given crawl days from their staged listings."""
    if not days:
        return
    wanted = F.col("ingestion_date").isin(*[F.lit(d).cast("date") for d in days])
    rows = _read(spark, lake, EBAY_LISTINGS).where(wanted)
    snap = check_columns(listings.market_snapshot_history(rows), MARKET_SNAPSHOT)
    sinks.replace_partitions(snap, lake.path(MARKET_SNAPSHOT), MARKET_SNAPSHOT.partition_by,
                             [(day,) for day in days], gather=False)


PRICE_COUNTS = "listing_price_counts"
PRICE_COUNTS_BY_DAY = "listing_price_counts_by_day"
COUNTED_DAYS = "listing_price_counted_days"
_COUNTS_SCHEMA = "card_id string, is_graded boolean, price_value double, listing_count bigint"
_DAY_SCHEMA = "ingestion_date date, contents string"


def _listed_days(spark: SparkSession, days: list[tuple[str, str, int]]) -> DataFrame:
    """Snapshot days as a small table: each with the name of its contents and a sign."""
    rows = spark.createDataFrame(days, "ingestion_date string, contents string, sign int")
    return broadcast_if_small(rows.withColumn("ingestion_date", F.col("ingestion_date").cast("date")))


def _daily_price_counts(spark: SparkSession, lake: Lake, days: list[tuple[str, str, int]]) -> DataFrame:
    """The stored price counts of the given days, with their ``sign``."""
    daily = sinks.read_table(spark, lake.path(PRICE_COUNTS_BY_DAY, "processed"),
                             StructType.fromDDL(f"{_COUNTS_SCHEMA}, {_DAY_SCHEMA}"))
    wanted = daily.where(F.col("ingestion_date").isin(*[F.lit(day).cast("date") for day, _, _ in days]))
    return wanted.join(_listed_days(spark, days), ["ingestion_date", "contents"])


def update_price_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Bring the counts of snapshot listings per card and price up to date; returns them.

    Only snapshot days that are new, or were written again since, are read. Their counts are
    kept by day, so that a replaced or removed day can be taken off the total again. Each
    version of the total goes with a list of the days in it, written before; a run that stops
    half-way leaves the version before in force, and the next run does the same work again.
    """
    days = sinks.partition_contents(spark, lake.path(MARKET_SNAPSHOT), "ingestion_date")
    total_path, days_path, daily_path = (
        lake.path(name, "processed") for name in (PRICE_COUNTS, COUNTED_DAYS, PRICE_COUNTS_BY_DAY))
    current = sinks.current_version(spark, total_path)
    counted = {} if current is None else {
        r.ingestion_date.isoformat(): r.contents
        for r in spark.read.schema(_DAY_SCHEMA).parquet(f"{days_path}/{current.rsplit('/', 1)[1]}").collect()}
    total = sinks.read_versioned(spark, total_path, StructType.fromDDL(_COUNTS_SCHEMA))
    added = {day: name for day, name in days.items() if counted.get(day) != name}
    removed = {day: name for day, name in counted.items() if days.get(day) != name}
    if current is not None and not added and not removed:
        return total

    if added:
        fresh = _read(spark, lake, MARKET_SNAPSHOT).where(
            F.col("ingestion_date").isin(*[F.lit(day).cast("date") for day in added]))
        daily = market.snapshot_price_counts(fresh, "ingestion_date").join(
            _listed_days(spark, [(*change, 1) for change in added.items()]).drop("sign"), "ingestion_date")
        sinks.replace_partitions(daily, daily_path, ["ingestion_date", "contents"])
    changes = [(*change, 1) for change in added.items()] + [(*change, -1) for change in removed.items()]
    if changes:
        changed = _daily_price_counts(spark, lake, changes).withColumn(
            "listing_count", F.col("listing_count") * F.col("sign"))
        total = total.unionByName(changed.select(*total.columns)).groupBy(
            "card_id", "is_graded", "price_value").agg(F.sum("listing_count").alias("listing_count")).where("listing_count != 0")
    version = sinks.next_version(spark, total_path).rsplit("/", 1)[1]
    spark.createDataFrame(sorted(days.items()), "ingestion_date string, contents string").select(
        F.col("ingestion_date").cast("date"), "contents").write.mode("overwrite").parquet(f"{days_path}/{version}")
    sinks.overwrite_table(spark, total, total_path)
    return sinks.read_versioned(spark, total_path, StructType.fromDDL(_COUNTS_SCHEMA))


def rebuild_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Replace the market summary from the price counts and the leaderboard.

    Old snapshots are not read again; see :func:`update_price_counts`.
    """
    board = _read(spark, lake, WEEKLY_TOP_CARDS)
    summary = check_columns(market.summary_of_counts(update_price_counts(spark, lake), board), MARKET_SUMMARY)
    sinks.overwrite_table(spark, summary, lake.path(MARKET_SUMMARY))
    return _read_dimension(spark, lake, MARKET_SUMMARY)


def write_summary_history(spark: SparkSession, lake: Lake, since: str | None = None) -> DataFrame:
    """Write the market summary as it stood after each crawl day, one partition a day.

    With ``since`` only that day and later ones are written, which is all that a new or changed
    crawl of that day can alter. Listings come from the stored price counts of each day, so
    older snapshots are not read again. Returns the whole table.
    """
    update_price_counts(spark, lake)
    contents = sinks.partition_contents(spark, lake.path(MARKET_SNAPSHOT), "ingestion_date")
    # a day can have listings without having one in US dollars
    snapshots = _read(spark, lake, MARKET_SNAPSHOT)
    if since is not None:
        snapshots = snapshots.where(F.col("ingestion_date") >= F.lit(since).cast("date"))
    days = sorted(r.ingestion_date.isoformat() for r in snapshots.select("ingestion_date").distinct().collect())
    if days:
        daily = _daily_price_counts(spark, lake, [(*day, 1) for day in contents.items()])
        rows = market_reports.summaries_as_of(daily, days, _read(spark, lake, WEEKLY_TOP_CARDS))
        rows = check_columns(rows.select(*MARKET_SUMMARY_HISTORY.columns), MARKET_SUMMARY_HISTORY)
        sinks.replace_partitions(rows, lake.path(MARKET_SUMMARY_HISTORY), MARKET_SUMMARY_HISTORY.partition_by,
                                 [(day,) for day in days])
    return _read(spark, lake, MARKET_SUMMARY_HISTORY)


def weekly_market_refresh(spark: SparkSession, raw_listings: DataFrame, lake: Lake) -> DataFrame:
    """Stage new crawls, write their snapshot partitions, replace the summary; returns it."""
    stage_new_crawls(spark, raw_listings, lake)
    write_snapshots(spark, lake)
    return rebuild_summary(spark, lake)


def apply_late_listings(spark: SparkSession, raw_listings: DataFrame, lake: Lake) -> DataFrame:
    """Bring listings that landed after their crawl was staged into every listing table.

    Only the staged and snapshot partitions of crawls with late rows are replaced, then the
    summary. Rows that landed in time are not scored again, unless they or the cards have changed
    since their crawl was staged. Returns, per card with late rows that the summary counts, how
    many there are and the card's listing count and median before and after. A repeat changes no
    table.
    """
    before = _read_dimension(spark, lake, MARKET_SUMMARY)
    crawls = raw_crawls(raw_listings.where(is_late()))
    screened = _screen_crawls(spark, raw_listings, lake, crawls, _screened_on_time(spark, raw_listings, lake, crawls))
    if crawls:
        _stage_screened(screened, lake, crawls)
        replace_snapshots(spark, lake, sorted({day for _, day in crawls}))
    after = rebuild_summary(spark, lake)
    late = listings.staged_rows(screened.where("late = 1"))
    return market.summary_changes(listings.confident(late), before, after)


#: The tables that :func:`contract_report` checks. The snapshots go by their full name in it.
CHECKED_TABLES = {contract.name: contract for contract in (
    TCG_CARDS, TCG_CARD_PRICES, CARD_MASTER, VARIANT_MASTER, PRICE_HISTORY, WEEKLY_TOP_CARDS, EBAY_LISTINGS,
)} | {"ebay_card_market_snapshot": MARKET_SNAPSHOT}


def contract_report(spark: SparkSession, lake: Lake) -> DataFrame:
    """Check every table of the lake, as it is stored, against its contract.

    One row for each broken rule, see :func:`~slabstack.operators.quality.contract_violations`.
    A table that was never written misses all its columns. No table is changed.
    """
    report = spark.createDataFrame([], quality.VIOLATIONS)
    for name, contract in CHECKED_TABLES.items():
        path = lake.path(contract)
        stored = path if contract.partition_by and sinks.exists(spark, path) else sinks.current_version(spark, path)
        df = spark.range(0).select() if stored is None else spark.read.option("mergeSchema", "true").parquet(stored)
        report = report.unionByName(quality.contract_violations(df, contract, name))
    return report


def land_listing_json(raw_listings: DataFrame, path: str) -> None:
    """Land raw listing rows as JSON Lines under ``price_date=/ingestion_date=`` folders."""
    sinks.write_json_lines(raw_listings, path, ["price_date", "ingestion_date"])


# ---- fetch ledger ----------------------------------------------------------------------------

def write_failed_page_ledger(spark: SparkSession, fetches: DataFrame, lake: Lake) -> DataFrame:
    """Write the failed-page ledger of every catalogue pull with failures; returns it."""
    ledger = check_columns(crawl.failed_page_ledger(fetches), FAILED_PAGE_LEDGER)
    sinks.overwrite_table(spark, ledger, lake.path(FAILED_PAGE_LEDGER))
    return _read_dimension(spark, lake, FAILED_PAGE_LEDGER)


def reconcile_ledger(spark: SparkSession, fetches: DataFrame, lake: Lake) -> DataFrame:
    """Replace each run's ledger record by the pages backfill has not recovered; a run whose
    pages all recovered loses its record. Returns the ledger afterwards."""
    current = _read_dimension(spark, lake, FAILED_PAGE_LEDGER)
    still = check_columns(crawl.reconcile_backfill(current, fetches), FAILED_PAGE_LEDGER)
    sinks.overwrite_table(spark, still, lake.path(FAILED_PAGE_LEDGER))
    return _read_dimension(spark, lake, FAILED_PAGE_LEDGER)
