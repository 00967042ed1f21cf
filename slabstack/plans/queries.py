"""Named queries over a raw folder: each takes ``(spark, raw_dir)`` and returns a DataFrame.

``raw_dir`` holds the landed tables ``catalog_cards``, ``listing_items``, ``page_fetches``
and ``api_requests`` as Parquet. Each query derives what it needs through
:class:`~slabstack.plans.derived.DerivedTables`; queries that model a table job run that
job into a fresh folder under the session's checkpoint folder and return the table read
back (see :mod:`slabstack.plans.jobs`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slabstack.operators import catalog, crawl, history, listing_audit, listings, market, market_reports, serving
from slabstack.plans import ingest, jobs, read_api
from slabstack.plans.derived import DerivedTables
from slabstack.session import run_folder
from slabstack.sources import lake as sinks
from slabstack.sources import raw
from slabstack.sources.lake import Lake
from slabstack.sources.schemas import (
    CARD_MASTER,
    CATALOG_QUARANTINE,
    EBAY_LISTINGS,
    LISTING_QUARANTINE,
    MARKET_SNAPSHOT,
    PRICE_HISTORY,
    TCG_CARD_PRICES,
    TCG_CARDS,
    VARIANT_MASTER,
    WEEKLY_TOP_CARDS,
)


# ---- catalogue ---------------------------------------------------------------------------

def quarantine_catalog_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the catalogue and return the quarantine written beside the staged cards."""
    t = DerivedTables(spark, raw_dir)
    lake = _fresh_lake(spark, "catalog-quarantine")
    jobs.stage_catalog(spark, t.raw_cards, lake)
    return jobs._read(spark, lake, CATALOG_QUARANTINE)



def catalog_null_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Nulls per staged table, required column and ingestion date, before removal."""
    return catalog.null_report(DerivedTables(spark, raw_dir).raw_cards)


def build_card_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and write the card dimension (first-ingested record per card); return it."""
    lake, _ = _catalog_lake(spark, raw_dir, "card-master", history=False)
    return jobs._read_dimension(spark, lake, CARD_MASTER)



def build_variant_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and write the price-variant dimension with stable ids; return it."""
    lake, _ = _catalog_lake(spark, raw_dir, "variant-master", history=False)
    return jobs._read_dimension(spark, lake, VARIANT_MASTER)



def price_history_all_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole weekly price fact: one slice per staged ingestion date."""
    return DerivedTables(spark, raw_dir).history


def leaderboard_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the top-200 leaderboard of every week, one partition per week; return it."""
    lake, _ = _catalog_lake(spark, raw_dir, "leaderboard")
    return jobs._read(spark, lake, WEEKLY_TOP_CARDS)



def flatten_listing_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Typed listing fields of every raw search result."""
    return listings.flatten_listing_items(DerivedTables(spark, raw_dir).raw_listings)


def listing_title_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Normalised title, card number, PSA grade and non-card flag of every listing."""
    return listings.listing_title_features(DerivedTables(spark, raw_dir).raw_listings)


def card_match_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each card's base name, normalised set name and number label."""
    return listings.card_match_keys(DerivedTables(spark, raw_dir).cards)


def staged_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Screened and scored listings of every crawl (the ebay_listings rows)."""
    return DerivedTables(spark, raw_dir).staged_listings


def screening_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per crawl, listing rows kept and screened out."""
    t = DerivedTables(spark, raw_dir)
    return listings.screening_counts(listings.screen_listings(t.raw_listings, t.cards))


def confidence_tier_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per crawl and match tier, listing rows; screened-out rows as ``dropped``."""
    t = DerivedTables(spark, raw_dir)
    return listings.confidence_tier_counts(t.raw_listings, t.cards)


def latest_crawl(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The newest pricing week and the newest crawl day inside it."""
    return listings.latest_crawl(DerivedTables(spark, raw_dir).staged_listings)


def market_snapshot_latest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Confident listings of the latest crawl."""
    return listings.market_snapshot(DerivedTables(spark, raw_dir).staged_listings)


def market_snapshot_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the snapshot partition of every crawl day; return the snapshot table."""
    lake, t = _catalog_lake(spark, raw_dir, "snapshots", history=False)
    jobs.stage_listing_crawls(spark, t.raw_listings, lake)
    jobs.write_snapshots(spark, lake)
    return jobs._read(spark, lake, MARKET_SNAPSHOT)



def market_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage listings, write snapshots and replace the market summary table; return it."""
    lake, t = _catalog_lake(spark, raw_dir, "summary")
    jobs.stage_listing_crawls(spark, t.raw_listings, lake)
    jobs.write_snapshots(spark, lake)
    return jobs.rebuild_summary(spark, lake)



def market_summary_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the market summary as it stood after every crawl day; return all of them."""
    lake, t = _catalog_lake(spark, raw_dir, "summary-history")
    jobs.stage_listing_crawls(spark, t.raw_listings, lake)
    jobs.write_snapshots(spark, lake)
    return jobs.write_summary_history(spark, lake)


def market_by_shown_card(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each card's US-dollar market, every listing once and under the card that it shows."""
    t = DerivedTables(spark, raw_dir)
    return market_reports.market_by_shown_card(t.snapshot_history, listings.rematch_rejected(t.raw_listings, t.cards),
                                               listings.flatten_listing_items(t.raw_listings))


def approx_market_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The market summary with a sketch median of bounded rank error."""
    t = DerivedTables(spark, raw_dir)
    return market.approx_market_summary(t.snapshot_history, t.leaderboard)


def graded_premium(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per card, the PSA 10 median listing price against the ungraded median."""
    return market.graded_premium(DerivedTables(spark, raw_dir).staged_listings)


def card_price_moving_average(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per card and week, the card price and its four-week moving average."""
    t = DerivedTables(spark, raw_dir)
    return history.card_price_moving_average(t.history, t.cards)


def listing_price_vs_peers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every current US-dollar listing against those of the same card in the same grade."""
    return market.listing_price_vs_peers(DerivedTables(spark, raw_dir).staged_listings)


def rematch_rejected_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cards that listings show although they do not match the card searched for."""
    t = DerivedTables(spark, raw_dir)
    return listings.rematch_rejected(t.raw_listings, t.cards)


def graded_price_ladder(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per card and PSA grade, confident US-dollar listing counts and prices."""
    return market.graded_price_ladder(DerivedTables(spark, raw_dir).staged_listings)


def listing_currency_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per card and currency, snapshot listings and priced listings."""
    return market.listing_currency_mix(DerivedTables(spark, raw_dir).snapshot_history)


def listing_vs_tcg_price(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median listing price against the latest catalogue market price."""
    t = DerivedTables(spark, raw_dir)
    return market.listing_vs_tcg_price(t.summary, t.history)


# ---- read queries ------------------------------------------------------------------------

def api_request_validation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Status, effective limit and sort of every raw API request."""
    t = DerivedTables(spark, raw_dir)
    return serving.validate_requests(t.requests, t.cards)


def search_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Answers to every valid search request."""
    t = DerivedTables(spark, raw_dir)
    return serving.search_cards(t.requests, serving.validate_requests(t.requests, t.cards), t.cards)


def card_detail_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The card-detail answer of every catalogued card."""
    t = DerivedTables(spark, raw_dir)
    return serving.card_detail_all(t.cards, t.history, t.summary)


def card_detail(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Answers to every valid card-detail request."""
    t = DerivedTables(spark, raw_dir)
    asks = serving.detail_requests(t.requests, serving.validate_requests(t.requests, t.cards))
    return serving.card_detail(asks, t.cards, t.history, t.snapshot_history, t.leaderboard)


def card_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Answers to every valid card-listings request."""
    t = DerivedTables(spark, raw_dir)
    return serving.card_listings(t.requests, serving.validate_requests(t.requests, t.cards),
                                 t.snapshot_history)


def card_listings_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 20 cheapest latest-snapshot listings of every card."""
    return serving.card_listings_all(DerivedTables(spark, raw_dir).snapshot_history)


# ---- catalogue analytics -------------------------------------------------------------------

def rank_movement(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each leaderboard card's rank against the preceding leaderboard week."""
    return history.rank_movement(DerivedTables(spark, raw_dir).leaderboard)


def price_change_week_over_week(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each variant's market price change from its previous price date."""
    return history.price_change_week_over_week(DerivedTables(spark, raw_dir).history)


def price_volatility(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per variant: weeks, mean, population spread, range, first and last price."""
    return history.price_volatility(DerivedTables(spark, raw_dir).history)


def price_type_pivot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per card and week, the main price types side by side."""
    t = DerivedTables(spark, raw_dir)
    return history.price_type_pivot(t.history, t.variants)


def set_price_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per set and week: priced cards, total, median and dearest card."""
    t = DerivedTables(spark, raw_dir)
    return history.set_price_index(t.history, t.cards)


def rarity_price_stats(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per rarity and week: card count, median and highest card price."""
    t = DerivedTables(spark, raw_dir)
    return history.rarity_price_stats(t.history, t.cards)


def priced_card_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per pull: staged price rows and distinct priced cards."""
    return history.priced_card_counts(DerivedTables(spark, raw_dir).staged_prices)


def duplicate_card_records(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cards staged more than once in one pull, and whether the copies agree."""
    return history.duplicate_card_records(DerivedTables(spark, raw_dir).staged_cards)


def new_cards_per_week(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per pull: cards staged and cards seen for the first time."""
    return history.new_cards_per_week(DerivedTables(spark, raw_dir).staged_cards)


def card_renames(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every name change of a card between consecutive pulls."""
    return history.card_renames(DerivedTables(spark, raw_dir).staged_cards)


def card_master_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Versioned history of each card's attributes, merged pull by pull as pulls arrive."""
    t = DerivedTables(spark, raw_dir)
    lake = _fresh_lake(spark, "card-history")
    jobs.stage_catalog(spark, t.raw_cards, lake)
    result = None
    for d in sorted(sinks.partition_values(spark, lake.path(TCG_CARDS), "ingestion_date")):
        result = jobs.merge_card_history(spark, lake, [d])
    empty = history.card_master_history(t.staged_cards.limit(0))
    return (result if result is not None else empty).select(*empty.columns)


def dropped_variants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Variants priced in one pull and missing from the next."""
    t = DerivedTables(spark, raw_dir)
    return history.dropped_variants(t.staged_prices, t.staged_cards)


def stale_tcg_updates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per pull: prices last updated more than a week before the pull."""
    return history.stale_tcg_updates(DerivedTables(spark, raw_dir).staged_prices)


# ---- listing audits ------------------------------------------------------------------------

def crawl_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per leaderboard card and week: listings the week's crawls staged for it."""
    t = DerivedTables(spark, raw_dir)
    return listing_audit.crawl_coverage(t.leaderboard, t.staged_listings)


def listing_persistence(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per card and listing: first and last crawl, crawl count, price range."""
    return listing_audit.listing_persistence(DerivedTables(spark, raw_dir).staged_listings)


def new_and_ended_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per card and crawl: new, ended and continuing listings."""
    return listing_audit.new_and_ended_listings(DerivedTables(spark, raw_dir).staged_listings)


def cross_card_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Listings one crawl returned for two or more searched cards."""
    return listing_audit.cross_card_listings(DerivedTables(spark, raw_dir).staged_listings)


def shared_listing_card_groups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Connected groups of cards whose searches share listings."""
    return listing_audit.shared_listing_card_groups(DerivedTables(spark, raw_dir).staged_listings)


def listing_price_drops(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Listings whose price fell between consecutive crawls."""
    return listing_audit.listing_price_drops(DerivedTables(spark, raw_dir).staged_listings)


def late_listing_arrivals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per crawl: raw rows that landed after the crawl day, and how late."""
    return listing_audit.late_listing_arrivals(DerivedTables(spark, raw_dir).raw_listings)


def raw_listing_price_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per landed result file: parseable raw prices before screening."""
    return listing_audit.raw_listing_price_summary(DerivedTables(spark, raw_dir).raw_listings)


def non_card_keyword_hits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Titles caught by each screening word and the colour-foil rule."""
    t = DerivedTables(spark, raw_dir)
    return listing_audit.non_card_keyword_hits(t.raw_listings, t.cards)


def quarantine_listing_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage listings and return the quarantine report written beside them."""
    lake, t = _catalog_lake(spark, raw_dir, "listing-quarantine", history=False)
    jobs.stage_listing_crawls(spark, t.raw_listings, lake)
    return jobs._read(spark, lake, LISTING_QUARANTINE)



def approx_distinct_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per card: rows and a sketch estimate of distinct listings."""
    return listing_audit.approx_distinct_listings(DerivedTables(spark, raw_dir).staged_listings)


def approx_top_listed_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The 20 cards with the most staged listing rows."""
    return listing_audit.approx_top_listed_cards(DerivedTables(spark, raw_dir).staged_listings)


# ---- crawls and the fetch log --------------------------------------------------------------

def fetch_policy_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every page's retry sequence classified against the retry policy."""
    return crawl.fetch_policy_audit(DerivedTables(spark, raw_dir).fetches)


def merge_result_pages(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per listing search: pages used, items taken, completeness."""
    return crawl.merge_result_pages(DerivedTables(spark, raw_dir).fetches)


def crawl_outcomes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per listing crawl run: searches fully fetched and failed."""
    return crawl.crawl_outcomes(crawl.merge_result_pages(DerivedTables(spark, raw_dir).fetches))


def failed_page_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the failed-page ledger of every catalogue pull with failures; return it."""
    return jobs.write_failed_page_ledger(spark, DerivedTables(spark, raw_dir).fetches,
                                         _fresh_lake(spark, "ledger"))



def reconcile_backfill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the ledger, then replace it by the pages backfill did not recover; return it."""
    fetches = DerivedTables(spark, raw_dir).fetches
    lake = _fresh_lake(spark, "reconcile")
    jobs.write_failed_page_ledger(spark, fetches, lake)
    return jobs.reconcile_ledger(spark, fetches, lake)



def backfill_until_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per catalogue pull: failed, recovered and still-failing pages, rounds used."""
    fetches = DerivedTables(spark, raw_dir).fetches
    return crawl.backfill_until_clean(crawl.failed_page_ledger(fetches), fetches)


def plan_listing_searches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Paged search requests for the latest leaderboard's top 10 cards."""
    t = DerivedTables(spark, raw_dir)
    return crawl.plan_listing_searches(t.leaderboard, t.cards)


# ---- table jobs, each run into a fresh lake under the checkpoint folder ---------------------

def _fresh_lake(spark: SparkSession, label: str) -> Lake:
    return Lake(run_folder(spark, label))


def _catalog_lake(spark: SparkSession, raw_dir: str, label: str, history: bool = True) -> tuple[Lake, DerivedTables]:
    t = DerivedTables(spark, raw_dir)
    lake = _fresh_lake(spark, label)
    jobs.stage_catalog(spark, t.raw_cards, lake)
    jobs.rebuild_dimensions(spark, lake)
    if history:
        jobs.backfill_price_history(spark, lake)
        jobs.write_leaderboard(spark, lake)
    return lake, t


def stage_catalog_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run catalogue staging and return the written ``tcg_cards`` table."""
    t = DerivedTables(spark, raw_dir)
    lake = _fresh_lake(spark, "stage-catalog")
    jobs.stage_catalog(spark, t.raw_cards, lake)
    return jobs._read(spark, lake, TCG_CARDS)


def stage_catalog_prices(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run catalogue staging and return the written ``tcg_card_prices`` table."""
    t = DerivedTables(spark, raw_dir)
    lake = _fresh_lake(spark, "stage-prices")
    jobs.stage_catalog(spark, t.raw_cards, lake)
    return jobs._read(spark, lake, TCG_CARD_PRICES)


def build_price_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Append the price slice of the latest pull, twice (the rerun adds nothing)."""
    lake, _ = _catalog_lake(spark, raw_dir, "price-slice", history=False)
    jobs.append_price_history(spark, lake)
    jobs.append_price_history(spark, lake)
    return jobs._read(spark, lake, PRICE_HISTORY)


def price_history_backfill(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the whole price fact slice by slice, resuming over dates already present."""
    lake, _ = _catalog_lake(spark, raw_dir, "price-backfill", history=False)
    jobs.append_price_history(spark, lake)          # a run that stopped after one slice
    jobs.backfill_price_history(spark, lake)
    jobs.backfill_price_history(spark, lake)        # a second run adds nothing
    return jobs._read(spark, lake, PRICE_HISTORY)


def weekly_top_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the leaderboard partition of the latest price week and return it."""
    lake, _ = _catalog_lake(spark, raw_dir, "weekly-top", history=False)
    jobs.backfill_price_history(spark, lake)
    if dates := jobs.staged_price_dates(spark, lake):
        jobs.write_leaderboard(spark, lake, max(dates))
    return jobs._read(spark, lake, WEEKLY_TOP_CARDS)


def weekly_catalog_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the weekly catalogue chain for the latest pull; returns its leaderboard."""
    t = DerivedTables(spark, raw_dir)
    lake = _fresh_lake(spark, "catalog-refresh")
    return jobs.weekly_catalog_refresh(spark, t.raw_cards, lake)


def upsert_card_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Maintain the card dimension by merging each staged pull as it arrives."""
    t = DerivedTables(spark, raw_dir)
    lake = _fresh_lake(spark, "upsert-cards")
    jobs.stage_catalog(spark, t.raw_cards, lake)
    result = None
    for d in sorted(sinks.partition_values(spark, lake.path(TCG_CARDS), "ingestion_date")):
        result = jobs.upsert_card_master(spark, lake, [d])
    return result if result is not None else t.cards.limit(0)


def upsert_variant_master(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Maintain the variant dimension by inserting each staged pull's new pairs."""
    t = DerivedTables(spark, raw_dir)
    lake = _fresh_lake(spark, "upsert-variants")
    jobs.stage_catalog(spark, t.raw_cards, lake)
    result = None
    for d in jobs.staged_price_dates(spark, lake):
        result = jobs.upsert_variant_master(spark, lake, [d])
    return result if result is not None else t.variants.limit(0)


def stage_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage and score every crawl into ``ebay_listings`` and return the table."""
    lake, t = _catalog_lake(spark, raw_dir, "stage-listings", history=False)
    jobs.stage_listing_crawls(spark, t.raw_listings, lake)
    return jobs._read(spark, lake, EBAY_LISTINGS)


def stage_new_crawls(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage crawls absent from the staging table; a second run changes nothing."""
    lake, t = _catalog_lake(spark, raw_dir, "new-crawls", history=False)
    jobs.stage_new_crawls(spark, t.raw_listings, lake)
    return jobs.stage_new_crawls(spark, t.raw_listings, lake)


def market_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the latest crawl's snapshot partition and return it."""
    lake, t = _catalog_lake(spark, raw_dir, "snapshot", history=False)
    jobs.stage_listing_crawls(spark, t.raw_listings, lake)
    jobs.write_snapshots(spark, lake, latest_only=True)
    return jobs._read(spark, lake, MARKET_SNAPSHOT)


def weekly_market_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the weekly listing chain over a full catalogue build; returns the summary."""
    lake, t = _catalog_lake(spark, raw_dir, "market-refresh")
    return jobs.weekly_market_refresh(spark, t.raw_listings, lake)


def apply_late_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the listing tables from the rows that landed in time, then add the late ones;
    return how the summary of each card with late rows changed."""
    lake, t = _catalog_lake(spark, raw_dir, "late-listings")
    jobs.stage_listing_crawls(spark, t.raw_listings.where(~jobs.is_late()), lake)
    jobs.write_snapshots(spark, lake)
    jobs.rebuild_summary(spark, lake)
    return jobs.apply_late_listings(spark, t.raw_listings, lake)


def answer_api_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the lake and answer every read request from it in SQL."""
    t, lake = DerivedTables(spark, raw_dir), _fresh_lake(spark, "read-api")
    jobs.full_catalog_build(spark, t.raw_cards, lake)
    jobs.weekly_market_refresh(spark, t.raw_listings, lake)
    return read_api.answer_requests(spark, lake, t.requests)


def lake_contract_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the whole lake and report every contract rule that its tables break."""
    lake, t = _catalog_lake(spark, raw_dir, "contracts")
    jobs.stage_listing_crawls(spark, t.raw_listings, lake)
    jobs.write_snapshots(spark, lake)
    return jobs.contract_report(spark, lake)


def ingest_catalog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the cards of every recorded catalogue pull, backfill included; return them."""
    return ingest.land_recorded_pulls(spark, raw.catalog_pages(spark, raw_dir), _fresh_lake(spark, "pulls"))


def resume_catalog_pull(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stop every catalogue pull after two pages and go on; the requests that were made."""
    recorded, lake = raw.catalog_pages(spark, raw_dir), _fresh_lake(spark, "stopped-pulls")
    ingest.pull_recorded_catalog(spark, recorded, lake, pages_at_once=2, steps=1)
    return ingest.pull_recorded_catalog(spark, recorded, lake)


def crawl_listings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land the items of every complete recorded listing search; return them."""
    return ingest.land_recorded_crawls(spark, raw.search_pages(spark, raw_dir), _fresh_lake(spark, "crawls"))


def weekly_run_from_source(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run the whole weekly job from the recorded responses; return the market summary."""
    return ingest.weekly_run(spark, raw.catalog_pages(spark, raw_dir), raw.search_pages(spark, raw_dir),
                             _fresh_lake(spark, "weekly-run"))


def land_listing_json(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Land every listing row as JSON Lines and return the folder read back."""
    t = DerivedTables(spark, raw_dir)
    path = run_folder(spark, "landed-listings")
    jobs.land_listing_json(t.raw_listings, path)
    return raw.read_listing_json_lines(spark, path)
