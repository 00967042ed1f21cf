"""Each query against its reference SQL, run by DuckDB over the same raw files."""

import math
from datetime import date, datetime

import duckdb
import pytest

from slabstack.plans import queries as q
from slabstack.plans import reference_sql as ref

TABLES = ("catalog_cards", "listing_items", "page_fetches", "api_requests")

PAIRS = {
    "quarantine_catalog_records": (q.quarantine_catalog_records, ref.QUARANTINED_CATALOG_RECORDS),
    "stage_catalog_cards": (q.stage_catalog_cards, ref.STAGED_CATALOG_CARDS),
    "stage_catalog_prices": (q.stage_catalog_prices, ref.STAGED_CATALOG_PRICES),
    "build_card_master": (q.build_card_master, ref.CARD_MASTER),
    "upsert_card_master": (q.upsert_card_master, ref.CARD_MASTER),
    "build_variant_master": (q.build_variant_master, ref.VARIANT_MASTER),
    "upsert_variant_master": (q.upsert_variant_master, ref.VARIANT_MASTER),
    "price_history_backfill": (q.price_history_backfill, ref.PRICE_HISTORY_ALL_DATES),
    "leaderboard_history": (q.leaderboard_history, ref.LEADERBOARD_HISTORY),
    "weekly_top_cards": (q.weekly_top_cards, ref.LATEST_LEADERBOARD),
    "weekly_catalog_refresh": (q.weekly_catalog_refresh, ref.LATEST_LEADERBOARD),
    "priced_card_counts": (q.priced_card_counts, ref.PRICED_CARD_COUNTS),
    "new_cards_per_week": (q.new_cards_per_week, ref.NEW_CARDS_PER_WEEK),
    "stale_tcg_updates": (q.stale_tcg_updates, ref.STALE_TCG_UPDATES),
    "price_volatility": (q.price_volatility, ref.PRICE_VOLATILITY),
    "price_change_week_over_week": (q.price_change_week_over_week, ref.PRICE_CHANGE_WEEK_OVER_WEEK),
    "rank_movement": (q.rank_movement, ref.RANK_MOVEMENT),
    "flatten_listing_items": (q.flatten_listing_items, ref.FLATTENED_LISTING_ITEMS),
    "listing_title_features": (q.listing_title_features, ref.LISTING_TITLE_FEATURES),
    "card_match_keys": (q.card_match_keys, ref.CARD_MATCH_KEYS),
    "stage_listings": (q.stage_listings, ref.STAGED_LISTINGS),
    "market_snapshot_history": (q.market_snapshot_history, ref.MARKET_SNAPSHOT_HISTORY),
    "market_summary": (q.market_summary, ref.MARKET_SUMMARY),
    "market_summary_history": (q.market_summary_history, ref.MARKET_SUMMARY_HISTORY),
    "market_by_shown_card": (q.market_by_shown_card, ref.MARKET_BY_SHOWN_CARD),
    "weekly_market_refresh": (q.weekly_market_refresh, ref.MARKET_SUMMARY),
    "latest_crawl": (q.latest_crawl, ref.LATEST_CRAWL),
    "screening_counts": (q.screening_counts, ref.SCREENING_COUNTS),
    "confidence_tier_counts": (q.confidence_tier_counts, ref.CONFIDENCE_TIER_COUNTS),
    "graded_price_ladder": (q.graded_price_ladder, ref.GRADED_PRICE_LADDER),
    "listing_currency_mix": (q.listing_currency_mix, ref.LISTING_CURRENCY_MIX),
    "raw_listing_price_summary": (q.raw_listing_price_summary, ref.RAW_LISTING_PRICE_SUMMARY),
    "late_listing_arrivals": (q.late_listing_arrivals, ref.LATE_LISTING_ARRIVALS),
    "listing_persistence": (q.listing_persistence, ref.LISTING_PERSISTENCE),
    "cross_card_listings": (q.cross_card_listings, ref.CROSS_CARD_LISTINGS),
    "listing_price_drops": (q.listing_price_drops, ref.LISTING_PRICE_DROPS),
    "crawl_coverage": (q.crawl_coverage, ref.CRAWL_COVERAGE),
    "api_request_validation": (q.api_request_validation, ref.API_REQUEST_VALIDATION),
    "search_cards": (q.search_cards, ref.SEARCH_CARDS),
    "card_listings": (q.card_listings, ref.CARD_LISTINGS),
    "card_listings_all": (q.card_listings_all, ref.CARD_LISTINGS_ALL),
    "failed_page_ledger": (q.failed_page_ledger, ref.FAILED_PAGE_LEDGER),
    "graded_premium": (q.graded_premium, ref.GRADED_PREMIUM),
    "stage_new_crawls": (q.stage_new_crawls, ref.STAGED_LISTINGS),
    "market_snapshot": (q.market_snapshot, ref.LATEST_MARKET_SNAPSHOT),
    "new_and_ended_listings": (q.new_and_ended_listings, ref.NEW_AND_ENDED_LISTINGS),
    "merge_result_pages": (q.merge_result_pages, ref.MERGED_RESULT_PAGES),
    "crawl_outcomes": (q.crawl_outcomes, ref.CRAWL_OUTCOMES),
    "catalog_null_report": (q.catalog_null_report, ref.CATALOG_NULL_REPORT),
    "approx_top_listed_cards": (q.approx_top_listed_cards, ref.APPROX_TOP_LISTED_CARDS),
    "quarantine_listing_items": (q.quarantine_listing_items, ref.QUARANTINED_LISTING_ITEMS),
    "reconcile_backfill": (q.reconcile_backfill, ref.RECONCILED_LEDGER),
    "fetch_policy_audit": (q.fetch_policy_audit, ref.FETCH_POLICY_AUDIT),
    "card_renames": (q.card_renames, ref.CARD_RENAMES),
    "dropped_variants": (q.dropped_variants, ref.DROPPED_VARIANTS),
    "price_type_pivot": (q.price_type_pivot, ref.PRICE_TYPE_PIVOT),
    "duplicate_card_records": (q.duplicate_card_records, ref.DUPLICATE_CARD_RECORDS),
    "rarity_price_stats": (q.rarity_price_stats, ref.RARITY_PRICE_STATS),
    "listing_vs_tcg_price": (q.listing_vs_tcg_price, ref.LISTING_VS_TCG_PRICE),
    "plan_listing_searches": (q.plan_listing_searches, ref.PLAN_LISTING_SEARCHES),
    "non_card_keyword_hits": (q.non_card_keyword_hits, ref.NON_CARD_KEYWORD_HITS),
    "card_price_moving_average": (q.card_price_moving_average, ref.CARD_PRICE_MOVING_AVERAGE),
}


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (datetime, date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return str(data_dir / request.param)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_reference_sql(spark, folder, name):
    fn, sql = PAIRS[name]
    got_df = fn(spark, folder)
    got = _rows(tuple(r) for r in got_df.collect())
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want_rel = con.sql(sql)
    assert [c.lower() for c in got_df.columns] == [c.lower() for c in want_rel.columns]
    want = _rows(want_rel.fetchall())
    assert len(got) == len(want)
    mismatched = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatched, mismatched[:3]
