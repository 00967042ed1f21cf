"""Peer prices, listings of other cards, late rows and corrected reruns, on made-up rows."""

from datetime import date, datetime

from builders import card, catalog_df, listing, listings_df

from slabstack.operators import catalog, listings, market
from slabstack.plans import jobs
from slabstack.sources.lake import Lake
from slabstack.sources.schemas import CATALOG_QUARANTINE, EBAY_LISTINGS, LISTING_QUARANTINE

DAY = "raw/2025-01-06/full.json"


def cards(spark):
    return catalog.card_master(catalog.stage_cards(catalog_df(spark, [
        card(DAY, "a", name="Drakon-EX", number="4"), card(DAY, "b", name="Wyvbit", number="7")])))


def test_each_listing_is_compared_with_the_same_card_in_the_same_grade(spark):
    rows = [listing("a", "Drakon EX 4/102", price=p, item=i) for i, p in (("1", "10"), ("2", "20"), ("3", "20"), ("4", "40"))]
    rows += [listing("a", "Drakon EX 4/102 PSA 9", price="0", item="5"),
             listing("a", "Drakon EX 4/102", price="1", item="6", currency="EUR"),
             listing("a", "Drakon EX 4/102", price="1", item="7", week=date(2024, 12, 30))]
    out = market.listing_price_vs_peers(listings.stage_listings(listings_df(spark, rows), cards(spark)))
    assert {r.listing_id: (r.peer_count, r.peer_median, r.price_ratio, r.cheaper_count) for r in out.collect()} == {
        "1": (4, 20.0, 0.5, 0), "2": (4, 20.0, 1.0, 1), "3": (4, 20.0, 1.0, 1), "4": (4, 20.0, 2.0, 3),
        "5": (1, 0.0, None, 0)}


def test_rejected_listings_find_the_card_that_they_show(spark):
    rows = [listing("a", "Wyvbit 7/102", item="1"), listing("a", "WYVBIT Base Set 7/102", item="1"),
            listing("gone", "Drakon EX 4/102", item="2"), listing("a", "Drakon EX 4/102", item="3"),
            listing("a", "Wyvbit", item="4"), listing("a", "Wyvbit 7/102", item=None)]
    out = listings.rematch_rejected(listings_df(spark, rows), cards(spark)).collect()
    assert sorted(map(tuple, out)) == [("1", "a", "b", True), ("2", "gone", "a", False)]


def test_late_rows_reach_every_listing_table(spark, tmp_lake):
    lake = Lake(tmp_lake)
    jobs.full_catalog_build(spark, catalog_df(spark, [card(DAY, "a", prices={"normal": '{"market": 5.0}'})]), lake)
    late = datetime(2025, 1, 8)
    rows = [listing("a", "Drakon EX 4/102", price="10", item="1"), listing("a", "Drakon EX 4/102", price="30", item="2", landed=late),
            listing("a", "Drakon EX 4/102", price="30", item="3", currency="EUR", landed=late)]
    raw = listings_df(spark, rows)
    jobs.weekly_market_refresh(spark, raw.where(~jobs.is_late()), lake)
    first = jobs.apply_late_listings(spark, raw, lake).collect()
    assert list(map(tuple, first)) == [("a", 1, 1, 2, 10.0, 20.0)]
    again = jobs.apply_late_listings(spark, raw, lake).collect()
    assert list(map(tuple, again)) == [("a", 1, 2, 2, 20.0, 20.0)]


def test_a_corrected_rerun_leaves_nothing_in_quarantine(spark, tmp_lake):
    lake = Lake(tmp_lake)
    for name, kept in ((None, 1), ("Drakon", 0)):
        jobs.stage_catalog(spark, catalog_df(spark, [card(DAY, "a"), card(DAY, "b", name=name)]), lake)
        assert jobs._read(spark, lake, CATALOG_QUARANTINE).count() == kept
    jobs.rebuild_dimensions(spark, lake)
    for searched, kept in (("gone", 1), ("a", 0)):
        jobs.stage_listing_crawls(spark, listings_df(spark, [listing(searched, "Drakon 4/102")]), lake)
        assert jobs._read(spark, lake, LISTING_QUARANTINE).count() == kept


def test_late_rows_are_added_without_scoring_the_others_again(spark, tmp_lake, monkeypatch):
    lake = Lake(tmp_lake)
    jobs.full_catalog_build(spark, catalog_df(spark, [card(DAY, "a", prices={"normal": '{"market": 5.0}'})]), lake)
    rows = [listing("a", "Drakon EX 4/102", price="10", item="1"), listing("a", "Drakon EX 4/102", price="20", item="2"),
            listing("a", "Drakon EX 4/102", price="30", item="3", landed=datetime(2025, 1, 8))]
    raw = listings_df(spark, rows)
    jobs.weekly_market_refresh(spark, raw.where(~jobs.is_late()), lake)
    scored, screen = [], listings.screen_listings

    def watched(raw, cards, keep=()):
        scored.append({r.itemId for r in raw.select("itemId").collect()})
        return screen(raw, cards, keep)
    monkeypatch.setattr(listings, "screen_listings", watched)

    def staged_prices():
        return {r.listing_id: r.price_value for r in jobs._read(spark, lake, EBAY_LISTINGS).collect()}

    jobs.apply_late_listings(spark, raw, lake)
    assert staged_prices() == {"1": 10.0, "2": 20.0, "3": 30.0}
    # a row that landed in time was corrected since, then the cards are built again
    rows[1] = listing("a", "Drakon EX 4/102", price="25", item="2")
    jobs.apply_late_listings(spark, listings_df(spark, rows), lake)
    assert staged_prices() == {"1": 10.0, "2": 25.0, "3": 30.0}
    jobs.rebuild_dimensions(spark, lake)
    jobs.apply_late_listings(spark, listings_df(spark, rows), lake)
    assert scored == [{"3"}, {"1", "2", "3"}, {"1", "2", "3"}]
