"""Listing screening, scoring, snapshots and the market summary on hand-built rows."""

from datetime import date

import pytest

from builders import card, catalog_df, listing, listings_df
from slabstack.operators import catalog, listings, market

W1 = "raw/catalog/cards/2025-01-06/cards_a.json"

# (title, expected outcome, expected grade); "dropped" rows are screened out
GOLDEN_TITLES = [
    ("Drakon EX 4/102 Base Set PSA 10", "high", 10),
    ("⭐️DRAKON #4/102 psa9", "high", 9),
    ("Drakon Base-Set PSA 9.5", "medium", 9),
    ("Drakon Base Set TG04/TG30", "medium", None),
    ("Drakon holo BGS 9", "low", None),
    ("Drakonite PSA 100", "low", None),
    ("Drakon 004/102 Base Set", "reject", None),
    ("Drakon 5/102 4/102", "reject", None),
    ("Wyvern 4/102 Base Set", "reject", None),
    ("Drakon 4/102 misprint", "dropped", None),
    ("Drakon fan-made 4/102", "dropped", None),
    ("Drakon 4/102 BlueFoil", "dropped", None),
]


@pytest.fixture()
def cards(spark):
    raw = catalog_df(spark, [card(W1, "s1-4", name="Drakon-EX", number="4", total=102, set_name="Base Set")])
    return catalog.card_master(catalog.stage_cards(raw))


def test_golden_titles(spark, cards):
    rows = [listing("s1-4", t, item=f"v1|{i}|0") for i, (t, _, _) in enumerate(GOLDEN_TITLES)]
    rows.append(listing("zz-1", "Drakon 4/102", item="v1|99|0"))  # unknown card: skipped
    raw = listings_df(spark, rows)
    staged = {r.listing_id: r for r in listings.stage_listings(raw, cards).collect()}
    for i, (title, outcome, grade) in enumerate(GOLDEN_TITLES):
        got = staged.get(f"v1|{i}|0")
        if outcome == "dropped":
            assert got is None, title
            continue
        assert got.title_match_confidence == outcome, title
        assert got.grade_value == grade, title
        assert got.is_graded == (grade is not None)
        assert got.parsed_grade == (f"PSA {grade}" if grade is not None else None)
    counts = listings.screening_counts(listings.screen_listings(raw, cards)).first()
    assert (counts.kept_count, counts.dropped_count) == (9, 3)
    tiers = {r.tier: r.listing_count for r in listings.confidence_tier_counts(raw, cards).collect()}
    assert tiers == {"high": 2, "medium": 2, "low": 2, "reject": 3, "dropped": 3}


def test_flatten_fields(spark):
    raw = listings_df(spark, [listing("s1-4", None, price=" 12.50", thumbs=("a", "b")),
                              listing("s1-4", "x", price=False, thumbs=None),
                              listing("s1-4", "x", price="1,299.00", thumbs=())])
    rows = listings.flatten_listing_items(raw).collect()
    assert [r.price_value for r in rows] == [12.5, None, None]
    assert [r.currency for r in rows] == ["USD", None, "USD"]
    assert [r.thumbnail_url for r in rows] == ["a", None, None]
    assert rows[0].condition_id == 3000


def test_latest_crawl_is_not_two_independent_maxima(spark, cards):
    rows = [listing("s1-4", "Drakon 4/102", week=date(2025, 3, 24), day=date(2025, 3, 25)),
            listing("s1-4", "Drakon 4/102", week=date(2025, 3, 10), day=date(2025, 3, 29))]
    staged = listings.stage_listings(listings_df(spark, rows), cards)
    got = listings.latest_crawl(staged).collect()
    assert [(r.price_date, r.ingestion_date) for r in got] == [(date(2025, 3, 24), date(2025, 3, 25))]
    assert listings.latest_crawl(staged.limit(0)).count() == 0


def test_market_summary_median_nulls_and_currency(spark, cards):
    day = dict(week=date(2025, 1, 6), day=date(2025, 1, 7))
    rows = [listing("s1-4", "Drakon 4/102 PSA 10", price="10.01", item="a", **day),
            listing("s1-4", "Drakon 4/102", price="10.02", item="b", **day),
            listing("s1-4", "Drakon 4/102", price="n/a", item="c", **day),
            listing("s1-4", "Drakon 4/102", price="99", currency="CAD", item="d", **day)]
    staged = listings.stage_listings(listings_df(spark, rows), cards)
    snap = listings.market_snapshot_history(staged)
    board = spark.createDataFrame([(date(2025, 1, 6), "s1-4", 1.0, 1, date(2025, 1, 6))],
                                  "price_date date, card_id string, max_market_price double, rank int, ingestion_date date")
    row = market.market_summary(snap, board).first()
    assert (row.listing_count, row.min_price, row.max_price) == (3, 10.01, 10.02)
    assert abs(row.median_price - 10.015) < 1e-9
    assert (row.graded_listing_count, row.ungraded_listing_count) == (1, 2)
    assert row.price_date == date(2025, 1, 6)
    only_null = listings_df(spark, [listing("s1-4", "Drakon 4/102", price="n/a", **day)])
    row = market.market_summary(listings.market_snapshot_history(listings.stage_listings(only_null, cards)),
                                board.limit(0)).first()
    assert row.listing_count == 1 and row.median_price is None and row.price_date is None
    mix = {r.currency: (r.listing_count, r.priced_count) for r in market.listing_currency_mix(snap).collect()}
    assert mix == {"USD": (3, 2), "CAD": (1, 1)}
