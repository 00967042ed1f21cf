"""Queries without reference SQL, checked against plain-Python recomputation."""

from collections import defaultdict

import pytest

from slabstack.operators import listing_audit, market, serving
from slabstack.plans.derived import DerivedTables


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return DerivedTables(spark, str(data_dir / "sf0.01"))


def test_card_detail_all_matches_its_parts(tables):
    details = {r.card_id: r for r in serving.card_detail_all(tables.cards, tables.history, tables.summary).collect()}
    history = defaultdict(list)
    for r in tables.history.collect():
        history[r.card_id].append((r.price_date, r.market_price))
    summary = {r.card_id: r for r in tables.summary.collect()}
    assert len(details) == tables.cards.count()
    for card_id, d in details.items():
        points = sorted(history.get(card_id, []))
        assert [tuple(p) for p in d.tcg_price_history] == points
        latest = max(points, default=None)
        assert (tuple(d.latest_tcg_price) if d.latest_tcg_price else None) == latest
        s = summary.get(card_id)
        if s is None:
            assert d.ebay_market is None
        else:
            assert d.ebay_market.listing_count == s.listing_count
            assert d.ebay_market.median_price == s.median_price
        assert d.card.card_id == card_id


def test_new_and_ended_listings_brute_force(tables):
    staged = [r for r in tables.staged_listings.collect() if r.listing_id is not None]
    crawls = sorted({(r.ingestion_date, r.price_date) for r in staged})
    seen = defaultdict(set)
    for r in staged:
        seen[(r.ingestion_date, r.price_date, r.card_id)].add(r.listing_id)
    want = {}
    for before, now in zip(crawls, crawls[1:]):
        cards = {c for (i, p, c) in seen if (i, p) in (before, now)}
        for c in cards:
            b, n = seen.get((*before, c), set()), seen.get((*now, c), set())
            want[(now[1], now[0], c)] = (len(n - b), len(b - n), len(n & b))
    got = {(r.price_date, r.ingestion_date, r.card_id): (r.new_count, r.ended_count, r.continuing_count)
           for r in listing_audit.new_and_ended_listings(tables.staged_listings).collect()}
    assert got == want


def test_approximate_queries_meet_their_bounds(tables):
    staged = tables.staged_listings
    exact = defaultdict(set)
    rows = defaultdict(int)
    for r in staged.select("card_id", "listing_id").collect():
        rows[r.card_id] += 1
        if r.listing_id is not None:
            exact[r.card_id].add(r.listing_id)
    counted = {r.card_id: (r.row_count, r.distinct_listings)
              for r in listing_audit.approx_distinct_listings(staged).collect()}
    assert counted == {c: (n, len(exact.get(c, ()))) for c, n in rows.items()}
    top = listing_audit.approx_top_listed_cards(staged, k=5).collect()
    ranked = sorted(rows.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    assert [(r.card_id, r.estimated_count) for r in top] == ranked
    approx = {r.card_id: r.median_price for r in market.approx_market_summary(
        tables.snapshot_history, tables.leaderboard).collect()}
    prices = defaultdict(list)
    for r in tables.snapshot_history.where("currency = 'USD'").collect():
        if r.price_value is not None:
            prices[r.card_id].append(r.price_value)
    for card, values in prices.items():
        values.sort()
        n = len(values)
        allowed = {values[i - 1] for i in range(1, n + 1) if 0.49 * n <= i <= 0.51 * n + 1}
        assert approx[card] in allowed


def test_card_detail_answers_equal_the_bulk_rows(spark, tables):
    val = serving.validate_requests(tables.requests, tables.cards)
    details = serving.card_detail_all(tables.cards, tables.history, tables.summary)
    bulk = {r.card_id: tuple(r)[1:] for r in details.collect()}
    asked = {r.request_id: r.card_id for r in tables.requests.where("route = 'card_detail'").collect()}
    asks = serving.detail_requests(tables.requests, val)
    answers = serving.card_detail(asks, tables.cards, tables.history, tables.snapshot_history,
                                  tables.leaderboard).collect()
    assert answers
    for a in answers:
        assert tuple(a)[1:] == bulk[asked[a.request_id]]
    ok = {r.request_id for r in val.where("route = 'card_detail' AND status = 200").collect()}
    assert {a.request_id for a in answers} == ok
