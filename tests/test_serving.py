"""Request validation, search wildcards, and listing order on hand-built requests."""

from datetime import date

from builders import card, catalog_df, listing, listings_df, request, requests_df
from slabstack.operators import catalog, listings, serving

W1 = "raw/catalog/cards/2025-01-06/cards_a.json"


def _cards(spark):
    rows = [card(W1, "s1-1", name="Drakon"), card(W1, "s1-2", name="Drakonite"),
            card(W1, "s1-3", name="Wyvern 50%"), card(W1, "s1-4", name="Back\\slash"),
            card(W1, "s1-5", name="DRAKON")]
    return catalog.card_master(catalog.stage_cards(catalog_df(spark, rows)))


def test_validation_rules(spark):
    cards = _cards(spark)
    reqs = requests_df(spark, [
        request(1, "search", q="dr"), request(2, "search", q="d"), request(3, "search", q="dr", limit="51"),
        request(4, "search", q="dr", limit="0"), request(5, "search", q=None), request(6, "search", q="dr", limit="1.5"),
        request(7, "card_detail", card_id="s1-1"), request(8, "card_detail", card_id="S1-1"),
        request(9, "card_detail", card_id=" s1-1"),
        request(10, "card_listings", card_id="zz", limit="5"), request(11, "card_listings", card_id="s1-1", limit="0"),
        request(12, "card_listings", card_id="s1-1", sort="PRICE_ASC"),
        request(13, "card_listings", card_id="s1-1", sort="price_desc", limit="-0"),
        request(14, "search", q="dr", limit="-3"), request(15, "card_listings", card_id="s1-1"),
    ])
    got = {r.request_id: (r.status, r.effective_limit, r.effective_sort)
           for r in serving.validate_requests(reqs, cards).collect()}
    assert got == {1: (200, 20, None), 2: (422, None, None), 3: (422, None, None), 4: (200, 0, None),
                   5: (422, None, None), 6: (422, None, None), 7: (200, None, None), 8: (404, None, None),
                   9: (404, None, None), 10: (200, 5, "price_asc"), 11: (422, None, None),
                   12: (422, None, None), 13: (422, None, None), 14: (200, -3, None),
                   15: (200, 20, "price_asc")}


def test_search_like_semantics(spark):
    cards = _cards(spark)
    reqs = requests_df(spark, [
        request(1, "search", q="DRAK"), request(2, "search", q="dr_k"), request(3, "search", q="50%"),
        request(4, "search", q="k\\s"), request(5, "search", q="%%"), request(6, "search", q="drak", limit="2"),
        request(7, "search", q="drak", limit="0"), request(8, "search", q="__________"),
        request(9, "search", q="%_____%___", limit="3"), request(10, "search", q="_" * 11),
    ])
    val = serving.validate_requests(reqs, cards)
    got = {}
    for r in serving.search_cards(reqs, val, cards).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.card_id))
    got = {k: [c for _, c in sorted(v)] for k, v in got.items()}
    assert got[1] == ["s1-5", "s1-1", "s1-2"]  # DRAKON < Drakon < Drakonite in code point order
    assert got[2] == ["s1-5", "s1-1", "s1-2"]
    assert got[3] == ["s1-3"]
    assert got[4] == ["s1-4"]
    assert got[5] == ["s1-4", "s1-5", "s1-1", "s1-2", "s1-3"]
    assert got[6] == ["s1-5", "s1-1"]
    assert 7 not in got
    assert got[8] == ["s1-4", "s1-3"]  # names of at least ten characters
    assert got[9] == ["s1-4", "s1-2", "s1-3"]  # of at least eight
    assert 10 not in got


def test_card_listings_order_nulls_last_and_table_wide_latest(spark):
    cards = _cards(spark)
    old = dict(week=date(2025, 1, 6), day=date(2025, 1, 7))
    new = dict(week=date(2025, 1, 13), day=date(2025, 1, 14))
    rows = [listing("s1-1", "Drakon 4/102", price="5", item="b", **new),
            listing("s1-1", "Drakon 4/102", price="n/a", item="a", **new),
            listing("s1-1", "Drakon 4/102", price="5", item="a", **new),
            listing("s1-1", "Drakon 4/102", price="9", item="c", **new),
            listing("s1-2", "Drakonite 4/102", price="1", item="z", **old)]
    snap = listings.market_snapshot_history(listings.stage_listings(listings_df(spark, rows), cards))
    reqs = requests_df(spark, [request(1, "card_listings", card_id="s1-1"),
                               request(2, "card_listings", card_id="s1-1", sort="price_desc", limit="2"),
                               request(3, "card_listings", card_id="s1-2")])
    val = serving.validate_requests(reqs, cards)
    got = {}
    for r in serving.card_listings(reqs, val, snap).collect():
        got.setdefault(r.request_id, []).append((r.rank, r.listing_id, r.price))
    assert sorted(got[1]) == [(1, "a", 5.0), (2, "b", 5.0), (3, "c", 9.0), (4, "a", None)]
    assert sorted(got[2]) == [(1, "c", 9.0), (2, "a", 5.0)]
    assert 3 not in got  # its only rows are in an older snapshot


def test_limits_of_any_length_and_trailing_line_breaks(spark):
    reqs = requests_df(spark, [
        request(1, "search", q="dr", limit="-3000000000"), request(2, "search", q="dr", limit="5\n"),
        request(3, "search", q="dr", limit="-" + "9" * 20), request(4, "search", q="dr", limit="9" * 20),
        request(5, "card_listings", card_id="s1-1", limit="-" + "9" * 20)])
    got = {r.request_id: r.status for r in serving.validate_requests(reqs, _cards(spark)).collect()}
    assert got == {1: 200, 2: 422, 3: 200, 4: 422, 5: 422}


def test_search_lowers_case_letter_by_letter(spark):
    cards = catalog.card_master(catalog.stage_cards(catalog_df(spark, [
        card(W1, "g1-1", name="\u039f\u03a3\u0391"), card(W1, "g1-2", name="D\u0130NO")])))
    reqs = requests_df(spark, [request(1, "search", q="\u039f\u03a3"), request(2, "search", q="dino")])
    found = serving.search_cards(reqs, serving.validate_requests(reqs, cards), cards).collect()
    assert {(r.request_id, r.card_id) for r in found} == {(1, "g1-1"), (2, "g1-2")}
