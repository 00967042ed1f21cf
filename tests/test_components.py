"""Connected card groups against union-find, on a long chain and a star."""

from datetime import date

from slabstack.operators.components import connected_components
from slabstack.operators.listing_audit import shared_listing_card_groups
from slabstack.sources.schemas import EBAY_LISTINGS


def _staged(spark, pairs):
    rows = []
    for card, listing, day in pairs:
        row = {c: None for c in EBAY_LISTINGS.columns}
        row.update(card_id=card, listing_id=listing, price_date=date(2025, 1, 6), ingestion_date=day)
        rows.append(tuple(row[c] for c in EBAY_LISTINGS.columns))
    return spark.createDataFrame(rows, EBAY_LISTINGS.schema)


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    by_listing = {}
    for card, listing, day in pairs:
        by_listing.setdefault((listing, day), []).append(card)
        find(card)
    for cards in by_listing.values():
        for c in cards[1:]:
            a, b = find(cards[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    return {c: (min(g), len(g)) for g in groups.values() if len(g) > 1 for c in g}


def test_components_match_union_find(spark):
    d1, d2 = date(2025, 1, 7), date(2025, 1, 14)
    chain = [(f"c{i:03d}", f"l{i}", d1) for i in range(40)] + [(f"c{i + 1:03d}", f"l{i}", d1) for i in range(40)]
    star = [("z9", "hub", d2), ("z1", "hub", d2), ("z5", "hub", d2), ("y", "solo", d2)]
    other_day = [("q1", "x", d1), ("q2", "x", d2)]  # same listing, different crawls: no edge
    pairs = chain + star + other_day
    got = {r.card_id: (r.group_id, r.group_size) for r in shared_listing_card_groups(_staged(spark, pairs)).collect()}
    assert got == _union_find(pairs)
    assert got["c040"] == ("c000", 41) and "y" not in got and "q1" not in got


def test_long_chain_with_its_smallest_card_at_the_far_end(spark):
    day = date(2025, 1, 7)
    order = [f"c{i:03d}" for i in range(1, 200)] + ["c000"]
    pairs = [(c, f"l{i}", day) for i in range(199) for c in order[i:i + 2]]
    got = {(r.group_id, r.group_size) for r in shared_listing_card_groups(_staged(spark, pairs)).collect()}
    assert got == {("c000", 200)}


def test_loops_nulls_and_an_empty_graph(spark):
    edges = spark.createDataFrame([(1, 1), (2, None), (None, 3), (5, 4), (4, 5), (5, 4)], "a long, b long")
    assert sorted(map(tuple, connected_components(edges, "a", "b").collect())) == [(4, 4), (5, 4)]
    assert connected_components(edges.where("a > 9"), "a", "b").count() == 0
