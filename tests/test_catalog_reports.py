"""Catalogue reports over three pulls of a few made-up cards, with results worked out by hand."""

from datetime import date
from types import SimpleNamespace

import pytest
from builders import card, catalog_df

from slabstack.operators import catalog, history
from slabstack.plans.derived import materialize

W1, W2, W3 = date(2025, 1, 6), date(2025, 1, 13), date(2025, 1, 20)


def _record(pull, card_id, file="full", **fields):
    prices = {kind: f'{{"market": {price}}}' for kind, price in fields.pop("prices", {}).items()}
    return card(f"raw/catalog/cards/{pull}/{file}.json", card_id, prices=prices, **fields)


@pytest.fixture(scope="module")
def lake(spark):
    raw = catalog_df(spark, [
        _record(W1, "a-1", prices={"normal": 10, "holofoil": 30}),
        _record(W2, "a-1", prices={"normal": 12}),
        _record(W3, "a-1", prices={"normal": 6, "holofoil": 33}),
        _record(W1, "a-2", rarity=None, prices={"normal": 30}),
        _record(W2, "a-2", rarity=None, prices={"normal": 20}),
        _record(W2, "a-3", prices={"normal": 5, "etched": 7}),
        _record(W3, "a-3", prices={"normal": 5}, updated="2025/01/13"),
        _record(W1, "b-1", set_id="s2", prices={"normal": 1}),
        _record(W2, "b-1", set_id="s2", name="Drakon-EX "),
        _record(W3, "b-1", set_id="s2", name="Drakon-EX ", prices={"normal": 4}),
        _record(W3, "c-1", set_id="s3"),
        _record(W3, "c-1", set_id="s3", file="backfill", name="Wyvern"),
    ])
    staged = catalog.stage_cards(raw)
    prices = materialize(catalog.stage_prices(raw))
    variants = catalog.variant_master(prices)
    return SimpleNamespace(staged=staged, prices=prices, variants=variants,
                           cards=materialize(catalog.card_master(staged)),
                           history=materialize(catalog.price_history_all(prices, variants)))


def _rows(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_set_price_index(lake):
    assert _rows(history.set_price_index(lake.history, lake.cards)) == {
        ("s1", W1, 2, 60.0, 30.0, "a-1"),  # a tie goes to the smaller id
        ("s1", W2, 3, 57.0, 20.0, "a-1"), ("s1", W3, 3, 60.0, 20.0, "a-1"),
        ("s2", W1, 1, 1.0, 1.0, "b-1"), ("s2", W2, 1, 1.0, 1.0, "b-1"), ("s2", W3, 1, 4.0, 4.0, "b-1")}


def test_rarity_price_stats(lake):
    assert _rows(history.rarity_price_stats(lake.history, lake.cards)) == {
        ("Rare", W1, 2, 15.5, 30.0), ("Rare", W2, 3, 7.0, 30.0), ("Rare", W3, 3, 7.0, 33.0),
        (None, W1, 1, 30.0, 30.0), (None, W2, 1, 20.0, 20.0), (None, W3, 1, 20.0, 20.0)}


def test_price_type_pivot(lake):
    pivot = history.price_type_pivot(lake.history, lake.variants)
    assert _rows(pivot.where("card_id IN ('a-1', 'a-3')")) == {
        ("a-1", W1, 10.0, 30.0, None, None, 0), ("a-1", W2, 12.0, 30.0, None, None, 0),
        ("a-1", W3, 6.0, 33.0, None, None, 0),
        ("a-3", W2, 5.0, None, None, None, 1), ("a-3", W3, 5.0, None, None, None, 1)}


def test_price_movements_of_a_variant(lake):
    normal = lake.variants.where("card_id = 'a-1' AND price_type = 'normal'").select("card_price_variant_id")
    prices = lake.history.join(normal, "card_price_variant_id", "left_semi")
    change = history.price_change_week_over_week(prices).orderBy("price_date").collect()
    assert [(r.previous_price_date, r.previous_market_price) for r in change] == [(None, None), (W1, 10.0), (W2, 12.0)]
    assert [r.change_ratio for r in change] == [None, pytest.approx(0.2), pytest.approx(-0.5)]
    [spread] = history.price_volatility(prices).collect()
    assert tuple(spread)[2:] == pytest.approx((3, 28 / 3, (56 / 9) ** 0.5, 6.0, 12.0, 10.0, 6.0))


def test_moving_average(lake):
    averages = history.card_price_moving_average(lake.history, lake.cards).where("card_id = 'a-1'")
    assert _rows(averages) == {("a-1", W1, 30.0, 30.0, 1), ("a-1", W2, 30.0, 30.0, 2), ("a-1", W3, 33.0, 31.0, 3)}


def test_counts_per_pull(lake):
    assert _rows(history.priced_card_counts(lake.prices)) == {(W1, 4, 3), (W2, 4, 3), (W3, 4, 3)}
    assert _rows(history.new_cards_per_week(lake.staged)) == {(W1, 3, 3), (W2, 4, 1), (W3, 4, 1)}
    # a price updated exactly seven days before the pull is not stale
    oldest = date(2025, 1, 5)
    assert _rows(history.stale_tcg_updates(lake.prices)) == {(W1, 4, 0, oldest), (W2, 4, 4, oldest), (W3, 4, 3, oldest)}


def test_changes_between_pulls(lake):
    assert _rows(history.duplicate_card_records(lake.staged)) == {("c-1", W3, 2, 2)}
    assert _rows(history.card_renames(lake.staged)) == {("b-1", W2, W1, "Drakon-EX", "Drakon-EX ")}
    assert _rows(history.dropped_variants(lake.prices, lake.staged)) == {
        (W2, "a-1", "holofoil", True), (W2, "b-1", "normal", True),
        (W3, "a-2", "normal", False), (W3, "a-3", "etched", True)}
    versions = history.card_master_history(lake.staged).where("card_id IN ('a-2', 'b-1')")
    assert _rows(versions, "card_id", "card_name", "valid_from", "valid_to", "is_current") == {
        ("a-2", "Drakon-EX", W1, None, True),
        ("b-1", "Drakon-EX", W1, W2, False), ("b-1", "Drakon-EX ", W2, None, True)}


def test_rank_movement_skips_weeks_off_the_board(spark):
    board = spark.createDataFrame(
        [(W1, "a", 1), (W1, "b", 2), (W2, "b", 1), (W3, "a", 1), (W3, "b", 2)], "price_date date, card_id string, rank int")
    assert _rows(history.rank_movement(board)) == {
        (W1, "a", 1, None, None), (W1, "b", 2, None, None), (W2, "b", 1, 2, 1),
        (W3, "a", 1, None, None), (W3, "b", 2, 1, -1)}


def test_prices_are_not_joined_with_themselves_to_find_dropped_variants(lake, capsys):
    history.dropped_variants(lake.prices, lake.staged).explain()
    assert "LeftAnti" not in capsys.readouterr().out
