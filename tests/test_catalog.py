"""Catalogue staging, dimensions, the price fact and the leaderboard on hand-built rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from builders import card, catalog_df
from slabstack.functions import parse_market_price
from slabstack.operators import catalog

W1 = "raw/catalog/cards/2025-01-06/cards_a.json"
B1 = "raw/catalog/cards/2025-01-06/backfill_a.json"
W2 = "raw/catalog/cards/ingestion_date=2025-01-13/cards_a.json"
W3 = "raw/catalog/cards/2025-01-20/cards_a.json"

PRICES = {"holofoil": '{"low": 300, "market": 412.5}', "normal": '{"market": 0}',
          "reverseHolofoil": '{"market": null}', "junk": "5", "str": '{"market": "7"}',
          "nomarket": '{"low": 1}'}


def test_stage_prices_keeps_numeric_market_only(spark):
    raw = catalog_df(spark, [card(W1, "s1-4", prices=PRICES), card(W1, "s1-5", prices={}),
                             card(W1, "s1-6", prices=None),
                             card(W1, "s1-7", prices={"normal": '{"market": 2}'}, updated="TBA")])
    rows = sorted((r.card_id, r.price_type, r.market) for r in catalog.stage_prices(raw).collect())
    assert rows == [("s1-4", "holofoil", 412.5), ("s1-4", "normal", 0.0)]
    nulls = {(r.table_name, r.column_name): r.null_count for r in catalog.null_report(raw).collect()}
    assert nulls == {("tcg_card_prices", "tcg_update_date"): 1}


def test_staging_and_quarantine_account_for_every_row(spark):
    rows = [card(W1, "s1-4"), card(W1, "s1-5", name=None), card(W1, "s1-6", set_id=None),
            card(W1, "s1-7", total=None), card(B1, "s1-4"), card(W1, "s1-8", release="2003/7/4")]
    raw = catalog_df(spark, rows)
    staged = catalog.stage_cards(raw)
    quarantine = {r.card_id: r.failed_columns for r in catalog.quarantine_cards(raw).collect()}
    assert staged.count() + len(quarantine) == len(rows)
    assert quarantine == {"s1-5": ["name"], "s1-6": ["set_id", "set_name", "set_printedTotal"],
                          "s1-7": ["set_printedTotal"]}
    r8 = staged.where("card_id = 's1-8'").first()
    assert r8.set_releaseDate == date(2003, 7, 4) and r8.ingestion_date == date(2025, 1, 6)


def test_path_without_date_fails(spark):
    raw = catalog_df(spark, [card("raw/catalog/cards/latest/cards.json", "s1-4")])
    with pytest.raises(Exception, match="no ingestion date"):
        catalog.stage_cards(raw).collect()


def test_card_master_keeps_first_ingestion_and_smallest_on_ties(spark):
    rows = [card(W2, "s1-4", name="Drakon-EX δ"), card(W1, "s1-4", name="Drakon-EX", rarity="Rare"),
            card(W1, "s1-4", name="Drakon-EX", rarity=None), card(W2, "s1-9", name="Late")]
    master = {r.card_id: r for r in catalog.card_master(catalog.stage_cards(catalog_df(spark, rows))).collect()}
    assert master["s1-4"].card_name == "Drakon-EX" and master["s1-4"].rarity is None
    assert master["s1-4"].card_number == "4/102"
    assert master["s1-9"].card_name == "Late"


def test_a_price_text_is_parsed_once_and_like_json(spark):
    # made-up price objects: plain, then with everything that only a JSON parser reads right
    texts = ['{"low": 1.50, "market": 2.9, "mid": null}', '{"market": 7}', '{"market":0.5,"low":-1}', '{"market": 1, "market": 2}',
             '{"Market": 3.0, "market": 4.0}', '{"market": 1e3}', '{"market": null}', '{"low": 1.0}', '{"low": 1.2.3, "market": 4}',
             '{"market": 01}', '{"market": "5"}', '{"a": {"market": 6}, "low": 1}', '{"market": 12345678901234567890}',
             '{"market": 2.5} ', '[1]', '', 'n/a', '{"market": 1,}', '{"market": -2.5}', None]
    rows = spark.createDataFrame([(t,) for t in texts], "metrics string").select(
        parse_market_price("metrics").alias("got"), F.from_json("metrics", "market double").getField("market").alias("want")).collect()
    assert [r.got for r in rows] == [r.want for r in rows]
    assert [r.got for r in rows[:3]] == [2.9, 7.0, 0.5]
    plan = catalog.stage_prices(catalog_df(spark, [card(W1, "s1-4", prices=PRICES)]))._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("from_json") == 1


def test_price_history_as_of_fill_matches_brute_force(spark):
    # s1-4 holofoil priced in weeks 1 and 3, normal only in week 1, a duplicate in week 3
    rows = [card(W1, "s1-4", prices={"holofoil": '{"market": 10}', "normal": '{"market": 1}'}),
            card(W2, "s1-5", prices={"holofoil": '{"market": 3}'}),
            card(W3, "s1-4", prices={"holofoil": '{"market": 12}'}, updated="2025/01/19"),
            card(W3, "s1-4", prices={"holofoil": '{"market": 11}'}, updated="2025/01/19")]
    prices = catalog.stage_prices(catalog_df(spark, rows))
    variants = catalog.variant_master(prices)
    got = sorted((r.card_id, r.price_date.isoformat(), r.market_price, r.ingestion_date.isoformat())
                 for r in catalog.price_history_all(prices, variants).collect())
    staged = [r.asDict() for r in prices.collect()]
    want = []
    for p in sorted({r["ingestion_date"] for r in staged}):
        for key in sorted({(r["card_id"], r["price_type"]) for r in staged}):
            mine = [r for r in staged if (r["card_id"], r["price_type"]) == key and r["ingestion_date"] <= p]
            if not mine:
                continue
            last = max(r["ingestion_date"] for r in mine)
            best = max((r for r in mine if r["ingestion_date"] == last),
                       key=lambda r: (r["market"], r["tcg_update_date"]))
            want.append((key[0], p.isoformat(), best["market"], last.isoformat()))
    assert got == sorted(want)
    one = catalog.price_history_slice(prices, variants, "2025-01-13").collect()
    assert sorted((r.card_id, r.market_price) for r in one) == [("s1-4", 1.0), ("s1-4", 10.0), ("s1-5", 3.0)]


def test_leaderboard_breaks_ties_by_card_id(spark):
    rows = [card(W1, f"s1-{i}", number=str(i), prices={"holofoil": f'{{"market": {m}}}'})
            for i, m in [(1, 5), (2, 9), (3, 9), (4, 1), (5, 9)]]
    rows.append(card(W1, "s1-6", name=None, prices={"holofoil": '{"market": 99}'}))  # quarantined
    raw = catalog_df(spark, rows)
    prices, cards = catalog.stage_prices(raw), catalog.card_master(catalog.stage_cards(raw))
    variants = catalog.variant_master(prices)
    board = catalog.leaderboard(catalog.price_history_all(prices, variants), variants, cards, n=3)
    got = [(r.rank, r.card_id, r.max_market_price) for r in board.orderBy("rank").collect()]
    assert got == [(1, "s1-2", 9.0), (2, "s1-3", 9.0), (3, "s1-5", 9.0)]
    assert catalog.leaderboard(catalog.price_history_all(prices, variants).where(F.lit(False)),
                               variants, cards).count() == 0


def test_price_fact_without_broadcasts(spark, monkeypatch):
    from slabstack.operators import stats

    rows = [card(W1, "s1-4", prices={"holofoil": '{"market": 10}', "normal": '{"market": 1}'}),
            card(W2, "s1-5", prices={"holofoil": '{"market": 3}'}),
            card(W3, "s1-4", prices={"holofoil": '{"market": 12}'}, updated="2025/01/19")]
    prices = catalog.stage_prices(catalog_df(spark, rows))
    variants = catalog.variant_master(prices)
    broadcast = sorted(tuple(r) for r in catalog.price_history_all(prices, variants).collect())
    monkeypatch.setattr(stats, "MAX_CALENDAR_ROWS", 0)
    exploded = sorted(tuple(r) for r in catalog.price_history_all(prices, variants).collect())
    assert exploded == broadcast and len(broadcast) == 8  # 3 + 3 + 2 variant-weeks


def test_price_fact_for_chosen_dates_on_both_paths(spark, monkeypatch):
    from slabstack.operators import stats

    rows = [card(W1, "s1-4", prices={"holofoil": '{"market": 10}'}),
            card(W3, "s1-4", prices={"holofoil": '{"market": 12}'}, updated="2025/01/19"),
            card(W3, "s1-9", prices={"holofoil": '{"market": 7}'}, updated="2025/01/19")]
    prices = catalog.stage_prices(catalog_df(spark, rows))
    variants = catalog.variant_master(prices)
    only_first = spark.createDataFrame([("2025-01-06",)], "d string").selectExpr("CAST(d AS DATE) AS price_date")
    want = [("s1-4", 10.0)]
    got = [(r.card_id, r.market_price) for r in catalog.price_history_all(prices, variants, only_first).collect()]
    assert got == want
    monkeypatch.setattr(stats, "MAX_CALENDAR_ROWS", 0)
    got = [(r.card_id, r.market_price) for r in catalog.price_history_all(prices, variants, only_first).collect()]
    assert got == want
