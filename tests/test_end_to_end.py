"""Raw JSON to served answers, with made-up catalogue and marketplace services."""

import json
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from builders import request, requests_df
from slabstack.operators import crawl, listings, market, serving
from slabstack.plans import ingest, jobs
from slabstack.sources import raw
from slabstack.sources.lake import Lake
from slabstack.sources.schemas import CARD_MASTER, WEEKLY_TOP_CARDS


def catalogue(week_prices):
    """A made-up catalogue API serving 120 cards over 3 pages; prices vary by week."""
    def fetch(key, page):
        import json as _json
        week = key[len("run-"):]
        cards = []
        for i in range((page - 1) * 50, min(120, page * 50)):
            price = week_prices[week] * (i + 1)
            cards.append({"id": f"s1-{i}", "name": f"Wyvern {i}-EX", "supertype": "Creature",
                          "number": str(i), "rarity": "Rare",
                          "set": {"id": "s1", "name": "Base Set", "printedTotal": 120, "releaseDate": "1999/1/9"},
                          "images": {"small": "s", "large": "l"},
                          "tcgplayer": {"updatedAt": "2025/01/05",
                                        "prices": {"holofoil": _json.dumps({"market": price})}}})
        return 200, _json.dumps({"data": cards, "totalCount": 120})
    return fetch


def marketplace():
    """A made-up search API: 30 listings per card, every third graded, a few proxies."""
    def fetch(card_id, page):
        import json as _json
        n = int(card_id.split("-")[1])
        items = [{"itemId": f"v1|{n}{i:03d}|0",
                  "title": f"Wyvern {n} EX {n}/120 Base Set" + (" PSA 10" if i % 3 == 0 else "")
                           + (" proxy" if i % 10 == 9 else ""),
                  "price": {"value": f"{10 + i}.50", "currency": "USD"},
                  "itemWebUrl": f"https://shop.example/{n}/{i}"}
                 for i in range(page * 50, min(30, page * 50 + 50))]
        return 200, _json.dumps({"itemSummaries": items})
    return fetch


def test_raw_json_to_served_answers(spark, tmp_lake):
    lake = Lake(tmp_lake)
    service = catalogue({"2025-01-06": 1.0, "2025-01-13": 2.0})
    for week in ("2025-01-06", "2025-01-13"):
        assert ingest.ingest_catalog(spark, service, lake, f"run-{week}", week, wait=lambda attempt: None).count() == 0
    raw_cards = raw.read_catalog_json_lines(spark, f"{tmp_lake}/raw/catalog/cards")
    jobs.full_catalog_build(spark, raw_cards, lake, n=10)
    board = jobs._read(spark, lake, WEEKLY_TOP_CARDS)
    latest = board.where(F.col("price_date") == date(2025, 1, 13)).orderBy("rank").collect()
    assert [r.card_id for r in latest[:3]] == ["s1-119", "s1-118", "s1-117"]
    assert latest[0].max_market_price == 240.0

    cards = jobs._read_dimension(spark, lake, CARD_MASTER)
    plan = crawl.plan_listing_searches(board, cards, n=3)
    assert plan.count() == 12 and plan.first().q.startswith("Wyvern 11")
    outcome = ingest.crawl_listings(spark, marketplace(), lake, plan, "2025-01-13", "2025-01-14", wait=lambda attempt: None)
    assert sorted(r.item_total for r in outcome.collect()) == [30, 30, 30]

    landed = raw.read_listing_json_lines(spark, f"{tmp_lake}/raw/listings")
    staged = listings.stage_listings(landed, cards)
    assert staged.count() == 81  # 90 results, 9 proxies screened out
    assert {r.title_match_confidence for r in staged.collect()} == {"high"}
    summary = market.market_summary(listings.market_snapshot_history(staged), board)
    row = summary.where("card_id = 's1-119'").first()
    assert (row.listing_count, row.graded_listing_count, row.price_date) == (27, 9, date(2025, 1, 13))

    reqs = requests_df(spark, [request(1, "card_listings", card_id="s1-119", limit="2"),
                               request(2, "search", q="wyvern 11")])
    val = serving.validate_requests(reqs, cards)
    cheapest = serving.card_listings(reqs, val, listings.market_snapshot_history(staged)).collect()
    assert [r.price for r in sorted(cheapest, key=lambda r: r.rank)] == [10.5, 11.5]
    found = serving.search_cards(reqs, val, cards).collect()
    assert {r.card_id for r in found} == {"s1-11", "s1-110", "s1-111", "s1-112", "s1-113", "s1-114",
                                          "s1-115", "s1-116", "s1-117", "s1-118", "s1-119"}


def test_original_json_formats(spark, tmp_path):
    # made-up landed files in the original layouts
    folder = tmp_path / "raw" / "catalog" / "cards" / "2025-01-06"
    folder.mkdir(parents=True)
    (folder / "cards_a.json").write_text(json.dumps([
        {"id": "s1-4", "name": "Drakon-EX", "set": {"id": "s1", "name": "Base Set", "printedTotal": 102},
         "tcgplayer": {"updatedAt": "2025/01/05", "prices": {"holofoil": {"low": 300, "market": 412.5},
                                                              "junk": 5}}},
        {"id": "s1-5", "name": None, "tcgplayer": None}], indent=2))
    cards = raw.read_catalog_json(spark, str(tmp_path / "raw" / "catalog" / "cards"))
    rows = sorted(cards.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == ["s1-4", "s1-5"]
    assert json.loads(rows[0].tcgplayer.prices["holofoil"])["market"] == 412.5
    assert rows[0].source_file.endswith("2025-01-06/cards_a.json")

    crawl_dir = tmp_path / "listings" / "price_date=2025-01-06" / "ingestion_date=2025-01-07"
    crawl_dir.mkdir(parents=True)
    (crawl_dir / "s1-4.json").write_text(json.dumps({"itemSummaries": [
        {"itemId": "v1|1|0", "title": "Drakon 4/102", "price": {"value": "9.99", "currency": "USD"},
         "thumbnailImages": []}]}))
    (crawl_dir / "a+b?c.json").write_text(json.dumps({"itemSummaries": [{"itemId": "v1|2|0"}]}))
    (crawl_dir / "empty.json").write_text(json.dumps({"total": 0}))
    items = raw.read_listing_json(spark, str(tmp_path / "listings"))
    got = sorted((r.card_id, r.itemId, str(r.price_date), str(r.ingestion_date)) for r in items.collect())
    assert got == [("a+b?c", "v1|2|0", "2025-01-06", "2025-01-07"), ("s1-4", "v1|1|0", "2025-01-06", "2025-01-07")]
    assert Path(crawl_dir / "empty.json").exists()
