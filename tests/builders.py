"""Small raw inputs built in the tests. All names, ids and prices are made up."""

from datetime import date, datetime

from slabstack.sources.schemas import API_REQUEST, PAGE_FETCH, RAW_CATALOG_CARD, RAW_LISTING_ITEM


def card(path, cid, name="Drakon-EX", number="4", total=102, set_id="s1", set_name="Base Set",
         release="1999/01/09", prices=None, updated="2025/01/05", rarity="Rare", supertype="Creature",
         images=True):
    tcg = None if prices is None else (updated, prices)
    img = ("https://img.example/s.png", "https://img.example/l.png") if images else None
    return (path, cid, name, supertype, number, rarity,
            None if set_id is None else (set_id, set_name, total, release), img, tcg)


def catalog_df(spark, rows):
    return spark.createDataFrame(rows, RAW_CATALOG_CARD)


def listing(card_id, title, price="10.00", currency="USD", item="v1|1|0", week=date(2025, 1, 6),
            day=date(2025, 1, 7), thumbs=(), landed=None, url="https://shop.example/1"):
    landed = landed or datetime(day.year, day.month, day.day, 10, 0, 0)
    pr = None if price is False else (price, currency)
    th = None if thumbs is None else [(t,) for t in thumbs]
    return (card_id, week, day, item, title, pr, "Used", "3000", url, ("https://img.example/i.jpg",), th, landed)


def listings_df(spark, rows):
    return spark.createDataFrame(rows, RAW_LISTING_ITEM)


def fetch(fid, run, page, attempt, status, items=None, source="catalog", mode="full", query=None,
          at=None):
    at = at or datetime(2025, 1, 6, 3, 0, fid % 60)
    return (fid, source, run, mode, query, page, attempt, status, None if status == 200 else "err",
            items, 100 if status == 200 else None, at)


def fetches_df(spark, rows):
    return spark.createDataFrame(rows, PAGE_FETCH)


def request(rid, route, q=None, card_id=None, sort=None, limit=None):
    return (rid, datetime(2025, 1, 6, 12, 0, 0), route, q, card_id, sort, limit)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, API_REQUEST)
