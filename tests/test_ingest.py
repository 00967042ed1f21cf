"""Pull jobs against a made-up in-memory service with failures."""

import json

import pytest
from pyspark.sql import functions as F

from slabstack.operators import crawl
from slabstack.plans import ingest
from slabstack.sources import raw
from slabstack.sources.lake import Lake, read_versioned
from slabstack.sources.schemas import FAILED_PAGE_LEDGER


def catalogue_service(marker, total=120, page_size=50, flaky=(2,), broken=()):
    """A made-up catalogue API: pages in ``flaky`` answer 429 until five attempts have
    failed (one whole round), pages in ``broken`` always answer 403.

    Tasks get their own copy of this function, so the attempt count lives in a file.
    """
    def fetch(key, page):
        import json as _json
        import os as _os

        def card(i):
            return {"id": f"s1-{i}", "name": f"Card {i}", "supertype": "Creature", "number": str(i),
                    "rarity": "Rare", "set": {"id": "s1", "name": "Base Set", "printedTotal": 200,
                                              "releaseDate": "1999/01/09"},
                    "images": {"small": "s", "large": "l"}, "tcgplayer": None}
        if page in broken:
            return 403, None
        if page in flaky:
            counter = f"{marker}-{page}"
            n = _os.path.getsize(counter) if _os.path.exists(counter) else 0
            if n < 5:
                with open(counter, "a") as f:
                    f.write("x")
                return 429, None
        cards = [card(i) for i in range((page - 1) * page_size, min(total, page * page_size))]
        return 200, _json.dumps({"data": cards, "totalCount": total})
    return fetch


def test_ingest_catalog_backfills_until_clean(spark, tmp_lake):
    lake = Lake(tmp_lake)
    service = catalogue_service(f"{tmp_lake}-attempts")
    ledger = ingest.ingest_catalog(spark, service, lake, "run-1", "2025-01-06", wait=lambda attempt: None)
    assert ledger.count() == 0  # page 2 gave up in the full round, recovered in backfill
    cards = raw.read_catalog_json_lines(spark, f"{tmp_lake}/raw/catalog/cards")
    assert cards.select("id").distinct().count() == 120
    assert cards.where(~F.col("source_file").contains("ingestion_date=2025-01-06")).count() == 0


def test_ingest_catalog_keeps_pages_that_never_recover(spark, tmp_lake):
    ledger = ingest.ingest_catalog(spark, catalogue_service(f"{tmp_lake}-attempts", broken=(3,)), Lake(tmp_lake), "run-2",
                                   "2025-01-13", pages=3, wait=lambda attempt: None)
    assert [(r.run_id, r.failed_pages) for r in ledger.collect()] == [("run-2", [3])]


def test_each_pull_keeps_its_own_failed_pages(spark, tmp_lake):
    lake = Lake(tmp_lake)
    for run, page in (("run-4", 2), ("run-5", 3)):
        service = catalogue_service(f"{tmp_lake}-{run}", broken=(page,))
        ingest.ingest_catalog(spark, service, lake, run, "2025-01-13", pages=3, wait=lambda attempt: None)
    kept = read_versioned(spark, lake.path(FAILED_PAGE_LEDGER), FAILED_PAGE_LEDGER.schema).collect()
    assert {(r.run_id, *r.failed_pages) for r in kept} == {("run-4", 2), ("run-5", 3)}


def test_crawl_listings_merges_pages_and_lands_json(spark, tmp_lake):
    def fetch(card_id, page):  # made-up search results: 120 items for a, a failed page 1 for b
        if card_id == "b" and page == 1:
            return 500, None
        n = 120 if card_id == "a" else 60
        items = [{"itemId": f"{card_id}{i}", "title": f"t{i}", "price": {"value": "1.00", "currency": "USD"}}
                 for i in range(page * 50, min(n, page * 50 + 50))]
        return 200, json.dumps({"itemSummaries": items})

    plan = spark.createDataFrame([(c, p) for c in ("a", "b") for p in range(4)], "card_id string, page int")
    out = {r.card_id: (r.pages_used, r.item_total, r.complete)
           for r in ingest.crawl_listings(spark, fetch, Lake(tmp_lake), plan, "2025-01-06", "2025-01-07", wait=lambda attempt: None).collect()}
    assert out == {"a": (3, 120, True), "b": (1, 50, False)}
    landed = raw.read_listing_json_lines(spark, f"{tmp_lake}/raw/listings")
    assert landed.where("card_id = 'a'").count() == 120 and landed.where("card_id = 'b'").count() == 0
    assert crawl.PAGE_SIZE == 50


def test_ingest_catalog_fails_when_the_pull_cannot_be_sized(spark, tmp_lake):
    import pytest

    def down(key, page):  # a made-up service that is always unavailable
        return 503, None
    with pytest.raises(RuntimeError, match="cannot size the pull"):
        ingest.ingest_catalog(spark, down, Lake(tmp_lake), "run-3", "2025-01-20", wait=lambda attempt: None)


def test_a_stopped_pull_asks_only_for_what_it_lacks(spark, tmp_lake, monkeypatch):
    monkeypatch.setattr(ingest, "MOST_PAGES", 2)
    log = f"{tmp_lake}-asked"

    def logged(service, breaks_at=None):
        def fetch(key, page):
            if page == breaks_at:
                raise SystemExit("the machine goes down")
            with open(log, "a") as f:
                f.write(f"{page}\n")
            return service(key, page)
        return fetch

    service, lake = catalogue_service(f"{tmp_lake}-attempts", total=260, flaky=()), Lake(tmp_lake)
    with pytest.raises(Exception, match="goes down"):
        ingest.ingest_catalog(spark, logged(service, breaks_at=4), lake, "run-1", "2025-01-06", partitions=1)
    with open(log) as f:
        assert f.read().split() == ["1", "2", "3"]
    assert ingest.ingest_catalog(spark, logged(service), lake, "run-1", "2025-01-06", partitions=1).count() == 0
    with open(log) as f:
        assert f.read().split() == ["1", "2", "3", "4", "5", "6", "7"]
    assert raw.read_catalog_json_lines(spark, f"{tmp_lake}/raw/catalog/cards").count() == 260
