"""An archive of original JSON files, made up for the test, is staged and accounted for."""

import json
from datetime import date

import pytest

from slabstack.plans import archive
from slabstack.sources.lake import Lake, exists, read_table
from slabstack.sources.schemas import EBAY_LISTINGS, TCG_CARD_PRICES, TCG_CARDS


def _card(number, **changes):
    card = {"id": f"ba1-{number}", "name": "Ember Fox", "supertype": "Creature", "number": str(number), "rarity": "Rare",
            "set": {"id": "ba1", "name": "Base", "printedTotal": 102, "releaseDate": "1999/01/09"},
            "images": {"small": "s", "large": "l"},
            "tcgplayer": {"updatedAt": "2025/01/05", "prices": {"normal": {"low": 1, "market": 2.5}, "holofoil": {"low": 3}}}}
    return card | changes


@pytest.fixture()
def folder(tmp_path):
    def put(path, content):
        file = tmp_path / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content if isinstance(content, str) else json.dumps(content))
    put("cards/2025-01-06/full pull.json", [_card(4), _card(4), _card(5, name=None)])
    put("cards/ingestion_date=2025-01-13/none.json", [])
    crawl = "listings/price_date=2025-01-06/ingestion_date=2025-01-07"
    item = {"itemId": "v1|1|0", "title": "Ember Fox 4/102", "price": {"value": "9.50", "currency": "USD"}, "itemWebUrl": "u"}
    put(f"{crawl}/ba1-4.json", {"total": 3, "itemSummaries": [item, item, item | {"title": "Ember Fox proxy"}]})
    put(f"{crawl}/a+b %41.json", {"total": 0})
    return tmp_path, put


def _import(spark, folder, lake):
    return archive.import_archive(spark, archive.read_files(spark, f"{folder}/cards"),
                                  archive.read_files(spark, f"{folder}/listings"), lake).collect()


def test_every_file_is_staged_and_accounted_for(spark, folder, tmp_lake):
    lake = Lake(tmp_lake)
    got = {r.name.rsplit("/", 1)[-1]: tuple(r)[2:] for r in _import(spark, folder[0], lake)}
    crawl = (date(2025, 1, 6), date(2025, 1, 7))
    assert got == {"full pull.json": (None, date(2025, 1, 6), 3, 2, 3), "none.json": (None, date(2025, 1, 13), 0, 0, 0),
                   "ba1-4": (*crawl, 3, 2, None), "a+b %41": (*crawl, 0, 0, None)}
    counts = [read_table(spark, lake.path(t), t.schema).count() for t in (TCG_CARDS, TCG_CARD_PRICES, EBAY_LISTINGS)]
    assert counts == [2, 3, 2]


@pytest.mark.parametrize("content", ["\n", "null", '{"itemSummaries": [{"itemId": "v1', "<html>"])
def test_an_unreadable_file_stops_the_import_before_it_writes(spark, folder, tmp_lake, content):
    folder[1]("listings/price_date=2025-01-06/ingestion_date=2025-01-07/ba1-9.json", content)
    lake = Lake(tmp_lake)
    with pytest.raises(Exception, match="JSON|MALFORMED"):
        _import(spark, folder[0], lake)
    assert not exists(spark, lake.path(TCG_CARDS))
