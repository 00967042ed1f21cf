"""Landing recorded source responses, against a plain replay of the same recording."""

import json
from collections import Counter, defaultdict
from datetime import date, datetime

from pyspark.sql import functions as F

from slabstack.operators import responses
from slabstack.plans import ingest
from slabstack.sources import raw
from slabstack.sources.lake import Lake
from slabstack.sources.schemas import CATALOG_RESPONSE

RETRIED = (None, 404, 429, 504)


def answer(attempts):
    """The JSON that a client gets from a page's recorded attempts, or None if it fails."""
    for row in sorted(attempts, key=lambda r: r.attempt)[:5]:
        if row.status == 200:
            try:
                return json.loads(row.body)
            except ValueError:
                continue
        if row.status not in RETRIED:
            return None
    return None


def by_page(rows, *keys):
    found = defaultdict(lambda: defaultdict(list))
    for row in rows:
        found[tuple(row[k] for k in keys)][row.page].append(row)
    return found


def test_pulls_land_what_a_replay_lands(spark, data_dir, tmp_lake):
    recorded = raw.catalog_pages(spark, f"{data_dir}/sf0.01")
    runs = by_page(recorded.collect(), "run_id", "ingestion_date", "mode")
    cards, ledger = Counter(), {}
    for (run, day, mode), pages in runs.items():
        if mode != "full":
            continue
        failed, page = [], 1
        while page in pages and (got := answer(pages[page])) != {} and (got is None or got.get("data")):
            again = answer(runs[run, day, "backfill"][page]) if got is None else got
            failed += [page] if again is None else []
            cards.update((card["id"], day) for card in (again or {}).get("data", []))
            page += 1
        if failed:
            ledger[run] = failed
    landed = ingest.land_recorded_pulls(spark, recorded, Lake(tmp_lake))
    days = landed.select("id", F.regexp_extract("source_file", r"ingestion_date=([\d-]+)", 1).cast("date").alias("day"))
    assert Counter((r.id, r.day) for r in days.collect()) == cards
    assert {r.run_id: r.failed_pages for r in ingest._ledger(spark, Lake(tmp_lake)).collect()} == ledger


def test_crawls_land_what_a_replay_lands(spark, data_dir, tmp_lake):
    recorded = raw.search_pages(spark, f"{data_dir}/sf0.01")
    items = Counter()
    for (card, day), pages in by_page(recorded.collect(), "query", "ingestion_date").items():
        taken, page = [], 0
        while len(taken) < 200 and page < 10:
            got = answer(pages[page]) if page in pages else None
            if got is None:
                taken = []
                break
            found = (got.get("itemSummaries") or [])[:50]
            taken += found
            if len(found) < 50:
                break
            page += 1
        items.update((card, day, item.get("itemId"), item.get("title")) for item in taken)
    landed = ingest.land_recorded_crawls(spark, recorded, Lake(tmp_lake))
    assert Counter((r.card_id, r.ingestion_date, r.itemId, r.title) for r in landed.collect()) == items


def test_a_body_cut_short_is_tried_again_and_late_answers_do_not_count(spark):
    def row(i, page, attempt, status, body):  # made-up responses
        return i, "r", date(2025, 1, 6), "full", page, attempt, status, body, datetime(2025, 1, 6, 3, 0, i)

    page = '{"data": [{"id": "%s"}]}'
    rows = [row(1, 1, 1, 200, page[:12]), row(2, 1, 2, 200, page % "a"),
            row(3, 2, 1, 500, ""), row(4, 2, 2, 200, page % "b"),
            *[row(4 + k, 3, k, 429, "") for k in range(1, 6)], row(10, 3, 6, 200, page % "c"),
            row(11, 4, 1, 200, '{"page": 4}'), row(12, 5, 1, 200, page % "d")]
    pages = responses.pulled_catalog_pages(spark.createDataFrame(rows, CATALOG_RESPONSE))
    got = {r.page: None if r.cards is None else [c.id for c in r.cards] for r in pages.collect()}
    assert got == {1: ["a"], 2: None, 3: None}


def test_the_weekly_run_can_be_repeated(spark, data_dir, tmp_lake):
    folder = f"{data_dir}/sf0.001"
    runs = [sorted(map(repr, ingest.weekly_run(spark, raw.catalog_pages(spark, folder), raw.search_pages(spark, folder),
                                               Lake(tmp_lake)).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and runs[0]


def replayed_requests(rows):
    """Each pull walked page by page: run, mode, page, requests, last status, cards."""
    recorded = defaultdict(list)
    for row in sorted(rows, key=lambda r: (r.attempt, r.response_id)):
        recorded[row.run_id, row.mode, row.page].append(row)

    def ask(*page):
        cards, count = None, 0
        for count, row in enumerate(recorded[page][:5], 1):
            if row.status == 200:
                try:
                    body = json.loads(row.body)
                except (TypeError, ValueError):
                    continue
                if isinstance(body, dict):
                    cards = len(body.get("data") or [])
                    break
            elif row.status not in RETRIED:
                break
        if count:
            asked.append((*page, count, recorded[page][count - 1].status, cards))
        return cards
    asked = []
    for run in {r.run_id for r in rows}:
        failed = []
        for page in range(1, 1 + max((r.page for r in rows if (r.run_id, r.mode) == (run, "full")), default=0)):
            cards = ask(run, "full", page)
            if cards == 0:
                break
            if cards is None:
                failed.append(page)
        for page in failed:
            ask(run, "backfill", page)
    return asked


def test_stopped_pulls_ask_for_the_same_pages_as_whole_ones(spark, data_dir, tmp_lake):
    recorded = raw.catalog_pages(spark, str(data_dir / "odd"))
    want = sorted(replayed_requests(recorded.collect()), key=str)
    for steps in (1, 1, 0, None):
        got = ingest.pull_recorded_catalog(spark, recorded, Lake(tmp_lake), pages_at_once=3, steps=steps)
    assert sorted(map(tuple, got.collect()), key=str) == want
    stored = spark.read.parquet(f"{tmp_lake}/ingestion/catalog/responses")
    assert stored.count() == sum(r[3] for r in want) and stored.select("response_id").distinct().count() == stored.count()
    landed = raw.read_catalog_json_lines(spark, f"{tmp_lake}/raw/catalog/cards")
    assert landed.count() == sum(r[5] or 0 for r in want)
