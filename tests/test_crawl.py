"""Fetch-log operators: retry audit, page merging, ledger, backfill; and the fetch job."""

from datetime import datetime

from builders import fetch, fetches_df
from slabstack.operators import crawl


def _t(sec):
    return datetime(2025, 1, 6, 3, 0, 0).replace(second=sec % 60, minute=sec // 60)


def test_merge_result_pages_stop_rules(spark):
    L = dict(source="listings", mode="full")
    rows = [
        # q1: full pages to the 200 cap (4 pages)
        *[fetch(i, "r1", p, 1, 200, 50, query="q1", at=_t(i), **L) for i, p in enumerate(range(5))],
        # q2: a short page stops after use
        fetch(10, "r1", 0, 1, 200, 50, query="q2", at=_t(10), **L),
        fetch(11, "r1", 1, 1, 200, 7, query="q2", at=_t(11), **L),
        # q3: an empty page stops unused
        fetch(12, "r1", 0, 1, 200, 0, query="q3", at=_t(12), **L),
        # q4: a 429 recovered on retry, then a missing page fails the search
        fetch(13, "r1", 0, 1, 429, query="q4", at=_t(13), **L),
        fetch(14, "r1", 0, 2, 200, 50, query="q4", at=_t(14), **L),
        # q5: a 403 fails at once
        fetch(15, "r1", 0, 1, 403, query="q5", at=_t(15), **L),
    ]
    got = {r.query: (r.pages_used, r.item_total, r.complete)
           for r in crawl.merge_result_pages(fetches_df(spark, rows)).collect()}
    assert got == {"q1": (4, 200, True), "q2": (2, 57, True), "q3": (0, 0, True),
                   "q4": (1, 50, False), "q5": (0, 0, False)}
    out = crawl.crawl_outcomes(crawl.merge_result_pages(fetches_df(spark, rows))).first()
    assert (out.passed_count, out.failed_count) == (3, 2)


def test_retry_audit_outcomes(spark):
    rows = [fetch(1, "c1", 1, 1, 200, at=_t(1)),
            *[fetch(10 + a, "c1", 2, a, 429, at=_t(10 + a)) for a in range(1, 6)],
            fetch(20, "c1", 3, 1, 403, at=_t(20)),
            fetch(21, "c1", 4, 1, 504, at=_t(21)), fetch(22, "c1", 4, 3, 200, at=_t(22)),
            fetch(23, "c1", 5, 1, 200, at=_t(23)), fetch(24, "c1", 5, 2, 200, at=_t(24)),
            fetch(25, "c1", 6, 1, None, at=_t(25))]
    got = {r.page: r.outcome for r in crawl.fetch_policy_audit(fetches_df(spark, rows)).collect()}
    assert got == {1: "ok", 2: "gave_up", 3: "failed_fast", 4: "violation", 5: "violation", 6: "violation"}


def test_ledger_reconcile_and_backfill_rounds(spark):
    rows = [fetch(1, "c1", 1, 1, 200, at=_t(1)), fetch(2, "c1", 2, 1, 403, at=_t(2)),
            fetch(3, "c1", 3, 1, None, at=_t(3)), fetch(4, "c2", 1, 1, 200, at=_t(4)),
            fetch(5, "c1", 2, 1, 500, mode="backfill", at=_t(30)),
            fetch(6, "c1", 2, 1, 200, mode="backfill", at=_t(40)),
            fetch(7, "c1", 3, 1, 403, mode="backfill", at=_t(31))]
    df = fetches_df(spark, rows)
    ledger = crawl.failed_page_ledger(df)
    assert [(r.run_id, r.failed_pages) for r in ledger.collect()] == [("c1", [2, 3])]
    left = crawl.reconcile_backfill(ledger, df).collect()
    assert [(r.run_id, r.failed_pages) for r in left] == [("c1", [3])]
    clean = crawl.backfill_until_clean(ledger, df).first()
    assert (clean.initially_failed, clean.recovered_pages, clean.still_failing, clean.rounds_used) == (
        [2, 3], [2], [3], 2)


def test_fetch_pages_retries_on_executors(spark):
    calls = {}

    def fake_fetch(key, page):  # a made-up service: 429 once for page 1, 403 for page 2
        n = calls.get((key, page), 0)
        calls[(key, page)] = n + 1
        if page == 1 and n == 0:
            return 429, None
        if page == 2:
            return 403, None
        if page == 3:
            raise OSError("connection reset")
        return 200, f'{{"data": [], "page": {page}}}'

    reqs = spark.createDataFrame([("cards", p) for p in range(4)], "key string, page int")
    got = {r.page: (r.status, r.attempts) for r in crawl.fetch_pages(reqs, fake_fetch).collect()}
    assert got == {0: (200, 1), 1: (200, 2), 2: (403, 1), 3: (None, 5)}
