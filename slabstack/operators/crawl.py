"""Crawl operators over the fetch log and the listing search plan.

The crawlers' stop rules (retry policy, page merging, backfill rounds) are restated as
table operations over every run at once: windows over one page's attempts, and an
``aggregate`` fold over one search's at most ``max_pages`` pages, evaluated in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabstack.operators.catalog import latest_top_cards
from slabstack.operators.stats import null_safe_join
from slabstack.sources.schemas import INT, STRING, struct

# Statuses worth retrying; a null status is a network error and is retried too.
RETRYABLE = (404, 429, 504)
MAX_ATTEMPTS = 5
PAGE_SIZE = 50
MAX_RESULTS = 200
MAX_PAGES = 10
SEARCH_CARDS = 10
CATEGORY_IDS = "183454"

PAGE_KEY = ("source", "run_id", "mode", "query", "page")


def _retryable(status: F.Column) -> F.Column:
    return status.isNull() | status.isin(*RETRYABLE)


def retry_sequences(fetches: DataFrame) -> DataFrame:
    """One row per retry sequence of a page, classified against the retry policy.

    A page's attempts, ordered by time then attempt number, split into sequences at each
    attempt 1. ``outcome``: ``violation`` if attempts are not numbered 1..n, a row follows
    a 200 or a non-retryable status, or there are more than 5 rows; otherwise ``ok``
    (last status 200), ``failed_fast`` (another non-retryable status), ``gave_up`` (5
    retryable failures) or ``violation`` (stopped early).
    """
    order = Window.partitionBy(*PAGE_KEY).orderBy("fetched_at", "attempt", "fetch_id")
    seq = fetches.withColumn("_seq", F.sum(F.when(F.col("attempt") == 1, 1).otherwise(0)).over(
        order.rowsBetween(Window.unboundedPreceding, 0)))
    in_seq = Window.partitionBy(*PAGE_KEY, "_seq").orderBy("fetched_at", "attempt", "fetch_id")
    seq = seq.withColumn("_pos", F.row_number().over(in_seq))
    status = F.col("status")
    terminal = (status == 200) | (status.isNotNull() & ~status.isin(*RETRYABLE))
    grouped = seq.groupBy(*PAGE_KEY, "_seq").agg(
        F.min("fetched_at").alias("started_at"),
        F.count(F.lit(1)).alias("attempts"),
        F.max_by("status", "_pos").alias("final_status"),
        F.max(F.col("_pos")).alias("_n"),
        F.bool_and(F.col("attempt") == F.col("_pos")).alias("_numbered"),
        F.count_if(terminal).alias("_terminal_rows"),
        F.max_by(F.when(terminal, 1).otherwise(0), "_pos").alias("_last_terminal"))
    last = F.col("final_status")
    followed_terminal = (F.col("_terminal_rows") - F.col("_last_terminal")) > 0
    broken = ~F.col("_numbered") | followed_terminal | (F.col("attempts") > MAX_ATTEMPTS)
    outcome = (F.when(broken, "violation")
               .when(last == 200, "ok")
               .when(last.isNotNull() & ~last.isin(*RETRYABLE), "failed_fast")
               .when((F.col("attempts") == MAX_ATTEMPTS) & _retryable(last), "gave_up")
               .otherwise("violation"))
    return grouped.select(*PAGE_KEY, "started_at", F.col("attempts").cast("int").alias("attempts"),
                          F.col("final_status").cast("int").alias("final_status"),
                          outcome.alias("outcome"), F.col("_seq").alias("sequence"))


def fetch_policy_audit(fetches: DataFrame) -> DataFrame:
    """Every page's retry sequences classified against the retry policy."""
    return retry_sequences(fetches).drop("sequence")


def _final_attempts(fetches: DataFrame, keys: list[str]) -> DataFrame:
    """Per page, the row of its highest attempt (ties to the latest fetch)."""
    return fetches.groupBy(*keys).agg(
        F.max(F.struct("attempt", "fetched_at", "fetch_id", "status", "item_count")).alias("f")
    ).select(*keys, F.col("f.status").alias("status"), F.col("f.item_count").alias("item_count"))


def merge_result_pages(fetches: DataFrame, page_size: int = PAGE_SIZE,
                       max_results: int = MAX_RESULTS, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per listing search: pages used, items taken and whether every needed page arrived.

    Pages are walked from 0: stop at ``max_results`` items or ``max_pages`` pages; a
    missing or failed page fails the search; an empty page stops; a short page is used
    and then stops. The walk is a fold over a page-indexed map, at most ``max_pages``
    entries per search.
    """
    pages = _final_attempts(
        fetches.where((F.col("source") == "listings") & (F.col("page") < max_pages)),
        ["run_id", "query", "page"])
    searches = fetches.where(F.col("source") == "listings").select("run_id", "query").distinct()
    per_search = pages.groupBy("run_id", "query").agg(F.map_from_entries(F.collect_list(
        F.struct("page", F.struct("status", "item_count")))).alias("_pages"))
    # a search with a null query is a search of its own: match it null-safely
    per_search = null_safe_join(searches, per_search, ["run_id", "query"], "left")

    start = F.struct(F.lit(0).alias("taken"), F.lit(0).alias("used"),
                     F.lit(False).alias("failed"), F.lit(False).alias("stopped"))

    def step(state, page):
        got = F.element_at(F.col("_pages"), page)
        limit = F.least(F.lit(page_size), F.lit(max_results) - state["taken"])
        items = F.coalesce(got["item_count"], F.lit(0))
        grow = F.least(items, limit)
        done = state["stopped"] | (state["taken"] >= max_results)
        bad = got.isNull() | ~F.coalesce(got["status"] == 200, F.lit(False))
        return (F.when(done, state.withField("stopped", F.lit(True)))
                .when(bad, state.withField("failed", F.lit(True)).withField("stopped", F.lit(True)))
                .when(items == 0, state.withField("stopped", F.lit(True)))
                .otherwise(F.struct((state["taken"] + grow).alias("taken"),
                                    (state["used"] + 1).alias("used"),
                                    F.lit(False).alias("failed"),
                                    (items < limit).alias("stopped"))))

    walk = F.aggregate(F.sequence(F.lit(0), F.lit(max_pages - 1)), start, step) \
        if max_pages > 0 else start
    per_search = per_search.withColumn(
        "_pages", F.coalesce("_pages", F.create_map().cast("map<int,struct<status:int,item_count:int>>")))
    done = per_search.select("run_id", "query", walk.alias("w"))
    return done.select("run_id", "query", F.col("w.used").alias("pages_used"),
                       F.col("w.taken").alias("item_total"), (~F.col("w.failed")).alias("complete"))


def crawl_outcomes(merged: DataFrame) -> DataFrame:
    """Per listing crawl run: searched cards fully fetched and those that failed."""
    return merged.groupBy("run_id").agg(
        F.count_if(F.col("complete")).alias("passed_count"),
        F.count_if(~F.col("complete")).alias("failed_count"))


def failed_page_ledger(fetches: DataFrame) -> DataFrame:
    """Per catalogue pull with failures: the sorted pages whose final attempt failed."""
    full = fetches.where((F.col("source") == "catalog") & (F.col("mode") == "full"))
    pages = _final_attempts(full, ["run_id", "page"])
    failed = pages.where(~F.coalesce(F.col("status") == 200, F.lit(False)))
    return failed.groupBy("run_id").agg(
        F.array_sort(F.collect_set("page")).alias("failed_pages")
    ).select(F.lit("catalog").alias("source"), "run_id", "failed_pages")


def recovered_pages(fetches: DataFrame) -> DataFrame:
    """(run_id, page) pairs a catalogue backfill fetched with status 200."""
    return (fetches.where((F.col("source") == "catalog") & (F.col("mode") == "backfill")
                          & (F.col("status") == 200))
            .select("run_id", "page").distinct())


def reconcile_backfill(ledger: DataFrame, fetches: DataFrame) -> DataFrame:
    """The ledger minus pages recovered by any backfill round; fully recovered runs vanish."""
    pages = ledger.select("source", "run_id", F.explode("failed_pages").alias("page"))
    left = pages.join(recovered_pages(fetches), ["run_id", "page"], "left_anti")
    return left.groupBy("source", "run_id").agg(F.array_sort(F.collect_set("page")).alias("failed_pages"))


def backfill_until_clean(ledger: DataFrame, fetches: DataFrame) -> DataFrame:
    """Per ledger run: pages failed at first, recovered, still failing, and rounds used."""
    backfill = fetches.where((F.col("source") == "catalog") & (F.col("mode") == "backfill"))
    seqs = retry_sequences(backfill)
    rnd = F.dense_rank().over(Window.partitionBy("run_id", "page").orderBy("started_at"))
    seqs = seqs.withColumn("round", rnd)
    per_page = seqs.groupBy("run_id", "page").agg(
        F.bool_or(F.col("final_status") == 200).alias("_ok"))
    rounds = seqs.groupBy("run_id").agg(F.max("round").alias("_rounds"))
    pages = ledger.select("run_id", F.explode("failed_pages").alias("page"))
    marked = pages.join(per_page, ["run_id", "page"], "left")
    summary = marked.groupBy("run_id").agg(
        F.array_sort(F.collect_set("page")).alias("initially_failed"),
        F.array_sort(F.collect_set(F.when(F.col("_ok"), F.col("page")))).alias("recovered_pages"),
        F.array_sort(F.collect_set(F.when(~F.coalesce("_ok", F.lit(False)), F.col("page"))))
        .alias("still_failing"))
    return (ledger.select("run_id").join(summary, "run_id", "left")
            .join(rounds, "run_id", "left")
            .select("run_id", "initially_failed", "recovered_pages", "still_failing",
                    F.coalesce("_rounds", F.lit(0)).cast("int").alias("rounds_used")))


def search_text(card_name: F.Column, card_number: F.Column, set_name: F.Column,
                set_before_number: bool = False) -> F.Column:
    """Marketplace search text: name, number and set joined by spaces, nulls skipped.

    ``set_before_number`` gives the other form, name, set and number, which also skips
    empty strings.
    """
    if set_before_number:
        return F.concat_ws(" ", *[F.nullif(c, F.lit("")) for c in (card_name, set_name, card_number)])
    return F.concat_ws(" ", card_name, card_number, set_name)


def plan_listing_searches(leaderboard: DataFrame, cards: DataFrame, n: int = SEARCH_CARDS,
                          page_size: int = PAGE_SIZE, max_results: int = MAX_RESULTS,
                          max_pages: int = MAX_PAGES,
                          category_ids: str = CATEGORY_IDS) -> DataFrame:
    """Search requests for the latest leaderboard's top ``n`` cards, one row per page."""
    top = latest_top_cards(leaderboard, n)
    pages = min(max_pages, -(-max_results // page_size)) if page_size > 0 else 0
    rows = top.join(cards, "card_id", "left").select(
        "card_id", "rank", search_text(F.col("card_name"), F.col("card_number"),
                                       F.col("set_name")).alias("q"))
    if pages <= 0:
        return rows.select("card_id", F.lit(0).alias("page"), "rank", "q",
                           F.lit(page_size).alias("limit"), F.lit(0).alias("offset"),
                           F.lit(category_ids).alias("category_ids")).where(F.lit(False))
    paged = rows.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))))
    return paged.select("card_id", F.col("page").cast("int").alias("page"),
                        F.col("rank").cast("int").alias("rank"), "q",
                        F.lit(page_size).alias("limit"),
                        (F.col("page") * page_size).cast("int").alias("offset"),
                        F.lit(category_ids).alias("category_ids"))


# ---- fetching ----------------------------------------------------------------------------------

FETCH_RESULT = struct(("key", STRING), ("page", INT), ("attempts", INT), ("status", INT),
                      ("error", STRING), ("payload", STRING))

Fetch = Callable[[str, int], tuple[int | None, str | None]]


def fetch_pages(requests: DataFrame, fetch: Fetch, partitions: int | None = None,
                max_attempts: int = MAX_ATTEMPTS, retryable: tuple[int, ...] = RETRYABLE,
                wait: Callable[[int], None] | None = None) -> DataFrame:
    """Fetch every ``(key, page)`` request on the executors with the retry policy.

    ``fetch(key, page)`` returns ``(status, payload)``; a raised exception counts as a
    network error (null status). Retryable statuses are tried up to ``max_attempts``
    times, other failures end at once, and one failed page never stops the others.
    ``wait(attempt)`` is called between attempts (pass a back-off sleep in production).
    The result is one row per request; write it before reuse, because Spark may run a
    task again after an executor is lost, which would fetch again.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for key, page in zip(batch["key"], batch["page"]):
                status, payload, error, attempt = None, None, None, 0
                while attempt < max_attempts:
                    attempt += 1
                    try:
                        status, payload = fetch(key, int(page))
                        if status == 200:
                            json.loads(payload)  # a body cut short counts as a network error
                        error = None if status == 200 else f"status {status}"
                    except Exception as exc:  # a network error: retried like 429
                        status, payload, error = None, None, str(exc)
                    if status == 200 or (status is not None and status not in retryable):
                        break
                    if wait is not None and attempt < max_attempts:
                        wait(attempt)
                out.append((key, int(page), attempt, status, error, payload))
            yield pd.DataFrame(out, columns=FETCH_RESULT.fieldNames()).astype(
                {"status": "Int32", "attempts": "int32", "page": "int32"})

    df = requests.select(F.col("key").cast("string"), F.col("page").cast("int"))
    if partitions:
        df = df.repartition(partitions)
    return df.mapInPandas(run, FETCH_RESULT)
