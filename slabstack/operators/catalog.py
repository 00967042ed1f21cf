"""Catalogue operators: staging, quarantine, both dimensions, the price fact, the leaderboard.

All are ``DataFrame -> DataFrame``. "Pick one record per key" steps are aggregates over a
struct (``min``/``max`` of a struct compares field by field, nulls first), so they combine
map-side and a card seen in every weekly pull never lands whole in one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slabstack.functions import parse_market_price, parse_slash_date, required_path_date, variant_id
from slabstack.operators import quality
from slabstack.operators.stats import broadcast_if_small, top_n_per_group
from slabstack.sources.schemas import TCG_CARD_PRICES, TCG_CARDS

# Staged card columns that must be present, with the quarantine's names for them.
CARD_REQUIRED = ("card_id", "name", "supertype", "set_printedTotal", "number", "set_id", "set_name")

# Default leaderboard size; 3000 is the planned size.
TOP_N = 200



def _card_fields(raw: DataFrame) -> list:
    return [
        F.col("id").alias("card_id"),
        F.col("name"),
        F.col("supertype"),
        F.col("set.printedTotal").alias("set_printedTotal"),
        F.col("number"),
        F.col("rarity"),
        F.col("set.id").alias("set_id"),
        F.col("set.name").alias("set_name"),
        parse_slash_date(F.col("set.releaseDate")).alias("set_releaseDate"),
        F.col("images.small").alias("image_small_url"),
        F.col("images.large").alias("image_large_url"),
        required_path_date(F.col("source_file")).alias("ingestion_date"),
    ]


def _failed_columns() -> F.Column:
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in sorted(CARD_REQUIRED)]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def card_candidates(raw: DataFrame) -> DataFrame:
    """Every raw card as a typed staging row plus ``source_file`` and ``failed_columns``.

    A path without an ingestion date fails the job.
    """
    return raw.select(F.col("source_file"), *_card_fields(raw)).withColumn(
        "failed_columns", _failed_columns())


def stage_cards(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ``tcg_cards`` rows for records whose required fields are all present, plus ``keep``.

    Text passes unchanged; repeated records stay repeated.
    """
    return accepted_cards(card_candidates(raw), keep)


def accepted_cards(candidates: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``tcg_cards`` rows among :func:`card_candidates`, plus ``keep``."""
    return candidates.where(F.size("failed_columns") == 0).select(*TCG_CARDS.columns, *keep)


def quarantine_cards(raw: DataFrame) -> DataFrame:
    """Raw records card staging rejects, with the null required fields, sorted."""
    return rejected_cards(card_candidates(raw))


def rejected_cards(candidates: DataFrame) -> DataFrame:
    """The quarantine rows among :func:`card_candidates`."""
    return (candidates.where(F.size("failed_columns") > 0)
            .select("source_file", "card_id", "ingestion_date", "failed_columns"))


def price_candidates(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per price entry whose metrics object has a numeric ``market``.

    ``tcg_update_date`` may still be null here; :func:`stage_prices` drops those rows.
    Entries that are not JSON objects, lack ``market`` or hold a non-number give no row.
    """
    # read before the entries become rows: a filter on rows would parse the text again
    entries = raw.select(
        F.col("id").alias("card_id"),
        parse_slash_date(F.col("tcgplayer.updatedAt")).alias("tcg_update_date"),
        required_path_date(F.col("source_file")).alias("ingestion_date"),
        *keep,
        F.explode(F.transform_values("tcgplayer.prices", lambda _, metrics: parse_market_price(metrics)))
        .alias("price_type", "market"))
    priced = entries.where(
        F.col("market").isNotNull() & ~F.isnan("market")
        & (F.abs(F.col("market")) != F.lit(float("inf"))))
    return priced.select("card_id", "price_type", "market", "tcg_update_date", "ingestion_date", *keep)


def stage_prices(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed ``tcg_card_prices`` rows: one market price per card, price type and pull."""
    return price_candidates(raw, keep).where(
        F.col("tcg_update_date").isNotNull() & F.col("card_id").isNotNull()
    ).select(*TCG_CARD_PRICES.columns, *keep)


def null_report(raw: DataFrame) -> DataFrame:
    """Null counts per staged table, required column and ingestion date, before removal."""
    def report(df: DataFrame, table: str, columns: tuple[str, ...]) -> DataFrame:
        counts = df.groupBy("ingestion_date").agg(*[
            F.count_if(F.col(c).isNull() | (F.isnan(c) if c == "market" else F.lit(False)))
            .alias(f"_n_{c}") for c in columns])
        stacked = counts.select("ingestion_date", F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("null_count"))
            for c in columns])).alias("s"))
        return stacked.select(F.lit(table).alias("table_name"), "s.column_name",
                              "ingestion_date", "s.null_count")
    cards = report(card_candidates(raw), "tcg_cards", TCG_CARDS.required)
    prices = report(price_candidates(raw), "tcg_card_prices", TCG_CARD_PRICES.required)
    return cards.unionByName(prices).where(F.col("null_count") > 0)


# ---- dimensions ------------------------------------------------------------------------

# Tie rule for picking one record per card: earliest ingestion, then the other staged
# columns in order, nulls first.
CARD_ORDER = ("ingestion_date", "name", "supertype", "set_printedTotal", "number", "rarity",
              "set_id", "set_name", "set_releaseDate", "image_small_url", "image_large_url")


def card_number_label(number: F.Column, total: F.Column) -> F.Column:
    """``number/total``, or the number alone when the set total is unknown."""
    return F.concat_ws("/", number, total.cast("string"))


def master_columns(rec: str = "r") -> list:
    r = F.col(rec)
    return [
        F.col("card_id"),
        r["name"].alias("card_name"),
        r["set_id"].alias("set_id"),
        r["set_name"].alias("set_name"),
        r["set_printedTotal"].alias("set_printedTotal"),
        r["number"].alias("number"),
        card_number_label(r["number"], r["set_printedTotal"]).alias("card_number"),
        r["rarity"].alias("rarity"),
        r["supertype"].alias("supertype"),
        r["image_small_url"].alias("image_small_url"),
        r["image_large_url"].alias("image_large_url"),
        r["set_releaseDate"].alias("release_date"),
    ]


def card_master(staged_cards: DataFrame) -> DataFrame:
    """One row per card: its first-ingested staged record, smallest on ties."""
    first = staged_cards.groupBy("card_id").agg(
        F.min(F.struct(*CARD_ORDER)).alias("r"))
    return first.select(*master_columns())


def variant_master(staged_prices: DataFrame) -> DataFrame:
    """One stable numeric id per distinct (card_id, price_type)."""
    pairs = staged_prices.select("card_id", "price_type").distinct()
    return pairs.select(variant_id("card_id", "price_type").alias("card_price_variant_id"),
                        "card_id", "price_type")


def duplicate_ids(variants: DataFrame) -> DataFrame:
    """Variant ids held by more than one (card_id, price_type) pair."""
    return quality.duplicate_keys(variants, ["card_price_variant_id"])


def assert_unique_ids(variants: DataFrame) -> None:
    """Fail when two variants share an id (the leaderboard's join would fan out)."""
    quality.assert_unique(variants, ["card_price_variant_id"], "card_price_variant_master")


# ---- the weekly price fact ---------------------------------------------------------------

def _best_per_pull(staged_prices: DataFrame) -> DataFrame:
    """Each variant's chosen row per ingestion: highest market, then latest update."""
    return (staged_prices
            .groupBy("card_id", "price_type", "ingestion_date")
            .agg(F.max(F.struct("market", "tcg_update_date")).alias("b"))
            .select("card_id", "price_type", "ingestion_date",
                    F.col("b.market").alias("market_price"),
                    F.col("b.tcg_update_date").alias("tcg_update_date")))


def _with_variant_ids(rows: DataFrame, variants: DataFrame) -> DataFrame:
    return rows.join(variants, ["card_id", "price_type"], "inner")


def price_history_slice(staged_prices: DataFrame, variants: DataFrame, price_date,
                        previous: DataFrame | None = None) -> DataFrame:
    """One dated slice of the fact: each known variant's latest price as of ``price_date``.

    A variant missing from recent pulls keeps its older price. With ``previous``, an earlier
    slice, ``staged_prices`` need only hold the pulls since.
    """
    p = F.lit(price_date).cast("date")
    ids = ["card_id", "card_price_variant_id"]
    upto = staged_prices.where(F.col("ingestion_date") <= p)
    found = (upto.groupBy("card_id", "price_type")
             .agg(F.max(F.struct("ingestion_date", F.col("market").alias("market_price"), "tcg_update_date")).alias("b")))
    latest = _with_variant_ids(found, variants).select(*ids, "b")
    if previous is not None:
        held = previous.join(variants, "card_price_variant_id", "left_semi").select(
            *ids, F.struct("ingestion_date", "market_price", "tcg_update_date").alias("b"))
        latest = latest.unionByName(held).groupBy(*ids).agg(F.max("b").alias("b"))
    return _history_columns(latest.select(*ids, "b.*"), p)


def _history_columns(df: DataFrame, price_date: F.Column) -> DataFrame:
    return df.select("card_id", "card_price_variant_id", price_date.alias("price_date"),
                     "tcg_update_date", "market_price", "ingestion_date")


def price_history_all(staged_prices: DataFrame, variants: DataFrame,
                      price_dates: DataFrame | None = None) -> DataFrame:
    """The slices of :func:`price_history_slice` for every price date at once.

    ``price_dates`` (column ``price_date``) restricts the result to those dates; by default
    every staged pull date is a price date. Each variant's chosen row per pull is valid
    from its pull until the variant's next pull. The pull dates are numbered once (a table
    with one row per pull), each row's validity becomes a range of those numbers, and
    ``explode(sequence(...))`` emits exactly the dates it covers, which an equi-join maps
    back to dates: the work is proportional to the output, with no range join.
    """
    best = _best_per_pull(staged_prices)
    pulls = staged_prices.select(F.col("ingestion_date").alias("price_date")).distinct()
    numbered = broadcast_if_small(
        pulls.withColumn("_n", F.row_number().over(Window.orderBy("price_date"))))
    last = numbered.agg(F.max("_n")).scalar()
    starts = numbered.select(F.col("price_date").alias("ingestion_date"), F.col("_n").alias("_from"))
    nxt = Window.partitionBy("card_id", "price_type").orderBy("_from")
    ranges = best.join(starts, "ingestion_date").withColumn("_next", F.lead("_from").over(nxt))
    covered = ranges.withColumn("_n", F.explode(F.sequence(
        F.col("_from"), F.coalesce(F.col("_next") - 1, last))))
    filled = covered.join(numbered, "_n").drop("_n", "_from", "_next")
    if price_dates is not None:
        filled = filled.join(broadcast_if_small(price_dates.select("price_date")), "price_date", "left_semi")
    return _history_columns(_with_variant_ids(filled, variants), F.col("price_date"))


def latest_top_cards(board: DataFrame, n: int = TOP_N) -> DataFrame:
    """The first ``n`` leaderboard rows by rank of the latest leaderboard week."""
    latest = board.agg(F.max("price_date")).scalar()
    return board.where((F.col("price_date") == latest) & (F.col("rank") <= n))


# ---- leaderboard -------------------------------------------------------------------------

def leaderboard(history: DataFrame, variants: DataFrame, cards: DataFrame,
                n: int = TOP_N) -> DataFrame:
    """Per price date, the ``n`` cards with the highest variant market price.

    Ties go to the smaller card_id, so ranks are 1..n with no repeats. ``ingestion_date``
    is the earliest ingestion among all of the week's fact rows. Works for one week (pass a
    one-date slice) or all weeks at once.
    """
    known = (history
             .join(variants.select("card_price_variant_id"), "card_price_variant_id", "left_semi")
             .join(cards.select("card_id"), "card_id", "left_semi"))
    per_card = known.groupBy("price_date", "card_id").agg(
        F.max("market_price").alias("max_market_price"))
    ranked = top_n_per_group(per_card, ["price_date"],
                             [F.col("max_market_price").desc(), F.col("card_id").asc()],
                             n, salt_on=["card_id"])
    # the week's earliest ingestion over the whole slice, before the dimension filters
    week_first = history.groupBy("price_date").agg(F.min("ingestion_date").alias("ingestion_date"))
    return (ranked.join(week_first, "price_date", "inner")
            .select("price_date", "card_id", "max_market_price",
                    F.col("rank").cast("int").alias("rank"), "ingestion_date"))
