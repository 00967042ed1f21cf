"""Read queries answered in bulk: request validation, card search, card detail, listings.

Each operator answers a whole table of requests at once instead of one request per call.

Search does not pair every request with every card. Requests are reduced to distinct
patterns, and each pattern is joined, through an n-gram index of lower-cased card names,
only to the cards that contain the pattern's rarest literal gram; the exact ``LIKE`` test
then runs on those candidates. A pattern with no literal character (``%_``) only asks for
names of some length, so it is answered from the first cards of each length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slabstack.functions.text import sql_like_contains
from slabstack.operators.market import market_summary
from slabstack.operators.stats import top_n_per_group

DEFAULT_LIMIT = 20
MAX_LIMIT = 50
SORTS = ("price_asc", "price_desc")
DEFAULT_SORT = "price_asc"
MIN_TERM_CHARS = 2
GRAM = 2  # n-gram size of the search index


def simple_lower(text: Column) -> Column:
    """Lower case letter by letter: no final sigma, and a plain i for the dotted capital."""
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))


def _limit_value(limit: Column) -> Column:
    """The number a limit states; null if it is no number or too long for one."""
    digits = limit.rlike(r"^-?[0-9]+\z")
    return F.when(limit.isNull(), F.lit(DEFAULT_LIMIT)).when(digits, limit.try_cast("long"))


def validate_requests(requests: DataFrame, cards: DataFrame) -> DataFrame:
    """Status, effective limit and effective sort for every raw API request.

    A limit is valid when absent (20) or optional ``-`` then ASCII digits, at most 50;
    listings also need at least 1. Search needs a term of 2 or more characters. Detail
    needs a catalogued card id, compared exactly.
    """
    known = cards.select("card_id", F.lit(True).alias("_known"))
    detail = requests.where(F.col("route") == "card_detail").select("request_id", "card_id")
    found = detail.join(known, "card_id", "left").select("request_id", "_known")
    df = requests.join(found, "request_id", "left")

    value = _limit_value(F.col("limit"))
    negative = F.col("limit").rlike(r"^-[0-9]+\z")  # however long, it is at most the maximum
    limit_ok = F.coalesce(negative | (value <= MAX_LIMIT), value <= MAX_LIMIT, F.lit(False))
    route = F.col("route")
    search_ok = F.col("q").isNotNull() & (F.length("q") >= MIN_TERM_CHARS) & limit_ok
    listings_ok = limit_ok & F.coalesce(value >= 1, F.lit(False)) & (F.col("sort").isNull() | F.col("sort").isin(*SORTS))
    status = (F.when(route == "search", F.when(search_ok, 200).otherwise(422))
              .when(route == "card_detail", F.when(F.col("_known"), 200).otherwise(404))
              .when(route == "card_listings", F.when(listings_ok, 200).otherwise(422)))
    df = df.withColumn("status", status.cast("int"))
    ok = F.col("status") == 200
    effective_limit = F.when(ok & route.isin("search", "card_listings"), value.try_cast("int"))
    effective_sort = F.when(ok & (route == "card_listings"),
                            F.coalesce(F.col("sort"), F.lit(DEFAULT_SORT)))
    return df.select("request_id", "route", "status", effective_limit.alias("effective_limit"),
                     effective_sort.alias("effective_sort"))


# ---- search ----------------------------------------------------------------------------------

def _grams(text: Column, size: int) -> Column:
    """Distinct substrings of length ``size`` of ``text`` (empty for shorter text)."""
    n = F.length(text)
    starts = F.when(n >= size, F.sequence(F.lit(1), n - size + 1))
    return F.array_distinct(F.transform(F.coalesce(starts, F.array().cast("array<int>")),
                                        lambda i: F.substring(text, i, size)))


def _pattern_grams(pattern: Column) -> Column:
    """Literal grams of a LIKE pattern: bigrams of its literal runs, else its characters;
    none if it has only wildcards."""
    runs = F.filter(F.split(pattern, "[%_]"), lambda s: s != "")
    bigrams = F.flatten(F.transform(runs, lambda s: _grams(s, GRAM)))
    chars = F.flatten(F.transform(runs, lambda s: _grams(s, 1)))
    return F.array_distinct(F.when(F.size(bigrams) > 0, bigrams).otherwise(chars))


def pattern_grams(patterns: DataFrame) -> DataFrame:
    """``pattern, gram``: what a name must contain to match each LIKE pattern."""
    return patterns.select("pattern", F.explode(_pattern_grams(F.col("pattern"))).alias("gram"))


def card_name_grams(cards: DataFrame) -> DataFrame:
    """The search index: (gram, card_id) for every bigram and character of each lower-cased
    card name."""
    lowered = simple_lower(F.col("card_name"))
    grams = F.array_union(_grams(lowered, GRAM), _grams(lowered, 1))
    return cards.select("card_id", F.explode(grams).alias("gram"))


def _first_by_name(cards: DataFrame, group: str) -> DataFrame:
    """The most cards one answer can hold for each ``group``, ranked by name."""
    return top_n_per_group(cards, [group], [F.col("card_name").asc(), F.col("card_id").asc()],
                           MAX_LIMIT, rank_col="rank", salt_on=["card_id"])


def _first_of_length(patterns: DataFrame, cards: DataFrame) -> DataFrame:
    """Answers to patterns of wildcards only, each of which asks for names of at least as
    many characters as it has ``_``.

    Only the first cards of each exact length can be among the first of that length or
    more, so no pattern meets the whole catalogue.
    """
    wild = patterns.where(F.col("pattern").rlike(r"^[%_]+\z")).withColumn(
        "least_chars", F.length(F.replace("pattern", F.lit("%"))))
    first = _first_by_name(cards.withColumn("chars", F.length("card_name")).where("chars IS NOT NULL"), "chars")
    reached = first.drop("rank").withColumn("least_chars", F.explode(F.sequence(F.lit(0), "chars")))
    asked = reached.join(wild.select("least_chars").distinct(), "least_chars", "left_semi")
    return wild.join(_first_by_name(asked, "least_chars"), "least_chars").drop("least_chars", "chars")


def search_cards(requests: DataFrame, validated: DataFrame, cards: DataFrame) -> DataFrame:
    """First cards by name whose lower-cased name contains the request's term.

    Ranked by ``card_name`` then ``card_id`` (code point order); a request gets at most
    its effective limit, and a limit below 1 gets nothing.
    """
    ok = (validated.where((F.col("route") == "search") & (F.col("status") == 200)
                          & (F.col("effective_limit") >= 1))
          .select("request_id", "effective_limit"))
    asks = requests.join(ok, "request_id", "inner").select(
        "request_id", "effective_limit", simple_lower(F.col("q")).alias("pattern"))

    patterns = asks.select("pattern").distinct()
    index = card_name_grams(cards)
    frequency = index.groupBy("gram").agg(F.count(F.lit(1)).alias("_freq"))
    rarest = (pattern_grams(patterns).join(frequency, "gram", "inner")
              .groupBy("pattern").agg(F.min_by("gram", F.struct("_freq", "gram")).alias("gram")))
    shown = cards.select("card_id", "card_name", "set_name", "card_number", "image_small_url")
    candidates = rarest.join(index, "gram", "inner").join(shown, "card_id", "inner")
    matched = candidates.where(sql_like_contains(simple_lower(F.col("card_name")), F.col("pattern")))
    first = _first_by_name(matched.drop("gram"), "pattern").unionByName(_first_of_length(patterns, shown))
    answered = asks.join(first, "pattern", "inner").where(F.col("rank") <= F.col("effective_limit"))
    return answered.select("request_id", F.col("rank").cast("int").alias("rank"), "card_id",
                           "card_name", "set_name", "card_number", "image_small_url")


# ---- card detail -----------------------------------------------------------------------------

CARD_FIELDS = ("card_id", "card_name", "set_name", "card_number", "rarity", "release_date",
               "image_small_url", "image_large_url")
MARKET_FIELDS = ("price_date", "listing_count", "min_price", "median_price", "max_price",
                 "graded_listing_count", "ungraded_listing_count")


def card_detail_all(cards: DataFrame, history: DataFrame, summary: DataFrame) -> DataFrame:
    """The card-detail answer for every catalogued card.

    ``tcg_price_history`` lists every history point of the card (all variants) by date,
    then price; ``latest_tcg_price`` is the newest point, ties to the highest price. Points
    per card grow with weeks and variants only, so the per-card list is bounded.
    """
    point = F.struct(F.col("price_date"), F.col("market_price"))
    series = history.groupBy("card_id").agg(
        F.sort_array(F.collect_list(point)).alias("tcg_price_history"),
        F.max(point).alias("latest_tcg_price"))
    market = summary.select("card_id", F.struct(*MARKET_FIELDS).alias("ebay_market"))
    empty = F.array().cast("array<struct<price_date:date,market_price:double>>")
    return (cards.select("card_id", F.struct(*CARD_FIELDS).alias("card"))
            .join(series, "card_id", "left")
            .join(market, "card_id", "left")
            .select("card_id", "card", "latest_tcg_price",
                    F.coalesce("tcg_price_history", empty).alias("tcg_price_history"),
                    "ebay_market"))


def detail_requests(requests: DataFrame, validated: DataFrame) -> DataFrame:
    """``request_id, card_id`` of every valid detail request."""
    ok = validated.where((F.col("route") == "card_detail") & (F.col("status") == 200)).select("request_id")
    return requests.join(ok, "request_id", "inner").select("request_id", "card_id")


def card_detail(asks: DataFrame, cards: DataFrame, history: DataFrame, snapshot_history: DataFrame,
                leaderboard: DataFrame) -> DataFrame:
    """The card-detail answer for each of :func:`detail_requests`.

    All tables are cut down to the requested cards first, so that prices are gathered and
    medians computed for those alone.
    """
    wanted = asks.select("card_id").distinct()
    cards, history, snapshots = (
        t.join(wanted, "card_id", "left_semi") for t in (cards, history, snapshot_history))
    details = card_detail_all(cards, history, market_summary(snapshots, leaderboard))
    return asks.join(details, "card_id", "inner").select(
        "request_id", "card", "latest_tcg_price", "tcg_price_history", "ebay_market")


# ---- card listings ---------------------------------------------------------------------------

LISTING_FIELDS = ("listing_id", "title", "price", "currency", "listing_url", "ingestion_date")


def latest_snapshot_rows(snapshot_history: DataFrame) -> DataFrame:
    """Snapshot rows of the table-wide latest ingestion date (not per card)."""
    latest = snapshot_history.agg(F.max("ingestion_date")).scalar()
    return snapshot_history.where(F.col("ingestion_date") == latest)


def _ordered_listings(rows: DataFrame, n: int, descending: bool) -> DataFrame:
    """First ``n`` rows per card by price (nulls last), then listing id; the remaining
    columns only order exact repeats, so the ranking is deterministic."""
    price = F.col("price_value")
    order = [price.desc_nulls_last() if descending else price.asc_nulls_last(),
             F.col("listing_id").asc(), F.col("title").asc(), F.col("currency").asc(),
             F.col("listing_url").asc()]
    return top_n_per_group(rows, ["card_id"], order, n, salt_on=["listing_id", "title"])


def card_listings_all(snapshot_history: DataFrame, n: int = DEFAULT_LIMIT,
                      descending: bool = False) -> DataFrame:
    """Per card of the latest snapshot, its first ``n`` listings by price (nulls last)."""
    ranked = _ordered_listings(latest_snapshot_rows(snapshot_history), n, descending)
    return ranked.select("card_id", F.col("rank").cast("int").alias("rank"), "listing_id", "title",
                         F.col("price_value").alias("price"), "currency", "listing_url",
                         "ingestion_date")


def card_listings(requests: DataFrame, validated: DataFrame, snapshot_history: DataFrame) -> DataFrame:
    """The cheapest or dearest listings of the latest snapshot for every valid request."""
    ok = (validated.where((F.col("route") == "card_listings") & (F.col("status") == 200))
          .select("request_id", "effective_limit", "effective_sort"))
    asks = requests.join(ok, "request_id", "inner").select(
        "request_id", "card_id", "effective_limit", "effective_sort")
    latest = latest_snapshot_rows(snapshot_history).join(
        asks.select("card_id").distinct(), "card_id", "left_semi")
    both = (_ordered_listings(latest, MAX_LIMIT, False).withColumn("_sort", F.lit("price_asc"))
            .unionByName(_ordered_listings(latest, MAX_LIMIT, True)
                         .withColumn("_sort", F.lit("price_desc"))))
    answered = asks.join(both, (asks.card_id == both.card_id)
                         & (asks.effective_sort == both._sort)
                         & (both.rank <= asks.effective_limit), "inner")
    return answered.select("request_id", F.col("rank").cast("int").alias("rank"), "listing_id",
                           "title", F.col("price_value").alias("price"), "currency",
                           "listing_url", "ingestion_date")
