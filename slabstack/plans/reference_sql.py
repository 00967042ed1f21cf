"""Reference SQL for the named queries, for DuckDB over the raw tables as views.

Each constant restates one query's rules in plain SQL over ``catalog_cards``,
``listing_items``, ``page_fetches`` and ``api_requests``; the tests run both engines on the
same files and compare. Medians are written as the mean of the two middle values of the
sorted list, the same arithmetic the Spark operator uses, so results agree to the bit.
"""

from __future__ import annotations

_PATH_DATE = r"""CAST(NULLIF(regexp_extract(source_file,
    '(?:^|/)(?:ingestion_date=)?([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|$)', 1), '') AS DATE)"""

_NORMALIZE = r"trim(regexp_replace(lower({x}), '[^\p{{L}}\p{{N}}_]+', ' ', 'g'))"

_BASE_NAME = r"""trim(regexp_replace(replace(array_to_string(list_filter(string_split(
    regexp_replace(regexp_replace(' ' || regexp_replace(lower(card_name), '[^\p{L}\p{N}_]', ' ', 'g') || ' ',
    ' gold foil ', ' ', 'g'), ' gold foil ', ' ', 'g'), ' '),
    lambda x: x NOT IN ('ex', 'gx', 'v', 'vmax', 'vstar', 'promo', 'alt', 'art', 'lvx')), ' '), 'δ', ''),
    ' +', ' ', 'g'))"""

_NON_CARD = ("proxy|fan art|fanart|fan made|fanmade|custom|fake|unofficial|replica|reprint|"
             "sticker|poster|print|display|art case|artwork case|gold foil|goldfoil|custom foil|"
             "rainbow foil|orange foil|"
             "(?:^| )(?:gold|silver|orange|blue|red|green|pink|purple|rainbow) ?foil(?: |$)")

_PRICE = r"""(CASE WHEN abs(TRY_CAST(NULLIF(regexp_extract(price.value,
    '^[\s\p{Z}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\p{Z}]*$', 1), '') AS DOUBLE))
    <= 1.7976931348623157e308 THEN TRY_CAST(NULLIF(regexp_extract(price.value,
    '^[\s\p{Z}]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\s\p{Z}]*$', 1), '') AS DOUBLE) END)"""


def _median(col: str) -> str:
    """Mean of the two middle values of the sorted non-null values of ``col``."""
    ordered = f"list_sort(list({col}) FILTER (WHERE {col} IS NOT NULL))"
    return (f"(({ordered})[(len({ordered}) + 1) // 2] + ({ordered})[len({ordered}) // 2 + 1]) / 2")


CATALOG_CTES = rf"""
raw_cards AS (SELECT *, {_PATH_DATE} AS ingestion_date FROM catalog_cards),
card_candidates AS (
  SELECT source_file, id AS card_id, name, supertype, "set".printedTotal AS set_printedTotal, number,
         rarity, "set".id AS set_id, "set".name AS set_name,
         CAST(try_strptime("set".releaseDate, '%Y/%m/%d') AS DATE) AS set_releaseDate,
         images.small AS image_small_url, images.large AS image_large_url, ingestion_date
  FROM raw_cards),
staged_cards AS (
  SELECT * EXCLUDE (source_file) FROM card_candidates
  WHERE card_id IS NOT NULL AND name IS NOT NULL AND supertype IS NOT NULL
    AND set_printedTotal IS NOT NULL AND number IS NOT NULL AND set_id IS NOT NULL AND set_name IS NOT NULL),
price_entries AS (
  SELECT id AS card_id, e.key AS price_type, e.value AS metrics,
         CAST(try_strptime(tcgplayer.updatedAt, '%Y/%m/%d') AS DATE) AS tcg_update_date, ingestion_date
  FROM raw_cards, unnest(map_entries(tcgplayer.prices)) AS t(e)),
price_candidates AS (
  SELECT card_id, price_type,
         CAST(json_extract(metrics, '$.market') AS DOUBLE) AS market, tcg_update_date, ingestion_date
  FROM price_entries
  WHERE json_valid(metrics) AND json_type(metrics) = 'OBJECT'
    AND json_type(metrics, '$.market') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT')),
staged_prices AS (
  SELECT * FROM price_candidates WHERE tcg_update_date IS NOT NULL AND card_id IS NOT NULL),
card_master AS (
  SELECT card_id, name AS card_name, set_id, set_name, set_printedTotal, number,
         number || '/' || CAST(set_printedTotal AS VARCHAR) AS card_number, rarity, supertype,
         image_small_url, image_large_url, set_releaseDate AS release_date
  FROM staged_cards
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY ingestion_date, name NULLS FIRST,
      supertype NULLS FIRST, set_printedTotal NULLS FIRST, number NULLS FIRST, rarity NULLS FIRST,
      set_id NULLS FIRST, set_name NULLS FIRST, set_releaseDate NULLS FIRST,
      image_small_url NULLS FIRST, image_large_url NULLS FIRST) = 1),
variant_hex AS (SELECT DISTINCT card_id, price_type, sha1(card_id || '|' || price_type) AS h FROM staged_prices),
variant_master AS (
  SELECT CAST(((((((CAST(('0x' || substr(h, 1, 10))::BIGINT AS HUGEINT)) % 1000000000000000000)
      * 1099511627776 + ('0x' || substr(h, 11, 10))::BIGINT) % 1000000000000000000)
      * 1099511627776 + ('0x' || substr(h, 21, 10))::BIGINT) % 1000000000000000000
      * 1099511627776 + ('0x' || substr(h, 31, 10))::BIGINT) % 1000000000000000000 AS BIGINT)
      AS card_price_variant_id, card_id, price_type
  FROM variant_hex),
price_dates AS (SELECT DISTINCT ingestion_date AS price_date FROM staged_prices),
price_history AS (
  SELECT p.card_id, v.card_price_variant_id, d.price_date, p.tcg_update_date, p.market AS market_price,
         p.ingestion_date
  FROM price_dates d JOIN staged_prices p ON p.ingestion_date <= d.price_date
  JOIN variant_master v ON v.card_id = p.card_id AND v.price_type = p.price_type
  QUALIFY row_number() OVER (PARTITION BY v.card_price_variant_id, d.price_date
      ORDER BY p.ingestion_date DESC, p.market DESC, p.tcg_update_date DESC) = 1),
known_history AS (
  SELECT * FROM price_history
  WHERE card_id IN (SELECT card_id FROM card_master)
    AND card_price_variant_id IN (SELECT card_price_variant_id FROM variant_master)),
board_cards AS (
  SELECT price_date, card_id, max(market_price) AS max_market_price FROM known_history GROUP BY ALL),
board_first AS (SELECT price_date, min(ingestion_date) AS ingestion_date FROM price_history GROUP BY ALL),
leaderboard AS (
  SELECT b.price_date, b.card_id, b.max_market_price,
         CAST(row_number() OVER (PARTITION BY b.price_date ORDER BY b.max_market_price DESC, b.card_id) AS INTEGER) AS rank,
         f.ingestion_date
  FROM board_cards b JOIN board_first f USING (price_date)
  QUALIFY rank <= 200)"""

LISTING_CTES = rf"""
items AS (
  SELECT itemId AS listing_id, card_id, price_date, ingestion_date, image.imageUrl AS image_url,
         thumbnailImages[1].imageUrl AS thumbnail_url, {_PRICE} AS price_value, price.currency AS currency,
         condition,
         TRY_CAST(NULLIF(regexp_extract(conditionId, '^[\s\p{{Z}}]*([+-]?[0-9]+)[\s\p{{Z}}]*$', 1), '') AS INTEGER) AS condition_id,
         itemWebUrl AS listing_url, coalesce(title, '') AS title, title AS raw_title
  FROM listing_items),
features AS (
  SELECT *, {_NORMALIZE.format(x="title")} AS title_normalized,
         NULLIF(regexp_extract(title, '(?:^|[^\p{{L}}\p{{N}}_])(\p{{Nd}}{{1,3}}/\p{{Nd}}{{1,3}})(?:$|[^\p{{L}}\p{{N}}_])', 1), '') AS title_card_number
  FROM items),
features2 AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(title_normalized, '(?:^| )psa ?([0-9]{{1,2}})(?: |$)', 1), '') AS INTEGER) AS grade_value,
         regexp_matches(title_normalized, '{_NON_CARD}') AS is_non_card
  FROM features),
match_keys AS (
  SELECT card_id, {_BASE_NAME} AS base_name, {_NORMALIZE.format(x="set_name")} AS set_normalized, card_number
  FROM card_master),
scored_all AS (
  SELECT f.*, k.base_name, k.set_normalized, k.card_number,
         contains(f.title_normalized, k.base_name) AS name_match,
         coalesce(k.set_normalized <> '' AND contains(f.title_normalized, k.set_normalized), false) AS set_match,
         coalesce(f.title_card_number = k.card_number, false) AS card_number_match
  FROM features2 f JOIN match_keys k USING (card_id)),
scored AS (
  SELECT *, CASE WHEN NOT name_match THEN 'reject'
                 WHEN title_card_number IS NOT NULL AND NOT card_number_match THEN 'reject'
                 WHEN title_card_number IS NOT NULL THEN 'high'
                 WHEN set_match THEN 'medium' ELSE 'low' END AS title_match_confidence
  FROM scored_all),
staged_listings AS (
  SELECT listing_id, card_id, price_date, ingestion_date, title, title_normalized, image_url, thumbnail_url,
         price_value, currency, condition, condition_id, listing_url, grade_value IS NOT NULL AS is_graded,
         grade_value, CASE WHEN grade_value IS NOT NULL THEN 'PSA ' || CAST(grade_value AS VARCHAR) END AS parsed_grade,
         card_number_match, set_match, title_match_confidence
  FROM scored WHERE NOT is_non_card),
snapshot_history AS (
  SELECT listing_id, card_id, price_value, currency, condition, is_graded, title_match_confidence, title,
         listing_url, ingestion_date
  FROM staged_listings
  WHERE title_match_confidence IN ('high', 'medium') AND listing_id IS NOT NULL AND card_id IS NOT NULL),
usd AS (SELECT * FROM snapshot_history WHERE currency = 'USD'),
market_summary AS (
  SELECT card_id, (SELECT max(price_date) FROM leaderboard) AS price_date, count(*) AS listing_count,
         min(price_value) AS min_price, {_median("price_value")} AS median_price, max(price_value) AS max_price,
         CAST(count(*) FILTER (WHERE is_graded) AS BIGINT) AS graded_listing_count,
         CAST(count(*) FILTER (WHERE NOT is_graded) AS BIGINT) AS ungraded_listing_count
  FROM usd GROUP BY card_id)"""

REQUEST_CTES = r"""
limits AS (
  SELECT *, CASE WHEN "limit" IS NULL THEN 20
                 WHEN regexp_matches("limit", '^-?[0-9]+$') THEN TRY_CAST("limit" AS BIGINT) END AS lim
  FROM api_requests),
validated AS (
  SELECT request_id, route, card_id, q, sort, lim,
         CAST(CASE route
           WHEN 'search' THEN CASE WHEN q IS NOT NULL AND length(q) >= 2 AND lim IS NOT NULL AND lim <= 50 THEN 200 ELSE 422 END
           WHEN 'card_detail' THEN CASE WHEN card_id IN (SELECT card_id FROM card_master) THEN 200 ELSE 404 END
           WHEN 'card_listings' THEN CASE WHEN lim IS NOT NULL AND lim <= 50 AND lim >= 1
                AND (sort IS NULL OR sort IN ('price_asc', 'price_desc')) THEN 200 ELSE 422 END
         END AS INTEGER) AS status
  FROM limits),
request_validation AS (
  SELECT request_id, route, status,
         CAST(CASE WHEN status = 200 AND route IN ('search', 'card_listings') THEN lim END AS INTEGER) AS effective_limit,
         CASE WHEN status = 200 AND route = 'card_listings' THEN coalesce(sort, 'price_asc') END AS effective_sort
  FROM validated)"""


def _with(*blocks: str) -> str:
    return "WITH " + ",".join(b.strip("\n") for b in blocks) + "\n"


_CAT = _with(CATALOG_CTES)
_LIST = _with(CATALOG_CTES, LISTING_CTES)
_REQ = _with(CATALOG_CTES, LISTING_CTES, REQUEST_CTES)

STAGED_CATALOG_CARDS = _CAT + "SELECT * FROM staged_cards"
STAGED_CATALOG_PRICES = _CAT + "SELECT * FROM staged_prices"
QUARANTINED_CATALOG_RECORDS = _CAT + """
SELECT source_file, card_id, ingestion_date,
       list_sort(list_filter([CASE WHEN card_id IS NULL THEN 'card_id' END, CASE WHEN name IS NULL THEN 'name' END,
         CASE WHEN number IS NULL THEN 'number' END, CASE WHEN set_id IS NULL THEN 'set_id' END,
         CASE WHEN set_name IS NULL THEN 'set_name' END, CASE WHEN set_printedTotal IS NULL THEN 'set_printedTotal' END,
         CASE WHEN supertype IS NULL THEN 'supertype' END], lambda x: x IS NOT NULL)) AS failed_columns
FROM card_candidates
WHERE card_id IS NULL OR name IS NULL OR supertype IS NULL OR set_printedTotal IS NULL OR number IS NULL
   OR set_id IS NULL OR set_name IS NULL"""
CARD_MASTER = _CAT + "SELECT * FROM card_master"
VARIANT_MASTER = _CAT + "SELECT * FROM variant_master"
PRICE_HISTORY_ALL_DATES = _CAT + "SELECT * FROM price_history"
LEADERBOARD_HISTORY = _CAT + "SELECT * FROM leaderboard"
LATEST_LEADERBOARD = _CAT + "SELECT * FROM leaderboard WHERE price_date = (SELECT max(price_date) FROM price_dates)"
PRICED_CARD_COUNTS = _CAT + """
SELECT ingestion_date, count(*) AS price_row_count, count(DISTINCT card_id) AS priced_card_count
FROM staged_prices GROUP BY ingestion_date"""
NEW_CARDS_PER_WEEK = _CAT + """
, per_pull AS (SELECT DISTINCT card_id, ingestion_date FROM staged_cards),
first_pull AS (SELECT card_id, min(ingestion_date) AS first_date FROM per_pull GROUP BY card_id)
SELECT ingestion_date, count(*) AS card_count, count(*) FILTER (WHERE ingestion_date = first_date) AS new_card_count
FROM per_pull JOIN first_pull USING (card_id) GROUP BY ingestion_date"""
STALE_TCG_UPDATES = _CAT + """
SELECT ingestion_date, count(*) AS price_rows,
       count(*) FILTER (WHERE date_diff('day', tcg_update_date, ingestion_date) > 7) AS stale_rows,
       min(tcg_update_date) AS oldest_update
FROM staged_prices GROUP BY ingestion_date"""
PRICE_VOLATILITY = _CAT + """
SELECT card_price_variant_id, card_id, count(*) AS weeks, avg(market_price) AS mean_price,
       coalesce(stddev_pop(market_price), 0) AS stddev_price, min(market_price) AS min_price,
       max(market_price) AS max_price, arg_min(market_price, price_date) AS first_price,
       arg_max(market_price, price_date) AS last_price
FROM price_history GROUP BY ALL"""
PRICE_CHANGE_WEEK_OVER_WEEK = _CAT + """
, lagged AS (
  SELECT card_price_variant_id, price_date, card_id, market_price,
         lag(price_date) OVER w AS previous_price_date, lag(market_price) OVER w AS previous_market_price
  FROM price_history WINDOW w AS (PARTITION BY card_price_variant_id ORDER BY price_date))
SELECT *, CASE WHEN previous_market_price <> 0 THEN market_price / previous_market_price - 1 END AS change_ratio
FROM lagged"""
RANK_MOVEMENT = _CAT + """
, weeks AS (SELECT price_date, lag(price_date) OVER (ORDER BY price_date) AS prev_week
            FROM (SELECT DISTINCT price_date FROM leaderboard))
SELECT l.price_date, l.card_id, l.rank, p.rank AS previous_rank, p.rank - l.rank AS rank_change
FROM leaderboard l JOIN weeks w USING (price_date)
LEFT JOIN leaderboard p ON p.card_id = l.card_id AND p.price_date = w.prev_week"""

STAGED_LISTINGS = _LIST + "SELECT * FROM staged_listings"
MARKET_SNAPSHOT_HISTORY = _LIST + "SELECT * FROM snapshot_history"
MARKET_SUMMARY = _LIST + "SELECT * FROM market_summary"
LATEST_CRAWL = _LIST + """
SELECT max(price_date) AS price_date,
       max(ingestion_date) FILTER (WHERE price_date = (SELECT max(price_date) FROM staged_listings)) AS ingestion_date
FROM staged_listings HAVING count(*) > 0"""
SCREENING_COUNTS = _LIST + """
SELECT price_date, ingestion_date, count(*) FILTER (WHERE NOT is_non_card) AS kept_count,
       count(*) FILTER (WHERE is_non_card) AS dropped_count
FROM features2 WHERE card_id IN (SELECT card_id FROM card_master) GROUP BY ALL"""
CONFIDENCE_TIER_COUNTS = _LIST + """
SELECT price_date, ingestion_date, CASE WHEN is_non_card THEN 'dropped' ELSE title_match_confidence END AS tier,
       count(*) AS listing_count
FROM scored GROUP BY ALL"""
LISTING_TITLE_FEATURES = _LIST + """
SELECT card_id, ingestion_date, listing_id, title, title_normalized, title_card_number, grade_value, is_non_card
FROM features2"""
FLATTENED_LISTING_ITEMS = _LIST + """
SELECT listing_id, card_id, price_date, ingestion_date, image_url, thumbnail_url, price_value, currency,
       condition, condition_id, listing_url FROM items"""
CARD_MATCH_KEYS = _LIST + "SELECT * FROM match_keys"
GRADED_PRICE_LADDER = _LIST + f"""
SELECT card_id, grade_value, count(*) AS listing_count, min(price_value) AS min_price,
       {_median("price_value")} AS median_price, max(price_value) AS max_price
FROM staged_listings
WHERE title_match_confidence IN ('high', 'medium') AND listing_id IS NOT NULL AND card_id IS NOT NULL
  AND currency = 'USD'
GROUP BY card_id, grade_value"""
LISTING_CURRENCY_MIX = _LIST + """
SELECT card_id, currency, count(*) AS listing_count, count(price_value) AS priced_count
FROM snapshot_history GROUP BY ALL"""
RAW_LISTING_PRICE_SUMMARY = _LIST + """
SELECT card_id, price_date, ingestion_date, count(price_value) AS price_count, min(price_value) AS min_price,
       max(price_value) AS max_price
FROM items GROUP BY ALL"""
LATE_LISTING_ARRIVALS = """
SELECT price_date, ingestion_date, count(*) AS row_count,
       count(*) FILTER (WHERE landed_at >= CAST(ingestion_date + 1 AS TIMESTAMP)) AS late_count,
       CAST(coalesce(max(date_diff('day', ingestion_date, CAST(landed_at AS DATE)))
            FILTER (WHERE landed_at >= CAST(ingestion_date + 1 AS TIMESTAMP)), 0) AS INTEGER) AS max_delay_days
FROM listing_items GROUP BY ALL"""
LISTING_PERSISTENCE = _LIST + """
, per_day AS (
  SELECT card_id, listing_id, ingestion_date, min(price_value) AS day_min, max(price_value) AS day_max
  FROM staged_listings WHERE listing_id IS NOT NULL GROUP BY ALL)
SELECT card_id, listing_id, min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen,
       count(*) AS crawl_count, min(day_min) AS min_price, max(day_max) AS max_price,
       arg_max_null(day_min, ingestion_date) AS last_price
FROM per_day GROUP BY ALL"""
CROSS_CARD_LISTINGS = _LIST + """
, pairs AS (SELECT DISTINCT price_date, ingestion_date, listing_id, card_id FROM staged_listings
            WHERE listing_id IS NOT NULL)
SELECT price_date, ingestion_date, listing_id, list_sort(list(card_id)) AS card_ids,
       CAST(count(*) AS INTEGER) AS card_count
FROM pairs GROUP BY ALL HAVING count(*) >= 2"""
LISTING_PRICE_DROPS = _LIST + """
, per_day AS (
  SELECT card_id, listing_id, ingestion_date, min(price_value) AS price FROM staged_listings
  WHERE listing_id IS NOT NULL AND price_value IS NOT NULL GROUP BY ALL),
lagged AS (
  SELECT *, lag(ingestion_date) OVER w AS previous_ingestion_date, lag(price) OVER w AS previous_price
  FROM per_day WINDOW w AS (PARTITION BY card_id, listing_id ORDER BY ingestion_date))
SELECT card_id, listing_id, ingestion_date, previous_ingestion_date, previous_price, price,
       1 - price / previous_price AS drop_ratio
FROM lagged WHERE price < previous_price"""
CRAWL_COVERAGE = _LIST + """
, counts AS (
  SELECT card_id, price_date, count(*) AS staged_count,
         count(*) FILTER (WHERE title_match_confidence IN ('high', 'medium')) AS confident_count,
         count(DISTINCT ingestion_date) AS crawl_count
  FROM staged_listings GROUP BY ALL)
SELECT l.price_date, l.card_id, l.rank, coalesce(c.staged_count, 0) AS staged_count,
       coalesce(c.confident_count, 0) AS confident_count, coalesce(c.crawl_count, 0) AS crawl_count
FROM leaderboard l LEFT JOIN counts c USING (card_id, price_date)"""

API_REQUEST_VALIDATION = _REQ + "SELECT * FROM request_validation"
SEARCH_CARDS = _REQ + """
, asks AS (SELECT request_id, lower(r.q) AS pattern, effective_limit
           FROM request_validation v JOIN api_requests r USING (request_id)
           WHERE v.route = 'search' AND status = 200 AND effective_limit >= 1)
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY m.card_name, m.card_id) AS INTEGER) AS rank,
       m.card_id, m.card_name, m.set_name, m.card_number, m.image_small_url
FROM asks a JOIN card_master m ON lower(m.card_name) LIKE '%' || a.pattern || '%'
QUALIFY rank <= a.effective_limit"""
CARD_LISTINGS = _REQ + """
, latest AS (SELECT * FROM snapshot_history WHERE ingestion_date = (SELECT max(ingestion_date) FROM snapshot_history)),
asks AS (SELECT request_id, r.card_id, effective_limit, effective_sort
         FROM request_validation v JOIN api_requests r USING (request_id)
         WHERE v.route = 'card_listings' AND status = 200)
SELECT request_id,
       CAST(row_number() OVER (PARTITION BY request_id ORDER BY
         CASE WHEN effective_sort = 'price_asc' THEN price_value END ASC NULLS LAST,
         CASE WHEN effective_sort = 'price_desc' THEN price_value END DESC NULLS LAST,
         price_value IS NULL, listing_id, title, currency, listing_url) AS INTEGER) AS rank,
       listing_id, title, price_value AS price, currency, listing_url, s.ingestion_date
FROM asks a JOIN latest s USING (card_id)
QUALIFY rank <= effective_limit"""
CARD_LISTINGS_ALL = _LIST + """
, latest AS (SELECT * FROM snapshot_history WHERE ingestion_date = (SELECT max(ingestion_date) FROM snapshot_history))
SELECT card_id, CAST(row_number() OVER (PARTITION BY card_id ORDER BY price_value ASC NULLS LAST, listing_id,
         title, currency, listing_url) AS INTEGER) AS rank,
       listing_id, title, price_value AS price, currency, listing_url, ingestion_date
FROM latest QUALIFY rank <= 20"""

FAILED_PAGE_LEDGER = """
WITH finals AS (
  SELECT run_id, page, arg_max_null(status, (attempt, fetched_at, fetch_id)) AS status, count(*) AS n
  FROM page_fetches WHERE source = 'catalog' AND mode = 'full' GROUP BY ALL)
SELECT 'catalog' AS source, run_id, list_sort(list(DISTINCT page)) AS failed_pages
FROM finals WHERE status IS NULL OR status <> 200 GROUP BY run_id"""

GRADED_PREMIUM = _LIST + f"""
, sides AS (
  SELECT card_id, price_value, CASE WHEN grade_value IS NULL THEN 'ungraded' ELSE 'graded' END AS side
  FROM staged_listings
  WHERE title_match_confidence IN ('high', 'medium') AND listing_id IS NOT NULL AND card_id IS NOT NULL
    AND currency = 'USD' AND (grade_value = 10 OR grade_value IS NULL)),
per_side AS (SELECT card_id, side, count(*) AS n, {_median("price_value")} AS median FROM sides GROUP BY ALL)
SELECT card_id, 10 AS grade_value,
       coalesce(max(n) FILTER (WHERE side = 'graded'), 0) AS graded_count,
       coalesce(max(n) FILTER (WHERE side = 'ungraded'), 0) AS ungraded_count,
       max(median) FILTER (WHERE side = 'graded') AS graded_median,
       max(median) FILTER (WHERE side = 'ungraded') AS ungraded_median,
       CASE WHEN max(median) FILTER (WHERE side = 'ungraded') <> 0 THEN
         max(median) FILTER (WHERE side = 'graded') / max(median) FILTER (WHERE side = 'ungraded') - 1 END
         AS premium_ratio
FROM per_side GROUP BY card_id"""
CARD_PRICE_MOVING_AVERAGE = _CAT + """
, priced AS (
  SELECT card_id, price_date, max(market_price) AS card_price FROM price_history
  WHERE card_id IN (SELECT card_id FROM card_master) GROUP BY ALL)
SELECT a.card_id, a.price_date, a.card_price, avg(b.card_price) AS moving_avg_price, count(*) AS weeks_in_window
FROM priced a JOIN priced b ON a.card_id = b.card_id AND b.price_date <= a.price_date
  AND b.price_date > a.price_date - INTERVAL 28 DAY
GROUP BY ALL"""

_PER_PULL = """
, per_pull AS (
  SELECT card_id, ingestion_date, name AS card_name FROM staged_cards
  QUALIFY row_number() OVER (PARTITION BY card_id, ingestion_date ORDER BY name NULLS FIRST,
      supertype NULLS FIRST, set_printedTotal NULLS FIRST, number NULLS FIRST, rarity NULLS FIRST,
      set_id NULLS FIRST, set_name NULLS FIRST, set_releaseDate NULLS FIRST,
      image_small_url NULLS FIRST, image_large_url NULLS FIRST) = 1)"""
CARD_RENAMES = _CAT + _PER_PULL + """
, lagged AS (
  SELECT card_id, ingestion_date, card_name AS new_name,
         lag(ingestion_date) OVER w AS previous_ingestion_date, lag(card_name) OVER w AS previous_name
  FROM per_pull WINDOW w AS (PARTITION BY card_id ORDER BY ingestion_date))
SELECT card_id, ingestion_date, previous_ingestion_date, previous_name, new_name
FROM lagged WHERE previous_ingestion_date IS NOT NULL AND new_name IS DISTINCT FROM previous_name"""
DROPPED_VARIANTS = _CAT + """
, pulls AS (SELECT ingestion_date, lead(ingestion_date) OVER (ORDER BY ingestion_date) AS next_date
            FROM (SELECT DISTINCT ingestion_date FROM staged_prices)),
present AS (SELECT DISTINCT card_id, price_type, ingestion_date FROM staged_prices)
SELECT p.next_date AS ingestion_date, v.card_id, v.price_type,
       EXISTS (SELECT 1 FROM staged_cards c WHERE c.card_id = v.card_id AND c.ingestion_date = p.next_date)
         AS card_present
FROM present v JOIN pulls p USING (ingestion_date)
WHERE p.next_date IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM present n WHERE n.card_id = v.card_id AND n.price_type = v.price_type
    AND n.ingestion_date = p.next_date)"""
PRICE_TYPE_PIVOT = _CAT + """
SELECT h.card_id, h.price_date,
       max(market_price) FILTER (WHERE price_type = 'normal') AS normal_price,
       max(market_price) FILTER (WHERE price_type = 'holofoil') AS holofoil_price,
       max(market_price) FILTER (WHERE price_type = 'reverseHolofoil') AS reverse_holofoil_price,
       max(market_price) FILTER (WHERE price_type = '1stEditionHolofoil') AS first_edition_holofoil_price,
       count(*) FILTER (WHERE price_type NOT IN ('normal', 'holofoil', 'reverseHolofoil', '1stEditionHolofoil'))
         AS other_type_count
FROM price_history h JOIN variant_master v USING (card_price_variant_id)
GROUP BY h.card_id, h.price_date"""
DUPLICATE_CARD_RECORDS = _CAT + """
SELECT card_id, ingestion_date, count(*) AS row_count,
       count(DISTINCT (card_id, name, supertype, set_printedTotal, number, rarity, set_id, set_name,
                       set_releaseDate, image_small_url, image_large_url, ingestion_date)) AS version_count
FROM staged_cards GROUP BY ALL HAVING count(*) > 1"""
RARITY_PRICE_STATS = _CAT + f"""
, card_prices AS (
  SELECT card_id, price_date, max(market_price) AS card_price FROM price_history
  WHERE card_id IN (SELECT card_id FROM card_master) GROUP BY ALL)
SELECT m.rarity, p.price_date, count(*) AS card_count, {_median("card_price")} AS median_price,
       max(card_price) AS max_price
FROM card_prices p JOIN card_master m USING (card_id) GROUP BY m.rarity, p.price_date"""
LISTING_VS_TCG_PRICE = _LIST + """
, latest AS (SELECT max(price_date) AS p FROM price_history),
tcg AS (SELECT card_id, price_date, max(market_price) AS tcg_price FROM price_history
        WHERE price_date = (SELECT p FROM latest) GROUP BY ALL)
SELECT s.card_id, t.price_date, t.tcg_price, s.median_price AS median_listing_price,
       CASE WHEN t.tcg_price <> 0 THEN s.median_price / t.tcg_price - 1 END AS premium_ratio
FROM market_summary s JOIN tcg t USING (card_id) WHERE s.median_price IS NOT NULL"""
PLAN_LISTING_SEARCHES = _CAT + """
, top AS (SELECT * FROM leaderboard WHERE price_date = (SELECT max(price_date) FROM leaderboard) AND rank <= 10)
SELECT t.card_id, CAST(g.page AS INTEGER) AS page, t.rank,
       concat_ws(' ', m.card_name, m.card_number, m.set_name) AS q, 50 AS "limit",
       CAST(g.page * 50 AS INTEGER) AS "offset", '183454' AS category_ids
FROM top t LEFT JOIN card_master m USING (card_id), range(0, 4) AS g(page)"""
NON_CARD_KEYWORD_HITS = _LIST + """
, titles AS (SELECT title_normalized AS t FROM features WHERE card_id IN (SELECT card_id FROM card_master)),
words AS (SELECT unnest(['proxy', 'fan art', 'fanart', 'fan made', 'fanmade', 'custom', 'fake', 'unofficial',
    'replica', 'reprint', 'sticker', 'poster', 'print', 'display', 'art case', 'artwork case', 'gold foil',
    'goldfoil', 'custom foil', 'rainbow foil', 'orange foil']) AS keyword)
SELECT keyword, (SELECT count(*) FROM titles WHERE contains(t, keyword)) AS title_count FROM words
UNION ALL
SELECT 'colour foil', count(*) FROM titles
WHERE regexp_matches(t, '(?:^| )(?:gold|silver|orange|blue|red|green|pink|purple|rainbow) ?foil(?: |$)')"""

CATALOG_NULL_REPORT = _CAT + """
, card_nulls AS (
  SELECT 'tcg_cards' AS table_name, c.column_name, ingestion_date, count(*) AS null_count
  FROM card_candidates,
       unnest([CASE WHEN card_id IS NULL THEN 'card_id' END, CASE WHEN name IS NULL THEN 'name' END,
               CASE WHEN supertype IS NULL THEN 'supertype' END,
               CASE WHEN set_printedTotal IS NULL THEN 'set_printedTotal' END,
               CASE WHEN number IS NULL THEN 'number' END, CASE WHEN set_id IS NULL THEN 'set_id' END,
               CASE WHEN set_name IS NULL THEN 'set_name' END]) AS c(column_name)
  WHERE c.column_name IS NOT NULL GROUP BY ALL),
price_nulls AS (
  SELECT 'tcg_card_prices' AS table_name, c.column_name, ingestion_date, count(*) AS null_count
  FROM price_candidates,
       unnest([CASE WHEN card_id IS NULL THEN 'card_id' END, CASE WHEN price_type IS NULL THEN 'price_type' END,
               CASE WHEN market IS NULL OR isnan(market) THEN 'market' END,
               CASE WHEN tcg_update_date IS NULL THEN 'tcg_update_date' END]) AS c(column_name)
  WHERE c.column_name IS NOT NULL GROUP BY ALL)
SELECT * FROM card_nulls UNION ALL SELECT * FROM price_nulls"""
APPROX_TOP_LISTED_CARDS = _LIST + """
SELECT card_id, CAST(row_number() OVER (ORDER BY count(*) DESC, card_id) AS INTEGER) AS rank,
       count(*) AS estimated_count
FROM staged_listings GROUP BY card_id QUALIFY rank <= 20"""
QUARANTINED_LISTING_ITEMS = _LIST + """
SELECT f.card_id, f.price_date, f.ingestion_date, f.listing_id, f.raw_title AS title,
       list_filter([CASE WHEN f.is_non_card THEN 'non_card' END,
                    CASE WHEN f.currency IS NULL THEN 'null_currency' END,
                    CASE WHEN f.listing_id IS NULL THEN 'null_listing_id' END,
                    CASE WHEN f.listing_url IS NULL THEN 'null_listing_url' END,
                    CASE WHEN f.price_value IS NULL THEN 'null_price_value' END,
                    CASE WHEN f.card_id NOT IN (SELECT card_id FROM card_master) THEN 'unknown_card' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM features2 f
WHERE f.is_non_card OR f.currency IS NULL OR f.listing_id IS NULL OR f.listing_url IS NULL
   OR f.price_value IS NULL OR f.card_id NOT IN (SELECT card_id FROM card_master)"""
RECONCILED_LEDGER = FAILED_PAGE_LEDGER.replace("SELECT 'catalog' AS source, run_id", ", ledger AS (SELECT 'catalog' AS source, run_id", 1) + """)
, recovered AS (SELECT DISTINCT run_id, page FROM page_fetches
                WHERE source = 'catalog' AND mode = 'backfill' AND status = 200),
left_pages AS (SELECT l.source, l.run_id, p.page FROM ledger l, unnest(l.failed_pages) AS p(page)
               WHERE NOT EXISTS (SELECT 1 FROM recovered r WHERE r.run_id = l.run_id AND r.page = p.page))
SELECT source, run_id, list_sort(list(DISTINCT page)) AS failed_pages FROM left_pages GROUP BY ALL"""
FETCH_POLICY_AUDIT = """
WITH ordered AS (
  SELECT *, sum(CASE WHEN attempt = 1 THEN 1 ELSE 0 END) OVER (
              PARTITION BY source, run_id, mode, query, page ORDER BY fetched_at, attempt, fetch_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq
  FROM page_fetches),
positioned AS (
  SELECT *, row_number() OVER (PARTITION BY source, run_id, mode, query, page, seq
                               ORDER BY fetched_at, attempt, fetch_id) AS pos,
         (status = 200 OR (status IS NOT NULL AND status NOT IN (404, 429, 504))) AS terminal
  FROM ordered),
sequences AS (
  SELECT source, run_id, mode, query, page, seq, min(fetched_at) AS started_at, count(*) AS attempts,
         arg_max_null(status, pos) AS final_status, bool_and(attempt = pos) AS numbered,
         count(*) FILTER (WHERE terminal) AS terminal_rows,
         arg_max_null(terminal, pos) AS last_terminal
  FROM positioned GROUP BY ALL)
SELECT source, run_id, mode, query, page, started_at, CAST(attempts AS INTEGER) AS attempts,
       CAST(final_status AS INTEGER) AS final_status,
       CASE WHEN NOT numbered OR terminal_rows - CASE WHEN last_terminal THEN 1 ELSE 0 END > 0 OR attempts > 5
              THEN 'violation'
            WHEN final_status = 200 THEN 'ok'
            WHEN final_status IS NOT NULL AND final_status NOT IN (404, 429, 504) THEN 'failed_fast'
            WHEN attempts = 5 THEN 'gave_up'
            ELSE 'violation' END AS outcome
FROM sequences"""

MERGED_RESULT_PAGES = """
WITH RECURSIVE finals AS (
  SELECT run_id, query, page,
         arg_max_null(status, (attempt, fetched_at, fetch_id)) AS status,
         arg_max_null(item_count, (attempt, fetched_at, fetch_id)) AS item_count
  FROM page_fetches WHERE source = 'listings' AND page < 10 GROUP BY ALL),
searches AS (SELECT DISTINCT run_id, query FROM page_fetches WHERE source = 'listings'),
walk(run_id, query, page, taken, used, failed, stopped) AS (
  SELECT run_id, query, 0, 0, 0, false, false FROM searches
  UNION ALL
  SELECT run_id, query, page + 1,
         CASE WHEN bad OR items = 0 THEN taken ELSE taken + least(items, lim) END,
         CASE WHEN bad OR items = 0 THEN used ELSE used + 1 END,
         bad,
         bad OR items = 0 OR items < lim
  FROM (
    SELECT w.run_id, w.query, w.page, w.taken, w.used,
           (f.page IS NULL OR f.status IS NULL OR f.status <> 200) AS bad,
           coalesce(f.item_count, 0) AS items, least(50, 200 - w.taken) AS lim
    FROM walk w LEFT JOIN finals f
      ON f.run_id = w.run_id AND f.query IS NOT DISTINCT FROM w.query AND f.page = w.page
    WHERE NOT w.stopped AND w.page < 10 AND w.taken < 200))
SELECT run_id, query, CAST(arg_max(used, page) AS INTEGER) AS pages_used,
       CAST(arg_max(taken, page) AS INTEGER) AS item_total, NOT arg_max(failed, page) AS complete
FROM walk GROUP BY run_id, query"""
CRAWL_OUTCOMES = MERGED_RESULT_PAGES.replace(
    "SELECT run_id, query, CAST(arg_max(used, page) AS INTEGER) AS pages_used,",
    ", merged AS (SELECT run_id, query, CAST(arg_max(used, page) AS INTEGER) AS pages_used,", 1) + """)
SELECT run_id, count(*) FILTER (WHERE complete) AS passed_count,
       count(*) FILTER (WHERE NOT complete) AS failed_count
FROM merged GROUP BY run_id"""

LATEST_MARKET_SNAPSHOT = _LIST + """
, latest AS (SELECT max(price_date) AS p FROM staged_listings),
latest_day AS (SELECT max(ingestion_date) AS d FROM staged_listings WHERE price_date = (SELECT p FROM latest))
SELECT listing_id, card_id, price_value, currency, condition, is_graded, title_match_confidence, title,
       listing_url, ingestion_date
FROM staged_listings
WHERE price_date = (SELECT p FROM latest) AND ingestion_date = (SELECT d FROM latest_day)
  AND title_match_confidence IN ('high', 'medium') AND listing_id IS NOT NULL AND card_id IS NOT NULL"""
NEW_AND_ENDED_LISTINGS = _LIST + """
, seen AS (SELECT DISTINCT price_date, ingestion_date, card_id, listing_id FROM staged_listings
           WHERE listing_id IS NOT NULL),
crawls AS (SELECT price_date, ingestion_date,
                  lag(price_date) OVER w AS prev_price_date, lag(ingestion_date) OVER w AS prev_ingestion_date
           FROM (SELECT DISTINCT price_date, ingestion_date FROM staged_listings)
           WINDOW w AS (ORDER BY ingestion_date, price_date)),
pairs AS (
  SELECT c.price_date, c.ingestion_date, s.card_id, s.listing_id, 1 AS now, 0 AS before
  FROM crawls c JOIN seen s USING (price_date, ingestion_date) WHERE c.prev_price_date IS NOT NULL
  UNION ALL
  SELECT c.price_date, c.ingestion_date, s.card_id, s.listing_id, 0, 1
  FROM crawls c JOIN seen s ON s.price_date = c.prev_price_date AND s.ingestion_date = c.prev_ingestion_date),
flags AS (SELECT price_date, ingestion_date, card_id, listing_id, max(now) AS now, max(before) AS before
          FROM pairs GROUP BY ALL)
SELECT price_date, ingestion_date, card_id,
       count(*) FILTER (WHERE now = 1 AND before = 0) AS new_count,
       count(*) FILTER (WHERE now = 0 AND before = 1) AS ended_count,
       count(*) FILTER (WHERE now = 1 AND before = 1) AS continuing_count
FROM flags GROUP BY ALL"""
MARKET_SUMMARY_HISTORY = _LIST + f"""
SELECT as_of_date, card_id, (SELECT max(price_date) FROM leaderboard WHERE price_date <= as_of_date) AS price_date,
       count(*) AS listing_count, min(price_value) AS min_price, {_median("price_value")} AS median_price,
       max(price_value) AS max_price, count(*) FILTER (WHERE is_graded) AS graded_listing_count,
       count(*) FILTER (WHERE NOT is_graded) AS ungraded_listing_count
FROM (SELECT DISTINCT ingestion_date AS as_of_date FROM snapshot_history)
JOIN snapshot_history ON ingestion_date <= as_of_date WHERE currency = 'USD' GROUP BY as_of_date, card_id"""
MARKET_BY_SHOWN_CARD = _LIST + f"""
, considered AS (
    SELECT DISTINCT listing_id, title_normalized, title_card_number FROM features2 f
    WHERE listing_id IS NOT NULL AND NOT is_non_card AND (card_id NOT IN (SELECT card_id FROM card_master)
        OR EXISTS (SELECT 1 FROM staged_listings s WHERE s.title_match_confidence = 'reject'
                   AND s.card_id = f.card_id AND s.title_normalized = f.title_normalized))),
shown AS (
    SELECT listing_id, card_id, true AS own FROM snapshot_history
    UNION SELECT listing_id, k.card_id, false FROM considered JOIN match_keys k ON k.card_number = title_card_number
    WHERE base_name <> '' AND set_normalized <> '' AND contains(title_normalized, base_name)
        AND contains(title_normalized, set_normalized)),
placed AS (SELECT listing_id, min(card_id) AS card_id, bool_or(own) AS own FROM shown
           GROUP BY listing_id HAVING count(DISTINCT card_id) = 1),
priced AS (SELECT listing_id, ingestion_date, price_value FROM items WHERE currency = 'USD' AND price_value IS NOT NULL),
newest AS (SELECT listing_id, min(price_value) AS price_value FROM priced p WHERE ingestion_date =
           (SELECT max(ingestion_date) FROM priced q WHERE q.listing_id = p.listing_id) GROUP BY listing_id)
SELECT card_id, count(*) AS listing_count, count(*) FILTER (WHERE NOT own) AS other_search_count,
       min(price_value) AS min_price, {_median("price_value")} AS median_price, max(price_value) AS max_price
FROM placed JOIN newest USING (listing_id) GROUP BY card_id"""
