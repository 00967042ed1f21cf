"""The read API over the lake in SQL: search, card detail and card listings.

The lake's serving tables are offered as views. :data:`ANSWERS` answers a whole table of
requests at once, so that equal requests share their work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstack.operators import serving
from slabstack.plans import jobs
from slabstack.sources import lake as sinks
from slabstack.sources.lake import Lake
from slabstack.sources.schemas import CARD_MASTER, MARKET_SNAPSHOT, MARKET_SUMMARY, PRICE_HISTORY, WEEKLY_TOP_CARDS

CONTRACTS = {c.name: c for c in (WEEKLY_TOP_CARDS, MARKET_SNAPSHOT, CARD_MASTER, PRICE_HISTORY, MARKET_SUMMARY)}

#: Tasks that search terms are dealt to.
SEARCH_TASKS = 256

#: Which cards a search term is compared with: those with the part of it that the fewest names have.
CANDIDATES = f"""held AS (
  SELECT gram, count(*) AS cards FROM card_name_grams GROUP BY gram
), rarest AS (  -- few short patterns can have very many candidates, so they are dealt to many tasks
  SELECT /*+ REPARTITION({SEARCH_TASKS}, pattern) */ pattern, min_by(gram, struct(coalesce(cards, 0), gram)) AS gram
  FROM pattern_grams LEFT JOIN held USING (gram) GROUP BY pattern
), candidates AS (
  SELECT pattern, card_id FROM rarest JOIN card_name_grams USING (gram)
)"""

#: Views beside the lake's tables: ``checked_requests`` (requests with status, effective limit
#: and sort, and ``pattern``, the lower-cased search term), ``pattern_grams`` (the parts that a
#: matching name must have, none for a pattern of wildcards) and ``card_name_grams``.
ANSWERS = f"""
WITH {CANDIDATES}, first_of_length AS (  -- a pattern of wildcards only asks for names of some length or more
  SELECT * FROM (
    SELECT card_id, length(card_name) AS chars,
           row_number() OVER (PARTITION BY length(card_name) ORDER BY card_name, card_id) AS place
    FROM card_master)
  WHERE place <= {serving.MAX_LIMIT}
), least_chars AS (
  SELECT card_id, explode(sequence(0, chars)) AS chars FROM first_of_length
), wildcards AS (
  SELECT DISTINCT pattern, length(replace(pattern, '%', '')) AS chars FROM checked_requests
  WHERE pattern RLIKE '^[%_]+$'
), matches AS (
  SELECT c.pattern, card_id, card_name, set_name, card_number, image_small_url
  FROM (SELECT * FROM candidates UNION ALL SELECT pattern, card_id FROM wildcards JOIN least_chars USING (chars)) c
  JOIN card_master USING (card_id)
  WHERE simple_lower(card_name) LIKE concat('%', c.pattern, '%') ESCAPE '\u0001'
), found AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pattern ORDER BY card_name, card_id) AS place FROM matches)
  WHERE place <= {serving.MAX_LIMIT}
), searches AS (
  SELECT request_id, transform(sort_array(collect_list(struct(
           place, f.card_id, card_name, set_name, card_number, image_small_url))), x -> struct(
           x.card_id, x.card_name, x.set_name, x.card_number, x.image_small_url)) AS results
  FROM checked_requests JOIN found f USING (pattern)
  WHERE place <= effective_limit GROUP BY request_id
), asked_cards AS (
  SELECT DISTINCT card_id FROM checked_requests WHERE route = 'card_detail' AND status = 200
), series AS (
  SELECT card_id, sort_array(collect_list(struct(price_date, market_price))) AS points,
         max(struct(price_date, market_price)) AS latest
  FROM tcg_price_history LEFT SEMI JOIN asked_cards USING (card_id) GROUP BY card_id
), details AS (
  SELECT c.card_id,
         struct(c.card_id, card_name, set_name, card_number, rarity, release_date, image_small_url, image_large_url) AS card,
         latest, coalesce(points, array()) AS points,
         CASE WHEN m.card_id IS NOT NULL THEN struct(m.price_date, listing_count, min_price, median_price, max_price,
                                                     graded_listing_count, ungraded_listing_count) END AS market
  FROM card_master c LEFT SEMI JOIN asked_cards a ON c.card_id = a.card_id
  LEFT JOIN series s ON c.card_id = s.card_id LEFT JOIN ebay_card_market_summary m ON c.card_id = m.card_id
), offers AS (
  SELECT * FROM ebay_market_snapshot s
  LEFT SEMI JOIN checked_requests r ON s.card_id = r.card_id AND r.route = 'card_listings' AND r.status = 200
  WHERE ingestion_date = (SELECT max(ingestion_date) FROM ebay_market_snapshot)
), offered AS (
  SELECT * FROM (SELECT *, 'price_asc' AS sort, row_number() OVER (PARTITION BY card_id ORDER BY
                   price_value ASC NULLS LAST, listing_id, title, currency, listing_url) AS place FROM offers)
  WHERE place <= {serving.MAX_LIMIT}
  UNION ALL
  SELECT * FROM (SELECT *, 'price_desc' AS sort, row_number() OVER (PARTITION BY card_id ORDER BY
                   price_value DESC NULLS LAST, listing_id, title, currency, listing_url) AS place FROM offers)
  WHERE place <= {serving.MAX_LIMIT}
), shown AS (
  SELECT request_id, max(ingestion_date) AS ingestion_date, transform(sort_array(collect_list(struct(
           place, listing_id, title, price_value AS price, currency, listing_url, ingestion_date))), x -> struct(
           x.listing_id, x.title, x.price, x.currency, x.listing_url, x.ingestion_date)) AS rows
  FROM checked_requests r JOIN offered o ON r.card_id = o.card_id AND r.effective_sort = o.sort AND place <= effective_limit
  WHERE route = 'card_listings' GROUP BY request_id
)
SELECT r.request_id, r.status,
       CASE WHEN r.status = 200 AND r.route = 'search' THEN coalesce(results, array()) END AS search_results,
       d.card, d.latest AS latest_tcg_price, d.points AS tcg_price_history, d.market AS ebay_market,
       CASE WHEN r.status = 200 AND r.route = 'card_listings'
            THEN struct(r.card_id, o.ingestion_date, coalesce(o.rows, array()) AS listings) END AS listings
FROM checked_requests r
LEFT JOIN searches s ON r.request_id = s.request_id
LEFT JOIN details d ON r.card_id = d.card_id AND r.route = 'card_detail' AND r.status = 200
LEFT JOIN shown o ON r.request_id = o.request_id
"""


def answer_requests(spark: SparkSession, lake: Lake, requests: DataFrame) -> DataFrame:
    """Every request with its status and response, from the lake's current tables.

    Registers the views that :data:`ANSWERS` reads. Of the name index only the folders that
    hold the parts of some search term are read.
    """
    for name in set(CONTRACTS) - set(sinks.register_views(spark, lake, CONTRACTS)):
        spark.createDataFrame([], CONTRACTS[name].schema).createOrReplaceTempView(name)
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION simple_lower(text STRING) RETURNS STRING "
              "RETURN lower(translate(text, 'Σİ', 'σi'))")
    validated = serving.validate_requests(requests, spark.table(CARD_MASTER.name)).drop("route")
    searched = (F.col("route") == "search") & (F.col("status") == 200)
    checked = requests.join(validated, "request_id").withColumn("pattern", F.when(searched, serving.simple_lower(F.col("q"))))
    checked.createOrReplaceTempView("checked_requests")
    grams = serving.pattern_grams(checked.where("pattern IS NOT NULL").select("pattern").distinct())
    grams.createOrReplaceTempView("pattern_grams")
    jobs.read_name_index(spark, lake, grams).createOrReplaceTempView("card_name_grams")
    return spark.sql(ANSWERS)
