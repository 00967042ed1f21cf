"""Contract violations of a table with every kind of fault."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from slabstack.operators import quality
from slabstack.plans import jobs, queries
from slabstack.sources.lake import Lake
from slabstack.sources.schemas import WEEKLY_TOP_CARDS


def test_every_broken_rule_is_reported_once(spark):
    day = date(2025, 1, 6)
    rows = [(day, "a", 1.0, day, 0), (day, "a", None, day, 0), (day, None, None, day, 0), (day, None, 2.0, day, 0), (None, "a", 2.0, day, 0)]
    board = spark.createDataFrame(rows, "price_date date, card_id string, max_market_price double, ingestion_date date, extra int")
    got = {tuple(map(str, r)) for r in quality.contract_violations(board, WEEKLY_TOP_CARDS, "board").collect()}
    assert got == {("board", rule, str(columns), str(count)) for rule, columns, count in [
        ("missing_column", ["rank"], 1), ("unexpected_column", ["extra"], 1), ("null", ["card_id"], 2),
        ("null", ["max_market_price"], 2), ("null", ["price_date"], 1), ("repeated_key", ["card_id", "price_date"], 2)]}
    assert quality.contract_violations(board.drop("extra").withColumn("rank", F.lit(1)).limit(0), WEEKLY_TOP_CARDS, "board").count() == 0


def test_an_empty_lake_misses_every_column(spark, tmp_lake):
    rows = jobs.contract_report(spark, Lake(tmp_lake)).collect()
    assert {r.rule for r in rows} == {"missing_column"} and len(rows) == sum(len(c.columns) for c in jobs.CHECKED_TABLES.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_equals_counts_over_the_tables(spark, data_dir, folder):
    got = {(r.table_name, r.rule, *r.column_names): r.violations for r in queries.lake_contract_report(spark, str(data_dir / folder)).collect()}
    staged = [tuple(r) for r in queries.staged_listings(spark, str(data_dir / folder)).select(
        "card_id", "listing_id", "ingestion_date", "price_date", "price_value", "currency").collect()]
    assert got["ebay_listings", "null", "price_value"] == sum(r[4] is None for r in staged)
    assert got["ebay_listings", "null", "currency"] == sum(r[5] is None for r in staged)
    key = ("ebay_listings", "repeated_key", "card_id", "ingestion_date", "listing_id", "price_date")
    assert got.get(key, 0) == len(staged) - len({r[:4] for r in staged})
    assert not any(rule.endswith("_column") for _, rule, *_ in got)
    assert not any(table in ("card_master", "card_price_variant_master", "weekly_top_tcg_cards") for table, *_ in got)
