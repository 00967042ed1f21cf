"""Physical-plan properties: JVM-only expressions, pruning, and no global sorts."""

import pytest

from slabstack.operators import listings
from slabstack.plans import jobs
from slabstack.plans.derived import DerivedTables
from slabstack.sources.lake import Lake
from slabstack.sources.schemas import PRICE_HISTORY


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return DerivedTables(spark, str(data_dir / "sf0.001"))


def test_no_python_evaluation_in_query_plans(tables):
    staged = listings.stage_listings(tables.raw_listings, tables.cards)  # the plan, not its checkpoint
    for df in (staged, tables.summary, tables.leaderboard, tables.history):
        text = plan(df)
        assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_leaderboard_has_no_global_sort(tables):
    text = plan(tables.leaderboard)
    assert "rangepartitioning" not in text.lower()
    assert "WindowGroupLimit" in text or "Window" in text


def test_raw_listing_scan_reads_only_needed_columns(tables):
    text = tables.raw_listings.select("card_id", "title").where("card_id = 'x'")._jdf \
        .queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<card_id:string,title:string>" in text
    assert "PushedFilters: [IsNotNull(card_id), EqualTo(card_id,x)]" in text


def test_week_filter_prunes_fact_partitions(spark, tables, tmp_lake):
    lake = Lake(tmp_lake)
    jobs.stage_catalog(spark, tables.raw_cards, lake)
    jobs.rebuild_dimensions(spark, lake)
    jobs.backfill_price_history(spark, lake)
    week = jobs._read(spark, lake, PRICE_HISTORY).where("price_date = DATE'2025-01-13'")
    text = plan(week)
    assert "PartitionFilters: [isnotnull(price_date" in text
    assert week.count() > 0


def test_title_scoring_is_an_equi_join_on_the_searched_card(tables):
    text = plan(listings.known_card_rows(tables.raw_listings, tables.cards))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_price_fact_fill_has_no_range_or_cross_join(tables):
    from slabstack.operators import catalog

    text = plan(catalog.price_history_all(tables.staged_prices, tables.variants))
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "explode" in text
