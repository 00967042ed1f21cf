"""Table jobs over the small given tables: reruns, resumes and merge order change nothing."""

from datetime import date

import pytest
from builders import listing, listings_df
from pyspark.sql import functions as F

from slabstack.operators import catalog, listings
from slabstack.plans import jobs
from slabstack.plans.derived import DerivedTables
from slabstack.sources import lake as sinks
from slabstack.sources.lake import Lake
from slabstack.sources.schemas import CARD_MASTER, EBAY_LISTINGS, MARKET_SNAPSHOT, PRICE_HISTORY, TCG_CARD_PRICES, TCG_CARDS, VARIANT_MASTER


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    return DerivedTables(spark, str(data_dir / "sf0.001"))


def test_catalog_chain_rerun_changes_nothing(spark, tables, tmp_lake):
    lake = Lake(tmp_lake)
    first = _rows(jobs.weekly_catalog_refresh(spark, tables.raw_cards, lake))
    staged = _rows(jobs._read(spark, lake, TCG_CARDS))
    history = _rows(jobs._read(spark, lake, PRICE_HISTORY))
    again = _rows(jobs.weekly_catalog_refresh(spark, tables.raw_cards, lake))
    assert first == again
    assert staged == _rows(jobs._read(spark, lake, TCG_CARDS))
    assert history == _rows(jobs._read(spark, lake, PRICE_HISTORY))
    assert first == _rows(tables.leaderboard.where(
        F.col("price_date") == tables.leaderboard.agg(F.max("price_date")).scalar()))


def test_price_backfill_resumes_to_the_uninterrupted_result(spark, tables, tmp_lake):
    lake = Lake(tmp_lake)
    jobs.stage_catalog(spark, tables.raw_cards, lake)
    jobs.rebuild_dimensions(spark, lake)
    dates = jobs.staged_price_dates(spark, lake)
    for d in dates[:3]:                       # a run that stopped after three slices
        jobs.append_price_history(spark, lake, d)
    assert jobs.backfill_price_history(spark, lake) == dates[3:]
    assert jobs.backfill_price_history(spark, lake) == []
    assert _rows(jobs._read(spark, lake, PRICE_HISTORY)) == _rows(tables.history)


def test_upserts_in_any_order_equal_the_batch_dimensions(spark, tables, tmp_lake):
    lake = Lake(tmp_lake)
    jobs.stage_catalog(spark, tables.raw_cards, lake)
    dates = sorted(sinks.partition_values(spark, lake.path(TCG_CARDS), "ingestion_date"))
    order = dates[::-1][:4] + [dates[0]] + dates[1:]     # newest first, one date twice
    for i in range(0, len(order), 3):
        jobs.upsert_card_master(spark, lake, order[i:i + 3])
        jobs.upsert_variant_master(spark, lake, order[i:i + 3])
    assert _rows(jobs._read_dimension(spark, lake, CARD_MASTER)) == _rows(tables.cards)
    assert _rows(jobs._read_dimension(spark, lake, VARIANT_MASTER)) == _rows(tables.variants)


def test_new_crawls_converge_after_a_partial_run(spark, tables, tmp_lake):
    lake = Lake(tmp_lake)
    jobs.stage_catalog(spark, tables.raw_cards, lake)
    jobs.rebuild_dimensions(spark, lake)
    crawls = jobs.raw_crawls(tables.raw_listings)
    jobs.stage_listing_crawls(spark, tables.raw_listings, lake, crawls[:2])   # a stopped run
    full = jobs.stage_new_crawls(spark, tables.raw_listings, lake)
    assert _rows(full) == _rows(tables.staged_listings)
    assert _rows(jobs.stage_new_crawls(spark, tables.raw_listings, lake)) == _rows(full)
    present = sinks.nested_partition_values(spark, lake.path(EBAY_LISTINGS), ["price_date", "ingestion_date"])
    assert len(present) == len(crawls)


def test_listing_json_landing_round_trips_exactly(spark, data_dir):
    from slabstack.plans import queries
    from slabstack.sources import raw

    folder = str(data_dir / "odd")
    got, src = queries.land_listing_json(spark, folder), raw.listing_items(spark, folder)
    assert got.exceptAll(src).count() == 0 and src.exceptAll(got).count() == 0


def test_card_history_merged_in_any_order_equals_batch(spark, tables, tmp_lake):
    from slabstack.operators import history

    lake = Lake(tmp_lake)
    jobs.stage_catalog(spark, tables.raw_cards, lake)
    dates = sorted(sinks.partition_values(spark, lake.path(TCG_CARDS), "ingestion_date"))
    got = None
    for group in (dates[5:], dates[:2], dates[2:5], dates[:1]):
        got = jobs.merge_card_history(spark, lake, group)
    want = history.card_master_history(tables.staged_cards)
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_serving_views_and_quality_reports(spark, tables, tmp_lake):
    from slabstack.operators import quality
    from slabstack.sources import schemas

    lake = Lake(tmp_lake)
    jobs.full_catalog_build(spark, tables.raw_cards, lake)
    contracts = {c.name: c for c in (schemas.WEEKLY_TOP_CARDS, schemas.CARD_MASTER, schemas.PRICE_HISTORY)}
    names = sinks.register_views(spark, lake, contracts)
    assert set(names) == set(contracts)
    top = spark.sql("SELECT count(*) AS n FROM weekly_top_tcg_cards t JOIN card_master USING (card_id)").first().n
    assert top == tables.leaderboard.count()
    assert quality.duplicate_keys(spark.table("card_master"), ["card_id"]).count() == 0
    assert quality.null_counts(tables.staged_prices, schemas.TCG_CARD_PRICES.required).count() == 0
    assert [r.problem for r in quality.column_report(tables.cards.drop("rarity"), schemas.CARD_MASTER).collect()] == ["missing"]


def test_second_crawl_of_a_day_joins_its_snapshot(spark, tables, tmp_lake):
    lake = Lake(tmp_lake)
    jobs.full_catalog_build(spark, tables.raw_cards, lake)
    day, week = tables.raw_listings.agg(F.min("ingestion_date"), F.min("price_date")).first()
    first = tables.raw_listings.where((F.col("ingestion_date") == day) & (F.col("price_date") == week))
    second = first.withColumn("price_date", F.date_sub("price_date", 7))
    for crawl in (first, second):
        jobs.stage_new_crawls(spark, crawl, lake)
        jobs.write_snapshots(spark, lake)
    want = listings.market_snapshot_history(jobs._read(spark, lake, EBAY_LISTINGS))
    got = jobs._read(spark, lake, MARKET_SNAPSHOT)
    assert got.count() > 0 and _rows(got.select(*want.columns)) == _rows(want)


def _listing_lake(spark, tables, tmp_lake):
    lake = Lake(tmp_lake)
    jobs.full_catalog_build(spark, tables.raw_cards, lake)
    return lake


def _spoil(folder):
    """Overwrite the data files of a partition with zeros, so that reading them fails."""
    for file in folder.rglob("*.parquet"):
        file.write_bytes(bytes(file.stat().st_size))


def test_summary_reads_only_new_days_and_equals_the_full_one(spark, tables, tmp_lake, tmp_path):
    lake = _listing_lake(spark, tables, tmp_lake)
    crawls = jobs.raw_crawls(tables.raw_listings)
    early = tables.raw_listings.where(~jobs.is_late())
    jobs.stage_listing_crawls(spark, early, lake, crawls[:4])
    jobs.write_snapshots(spark, lake)
    jobs.rebuild_summary(spark, lake)

    # the late rows of one crawl and two new crawls arrive; the other old days can't be read
    late_day = crawls[1][1]
    for _, day in crawls[:4]:
        if day != late_day:
            _spoil(tmp_path / "lake" / "analytics" / "ebay_market_snapshot" / f"ingestion_date={day}")
    jobs.stage_listing_crawls(spark, tables.raw_listings, lake, [crawls[1], *crawls[4:6]])
    jobs.replace_snapshots(spark, lake, [late_day, *[day for _, day in crawls[4:6]]])
    got = _rows(jobs.rebuild_summary(spark, lake))

    full = _listing_lake(spark, tables, tmp_lake + "-full")
    jobs.stage_listing_crawls(spark, early, full, [crawls[0], *crawls[2:4]])
    jobs.stage_listing_crawls(spark, tables.raw_listings, full, [crawls[1], *crawls[4:6]])
    jobs.write_snapshots(spark, full)
    assert got == _rows(jobs.rebuild_summary(spark, full))
    assert got == _rows(jobs.rebuild_summary(spark, lake))


def test_a_new_crawl_changes_the_summaries_from_its_day_on(spark, tables, tmp_lake, tmp_path):
    lake = _listing_lake(spark, tables, tmp_lake)
    crawls = jobs.raw_crawls(tables.raw_listings)
    days = sorted(day for _, day in crawls[:5])
    late = next(crawl for crawl in crawls if crawl[1] == days[2])
    jobs.stage_listing_crawls(spark, tables.raw_listings, lake, [crawl for crawl in crawls[:5] if crawl != late])
    jobs.write_snapshots(spark, lake)
    before = _rows(jobs.write_summary_history(spark, lake).where(F.col("as_of_date") < days[2]))
    jobs.stage_listing_crawls(spark, tables.raw_listings, lake, [late])
    jobs.write_snapshots(spark, lake)
    for day in days[:2]:  # counted before, and not needed again
        _spoil(tmp_path / "lake" / "analytics" / "ebay_market_snapshot" / f"ingestion_date={day}")
    got = jobs.write_summary_history(spark, lake, since=days[2])
    assert before and _rows(got.where(F.col("as_of_date") < days[2])) == before
    newest = got.where(F.col("as_of_date") == days[-1]).drop("as_of_date", "price_date")
    assert _rows(newest) == _rows(jobs.rebuild_summary(spark, lake).drop("price_date"))


def test_rows_of_a_table_with_the_same_partitions_are_not_shuffled_again(spark, tmp_path, monkeypatch):
    gathered = {}
    replace = sinks.replace_partitions

    def watched(df, path, *args, gather=True, **kwargs):
        gathered[path.rsplit("/", 1)[1]] = gather
        replace(df, path, *args, gather=gather, **kwargs)
    monkeypatch.setattr(sinks, "replace_partitions", watched)
    lake = Lake(str(tmp_path))
    days = [date(2025, 1, 7), date(2025, 1, 8)]
    raw = listings_df(spark, [listing("x-1", "Drakon", day=day, item=f"i{n}") for day in days for n in range(40)])
    jobs.stage_listing_crawls(spark, raw.repartition(4), lake)
    jobs.replace_snapshots(spark, lake, [day.isoformat() for day in days])
    assert gathered.pop("ebay_listings_screened") and len(gathered) == 3 and not any(gathered.values())
    files = [len(list(d.glob("*.parquet"))) for d in tmp_path.glob("*/ebay_listings_quarantine/*/*")]
    assert files == [1, 1]


def test_partitions_have_as_many_files_as_their_size_needs(spark, tmp_path):
    rows = spark.range(0, 20_000, 1, 16).select(
        F.when(F.col("id") % 100 == 0, F.col("id") % 7).otherwise(99).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, "200k")
        sinks.replace_partitions(rows, str(tmp_path / "t"), ["day"])
    finally:
        spark.conf.set(size, before)
    files = {d.name: len(list(d.glob("*.parquet"))) for d in (tmp_path / "t").iterdir() if d.is_dir()}
    assert len(files) == 8 and files.pop("day=99") > 2 and set(files.values()) == {1}
    assert spark.read.parquet(str(tmp_path / "t")).count() == 20_000


def test_price_slices_carry_on_from_the_last_one(spark, tables, tmp_lake, tmp_path):
    lake = Lake(tmp_lake)
    first, second, third, fourth = sorted({r[0].isoformat() for r in tables.staged_prices.select("ingestion_date").distinct().collect()})[:4]
    for day in (first, third):  # the second pull comes late
        jobs.stage_catalog(spark, tables.raw_cards, lake, day)
        jobs.rebuild_dimensions(spark, lake)
        assert jobs.append_price_history(spark, lake, day)
    jobs.stage_catalog(spark, tables.raw_cards, lake, second)
    jobs.stage_catalog(spark, tables.raw_cards, lake, fourth)
    jobs.rebuild_dimensions(spark, lake)
    assert jobs.append_price_history(spark, lake, fourth)

    # now all pulls but the newest are as the last slice saw them, and can't be read
    fifth = "2030-01-01"
    raised = tables.staged_prices.where(F.col("ingestion_date") == fourth).withColumns(
        {"ingestion_date": F.lit(fifth).cast("date"), "market": F.col("market") + 1}).where("price_type = 'normal'")
    sinks.replace_partitions(raised, lake.path("tcg_card_prices"), ["ingestion_date"])
    expected = catalog.price_history_slice(jobs._read(spark, lake, TCG_CARD_PRICES), jobs._read_dimension(spark, lake, VARIANT_MASTER), fifth)
    want = {day: _rows(tables.history.where(F.col("price_date") == day)) for day in (first, fourth)} | {fifth: _rows(expected)}
    for day in (first, second, third, fourth):
        _spoil(tmp_path / "lake" / "staging" / "tcg_card_prices" / f"ingestion_date={day}")
    assert jobs.append_price_history(spark, lake, fifth)
    history = jobs._read(spark, lake, PRICE_HISTORY)
    assert {day: _rows(history.where(F.col("price_date") == day)) for day in want} == want
