"""The lake's derived tables, built lazily from a raw folder in one Spark plan.

``DerivedTables(spark, raw_dir)`` exposes every table the jobs write (staged cards and
prices, both dimensions, the price fact, the leaderboard, staged listings, snapshots and
the summary) as lazy ``DataFrame`` objects. Each table is built once per instance, so a
query that needs a table twice shares one plan node and Spark reuses its exchanges.
The intermediates several tables share (staged prices, whose JSON price maps feed the
fact, both dimensions and the list of weeks; the card dimension; the price fact) are checkpointed to the session's checkpoint folder on first use: later steps
read them back instead of re-parsing the raw JSON, and the lineage a lost executor would
replay stays short. Staged listings stay lazy, so a query scans only the listing columns it
uses. Production jobs read the
materialised lake tables instead; see :mod:`slabstack.plans.jobs`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from slabstack.operators import catalog, listings, market
from slabstack.session import checkpoint_dir
from slabstack.sources import raw


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder now and continue from the written copy."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class DerivedTables:
    def __init__(self, spark: SparkSession, raw_dir: str, top_n: int = catalog.TOP_N):
        self.spark = spark
        self.raw_dir = raw_dir
        self.top_n = top_n

    # raw inputs
    @cached_property
    def raw_cards(self) -> DataFrame:
        return raw.catalog_cards(self.spark, self.raw_dir)

    @cached_property
    def raw_listings(self) -> DataFrame:
        return raw.listing_items(self.spark, self.raw_dir)

    @cached_property
    def fetches(self) -> DataFrame:
        return raw.page_fetches(self.spark, self.raw_dir)

    @cached_property
    def requests(self) -> DataFrame:
        return raw.api_requests(self.spark, self.raw_dir)

    # catalogue chain
    @cached_property
    def staged_cards(self) -> DataFrame:
        return catalog.stage_cards(self.raw_cards)

    @cached_property
    def staged_prices(self) -> DataFrame:
        return materialize(catalog.stage_prices(self.raw_cards))

    @cached_property
    def cards(self) -> DataFrame:
        return materialize(catalog.card_master(self.staged_cards))

    @cached_property
    def variants(self) -> DataFrame:
        return catalog.variant_master(self.staged_prices)

    @cached_property
    def history(self) -> DataFrame:
        return materialize(catalog.price_history_all(self.staged_prices, self.variants))

    @cached_property
    def leaderboard(self) -> DataFrame:
        return catalog.leaderboard(self.history, self.variants, self.cards, self.top_n)

    # listing chain
    @cached_property
    def staged_listings(self) -> DataFrame:
        return listings.stage_listings(self.raw_listings, self.cards)

    @cached_property
    def snapshot_history(self) -> DataFrame:
        return listings.market_snapshot_history(self.staged_listings)

    @cached_property
    def summary(self) -> DataFrame:
        return market.market_summary(self.snapshot_history, self.leaderboard)
