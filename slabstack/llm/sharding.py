"""Shards of bounded size by extendible hashing.

A row's address is 64 bits: 32 from its key, then 32 that tell rows of one key apart. A
shard is the set of rows whose address starts with a certain prefix. It splits on one more
bit only while it is over the byte limit, so shards differ in depth where keys differ in
weight, and a key with a third of all rows spreads over as many shards as it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstack.session import checkpoint_dir

SHARD_BYTES = 64 * 1024 * 1024
STEP_BITS = 12


def _prefix(address: Column, bits: Column) -> Column:
    """The first ``bits`` bits of a 64-bit address as a number; 0 for no bits."""
    return F.expr("0L") if isinstance(bits, int) and bits == 0 else F.call_function(
        "shiftrightunsigned", address, (F.lit(64) - bits).cast("int"))


def _split(rows: DataFrame, done: int, limit: int) -> tuple[DataFrame, DataFrame]:
    """The directory over the next bits of rows whose first ``done`` bits are one bucket.

    Returns ``cell, depth, prefix`` for each directory entry with a shard, and the cells
    that are still over the limit at the last bit.
    """
    bits = min(STEP_BITS, 64 - done)
    cells = rows.groupBy(_prefix(F.col("address"), F.lit(done + bits)).alias("cell")).agg(
        F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    depths = F.explode(F.sequence(F.lit(done + 1 if done else 0), F.lit(done + bits))).alias("depth")
    drop = F.lit(done + bits) - F.col("depth")
    sums = (cells.select("cell", "bytes", "rows", depths)
            .groupBy("depth", F.call_function("shiftrightunsigned", "cell", drop).alias("prefix"))
            .agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows")))
    fits = sums.where((F.col("bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == 64))
    parents = fits.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("_up"))
    leaves = fits.withColumn("_up", F.call_function("shiftrightunsigned", "prefix", F.lit(1))) \
        .join(parents, ["depth", "_up"], "left_anti")
    wide = F.call_function("shiftleft", F.lit(1).cast("long"), drop)
    first = F.call_function("shiftleft", "prefix", drop)
    directory = leaves.select(F.explode(F.sequence(first, first + wide - 1)).alias("cell"),
                              "depth", "prefix", "bytes", "rows")
    over = sums.where((F.col("depth") == done + bits) & (F.col("bytes") > limit)
                      & (F.col("rows") > 1) & (F.col("depth") < 64)).select(F.col("prefix").alias("cell"))
    return directory, over


def assign_shards(docs: DataFrame, key: str = "doc_id", text_column: str = "text",
                  limit: int = SHARD_BYTES) -> DataFrame:
    """``key, bytes, shard, shard_bytes, shard_rows`` for every row of ``docs``.

    ``shard`` is the shard's address prefix in binary, empty if one shard holds everything.
    ``bytes`` is the length of the text in UTF-8, 0 for null. No shard is over ``limit``
    unless a single row is. Null keys form one key; repeated rows spread like any others.
    The rows' addresses are checkpointed, so that a task run again gives the same shard.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(
        F.col(key), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("bytes"),
        F.call_function("shiftleft", F.hash(key).cast("long"), F.lit(32))
        .bitwiseOR(F.hash(F.monotonically_increasing_id()).cast("long").bitwiseAND(0xFFFFFFFF))
        .alias("address")).checkpoint()
    placed, done = [], 0
    while True:
        bits = min(STEP_BITS, 64 - done)
        directory, over = _split(rows, done, limit)
        over = over.checkpoint()
        located = rows.withColumn("cell", _prefix(F.col("address"), F.lit(done + bits)))
        placed.append(located.join(directory.withColumnsRenamed({"bytes": "shard_bytes", "rows": "shard_rows"}), "cell")
                      .select(key, "bytes", F.when(F.col("depth") == 0, "").otherwise(
                          F.lpad(F.conv(F.col("prefix").cast("string"), 10, 2), F.col("depth"), F.lit("0"))).alias("shard"),
                          "shard_bytes", "shard_rows"))
        if over.isEmpty():
            return reduce(DataFrame.unionAll, placed)
        rows = located.join(over, "cell", "left_semi").drop("cell").checkpoint()
        done += bits


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, at most 64 MiB of text each."""
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"))
