"""Tables of the lake and the ways jobs write them.

A :class:`Lake` is a root URI holding one folder per table. Writers:

* :func:`replace_partitions` - dynamic partition overwrite, so a rerun for one date
  replaces only that date's folders (staging, leaderboard, snapshot).
* :func:`append_absent_partitions` - writes only partition values not yet present, so a
  stopped run resumes without duplicates (price history, new crawls).
* :func:`overwrite_table` - replaces a whole table (dimensions, summary). The new copy is
  written to a fresh version folder and the old one is kept, so a job may read the
  current version while writing the next.

Folder listings use the Hadoop filesystem of the session, so the same code runs on a
local disk, HDFS or an object store.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slabstack.sources.schemas import TableContract

_VERSION = re.compile(r"^v=(\d+)$")
_BROADCAST_PARTITIONS = 100_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a top-level Hive partition column, read from folder names."""
    prefix = f"{column}="
    return [d[len(prefix):] for d in child_dirs(spark, path) if d.startswith(prefix)]


def nested_partition_values(spark: SparkSession, path: str, columns: list[str]) -> list[tuple[str, ...]]:
    """Value tuples of nested Hive partition folders, e.g. price_date=/ingestion_date=."""
    found: list[tuple[str, ...]] = [()]
    for column in columns:
        deeper = []
        for values in found:
            sub = "/".join(f"{c}={v}" for c, v in zip(columns, values))
            where = f"{path.rstrip('/')}/{sub}" if sub else path
            deeper.extend(values + (v,) for v in partition_values(spark, where, column))
        found = deeper
    return [v for v in found if v]


def _data_files(spark: SparkSession, path: str) -> list[str]:
    """Name and size of every data file in a folder and its sub-folders, sorted."""
    fs, folder = _fs(spark, path)
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        file = files.next()
        name = file.getPath().getName()
        if not name.startswith(("_", ".")):
            found.append(f"{name}:{file.getLen()}")
    return sorted(found)


def partition_contents(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """A name for what each partition folder holds now, by the value of ``column``.

    Every write makes files with new names, so the name changes whenever the partition is
    written again. Sub-folders count with their files.
    """
    found = {}
    for value in partition_values(spark, path, column):
        names = _data_files(spark, f"{path.rstrip('/')}/{column}={value}")
        found[value] = "files-" + sha256("\n".join(names).encode()).hexdigest()[:32]
    return found


@dataclass(frozen=True)
class Lake:
    """Root of the lake; each table lives in ``<root>/<zone>/<table>``."""

    root: str

    def path(self, contract: TableContract | str, zone: str = "") -> str:
        name = contract if isinstance(contract, str) else contract.name
        zone = zone or _ZONES.get(name, "analytics")
        return f"{self.root.rstrip('/')}/{zone}/{name}"


_ZONES = {
    "tcg_cards": "staging",
    "tcg_card_prices": "staging",
    "tcg_cards_quarantine": "staging",
    "ebay_listings": "staging",
    "ebay_listings_quarantine": "staging",
    "ebay_listings_screened": "processed",
    "card_master": "processed",
    "card_price_variant_master": "processed",
    "tcg_price_history": "processed",
    "weekly_top_tcg_cards": "processed",
    "failed_page_ledger": "ingestion",
}


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A partitioned table with its partition columns, or an empty frame if absent."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.option("basePath", path).schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def replace_partitions(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...],
                       covers: Iterable[tuple[str, ...]] = (), gather: bool = True) -> None:
    """Write ``df`` so that only the partitions it contains are replaced.

    ``covers`` names the partitions ``df`` was computed for. One of them that holds rows of an
    earlier run but has none in ``df`` is overwritten with no rows, so a corrected input leaves
    nothing stale behind.

    Rows are first brought together by partition, and large partitions are split, so the number
    of files follows the size of each partition and not the number of tasks. Rows read from a
    table with the same partitions lie together already; without ``gather`` they stay where
    they are, which saves a shuffle.
    """
    spark = df.sparkSession
    folders = ["/".join([path.rstrip("/"), *[f"{c}={v}" for c, v in zip(partition_by, values)]])
               for values in sorted(set(covers))]
    earlier = {folder: _data_files(spark, folder) for folder in folders if exists(spark, folder)}
    df = df.hint("rebalance", *partition_by) if gather else df
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
    # new files have new names, so a folder that still holds the same ones got no rows
    for folder, files in earlier.items():
        if _data_files(spark, folder) == files:
            kept = StructType([f for f in df.schema if f.name not in partition_by])
            spark.createDataFrame([], kept).write.mode("overwrite").parquet(folder)


def append_absent_partitions(spark: SparkSession, df: DataFrame, path: str,
                             partition_by: list[str] | tuple[str, ...], gather: bool = True) -> list[tuple[str, ...]]:
    """Append only the partitions of ``df`` whose values are not yet on disk.

    Returns the partition value tuples that were skipped; see :func:`replace_partitions` for ``gather``. New partitions are staged aside and
    moved into place whole when the job commits, so a crash leaves no half partition that a
    later run would take for complete.
    """
    present = set(nested_partition_values(spark, path, list(partition_by)))
    if present:
        keys = spark.createDataFrame(sorted(present), [f"_p{i}" for i in range(len(partition_by))])
        cond = [F.date_format(df[c], "yyyy-MM-dd") == keys[f"_p{i}"]
                if dict(df.dtypes)[c] == "date" else df[c].cast("string") == keys[f"_p{i}"]
                for i, c in enumerate(partition_by)]
        # one row per partition folder already written; broadcast while that list is small
        keys = F.broadcast(keys) if len(present) <= _BROADCAST_PARTITIONS else keys
        df = df.join(keys, cond, "left_anti")
    replace_partitions(df, path, partition_by, gather=gather)
    return sorted(present)


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(m.group(1)) for d in child_dirs(spark, path) if (m := _VERSION.match(d)))


def current_version(spark: SparkSession, path: str) -> str | None:
    """The newest version folder whose write committed (it holds ``_SUCCESS``)."""
    for number in reversed(_versions(spark, path)):
        folder = f"{path.rstrip('/')}/v={number:06d}"
        if exists(spark, f"{folder}/_SUCCESS"):
            return folder
    return None


def next_version(spark: SparkSession, path: str) -> str:
    """The folder that the next version of a table will be written to."""
    versions = _versions(spark, path)
    return f"{path.rstrip('/')}/v={(versions[-1] + 1 if versions else 1):06d}"


def overwrite_table(spark: SparkSession, df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of an unpartitioned table and return its folder.

    A version left half-written by a crash is skipped by readers and never reused.
    """
    target = next_version(spark, path)
    df.write.mode("errorifexists").parquet(target)
    return target


def read_versioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current version of a table written by :func:`overwrite_table`."""
    current = current_version(spark, path)
    if current is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(current)


def write_json_lines(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...]) -> None:
    """Land rows as JSON Lines, replacing only the partitions present in ``df``.

    Null fields are written as explicit ``null`` so a null list stays distinct from an
    empty one, and timestamps keep their microseconds.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .partitionBy(*partition_by).json(path))


# Tables exposed to SQL by register_views, with how each is stored.
VIEWS = {
    "weekly_top_tcg_cards": "partitioned",
    "ebay_market_snapshot": "partitioned",
    "card_master": "versioned",
    "tcg_price_history": "partitioned",
    "ebay_card_market_summary": "versioned",
}


def register_views(spark: SparkSession, lake: Lake, contracts: dict[str, TableContract]) -> list[str]:
    """Expose the lake's serving tables as temporary views; returns the names registered.

    ``contracts`` maps table names to their contracts (for the read schema). Tables not
    written yet are skipped.
    """
    done = []
    for name, kind in VIEWS.items():
        contract = contracts.get(name)
        path = lake.path(name)
        if contract is None or not exists(spark, path):
            continue
        df = read_versioned(spark, path, contract.schema) if kind == "versioned" \
            else read_table(spark, path, contract.schema)
        df.createOrReplaceTempView(name)
        done.append(name)
    return done
