"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors are sorted by the grid cells of their leading principal coordinates, so near
vectors mostly stand near each other. The sorted sequence is cut into blocks. Two blocks are
joined only if their bounding boxes come within the distance that the similarity allows,
and the join of two blocks halves them again and again, skipping halves too far apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slabstack.operators.components import connected_components
from slabstack.session import run_folder

SIMILARITY = 0.98
LEADING = 4
BLOCK = 1024
TILE = 128
#: About so many vectors are sampled for the principal directions, which only set the order.
SAMPLE = 5_000


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, whatever their magnitude."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True))


def principal_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector, its leading principal directions as columns."""
    share = min(1_000_000, SAMPLE * 1_000_000 // max(1, vectors.count()) + 1)
    sample: dict[int, list] = {}
    for row in vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).select("embedding").collect():
        sample.setdefault(len(row["embedding"]), []).append(row["embedding"])
    axes = {}
    for size, rows in sample.items():
        points = unit(np.array(rows, float))
        axes[size] = np.linalg.svd(points - points.mean(0), full_matrices=False)[2][:LEADING].T
    return axes


def _coordinates(points: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    size = points.shape[1]
    return points @ (axes[size] if size in axes else np.eye(size, min(size, LEADING)))


def _far(a: np.ndarray, b: np.ndarray, reach: float) -> bool:
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gap @ gap) > reach * reach


def join_blocks(a: np.ndarray, b: np.ndarray, pa_: np.ndarray, pb: np.ndarray, same: bool,
                similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows of ``a`` and ``b`` at least so similar; within one block, each pair once."""
    reach = np.sqrt(2 - 2 * similarity) + 1e-9
    found, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, m = todo.pop()
        if i >= j or k >= m or same and m <= i + 1 or _far(pa_[i:j], pb[k:m], reach):
            continue
        if j - i > TILE or m - k > TILE:
            if j - i >= m - k:
                todo += [(i, (i + j) // 2, k, m), ((i + j) // 2, j, k, m)]
            else:
                todo += [(i, j, k, (k + m) // 2), (i, j, (k + m) // 2, m)]
            continue
        x, y = np.nonzero(a[i:j] @ b[k:m].T >= similarity)
        x, y = x + i, y + k
        found.append((x[x < y], y[x < y]) if same else (x, y))
    if not found:
        return np.empty(0, int), np.empty(0, int)
    return tuple(map(np.concatenate, zip(*found)))


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    Rows of one non-null ``label`` link when the cosine of their ``embedding`` is at least
    ``similarity``. A vector that is null, empty or zero or holds null or non-finite
    components links with nothing, nor do vectors of different lengths. ``kept`` marks the
    smallest id of each component. Equal vectors are compared once; repeated rows stay.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<float>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0))
    distinct = usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count_distinct("vec_id").alias("copies"))
    axes = principal_directions(usable)
    reach = float(np.sqrt(2 - 2 * similarity))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [np.floor(_coordinates(unit(np.array([v], float)), axes)[0] / reach).astype(int).tolist()
                     for v in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))],
                                             ["label", "embedding", "first", "copies", "cell"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None

        def block() -> pa.RecordBatch:
            points = np.array([r["embedding"] for r in held], "f4")
            near = _coordinates(unit(points.astype(float)), axes)
            low, high = near.min(0), near.max(0)
            return pa.RecordBatch.from_pylist([{
                "block": held[0]["first"], "label": key[0], "size": key[1], "low": low.tolist(), "high": high.tolist(),
                "ids": np.array([r["first"] for r in held], "i8").tobytes(),
                "copies": np.array([r["copies"] for r in held], "i8").tobytes(), "points": points.tobytes()}],
                pa.schema([("block", pa.int64()), ("label", pa.int64()), ("size", pa.int32()), ("low", pa.list_(pa.float64())),
                           ("high", pa.list_(pa.float64())), ("ids", pa.binary()), ("copies", pa.binary()), ("points", pa.binary())]))
        for batch in batches:
            for row in batch.to_pylist():
                own = row["label"], len(row["embedding"])
                if held and (own != key or len(held) == BLOCK):
                    yield block()
                    held = []
                key = own
                held.append(row)
        if held:
            yield block()

    folder = run_folder(spark, "vector-blocks")
    ordered = distinct.mapInArrow(place, "label long, embedding array<float>, first long, copies long, cell array<int>") \
        .withColumn("size", F.size("embedding"))
    keys = ["label", "size", "cell", "first"]
    (ordered.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("size")
     .mapInArrow(cut, "block long, label long, size int, low array<double>, high array<double>, ids binary, copies binary, points binary")
     .write.parquet(folder))
    blocks = spark.read.parquet(folder)

    def cells(margin: int):
        return F.explode(F.sequence(F.floor(F.col("low")[0] / reach) - margin, F.floor(F.col("high")[0] / reach) + margin)).alias("cell")
    left = blocks.select("label", "size", F.col("block").alias("a"), F.col("low").alias("low_a"), F.col("high").alias("high_a"), cells(0))
    right = blocks.select("label", "size", F.col("block").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"), cells(1))
    gaps = F.zip_with(F.zip_with("low_a", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high_a", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gaps, F.lit(0.0), lambda total, x: total + x * x)
    pairs = (left.join(right, ["label", "size", "cell"]).where(apart <= reach * reach + 1e-9)
             .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())

    def compare(table: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        ids_a, ids_b = (np.frombuffer(row[f"ids_{s}"], "i8") for s in "ab")
        copies_a, copies_b = (np.frombuffer(row[f"copies_{s}"], "i8") for s in "ab")
        a, b = (unit(np.frombuffer(row[f"points_{s}"], "f4").reshape(-1, row["size"]).astype(float)) for s in "ab")
        same = row["a"] == row["b"]
        x, y = join_blocks(a, b, _coordinates(a, axes), _coordinates(b, axes), same, similarity)
        ids = ids_a if same else np.concatenate((ids_a, ids_b))
        y_ = y if same else y + len(a)
        links = np.bincount(x, copies_b[y], len(ids)) + np.bincount(y_, copies_a[x], len(ids))
        label = np.arange(len(ids))
        while len(x) and not (label[x] == label[y_]).all():
            least = np.minimum(label[x], label[y_])
            np.minimum.at(label, x, least)
            np.minimum.at(label, y_, least)
        linked = np.flatnonzero(links)
        return pa.table({"id": ids[linked], "other": ids[label[linked]], "links": links[linked].astype("i8")})

    side = {s: blocks.select(F.col("block").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("ids", "copies", "points")), *(["size"] * (s == "a")))
            for s in "ab"}
    links = (pairs.join(side["a"], "a").join(side["b"], "b").groupBy("a", "b")
             .applyInArrow(compare, "id long, other long, links long").checkpoint())
    components = connected_components(links, "id", "other")
    totals = links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links"))
    known = (distinct.join(totals, "first", "left").join(components.withColumnRenamed("node", "first"), "first", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first").alias("component_id")))
    found = usable.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
                         & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False)))) \
        .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.unionAll(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_vector_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and component of every embedding at a cosine of 0.98."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
