"""The manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from slabstack.llm import merkle


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(digests, fanout):
    """The root, and for each leaf the siblings before and after it at each level."""
    steps, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(k, min(k + fanout, len(digests))) for k in range(0, len(digests), fanout)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    steps[leaf].append(("".join(digests[n] for n in run if n < node), "".join(digests[n] for n in run if n > node)))
        below = [[leaf for node in run for leaf in below[node]] for run in runs]
        digests = [_sha(*[digests[n] for n in run]) for run in runs]
    return digests[0], steps


@pytest.mark.parametrize("fanout", [2, 3])
def test_proofs_equal_a_plain_tree_and_show_changes(spark, tmp_path, fanout):
    rows = [(i, "de" if i % 3 else "en", f"é{i}", i) for i in range(23)] + [(5, "de", "é5", 5), (99, None, None, None), (98, "", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, size long").withColumn("steps", F.lit("kept out"))
    digest = merkle.row_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    leaves = docs.withColumn("digest", digest).withColumn(
        "received", F.when(F.col("doc_id") % 7 == 0, F.sha2(F.lit("changed"), 256)).otherwise(F.col("digest")))
    got = merkle.prove(leaves, "lang", ["doc_id"], str(tmp_path / "manifest"), fanout)
    got = got.withColumn("same", merkle.folded(F.col("received"), F.col("steps")) == F.col("root"))

    def leaf(row):
        return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])
    groups = [[r for r in sorted(rows, key=lambda r: r[0]) if r[1] == lang] for lang in (None, "", "de", "en")]
    trees = [_tree([leaf(r) for r in group], fanout) for group in groups]
    root, upper = _tree([subroot for subroot, _ in trees], fanout)
    want = [(r[0], r[3], leaf(r), subroot, root, steps + above, r[0] % 7 != 0)
            for group, (subroot, lower), above in zip(groups, trees, upper) for r, steps in zip(group, lower)]
    found = [(r.doc_id, r["size"], r.digest, r.subroot, r.root, [tuple(s) for s in r.steps], r.same) for r in got.collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_no_rows_and_a_single_row(spark, tmp_path):
    one = spark.createDataFrame([(1, "en")], "doc_id long, lang string").withColumn("digest", merkle.row_digest(F.col("doc_id")))
    assert merkle.prove(one.limit(0), "lang", ["doc_id"], str(tmp_path / "none")).count() == 0
    row = merkle.prove(one, "lang", ["doc_id"], str(tmp_path / "one")).first()
    assert row.digest == row.subroot == row.root == _sha("1:1") and row.steps == []
