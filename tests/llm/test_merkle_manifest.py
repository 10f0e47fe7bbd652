"""The manifest against a tree built in plain Python, on invented rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from monthwise.llm import merkle_manifest as mm

SHAPE = "source string, doc_id long, text string, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and for each the digests to its left and right on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i // 3 * 3
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 3])))
        at = [i // 3 for i in at]
        nodes = [sha("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for source, doc, text, _ in rows:
        groups.setdefault(source, []).append((-(1 << 63) if doc is None else doc, leaf(doc, source, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    parts = {name: tree([digest for _, digest in sorted(groups[name])]) for name in names}
    root, above = tree([parts[name][0] for name in names])
    return sorted(
        (digest, parts[name][0], root, tuple(parts[name][1][i] + above[k]))
        for k, name in enumerate(names)
        for i, (_, digest) in enumerate(sorted(groups[name]))
    )


def proofs(spark, rows, **options):
    docs = spark.createDataFrame(rows, SHAPE)
    return mm.with_proofs(docs.withColumn("leaf", mm.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))), **options)


@pytest.mark.parametrize("step_levels", [2, 6])
def test_same_tree_as_plain_python(spark, step_levels):
    pick = random.Random(4)
    ids = pick.sample(range(-4000, 4000), 150) + [1 << 62, -(1 << 63) + 5, (1 << 63) - 1]
    rows = [(pick.choice(["b", "é", "Z", None, "", "a"]), i, f"tëxt {i}", "taken name") for i in ids]
    rows += [("alone", 7, None, None), ("b", None, "no id", None), ("b", None, None, None), *rows[:4], ("b", ids[5], "other text", None)]
    assert_equal(spark, rows, step_levels=step_levels)


def assert_equal(spark, rows, **options):
    found = proofs(spark, rows, **options)
    assert found.columns == ["source", "doc_id", "text", "leaf", "subroot", "root", "path"]
    got = found.withColumn("again", mm.folded(F.col("leaf"), F.col("path"))).withColumn("sum", mm.proof_digest(F.col("path"))).collect()
    assert all(r.again == r.root for r in got)
    assert all(r.sum == sha("".join(a + b for a, b in r.path)) for r in got)
    assert sorted((r.leaf, r.subroot, r.root, tuple(map(tuple, r.path))) for r in got) == expected(rows)


def test_one_id_for_most_rows(spark):
    assert_equal(spark, [("s", 1 if i % 3 else i, f"t{i % 50}", None) for i in range(2000)])


def test_a_changed_row_does_not_fold_to_the_root(spark):
    rows = proofs(spark, [("s", i, f"line {i}", None) for i in range(30)])
    changed = mm.row_digest(F.col("doc_id"), F.col("source"), F.concat("text", F.lit("!")))
    assert rows.where(mm.folded(changed, F.col("path")) == F.col("root")).isEmpty()


def test_empty_table(spark):
    assert proofs(spark, []).collect() == []
