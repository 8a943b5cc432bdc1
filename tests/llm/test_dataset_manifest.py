"""Manifest and proofs against a plain Python version."""

import hashlib

from pyspark.sql import functions as F

from tansaku.llm import dataset_manifest
from tests.llm.cases import key, odd_documents


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in values))


def tree(nodes):
    """Root of ``nodes``, and what stands beside the path of each."""
    paths, own = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        for k, members in enumerate(own):
            run = nodes[k // 3 * 3:k // 3 * 3 + 3]
            for m in members:
                paths[m].append(("".join(run[:k % 3]), "".join(run[k % 3 + 1:])))
        nodes = [digest(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
        own = [sum(own[k:k + 3], []) for k in range(0, len(own), 3)]
    return nodes[0], paths


def proven(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf(*row)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for name in names:
        groups[name].sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees.append(tree([x for _, x in groups[name]]))
    root, above = tree([x for x, _ in trees])
    return root, [(doc, x, subroot, path + rest) for name, (subroot, paths), rest in zip(names, trees, above)
                  for (doc, x), path in zip(groups[name], paths)]


def test_manifest(spark):
    odd = odd_documents(spark).select("doc_id", F.when(F.col("doc_id") > 2, F.col("doc_id").cast("string")).alias("source"), "lang", "part", "text")
    # One source has most rows, and its tree takes several packs.
    docs = odd.union(spark.range(0, 8000, 3).select("id", F.lit("é"), F.lit(None), F.lit(""), F.lit("a\nb"))).withColumn("digest", F.lit(1))
    columns = ("doc_id", "source", "lang", "part", "text")
    made = dataset_manifest.manifest(docs.repartition(7), columns, keep=("digest",))
    root, want = proven([tuple(x)[:5] for x in docs.collect()])
    assert made.root == root
    found = dataset_manifest.proofs(made)
    got = [(x.doc_id, x.leaf, x.subroot, [tuple(s) for s in x.path]) for x in found.collect()]
    assert sorted(got, key=key) == sorted(want, key=key)
    assert found.where(dataset_manifest.folded_root("leaf", "path") != root).count() == 0
    assert found.where(dataset_manifest.folded_root(F.sha2("leaf", 256), "path") == root).count() == 0
    some = dataset_manifest.proofs(made, made.rows.where("doc_id between 2000 and 2010")).select("doc_id", "leaf", "subroot", "path").collect()
    assert sorted(((x.doc_id, x.leaf, x.subroot, [tuple(s) for s in x.path]) for x in some), key=key) == sorted(
        (x for x in want if x[0] is not None and 2000 <= x[0] <= 2010), key=key)
    # Equal tables have equal roots, however they are stored.
    assert dataset_manifest.manifest(docs.orderBy("text"), columns).root == root


def test_small_manifests(spark):
    docs = odd_documents(spark).withColumn("source", F.lit(None).cast("string"))
    columns = ("doc_id", "text")
    none = dataset_manifest.manifest(docs.where("false"), columns)
    assert none.root is None and dataset_manifest.proofs(none).count() == 0
    lone = dataset_manifest.manifest(docs.where("doc_id = 2"), columns)
    row = dataset_manifest.proofs(lone).first()
    assert lone.root == row.leaf == row.subroot and row.path == []
