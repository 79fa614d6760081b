"""The manifest against a tree built row by row."""

import hashlib
import os
import zlib

import pyarrow.parquet as pq

from turnstile.llm import manifests


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [row[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root, and the digests left and right of every leaf's ancestors."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                for i in below[at]:
                    paths[i].append(("".join(nodes[run[0] : at]), "".join(nodes[at + 1 : run[-1] + 1])))
        below = [[i for at in run for i in below[at]] for run in runs]
        nodes = [digest(*nodes[run[0] : run[-1] + 1]) for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        groups.setdefault(r["source"], []).append(r)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = [tree([leaf(r) for r in groups[n]]) for n in names]
    root, tops = tree([t[0] for t in trees])
    for name, (subroot, paths), top in zip(names, trees, tops, strict=True):
        for r, path in zip(groups[name], paths, strict=True):
            altered = zlib.crc32(str(r["doc_id"]).encode()) % 2 == 0 and r["text"] is not None
            node = leaf({**r, "text": r["text"].replace("\n", "")} if altered else r)
            for left, right in path + top:
                node = digest(left, node, right)
            proof = digest(*[left + right for left, right in path + top])
            yield r["doc_id"], leaf(r), subroot, root, proof, node, node == root


def test_proofs_of_all_documents(spark, odd_dir):
    rows = pq.read_table(os.path.join(odd_dir, "documents.parquet")).to_pylist()
    got = [tuple(r) for r in manifests.document_proofs(spark, odd_dir).collect()]
    assert sorted(got) == sorted(expected(rows))
    assert {r[-1] for r in got} == {True, False}


def test_windows_cut_inside_a_group(spark, monkeypatch):
    monkeypatch.setattr(manifests, "STRETCH", 9)
    leaves = [digest(str(i)) for i in range(100)]
    df = spark.createDataFrame([(i, "s", x) for i, x in enumerate(leaves)], "doc_id long, source string, leaf string")
    got = {r["leaf"]: r for r in manifests.prove_rows(df.repartition(5), "source", "doc_id", "leaf").collect()}
    root, paths = tree(leaves)
    assert {r["root"] for r in got.values()} == {r["subroot"] for r in got.values()} == {root}
    assert [[tuple(s) for s in got[x]["path"]] for x in leaves] == paths
