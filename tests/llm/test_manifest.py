"""The manifest of a table against a tree built row by row."""

import hashlib

from pyspark.sql import functions as F

from emulsion.llm import row_manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root and, for each leaf, what stands before and after it in every run."""
    proofs, nodes, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = nodes[i // 3 * 3: i // 3 * 3 + 3]
            proofs[k].append(("".join(run[: i % 3]), "".join(run[i % 3 + 1:])))
            at[k] = i // 3
        nodes = [digest(*nodes[i: i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def test_proofs_equal_a_plain_tree(spark):
    rows = [(i, f"s{i % 3}" if i % 40 else None, f"é{i}\n" if i % 7 else None) for i in range(200)] + [(900, "alone", ""), (900, "", "x")]
    table = spark.createDataFrame(rows, "id long, grp string, item string").repartition(7)
    columns = ["id", "grp", "item"]
    received = F.struct("id", "grp", F.translate("item", "\n", "").alias("item"))
    found = {(r["leaf"]): r for r in row_manifest.prove_rows(table, "id", "grp", columns, received).collect()}
    assert len(found) == len(rows)

    def leaf(row):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    names = sorted({r[1] for r in rows}, key=lambda g: (g is not None, g or ""))
    groups = [sorted(r for r in rows if r[1] == name) if name is not None else sorted((r for r in rows if r[1] is None), key=lambda r: r[0]) for name in names]
    trees = [plain_tree([leaf(r) for r in group]) for group in groups]
    root, ends = plain_tree([t[0] for t in trees])
    for group, (subroot, proofs), end in zip(groups, trees, ends):
        for row, proof in zip(group, proofs):
            got = found[leaf(row)]
            assert (got["id"], got["subroot"], got["root"]) == (row[0], subroot, root)
            assert [(s["before"], s["after"]) for s in got["steps"]] == proof + end
            assert (got["folded_root"] == root) == ("\n" not in (row[2] or ""))


def test_manifest_of_odd_rows(odd_documents, no_documents):
    columns = ["doc_id", "text", "source"]
    rows = row_manifest.prove_rows(odd_documents, "doc_id", "source", columns).collect()
    assert len(rows) == 11 and all(r["folded_root"] == r["root"] for r in rows)
    assert row_manifest.prove_rows(no_documents, "doc_id", "source", columns).count() == 0
    one = row_manifest.prove_rows(odd_documents.where("doc_id = 1"), "doc_id", "source", columns).collect()[0]
    assert one["leaf"] == one["subroot"] == one["root"] and one["steps"] == []
