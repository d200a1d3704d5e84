"""Exact and near duplicates against plain computations."""

import hashlib
import random
import re

import duckdb
import pytest

from emulsion.llm import exact_dedup, jobs, near_dedup

LETTERS_LOWER = {c: c + 32 for c in range(65, 91)}


def test_exact_copies_match_sql(spark, root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{root}/documents.parquet'")
    expected = set(con.sql(jobs.EXACT_COPIES_SQL).fetchall())
    assert {tuple(r) for r in jobs.exact_copies(spark, root).collect()} == expected


@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_exact_copies_of_odd_rows(odd_documents, bits):
    rows = exact_dedup.find_copies(odd_documents, bits).collect()
    assert len(rows) == 11
    by_id = {r["doc_id"]: r for r in rows}
    assert (by_id[1]["keep_id"], by_id[1]["kept"]) == (1, True)  # the capital letter makes another text
    assert {by_id[i]["keep_id"] for i in (3, 4, 5)} == {5} and by_id[3]["group_size"] == 3
    assert by_id[9]["group_size"] == 2 and by_id[9]["kept"]
    assert by_id[4]["text_sha256"] == hashlib.sha256(b"").hexdigest()
    kept = exact_dedup.drop_copies(odd_documents, bits)
    assert kept.columns == odd_documents.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 5, 6, 7, 8, 9]


def shingle_set(text, n):
    words = [w.decode().translate(LETTERS_LOWER) for w in (text or "").encode().split()]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def brute_components(texts, n, percent):
    sets = {i: shingle_set(t, n) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in texts}


def test_near_copies_match_brute_force(spark):
    """A dense group around one text, whose members are often less alike than 0.8, a chain and loners."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(900)}" for _ in range(120)]
    texts = {}
    for i in range(150):
        words = list(base)
        for _ in range(rng.randrange(14)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10_000)}"
        texts[i] = " ".join(words)
    for i in range(12):
        texts[200 + i] = " ".join(f"c{k}" for k in range(6 * i, 6 * i + 100))
    for i in range(60):
        texts[300 + i] = " ".join(f"w{rng.randrange(900)}" for _ in range(rng.randrange(1, 50)))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_dedup.near_copies(docs, 2).collect()}
    assert got == brute_components(texts, 2, 80)


def test_near_copies_of_odd_rows(odd_documents, no_documents):
    rows = near_dedup.near_copies(odd_documents, 5).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == 11
    assert found[2]["component_id"] == 1 and found[7]["component_id"] == 6 and found[9]["component_id"] == 8
    assert all(found[i]["kept"] and found[i]["n_shingles"] == 0 for i in (3, 4, 5))
    kept = near_dedup.drop_near_copies(odd_documents)
    assert kept.columns == odd_documents.columns and {r["doc_id"] for r in kept.collect()} == {1, 3, 4, 5, 6, 8, None}
    assert near_dedup.near_copies(no_documents).count() == 0
    assert exact_dedup.find_copies(no_documents).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    labels = {r["id"]: r["component"] for r in near_dedup.components(links).collect()}
    assert labels == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_links_of_a_large_cluster_are_followed_once(spark, monkeypatch):
    """Later rounds see only links between what is still apart, not those within a cluster again."""
    written, plain = [], near_dedup.stored
    monkeypatch.setattr(near_dedup, "stored", lambda df, name: written.append((name, plain(df, name))) or written[-1][1])
    rng = random.Random(3)
    pairs = [(i, rng.randrange(i)) for i in range(1, 400)] + [(rng.randrange(400), rng.randrange(400)) for _ in range(2000)] + [(900, 900)]
    found = near_dedup.components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {**{i: 0 for i in range(400)}, 900: 900}
    assert sum(df.count() for name, df in written if name.startswith("links")) < len(pairs) / 10


def test_cross_links_compare_all_blocks(spark):
    """Groups cut into small blocks give the same components as one block."""
    sets = [(i, near_dedup.shingles(" ".join(f"t{k}" for k in range(i % 7 * 40, i % 7 * 40 + 30 + i // 7)), 2).tobytes()) for i in range(40)]
    placed = spark.createDataFrame([(1, i, i) for i in range(40)], "band long, node long, component long")
    table = spark.createDataFrame(sets, "node long, set binary")
    near_dedup.ship_package(spark)
    labels = [{r["id"]: r["component"] for r in near_dedup.components(near_dedup._cross_links(placed, table, 80, *cell)).collect()}
              for cell in ((4,), (1000,), (1000, 2000))]
    assert labels[0] == labels[1] == labels[2] and re.match("0", str(min(labels[0].values())))


def test_rows_that_share_an_id_are_judged_by_their_texts(spark):
    """Invented texts: only the copy goes, not the other text with its id."""
    text = " ".join(f"w{i}" for i in range(60))
    rows = [("a", text), ("b", text + " more"), ("b", "a text of its own that nobody else has"), ("c", "something else again")]
    for repeat in (1, 3):
        docs = spark.createDataFrame(rows * repeat, "doc_id string, text string")
        kept = near_dedup.drop_near_copies(docs).collect()
        assert sorted(map(tuple, kept)) == sorted((rows[:1] + rows[2:]) * repeat)
