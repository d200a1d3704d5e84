"""Encoding, token counts, personal data, mixing and chat formatting."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emulsion.llm import bpe, disclosure, perspectives, source_mix, token_counts


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_encoding_equals_the_library_on_random_texts():
    path = tokenizer("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as fh:
        vocabulary = bpe.Vocabulary(fh.read())
    library, rng = Tokenizer.from_file(path), random.Random(2)
    alphabets = ["aab \n!é中1'<|>", "abehtinosr", ["a", " ", "\n", "\t", " b", "'s", "\xa0", "\x1c", "1", " \n", "<|endoftext|>"]]
    texts = ["", "a" * 3000, " " * 99 + "x", "🎉🎉 ‍"]
    texts += ["".join(rng.choice(a) for _ in range(rng.randrange(1, 40))) for a in alphabets for _ in range(3000)]
    for text in texts:
        ids = b"".join(i.to_bytes(4, "little") for i in library.encode(text, add_special_tokens=False).ids)
        assert vocabulary.encode(text) == ids and vocabulary.decode(ids) == text


def test_round_trip_of_odd_rows(odd_documents, no_documents):
    path = tokenizer("byte_bpe_50k.json")
    rows = bpe.decode_documents(bpe.encode_documents(odd_documents, path), path).collect()
    texts = sorted((r["doc_id"] or 0, r["text"] or "") for r in odd_documents.collect())
    assert sorted((r["doc_id"] or 0, r["text"]) for r in rows) == texts
    assert bpe.encode_documents(no_documents, path).count() == 0


@pytest.mark.parametrize("rule", ["first", "last"])
def test_line_tokens_add_up(odd_documents, rule):
    path = tokenizer("byte_bpe_50k.tiktoken")
    lines = token_counts.count_line_tokens(odd_documents.where("doc_id <> 9"), path, rule)
    totals = {r[0]: r[1] for r in lines.groupBy("doc_id").agg(F.sum("n_tokens")).collect()}
    whole = {r["doc_id"]: r["n_tokens"] for r in bpe.encode_documents(odd_documents.where("doc_id <> 9"), tokenizer("byte_bpe_50k.json")).collect()}
    assert totals == whole


def test_line_tokens_equal_the_library_on_each_token(spark, no_documents):
    """Every token of the library is given to the line its first or last character is in."""
    library, rng = Tokenizer.from_file(tokenizer("byte_bpe_50k.json")), random.Random(3)
    texts = ["".join(rng.choice(["a", " the", "\n", "\n\n", " ", "é", "🎉", "\t", "x1"]) for _ in range(rng.randrange(60))) for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = tokenizer("byte_bpe_50k.tiktoken")
    for rule, side in (("first", 0), ("last", 1)):
        got = {(r["doc_id"], r["line"]): (r["n_chars"], r["n_tokens"]) for r in token_counts.count_line_tokens(docs, path, rule).collect()}
        for i, text in enumerate(texts):
            lines = text.splitlines(keepends=True) if text else [""]
            lines += [""] if text.endswith("\n") else []
            counts = [0] * len(lines)
            for start, end in library.encode(text, add_special_tokens=False).offsets:
                if text[start:end].isascii():  # of a token inside a character the library only names the character
                    counts[text.count("\n", 0, (start, end - 1)[side])] += 1
            if text.isascii():
                assert [got[i, k] for k in range(len(lines))] == [(len(line), n) for line, n in zip(lines, counts)], text
    assert token_counts.count_line_tokens(no_documents, path).count() == 0


def test_long_runs_of_blanks_keep_their_tokens(monkeypatch):
    with open(tokenizer("byte_bpe_50k.tiktoken"), "rb") as fh:
        counter = token_counts._Counter(fh.read())
    rng = random.Random(9)
    texts = ["".join(rng.choice([" ", "\n", "\xa0", "\x1c", "a", "b!"]) * rng.randrange(1, 9) for _ in range(12)) for _ in range(500)]
    plain = [counter.encode_text(t) for t in texts]
    assert len(counter.encode("x" + " " * 2_000_000 + "x\n")) > 2
    monkeypatch.setattr(token_counts, "LONG_BLANKS", 3)
    assert [counter.encode(t) for t in texts] == plain


def test_a_crossing_token_follows_the_rule(spark):
    path = tokenizer("byte_bpe_50k.tiktoken")
    rows = spark.createDataFrame([(1, "é the", " cat")], "id long, a string, b string")
    for rule, expected in (("first", [3, 0]), ("last", [2, 1])):  # " cat" is one token that starts with the separator
        got = token_counts.count_field_tokens(rows.withColumn("b", F.lit("cat")), "id", ["a", "b"], path, " ", rule)
        assert [r["n_tokens"] for r in got.orderBy("field").collect()] == expected


# invented contact data for the test
CONTACTS = ["mail a.b@c-d.example.org, or x@y", "4111 1111 1111 1111 and 4111 1111 1111 1112", "+1 (803) 555-4519.", "10.0.0.256 1.2.3.4.5.6.7.8",
            "a@b.c_x@d.e %@a.b", "+" * 50 + "1 2", "é 8.8.8.8", "9" * 5000, "a" * 5000 + "@" + "b." * 3000, ""]
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        odd, even = digits[-1::-2], digits[-2::-2]
        luhn = (sum(map(int, odd)) + sum(sum(divmod(2 * int(c), 10)) for c in even)) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in value.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    found = [(m.start(), k, kind, m.end()) for k, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if valid(kind, m.group())]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_base_spans_equal_plain_patterns(spark):
    rng = random.Random(4)
    texts = CONTACTS + ["".join(rng.choice("ab1.2@+-_ ()0") for _ in range(40)) for _ in range(3000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in rows.select("text", disclosure.base_spans(F.col("text")).alias("base")).select("text", disclosure.span_list("base").alias("s")).collect():
        assert row["s"] == plain_spans(row["text"]), row["text"][:80]


def test_a_revealing_nickname_is_hidden(spark, odd_documents):
    """An invented nickname that only ever stands near one address is removed everywhere."""
    places = ["north", "south", "east", "west", "inner", "outer", "upper", "lower"]
    rows = [(i, f"the {p} office of Zorblax {p}ern branch is at zb@example.org today") for i, p in enumerate(places)]
    rows += [(100 + i, "the office is at the branch today " * 5) for i in range(60)] + [(500, "Zorblax alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    terms = disclosure.disclosing_terms(docs)
    assert {r["term"] for r in terms.collect()} == {"zorblax"}
    found = {r["doc_id"]: r["text"] for r in disclosure.find_personal_data(docs, terms).collect()}
    assert "orblax" not in "".join(found.values()) and "[EMAIL]" in found[0] and found[100] == rows[8][1]
    odd = disclosure.find_personal_data(odd_documents, disclosure.disclosing_terms(odd_documents))
    assert odd.count() == 11 and odd.where("size(spans) > 0").count() == 0


def test_revealing_terms_of_a_corpus_stand_beside_their_entity(spark, root):
    """Counted in plain Python: a third or more of a term's places are beside the entity it reveals,
    and they are hidden there."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    terms = disclosure.disclosing_terms(docs)
    found = {r["doc_id"]: r for r in disclosure.find_personal_data(docs, terms).collect()}
    rows = terms.collect()
    assert len(rows) > 20
    for row in rows:
        word, value = re.compile(rf"(?<![^\W\d_]){row['term']}(?![^\W\d_])", re.I), row["entity"].split(":", 1)[1]
        places = [(i, m.start()) for i, text in texts.items() for m in word.finditer(text)]
        near = [(i, at) for i, at in places if value in texts[i][max(0, at - 90 - len(value)): at + 90 + len(value) + len(row["term"])].lower()]
        assert 3 * len(near) >= len(places) > 0, row
        for i, at in near:
            assert any(s["start"] <= at < s["end"] for s in found[i]["spans"]), row


def test_lists_of_numbers_are_read_in_linear_time(spark):
    """Made-up numbers: a run that is no card, and a list of many cards and addresses."""
    rng = random.Random(8)
    run = " ".join(str(rng.randrange(10 ** 6)) for _ in range(150_000))
    listed = ", ".join(f"4111 1111 1111 1111 10.0.0.{rng.randrange(256)}" for _ in range(25_000))
    rows = spark.createDataFrame([(run,), (listed,)], "text string")
    counts = [r[0] for r in rows.select(disclosure.base_spans(F.col("text")).alias("base")).select(F.size("base")).collect()]
    assert counts == [0, 25_000]  # a card's last digits and the address after it are one run of digits


def test_copies_neither_add_nor_remove_a_revealing_term(spark):
    """Invented offices: one passage is repeated, in equal texts and quoted in different ones."""
    places = ["north", "south", "east", "west", "inner", "outer", "upper", "lower"]
    passage = "the {0} office of Zorblax {0}ern branch in the quiet old town by the river side where many people live and work is at zb@example.org today"
    rows = [passage.format(p) for p in places] + ["the office is at the branch today " * 5] * 60
    # stands near the address in three settings and elsewhere in many
    rows += [f"{p} Quandle {p}ish zb@example.org" for p in places[:3]] + [f"{a} Quandle {b}" for a in places for b in places]

    def found(texts):
        terms = disclosure.disclosing_terms(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), reach=160)
        return {r["term"] for r in terms.collect()}

    assert found(rows) == {"zorblax"}
    for copied in (rows[0], rows[68]):
        assert found(rows + [copied] * 300) == {"zorblax"}
        assert found(rows + [copied + " ." * i for i in range(1, 300)]) == {"zorblax"}


def test_mix_reaches_targets(spark, odd_documents, no_documents):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(1, 200), "hot" if i % 3 else f"s{i % 5}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = source_mix.mix_sources(docs, source_mix.cyclic_weights(docs)).withColumn("taken", F.col("copies") * F.col("size"))
    for row in mix.groupBy("source").agg(F.first("target").alias("t"), F.sum("taken").alias("taken"), F.max("copies").alias("most")).collect():
        assert abs(row["taken"] - row["t"]) <= 200 and row["most"] <= 2
    again = source_mix.mix_sources(docs.repartition(7), source_mix.cyclic_weights(docs))
    assert {(r["doc_id"], r["copies"]) for r in again.collect()} == {(r["doc_id"], r["copies"]) for r in mix.collect()}
    weights = source_mix.cyclic_weights(odd_documents)
    assert source_mix.mix_sources(odd_documents, weights).count() == 11
    assert source_mix.take_mix(odd_documents, weights).columns == odd_documents.columns
    assert source_mix.mix_sources(no_documents, source_mix.cyclic_weights(no_documents)).count() == 0


def test_rows_without_an_id_spread_over_the_blocks(spark):
    """A third of the rows has no id and another third shares one; no meeting holds more than a few blocks' rows."""
    rng = random.Random(2)
    rows = [((None, 7, i)[i % 3], rng.randrange(1, 50), 20.0) for i in range(30_000)]
    docs = spark.createDataFrame([(i, "w " * n, "a") for i, n, _ in rows] + [(5, "w " * 100_000, "b")], "doc_id long, text string, source string")
    mixes = [source_mix.mix_sources(d, source_mix.cyclic_weights(d)).where("source = 'a'") for d in (docs, docs.repartition(5))]
    found = [sorted(((r["doc_id"] or -1, r["size"], r["copies"]) for r in m.collect())) for m in mixes]
    assert found[0] == found[1] and len(found[0]) == 30_000
    assert abs(sum(size * copies for _, size, copies in found[0]) - mixes[0].first()["target"]) <= 50
    units = docs.where("source = 'a'").selectExpr("source", "struct(doc_id, monotonically_increasing_id() AS i) AS doc_id", "50L AS size", "20D AS mass")
    assert source_mix._round(units, 1).groupBy("up").count().count() == 2


def test_water_filling(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, size long")
    weights = spark.createDataFrame([("a", 5.0), ("b", 2.0), (None, 1.0)], "source string, weight double")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(sizes, weights, 1.5, 2.0).collect()}
    assert got == pytest.approx({"a": 20.0, "b": 2 * 295 / 3, None: 295 / 3})


def test_every_participant_gets_a_perspective(spark):
    # invented chat turns
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 2, "bob", None), (1, None, None, "late"), (2, 0, "system", "alone"),
             *[(3, i, "ann" if i % 2 else "bob", str(i)) for i in range(1200)]]
    got = perspectives.render_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), part_turns=500)
    rows = {(r["conv_id"], r["perspective"], r["part"]): r for r in got.collect()}
    ann = rows[1, "ann", 0]
    assert ann["text"] == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\n<|im_end|>\n"
    assert [ann["text"][m["start"]:m["end"]] for m in ann["masks"]] == ["Hi<|im_end|>"]
    assert {k[1] for k in rows if k[0] == 1} == {"ann", "bob", "unknown"} and not any(k[0] == 2 for k in rows)
    assert sum(r["n_messages"] for k, r in rows.items() if k[:2] == (3, "ann")) == 1200
    assert sum(len(r["masks"]) for k, r in rows.items() if k[:2] == (3, "ann")) == 600


def plain_perspectives(turns, size):
    """Each dialogue as text, by reading its lines one after another."""
    chats, out = {}, []
    for n, (conv, turn, role, text) in enumerate(turns):
        line = (turn is None, turn or 0, role or "unknown", text or "")
        chat = chats.setdefault((conv, n if conv is None else None), [])
        if turn is None or conv is None or line not in chat:
            chat.append(line)
    for (conv, _), chat in chats.items():
        chat.sort()
        for who in {line[2] for line in chat} - {"system"}:
            timed = [line for line in chat if not line[0]]
            late = [line for line in chat if line[0]]
            for part in [p[first: first + size] for p in (timed, late) for first in range(0, len(p), size)]:
                text, masks = "", []
                for _, _, speaker, said in part:
                    text += "<|im_start|>" + ("assistant" if speaker == who else speaker if speaker == "system" else f"user name={speaker}") + "\n"
                    masks += [(len(text), len(text) + len(said) + 10)] if speaker == who else []
                    text += said + "<|im_end|>\n"
                out.append((str(conv), who, text, masks))
    return sorted(out)


def test_perspectives_equal_a_plain_reading(spark):
    """Made-up chat turns: repeated rows, equal lines without a turn or conversation, one turn for many lines."""
    rng = random.Random(6)
    turns = [(rng.choice([1, 2, 3, None]), rng.choice([None, *range(9)]), rng.choice(["ann", "bob", "system", None]), rng.choice(["ok", "Hello", "é", None]))
             for _ in range(400)] + [(7, 0, "ann", str(i)) for i in range(300)] + [(None, None, "bob", "Hello")] * 2 + [(1, None, "bob", "ok")] * 2
    schema = "conv_id long, turn long, role string, text string, part int, chat string"
    table = spark.createDataFrame([(*t, 1, "x") for t in turns], schema)
    got = [(str(r["conv_id"]), r["perspective"], r["text"], [(m["start"], m["end"]) for m in r["masks"]])
           for r in perspectives.render_perspectives(table, part_turns=40).collect()]
    assert sorted(got) == plain_perspectives(turns, 40)
    assert perspectives.render_perspectives(table.limit(0)).count() == 0
