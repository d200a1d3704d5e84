"""Personal data, and the terms around it that would give it away.

Emails, IP addresses, payment cards and phone numbers are found by pattern and checked.  For
every such entity the corpus then tells how much a term near it reveals: of all the places
where the term stands, the share close to that one entity.  Put in bits and divided by the
bits it takes to name the entity, this is the term's disclosure: 0 for a term that says
nothing about it and 1 for one that occurs nowhere else.  Terms above one threshold are
generalised, terms above a higher one removed, wherever they stand.

A term needs several different settings, the terms before and after it, near the entity.  An entity
that has fewer is revealed by terms that are in all of them and nowhere else, since such a word
gives away a rare address as surely as a name.  The
same setting in many texts counts as often as in the text that has it most, so that copies
neither turn the rare words of a passage into hints nor hide them.  Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emulsion.llm.frames import stored

KINDS = ("email", "ip", "card", "phone")
# Each pattern finds the leftmost, longest matches.  Possessive repeats and the looks behind
# keep it from trying again inside a run of characters that has failed as a whole.  Runs of digits
# that are too short or too long for a card are passed over.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
SIGNS = {"email": "@", "ip": ".", "phone": "+"}
BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
TERM = r"\p{L}{3,}"
# Up to so many terms, some 100 MB, are sent to every executor.
SENT_TERMS = 2_000_000
SPAN = "struct<kind: string, start: int, end: int, value: string>"


# Matches whose places are added up together; a text with many has its list built from such blocks.
BLOCK = 256


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _located(text: Column, pattern: Column, kind: str) -> Column:
    """All matches with their places in characters: what lies between the matches, and the
    matches themselves, add up to the offsets."""
    def place(acc, step):
        start = acc["at"] + F.length(step["gap"])
        end = start + F.length(F.coalesce(step["match"], F.lit("")))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), step["match"].alias("value"))
        return F.struct(end.alias("at"), F.when(step["match"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(span))).alias("spans"))

    def all_places(steps):
        def add(acc, k):
            begun = F.struct(acc["at"].alias("at"), F.lit([]).cast(f"array<{SPAN}>").alias("spans"))
            block = F.aggregate(F.slice(steps, k * BLOCK + 1, BLOCK), begun, place)
            return _bound(block, lambda b: F.struct(b["at"].alias("at"), F.concat(acc["blocks"], F.array(b["spans"])).alias("blocks")))

        start = F.struct(F.lit(0).alias("at"), F.lit([]).cast(f"array<array<{SPAN}>>").alias("blocks"))
        return F.flatten(F.aggregate(F.sequence(F.lit(0), F.floor(F.size(steps) / BLOCK).cast("int")), start, add)["blocks"])

    steps = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))
    return _bound(steps, all_places)


def _checked(kind: str):
    return lambda span: _valid(kind, span["value"])


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def base_spans(text: Column) -> Column:
    """The checked matches of all kinds, by start and then kind."""
    none = F.lit([]).cast(f"array<{SPAN}>")
    found = []
    for kind, pattern in PATTERNS.items():
        hint = text.contains(SIGNS[kind]) if kind in SIGNS else F.lit(True)
        spans = F.filter(_located(text, F.lit(pattern), kind), _checked(kind))
        found.append(F.when(hint & text.rlike(pattern), spans).otherwise(none))
    return _in_order(F.concat(*found))


def _in_order(spans: Column) -> Column:
    order = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, (*KINDS, "hint", "tell"))), s["kind"]).alias("rank"), s.alias("span")))
    return F.transform(F.array_sort(order), lambda s: s["span"])


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def span_list(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))


def _in_setting(terms: str) -> Column:
    """Each term with the terms before and after it."""
    edge = F.array(F.lit(""))
    rows = F.arrays_zip(F.col(terms).alias("term"), F.concat(edge, terms).alias("before"), F.concat(F.expr(f"slice({terms}, 2, size({terms}))"), edge).alias("after"))
    return F.slice(rows, 1, F.size(terms))


def _around(reach: int) -> tuple[Column, Column]:
    """The terms up to ``reach`` characters before and after the span ``s``, without cut words."""
    before = F.expr("substring(text, greatest(s.start - {0}, 0) + 1, least(s.start, {0}))".format(reach))
    after = F.expr(f"substring(text, s.end + 1, {reach})")
    return _terms(F.regexp_replace(before, r"^\p{L}+", "")), _terms(F.regexp_replace(after, r"\p{L}+$", ""))


def _places(rows: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, settings, places, in_all)``: in ``places``, those in one setting count as in the ``text_id``
    with most of them, and in ``in_all`` each counts."""
    setting = F.xxhash64("at.before", "at.after").alias("setting")
    return (rows.groupBy("text_id", *keys, setting).agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*keys, "setting").agg(F.max("n").alias("n"), F.sum("n").alias("copies"))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("settings"), F.sum("n").alias("places"), F.sum("copies").alias("in_all")))


def disclosing_terms(docs: DataFrame, reach: int = 80, least: int = 3, hint: float = 0.9, tell: float = 0.97) -> DataFrame:
    """``(term, entity, disclosure, action)``: the terms that reveal an entity too well, with
    action ``hint`` (generalise) or ``tell`` (remove).  ``reach`` is the distance in characters
    that counts as near, ``least`` the number of different settings a term needs there."""
    texts = docs.select(F.monotonically_increasing_id().alias("text_id"), F.coalesce("text", F.lit("")).alias("text"))
    # terms at the rim of the reach have their neighbours beyond it
    (before, after), (wide_before, wide_after) = _around(reach), _around(2 * reach)
    spots = texts.select("text_id", "text", F.explode(base_spans(F.col("text"))).alias("s")).select(
        "text_id", F.concat_ws(":", "s.kind", F.lower("s.value")).alias("entity"), F.size(before).alias("n_before"), F.size(after).alias("n_after"),
        wide_before.alias("before"), F.concat(wide_before, wide_after).alias("terms"))
    near = F.slice(_in_setting("terms"), F.size("before") - F.col("n_before") + 1, F.col("n_before") + F.col("n_after"))
    spots = stored(spots.select("text_id", "entity", near.alias("near")), "entity-surroundings")
    entities = spots.select("entity", F.xxhash64("near.term").alias("near")).distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("seen"))
    beside = spots.select("text_id", "entity", F.explode("near").alias("at")).withColumn("term", F.col("at.term"))
    close = stored(_places(beside, "entity", "term").join(entities, "entity").withColumnRenamed("places", "close"), "terms-beside")
    firm = stored(close.where(F.col("settings") >= least), "terms-often-beside")  # few, so Spark sees that it can broadcast them
    words = texts.select("text_id", _terms(F.col("text")).alias("terms"))

    # what stands in all the few settings of a rare entity: only its places are counted, not their settings
    rare = close.where((F.col("settings") < least) & (F.col("settings") >= F.col("seen")))
    asked, spelled = stored(rare.select("term").distinct(), "terms-of-rare-entities"), words.select(F.explode("terms").alias("term"))
    if asked.count() <= SENT_TERMS:  # else all words are counted, which shuffles the vocabulary of each task
        spelled = spelled.join(F.broadcast(asked), "term", "left_semi")
    counts = spelled.groupBy("term").agg(F.count(F.lit(1)).alias("total"))
    only = rare.join(counts, "term").where(F.col("in_all") >= F.col("total")).select("term", "entity", F.lit(1.0).alias("disclosure"))

    words = words.select("text_id", F.explode(_in_setting("terms")).alias("at"))
    size = words.agg(F.approx_count_distinct(F.xxhash64("at.term", "at.before", "at.after"))).first()[0]
    everywhere = _places(words.withColumn("term", F.col("at.term")).join(firm.select("term").distinct(), "term"), "term")
    rated = firm.join(everywhere.select("term", F.col("places").alias("total")), "term").select(
        "term", "entity", (1 - F.log(F.least(F.col("close") / F.col("total"), F.lit(1.0))) / F.log(F.col("seen") / (F.col("seen") + size))).alias("disclosure"))
    action = F.when(F.col("disclosure") >= tell, "tell").otherwise("hint")
    found = rated.unionByName(only).where(F.col("disclosure") >= hint)
    return stored(found.select("term", "entity", "disclosure", action.alias("action")), "disclosing-terms")


def find_personal_data(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``(doc_id, text, base, spans)``: the checked matches, these together with the disclosing
    terms outside of them, and the text with all of them replaced by their kind or removed."""
    text = F.coalesce("text", F.lit(""))
    actions = terms.groupBy("term").agg(F.max("action").alias("action"))
    listed = [F.array_join(F.sort_array(F.collect_set(F.when(F.col("action") == a, F.col("term")))), "|").alias(a) for a in ("hint", "tell")]
    present = stored(docs.select("doc_id", F.explode(F.array_distinct(_terms(text))).alias("term")).join(actions, "term")
                     .groupBy(F.col("doc_id").alias("holder")).agg(*listed), "terms-present")
    rows = docs.select("doc_id", text.alias("text")).join(present, F.col("doc_id").eqNullSafe(F.col("holder")), "left")
    rows = rows.select("doc_id", "text", "hint", "tell", base_spans(F.col("text")).alias("base"))
    none = F.lit([]).cast(f"array<{SPAN}>")
    extra = []
    for action in ("hint", "tell"):
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col(action), F.lit(r")(?!\p{L})"))
        extra.append(F.when(F.col(action) != "", _located(F.col("text"), pattern, action)).otherwise(none))
    apart = F.filter(F.concat(*extra), lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    rows = rows.withColumn("spans", _in_order(F.concat("base", apart)))
    return rows.select("doc_id", _cleaned().alias("text"), "base", "spans")


def _cleaned() -> Column:
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc, s):
        kept = F.substring("text", acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        mark = F.when((s["start"] < acc["at"]) | (s["kind"] == "tell"), "").otherwise(F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], kept, mark).alias("out"))

    return F.aggregate("spans", start, step, lambda acc: F.concat(acc["out"], F.substring("text", acc["at"] + 1, F.length("text"))))
