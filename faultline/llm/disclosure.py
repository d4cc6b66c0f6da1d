"""Find personal data, and the words that would give it away.

Four kinds of identifiers are found by pattern.  A word discloses an identifier
when seeing it tells most of what seeing the identifier would: with ``p`` as
shares of documents, it reveals ``log2(p(word, id) / (p(word) p(id)))`` of the
``-log2 p(id)`` bits that the identifier carries.  Words above a threshold are
marked too, and are removed or replaced by a general term.

Everything is DataFrame expressions; texts never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns per kind.  They give the same matches as the plain forms
#:   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#:   ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#:   card  [0-9]([ -]?[0-9])+ of 16 to 19 digits
#:   phone \+[0-9][ ().0-9-]+[0-9]
#: but start only where a run starts and never give back, so that long runs of
#: digits or letters take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match of the kind has, for skipping other texts cheaply.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}
#: What replaces each kind in sanitised text; a disclosing word is generalised.
GENERAL = {"email": "<email>", "ip": "<ip>", "card": "<card>", "phone": "<phone>", "term": "<term>"}
#: Characters on both sides of an identifier whose words count as occurring with it.
CONTEXT = 80
#: Least independent documents that must show a word with an identifier.
EVIDENCE = 5
#: Words per shingle by which copies of a document are told, and what orders the
#: shingles' hashes anew: each value puts another quarter of them first.
SHINGLE, ORDERS = 5, (0, 1 << 62, -(1 << 62), -(1 << 63))
#: Share of an identifier's information above which a word discloses it.
DISCLOSED = 0.8
#: Most disclosing words that are sent to every task; more are joined by a shuffle.
BROADCAST_TERMS = 50_000
SPANS = "array<struct<start: int, end: int, value: string>>"


def _digits(value: Column) -> Column:
    return F.translate(value, " ().+-", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _checked(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda span: _valid(kind, span["value"]))


def located(text: Column, pattern: Column, matches: Column) -> Column:
    """Matches with their code-point positions, from the pieces of text between them."""
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, piece: Column) -> Column:
        begin = done["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), piece["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    found = F.slice(pieces, F.lit(1), F.size(matches))
    return F.aggregate(found, start, add, lambda done: done["spans"])


def find_identifiers(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and one column of spans per kind (value, start, end).

    Matches are leftmost and do not overlap within a kind; those that fail the
    kind's check are dropped.  A null text counts as empty.
    """
    rows = documents.select(F.col("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    matches = {
        f"{kind}_values": F.when(
            F.contains("text", F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True),
            F.regexp_extract_all("text", F.lit(pattern), F.lit(0)),
        )
        for kind, pattern in PATTERNS.items()
    }
    spans = {
        kind: F.when(
            F.size(f"{kind}_values") > 0,
            _checked(kind, located(F.col("text"), F.lit(pattern), F.col(f"{kind}_values"))),
        ).otherwise(F.array().cast(SPANS))
        for kind, pattern in PATTERNS.items()
    }
    return rows.withColumns(matches).select("doc_id", "text", *(c.alias(k) for k, c in spans.items()))


def _words(text: Column) -> Column:
    """Distinct words of at least three letters, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}+"), F.lit(0)))


def _origins(text: Column) -> Column:
    """The smallest hash of a text's shingles in each order; near copies share most of them."""

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - SHINGLE + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, F.lit(SHINGLE))))

    def smallest(hashed: Column) -> Column:
        return F.array(*(F.array_min(F.transform(hashed, lambda h, o=order: h.bitwiseXOR(F.lit(o)))) for order in ORDERS))

    # arrays of one element, so that words and hashes are made once per text
    words = F.array(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}{3,}+"), F.lit(0)))
    return F.transform(F.transform(words, hashes), smallest)[0]


def disclosing_terms(found: DataFrame, evidence: int = EVIDENCE, disclosed: float = DISCLOSED) -> DataFrame:
    """Words that disclose an identifier: ``term`` and its largest ``share`` of information.

    ``found`` comes from ``find_identifiers``.  Copies and near copies of one
    document are one piece of evidence: documents are told apart by the smallest
    hashes of their shingles, and a word needs ``evidence`` evenly spread groups by
    each of them.
    """
    identifiers = F.concat(*(F.col(k) for k in PATTERNS))
    near = found.where(F.size(identifiers) > 0).withColumn("origins", _origins(F.col("text"))).select(
        "doc_id",
        "origins",
        F.explode(
            F.transform(
                identifiers,
                lambda s: F.struct(
                    F.lower(s["value"]).alias("identifier"),
                    F.concat_ws(
                        " ",
                        F.substring("text", F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT))),
                        F.substring("text", s["end"] + 1, F.lit(CONTEXT)),
                    ).alias("context"),
                ),
            )
        ).alias("mention"),
    )
    mentions = near.select("doc_id", "origins", "mention.*")
    with_id = mentions.groupBy("identifier").agg(F.count_distinct("doc_id").alias("id_docs"))
    joint = (
        mentions.join(with_id.where(F.col("id_docs") >= evidence), "identifier")
        .select("doc_id", "origins", "identifier", "id_docs", F.explode(_words(F.col("context"))).alias("term"))
        .distinct()
        .select("identifier", "id_docs", "term", F.posexplode("origins").alias("order", "origin"))
        .groupBy("identifier", "id_docs", "term", "order", "origin")
        .agg(F.count("*").alias("n"))
        .groupBy("identifier", "id_docs", "term", "order")
        .agg(F.sum("n").alias("both"), (F.pow(F.sum("n"), 2) / F.sum(F.pow("n", F.lit(2)))).alias("groups"))
        .groupBy("identifier", "id_docs", "term")
        .agg(F.max("both").alias("both"), F.min("groups").alias("groups"))
        .where(F.col("groups") >= evidence)
        .persist()
    )
    terms = joint.select("term").distinct()
    few = terms.limit(BROADCAST_TERMS + 1).count()
    if not few:
        return joint.select("term", F.lit(0.0).alias("share"))
    words = found.select(F.explode(_words(F.col("text"))).alias("term"))
    word_docs = words.join(F.broadcast(terms) if few <= BROADCAST_TERMS else terms, "term").groupBy("term").count()
    total = found.count()
    told = F.log2(F.col("both") * total / (F.col("id_docs") * F.col("count"))) / F.log2(total / F.col("id_docs"))
    return (
        joint.join(word_docs, "term")
        .groupBy("term")
        .agg(F.max(told).alias("share"))
        .where(F.col("share") >= disclosed)
        .persist()
    )


def mark_private(documents: DataFrame, evidence: int = EVIDENCE, disclosed: float = DISCLOSED) -> DataFrame:
    """Spans of identifiers and disclosing words of every document.

    Returns ``doc_id``, ``text`` and one array of spans for each of ``email``,
    ``ip``, ``card``, ``phone`` and ``term``.  Repeated rows are marked alike;
    other columns are ignored; an empty table gives an empty result.
    """
    found = find_identifiers(documents)
    terms = disclosing_terms(found, evidence, disclosed)
    few = terms.limit(BROADCAST_TERMS + 1).count()
    if not few:
        return found.withColumn("term", F.array().cast(SPANS))
    held = (
        found.select("doc_id", F.explode(_words(F.col("text"))).alias("word"))
        .join(F.broadcast(terms) if few <= BROADCAST_TERMS else terms, F.col("word") == F.col("term"))
        .groupBy("doc_id")
        .agg(F.array_join(F.array_sort(F.collect_set("word")), "|").alias("choice"))
    )
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("choice"), F.lit(r")(?!\p{L})"))
    matches = F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
    return (
        found.join(held, "doc_id", "left")
        .withColumn("pattern", pattern)
        .withColumn("matches", matches)
        .withColumn("term", F.coalesce(located(F.col("text"), F.col("pattern"), F.col("matches")), F.array().cast(SPANS)))
        .drop("choice", "pattern", "matches")
    )


def span_list(*kinds: str) -> Column:
    """``kind:start:end`` of all spans, by kind in the given order, then start, comma-joined."""


    def named(kind: str) -> Column:
        return F.transform(kind, lambda span: F.concat_ws(":", F.lit(kind), span["start"], span["end"]))

    return F.array_join(F.concat(*map(named, kinds)), ",")


def sanitised(marked: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` with every marked span replaced by its general term.

    Where spans overlap, the one that starts first (then the longer) is replaced
    and the rest of the others is removed.
    """


    def general(kind: str) -> Column:
        name = F.lit(GENERAL[kind]).alias("general")
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), (-s["end"]).alias("end"), name))

    spans = F.array_sort(F.concat(*map(general, GENERAL)))

    def replace(done: Column, span: Column) -> Column:
        end = -span["end"]
        inside = span["start"] < done["at"]
        gap = F.substring("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        name = F.when(inside, F.lit("")).otherwise(span["general"])
        return F.struct(F.greatest(done["at"], end).alias("at"), F.concat(done["out"], gap, name).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    whole = F.aggregate(spans, start, replace, lambda d: F.concat(d["out"], F.substring("text", d["at"] + 1, F.length("text"))))
    return marked.select("doc_id", whole.alias("text"))
