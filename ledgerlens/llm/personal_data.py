"""Sanitising personal data with corpus statistics, in Spark SQL functions only.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
pattern.  Then the corpus tells which other words give them away: a word t in
a document leaves −log2 p(e | t) bits of doubt about an entity e, which is the
entity's information −log2 p(e) less what t tells about it, their pointwise
mutual information.  Words that leave too little doubt are generalised or
removed wherever they stand in the documents that hold the entity.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

KINDS = ("email", "ip", "card", "phone")

# The quantifiers never back up, and no match starts inside a run that has failed, so long runs take linear time.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_LETTER = r"[\p{L}\p{M}\p{N}]"
_WORD = _LETTER + "++"

#: Words on either side of a word that make up its surroundings.
_AROUND = 7

#: Matches gathered at a time: each new one copies those of its block, not all earlier ones.
_BLOCK = 64

_MATCH = "array<struct<start:int,end:int,hit:string>>"
_SPAN = "array<struct<start:int,kind:int,end:int,label:string>>"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str | Column) -> Column:
    """All matches from left to right: start, end (exclusive) in code points, and the matched text."""
    steps = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit.alias("hit")))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + F.coalesce(F.length(x["hit"]), F.lit(0))
        found = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("hit"))
        return F.struct(end.alias("at"), F.when(x["hit"].isNull(), done["found"])
                        .otherwise(F.concat(done["found"], F.array(found))).alias("found"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_MATCH).alias("found"))

    def in_blocks(steps: Column) -> Column:
        last = F.floor((F.size(steps) - 1) / _BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.aggregate(
            F.slice(steps, i * _BLOCK + 1, F.lit(_BLOCK)), nothing, step))

    def moved(block: Column, by: Column) -> Column:
        return F.transform(block["found"], lambda m: F.struct(
            (m["start"] + by).alias("start"), (m["end"] + by).alias("end"), m["hit"].alias("hit")))

    def joined(blocks: Column) -> Column:
        return F.flatten(F.transform(blocks, lambda block, i: _let(
            F.aggregate(F.slice(blocks, F.lit(1), i), F.lit(0), lambda total, b: total + b["at"]),
            lambda before: moved(block, before))))

    return _let(_let(steps, in_blocks), joined)


def _passes_luhn(hit: Column) -> Column:
    digits = F.lpad(F.regexp_replace(hit, "[ -]", ""), 20, "0")

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), add) % 10 == 0


def _digits(hit: Column) -> Column:
    return F.length(F.regexp_replace(hit, "[^0-9]", ""))


def _as_spans(found: Column, kind: int) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"),
                                                 m["end"].alias("end"), m["hit"].alias("label")))


def count_of(spans: Column, kind: int) -> Column:
    """How many spans are of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def base_spans(text: Column) -> Column:
    """Personal data by pattern, ordered by start and then kind; ``label`` holds the matched text."""
    has_digit = text.rlike("[0-9]")
    none = F.array().cast(_MATCH)
    found = [
        F.when(F.contains(text, F.lit("@")), matches(text, _EMAIL)).otherwise(none),
        F.when(has_digit, F.filter(matches(text, _IP), lambda m: F.forall(
            F.split(m["hit"], r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(256)) <= 255))).otherwise(none),
        F.when(has_digit, F.filter(matches(text, _CARD), lambda m: _passes_luhn(m["hit"]))).otherwise(none),
        F.when(has_digit & F.contains(text, F.lit("+")),
               F.filter(matches(text, _PHONE), lambda m: _digits(m["hit"]).between(9, 15))).otherwise(none),
    ]
    return F.array_sort(F.concat(*[_as_spans(f, kind) for kind, f in enumerate(found)]).cast(_SPAN))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*[F.lit(k) for k in (*KINDS, "term")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _text_key(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text))


def _entities(texts: DataFrame, reach: int) -> DataFrame:
    """``key``, ``n``, each entity of a text once, and ``scene``, a hash of what stands within ``reach`` characters of its first place."""
    # Looking up characters by number reads a text from its start, so only short pieces are looked into.
    piece = max(1024, reach)

    def around(pieces: Column, at: Column, back: int) -> Column:
        """The characters before (``back`` 1) or after (0) a place, from the two pieces that hold them."""
        first = F.greatest(F.floor(at / piece).cast("int") - back, F.lit(0))
        both = F.concat(F.coalesce(F.get(pieces, first), F.lit("")), F.coalesce(F.get(pieces, first + 1), F.lit("")))
        place = at - first * piece
        size = F.least(place, F.lit(reach))
        return F.substring(both, place - size + 1, size) if back else F.substring(both, place + 1, F.lit(reach))

    def see(pieces: Column) -> Column:
        return F.transform("spans", lambda s: F.struct(
            F.lower(s["label"]).alias("entity"), s["start"].alias("start"),
            F.xxhash64(around(pieces, s["start"], 1), around(pieces, s["end"], 0)).alias("scene")))

    return (texts.select("key", "n", F.explode(_let(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{piece}}}"), F.lit(0)), see)).alias("e"))
            .groupBy("key", "n", "e.entity").agg(F.min(F.struct("e.start", "e.scene")).alias("first"))
            .select("key", "n", "entity", "first.scene"))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0))


def _words_in_place(text: Column) -> Column:
    """All words of a text: ``term``, and ``scene``, a hash of the words around it."""
    return F.get(F.transform(F.array(_words(text)), lambda words: F.transform(words, lambda word, i: F.struct(
        word.alias("term"), F.xxhash64(F.slice(words, F.greatest(i + 1 - _AROUND, F.lit(1)), F.lit(2 * _AROUND + 1)))
        .alias("scene")))), F.lit(0))


def companions(texts: DataFrame, n_docs: int, reach: int, doubt: float) -> DataFrame:
    """A row for each entity and each word of a text that holds it: ``key``, ``n``, ``entity``, ``term`` and their scenes.

    Entities in one surrounding only are left out, as no word can be shown to
    reveal them, and so are those that so many documents hold that they leave
    no more than ``doubt`` bits of doubt by themselves.
    """
    held = _entities(texts, reach)
    asked = held.groupBy("entity").agg(F.sum("n").alias("n_entity"), (F.min("scene") != F.max("scene")).alias("twice")).filter(
        F.col("twice") & (F.col("n_entity") * 2.0 ** doubt < n_docs)).select("entity")
    entities = held.join(asked, "entity").groupBy("key", "n").agg(F.collect_list(F.struct("entity", "scene")).alias("entities"))
    words = (texts.join(entities.select("key"), "key", "left_semi").select("key", F.explode(_words_in_place(F.col("text"))).alias("w"))
             .groupBy("key", F.col("w.term").alias("term")).agg(F.min("w.scene").alias("low"), F.max("w.scene").alias("high")))
    return words.join(entities, "key").select("key", "n", "term", "low", "high", F.explode("entities").alias("e")).select(
        "key", "n", "e.*", "term", "low", "high")


def revealing_terms(together: DataFrame, words: DataFrame, doubt: float) -> DataFrame:
    """``entity``, ``term`` and ``bits``: pairs where the term leaves at most ``doubt`` bits about the entity.

    ``together`` is ``companions``' result and ``words`` counts the documents
    of every word.  Both must occur in two different surroundings: one
    passage, however often it is copied, is no evidence.
    """
    pairs = together.groupBy("entity", "term").agg(F.sum("n").alias("n_both"), (
        (F.min("scene") != F.max("scene")) & (F.min("low") != F.max("high"))).alias("twice"))
    bits = F.log2(F.col("n_term") / F.col("n_both"))  # n_both / n_term estimates p(entity | term)
    return (pairs.filter("twice").join(words, "term").select("entity", "term", bits.alias("bits"))
            .filter(F.col("bits") <= doubt))


def _term_spans(text: Column, spans: Column, labels: Column) -> Column:
    """All places outside ``spans`` of the words that ``labels`` maps to their generalisation."""
    forms = F.filter(F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))),
                     lambda word: F.map_contains_key(labels, F.lower(word)))
    pattern = F.concat(F.lit(f"(?<!{_LETTER})(?:"), F.array_join(forms, "|"), F.lit(f")(?!{_LETTER})"))
    apart = F.filter(matches(text, pattern), lambda m: ~F.exists(
        spans, lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])))
    return F.transform(apart, lambda m: F.struct(
        m["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), m["end"].alias("end"),
        F.element_at(labels, F.lower(m["hit"])).alias("label"))).cast(_SPAN)


def _search(docs: DataFrame, reach: int, doubt: float) -> DataFrame:
    """``row`` (the columns of ``docs``), ``spans`` and ``terms``."""
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    boxed = docs.select(F.struct("*").alias("row"))
    keyed = boxed.select("row", _text_key(text).alias("key"), base_spans(text).alias("spans"))
    texts = materialize(keyed.filter(F.size("spans") > 0).groupBy("key").agg(
        F.first(text).alias("text"), F.first("spans").alias("spans"), F.count(F.lit(1)).alias("n")), "entity-texts")
    together = materialize(companions(texts, docs.count(), reach, doubt), "entity-words")
    words = boxed.select(F.explode(F.array_distinct(_words(text))).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n_term"))
    telling = materialize(revealing_terms(together, words, doubt), "revealing-terms")
    # What nearly names the entity goes; what narrows it down is generalised.
    label = F.when(F.min("bits") <= doubt / 4, "").otherwise("[TERM]")
    labels = (together.join(telling, ["entity", "term"]).groupBy("key", "term").agg(label.alias("label"))
              .groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("term", "label"))).alias("labels")))
    terms = materialize(texts.join(labels, "key").select("key", _term_spans(
        F.col("text"), F.col("spans"), F.col("labels")).alias("terms")), "term-spans")
    return keyed.join(terms, "key", "left").select("row", "spans", F.coalesce("terms", F.array().cast(_SPAN)).alias("terms"))


def find_personal_data(docs: DataFrame, reach: int = 80, doubt: float = 1.0) -> DataFrame:
    """Add ``spans`` and ``terms`` to ``docs``, which has a ``text`` column (a null counts as empty).

    ``spans`` are the entities found by pattern: start, kind (index into
    ``KINDS``), end, and the text itself.  ``terms`` are all places of the words
    that leave at most ``doubt`` bits of doubt about an entity of the document,
    by the documents of the whole corpus that hold both; their kind is one more
    and their label the generalisation to put in their place (empty: remove).
    Passages that agree within ``reach`` characters of an entity count as copies.
    Columns of these names in ``docs`` are replaced.
    """
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("spans", "terms")]
    return _search(docs, reach, doubt).select(*own, "spans", "terms")


def sanitise(docs: DataFrame, reach: int = 80, doubt: float = 1.0) -> DataFrame:
    """``docs`` with personal data, and the words that reveal it, replaced in ``text``; nulls stay null."""
    clean = sanitised(F.col("row.text").cast("string"), F.col("spans"), F.col("terms"))
    return _search(docs, reach, doubt).select(*[clean.alias(c) if c == "text" else F.col("row")[c].alias(c)
                                                for c in docs.columns])


def sanitised(text: Column, spans: Column, terms: Column) -> Column:
    """``text`` with entities replaced by their kind and revealing terms generalised or removed."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    entities = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
                                                     F.get(names, s["kind"]).alias("label")))

    def merge(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), last["kind"].alias("kind"),
                          F.greatest(last["end"], s["end"]).alias("end"), last["label"].alias("label"))
        return F.when((F.size(done) > 0) & (last["end"] > s["start"]),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(s)))

    apart = F.aggregate(F.array_sort(F.concat(entities, terms).cast(_SPAN)), F.array().cast(_SPAN), merge)
    ends = F.concat(F.array(F.lit(0)), F.transform(apart, lambda s: s["end"]))
    kept = F.zip_with(ends, apart, lambda end, s: F.when(s.isNull(), F.substring(text, end + 1, F.length(text))).otherwise(
        F.concat(F.substring(text, end + 1, s["start"] - end), s["label"])))
    return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)
