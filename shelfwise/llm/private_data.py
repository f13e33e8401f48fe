"""Personal data, and words that give it away.

Patterns find e-mail addresses, network addresses, card numbers and telephone
numbers.  A word next to such a value can reveal it even after the value is gone:
the corpus tells how strongly.  If most texts that contain a word have it near one
value, seeing the word discloses the value.  Words whose disclosure exceeds the
limits are marked wherever they occur, also in texts without the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.storage import materialise, sized_ids

KINDS = ("email", "ip", "card", "phone", "term")
_SPANS = "array<struct<kind: string, start: int, stop: int, value: string>>"
#: Stands for a character inside a match, so that patterns need no nested repetition.
_JOINT = "\x01"
_LOCAL = r"A-Za-z0-9._%+\x01-"
#: Characters between words, and those that are no part of a word at its ends.
_GAP = r"""\x20\x09-\x0D,:;<>()\[\]{}"|=/!?“”„«»…"""
_EDGE = ".'’‘`_%+*#~^&–—-"


def matches(text: Column, pattern: str | Column) -> Column:
    """Leftmost matches that don't overlap, as ``(start, stop, value)`` in characters, stop exclusive."""
    pattern = F.lit(pattern)
    gaps, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    empty = F.from_json(F.lit("[]"), "array<struct<start: int, stop: int, value: string>>")

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        stop = start + F.char_length(pair["hit"])
        return F.struct(stop.alias("at"), F.concat(state["spans"], F.array(
            F.struct(start.alias("start"), stop.alias("stop"), pair["hit"].alias("value")))).alias("spans"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda s: s["spans"])


def _kind(kind: str, when: Column, spans: Column, keep) -> Column:
    named = F.transform(F.filter(spans, keep), lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), s["value"].alias("value")))
    return F.when(when, named).otherwise(F.from_json(F.lit("[]"), _SPANS))


def pattern_spans(text: Column) -> Column:
    """Personal data by pattern, ordered by kind as in ``KINDS``, then start."""
    clear = F.translate(text, _JOINT, " ")
    dotted = F.regexp_replace(clear, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", _JOINT)
    joined = F.regexp_replace(F.translate(text, _JOINT, "_"), r"(?<=[0-9])[ -](?=[0-9])", _JOINT)

    def digits(value: Column) -> Column:
        return F.regexp_replace(value, "[^0-9]", "")

    return F.concat(
        _kind("email", F.contains(text, F.lit("@")),
              matches(dotted, rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++\x01[A-Za-z0-9\x01-]++"),
              lambda s: F.lit(True)),
        _kind("ip", text.rlike(r"[0-9]\.[0-9]"),
              matches(text, r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
              lambda s: F.forall(F.split(s["value"], r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(256)) <= 255)),
        _kind("card", text.rlike("[0-9](?:[ -]?[0-9]){15}"), matches(joined, r"[0-9][0-9\x01]++"),
              lambda s: F.char_length(digits(s["value"])).between(16, 19) & F.call_function("luhn_check", digits(s["value"]))),
        _kind("phone", F.contains(text, F.lit("+")), matches(text, r"\+[0-9][ ().0-9-]+[0-9]"),
              lambda s: F.char_length(digits(s["value"])).between(8, 15)))


def _bare(word: Column) -> Column:
    return F.btrim(word, F.lit(_EDGE))


def _nearby(found: DataFrame, words: int, reach: int) -> DataFrame:
    """Words on either side of each value: ``row, entity, context, term``."""
    hit = found.select(F.monotonically_increasing_id().alias("row"), "text", "spans").select(
        "row", "text", F.explode("spans").alias("hit")).select(
        "row", F.xxhash64("hit.kind", "hit.value").alias("entity"),
        F.greatest(F.col("hit.start") - reach, F.lit(0)).alias("left_at"),
        F.expr(f"substring(text, greatest(hit.start - {reach}, 0) + 1, hit.start - greatest(hit.start - {reach}, 0))")
        .alias("left_text"),
        F.expr(f"substring(text, hit.stop + 1, {reach})").alias("right_text"))
    word = f"[^{_GAP}]+"
    left = F.filter(matches(F.col("left_text"), word), lambda w: (w["start"] > 0) | (F.col("left_at") == 0))
    right = F.filter(matches(F.col("right_text"), word), lambda w: w["stop"] < reach)
    near = F.concat(F.slice(F.reverse(left), 1, words), F.slice(right, 1, words))
    return hit.select("row", "entity", F.xxhash64("left_text", "right_text").alias("context"),
                      F.explode(F.transform(near, lambda w: F.lower(_bare(w["value"])))).alias("term")).where(
                          (F.col("term") != "") & ~F.col("term").rlike("[0-9@]"))


def disclosing_terms(near: DataFrame, texts: DataFrame, least_contexts: int, least_share: float,
                     least_bits: float) -> DataFrame:
    """``term`` where the term reveals a value.

    The term must stand near the value in ``least_contexts`` different contexts.
    ``share`` is P(entity | term): the part of all texts with the term that have it
    near the value.  ``bits`` is how much likelier the term makes the entity, log2
    of P(entity | term) / P(entity).
    """
    pairs = near.groupBy("entity", "term").agg(F.countDistinct("context").alias("contexts"),
                                               F.countDistinct("row").alias("count")).where(F.col("contexts") >= least_contexts)
    words = texts.select(F.explode(F.array_distinct(F.transform(
        F.split("text", f"[{_GAP}]+"), lambda w: F.lower(_bare(w))))).alias("term")).groupBy("term").agg(
            F.count("*").alias("in_texts"))
    # A term that touches a value is no word of its own in the text.
    beside = near.groupBy("term").agg(F.countDistinct("row").alias("beside"))
    entities = near.groupBy("entity").agg(F.countDistinct("row").alias("of_entity"))
    everything = texts.agg(F.count("*").alias("of_all"))
    share = F.col("count") / F.greatest("in_texts", "beside")
    return (pairs.join(beside, "term").join(words, "term", "left").where(share >= least_share)
            .join(entities, "entity").join(F.broadcast(everything))
            .where(F.log2(share * F.col("of_all") / F.col("of_entity")) >= least_bits).select("term").distinct())


def _search(documents: DataFrame, id_col: str, text_col: str, words: int, reach: int, least_contexts: int,
            least_share: float, least_bits: float) -> tuple[DataFrame, DataFrame]:
    """``id, key, spans`` by pattern for each row, and ``key, forms``: the disclosing words of each text that has any.

    ``key`` is a hash of the text.  Texts that share one by chance get each other's
    forms too, which are then not found in them.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = texts.withColumn("spans", pattern_spans(F.col("text")))
    found = materialise(found.select("id", F.xxhash64("text").alias("key"), "spans",
                                     F.when(F.size("spans") > 0, F.col("text")).alias("text")), "private-data")
    near = materialise(_nearby(found.where("size(spans) > 0"), words, reach), "private-contexts")
    terms = materialise(disclosing_terms(near, texts, least_contexts, least_share, least_bits), "disclosing-terms")
    each = texts.select(F.xxhash64("text").alias("key"), F.explode(F.array_distinct(F.transform(
        F.split("text", f"[{_GAP}]+"), _bare))).alias("form"))
    forms = each.join(sized_ids(terms), F.lower("form") == F.col("term")).groupBy("key").agg(
        F.sort_array(F.collect_set("form"), False).alias("forms"))
    return found.select("id", "key", "spans"), materialise(forms, "disclosing-forms")


def _term_spans(text: Column, forms: Column) -> Column:
    """Every occurrence of the words ``forms``, longer ones first."""
    edge = _GAP + _EDGE.replace("^", r"\^").replace("&", r"\&")
    quoted = F.transform(forms, lambda w: F.concat(F.lit(r"\Q"), F.replace(w, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    pattern = F.concat(F.lit(f"(?<![^{edge}])(?:"), F.array_join(quoted, "|"), F.lit(f")(?![^{edge}])"))
    return F.transform(matches(text, pattern), lambda s: F.struct(
        F.lit("term").alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), F.lower(s["value"]).alias("value")))


def _with_terms(spans: Column, terms: Column) -> Column:
    """``spans`` and the terms outside them."""
    apart = F.filter(terms, lambda t: ~F.exists(spans, lambda s: (s["start"] < t["stop"]) & (t["start"] < s["stop"])))
    return F.concat(spans, F.coalesce(apart, F.from_json(F.lit("[]"), _SPANS)))


def find_private_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                      reach: int = 80, least_contexts: int = 3, least_share: float = 0.6,
                      least_bits: float = 1.0) -> DataFrame:
    """``id, spans``: pattern matches by kind, then disclosing terms, in characters.

    One row per input row; null texts have no spans.
    """
    found, forms = _search(documents, id_col, text_col, words, reach, least_contexts, least_share, least_bits)
    texts = documents.select(F.col(text_col).alias("text"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("key"))
    terms = texts.join(forms, "key").select("key", _term_spans(F.col("text"), F.col("forms")).alias("terms")).groupBy("key").agg(
        F.first("terms").alias("terms"))
    return found.join(terms, "key", "left").select("id", _with_terms(F.col("spans"), F.col("terms")).alias("spans"))


def redact(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, reach: int = 80,
           least_contexts: int = 3, least_share: float = 0.6, least_bits: float = 1.0) -> DataFrame:
    """Replace personal data by its kind in brackets and disclosing terms by ``[TERM]``; other columns stay."""
    _, forms = _search(documents, id_col, text_col, words, reach, least_contexts, least_share, least_bits)
    text = F.col("row")[text_col]
    joined = (documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row"),
                               F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("key")).join(forms, "key", "left")
              .select("row", pattern_spans(F.coalesce(text, F.lit(""))).alias("spans"), F.when(
                  F.col("forms").isNotNull(), _term_spans(text, F.col("forms"))).alias("terms"))
              .select("row", _with_terms(F.col("spans"), F.col("terms")).alias("found")))
    found = F.col("found")
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["stop"], s["kind"])))

    def step(state: Column, span: Column) -> Column:
        inside = span["start"] < state["at"]
        return F.struct(
            F.greatest(state["at"], span["stop"]).alias("at"),
            F.when(inside, state["out"]).otherwise(F.concat(
                state["out"], F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit("["),
                F.upper(span["kind"]), F.lit("]"))).alias("out"))

    clean = F.aggregate(ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.char_length(text))))
    return joined.select(*(F.when(F.size(found) > 0, clean).otherwise(text).alias(c) if c == text_col
                           else F.col("row")[c].alias(c) for c in documents.columns))


def private_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: counts, digest of the pattern matches, and all spans."""
    spans = find_private_data(spark.read.parquet(f"{root}/documents.parquet"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return spans.select(F.col("id").alias("doc_id"), *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:4]),
                        F.sha2(listed(of(*KINDS[:4])), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
