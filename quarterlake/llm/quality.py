"""Quality rules: does a text spread its characters and words as its language does?

For each language of the corpus two reference histograms are learned: shares of
character classes, and shares of the language's commonest words beside all
others. A document is compared with every language by Jensen-Shannon distance
(0: alike, 1: nothing in common) and judged by the one whose words are nearest.
Tables, symbol soup, shouting and word lists lie far from all of them.

A short text is far from its own language by chance alone, by about
``sqrt(classes / (8 ln 2 words))``. The limits grow accordingly, and texts under
a least length are not judged by that histogram at all.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarterlake.llm.storage import stored

SPACE = r"\x20\x09-\x0D"  # what separates words
#: Classes of characters beside white space; what is in none of them, mostly small letters, forms one more.
CLASSES = [r"\p{Lu}", r"\p{N}", r"""[.,;:!?'"()\-]""", r"""[^\p{L}\p{M}\p{N}\s.,;:!?'"()\-]"""]
SYMBOLS = "[#*$%&|<>]"
LEAST_SHARE = 1000  # a language counts from one in so many labelled documents, so there are no more languages than that


def split_words(text: Column) -> Column:
    """The words of a text: runs without ASCII white space."""
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda word: word != "")


def _joined(hashes: Column, ahead: int, others: Column) -> Column:
    """The hash of each item together with the one of ``others`` that lies ``ahead`` places on."""
    return F.zip_with(hashes, F.slice(others, ahead + 1, F.greatest(F.size(others), F.lit(1))), lambda a, b: F.xxhash64(a, b))


def with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: how many of the words with ``hashes`` lie in a run of five that comes twice or more.

    Each step is a column of its own, so that Spark compiles the sorting and the sets of numbers.
    """
    n = F.size("hashes")
    rows = rows.withColumn("twos", _joined(F.col("hashes"), 1, F.col("hashes")))
    rows = rows.withColumn("fours", _joined(F.col("twos"), 2, F.col("twos")))
    rows = rows.withColumn("fives", F.when(n >= 5, F.slice(_joined(F.col("fours"), 4, F.col("hashes")), 1, n - 4)))
    # A number for each run: its hash and, in as many low bits as they need, its place.
    rows = rows.withColumn("bits", F.char_length(F.bin(n))).withColumn("places", F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)
    ordered = F.sort_array(F.transform("fives", lambda h, i: F.call_function("shiftleft", h, F.col("bits")).bitwiseOR(i.cast("long"))))
    rows = rows.withColumn("ordered", F.when(F.size(F.array_distinct("fives")) < n - 4, ordered))
    same = lambda x, i: x.bitwiseXOR(F.get("ordered", i)).between(0, F.col("places"))
    twice = F.filter("ordered", lambda x, i: same(x, i + 1) | same(x, i - 1))
    places = F.sort_array(F.transform(twice, lambda x: x.bitwiseAND(F.col("places"))))
    none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(places, none, lambda done, i: F.struct(
        (i + 5).alias("end"), (done["n"] + i + 5 - F.greatest(i, done["end"])).alias("n")), lambda done: done["n"])
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def common_words(docs: DataFrame, per_language: int) -> list[int]:
    """Hashes of the words that most documents of each language have, of all languages together."""
    labelled = docs.where("lang is not null and text is not null")
    count = labelled.groupBy("lang").count()
    # At most a thousand languages pass, so what is collected doesn't grow with the corpus.
    languages = count.where(F.col("count") * LEAST_SHARE >= labelled.agg(F.count("*")).scalar())
    seen = labelled.select("lang", F.explode(F.array_distinct(word_hashes(split_words(F.col("text"))))).alias("word"))
    best = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = seen.groupBy("lang", "word").count().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_language)
    return sorted({row["word"] for row in top.join(languages.select("lang"), "lang", "left_semi").select("word").collect()})


def with_common(rows: DataFrame, common: list[int]) -> DataFrame:
    """Add ``common``: for each word of ``common`` that a text has, its place there and its share of the text's words."""
    if not common:
        return rows.withColumn("common", F.array().cast("array<struct<at:int,share:double>>"))
    rows = rows.withColumn("known", F.sort_array(F.filter("hashes", lambda h: h.isin(common))))
    ends = F.filter(F.transform("known", lambda h, i: F.when(~h.eqNullSafe(F.get("known", i + 1)), i)), lambda i: i.isNotNull())
    return rows.withColumn("ends", ends).withColumn("common", F.transform("ends", lambda end, k: F.struct(
        (F.array_position(F.lit(common), F.get("known", end)) - 1).cast("int").alias("at"),
        ((end - F.coalesce(F.get("ends", k - 1), F.lit(-1))) / F.size("hashes")).alias("share"))))


def _measured(docs: DataFrame, common: list[int]) -> DataFrame:
    """Counts of every document: those of the base rules, characters by class, and common words by place in ``common``."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    rows = docs.select("doc_id", "lang", text.alias("text"), split_words(text).alias("words"), lines.alias("lines"))
    # No class holds a small letter or a space, so texts are much shorter without them.
    rows = rows.select("*", word_hashes(F.col("words")).alias("hashes"),
                       F.regexp_replace("text", "[a-z ]+", "").alias("rest"), F.char_length("text").alias("length"),
                       F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"))
    found = lambda kind: F.char_length("rest") - F.char_length(F.regexp_replace("rest", f"{kind}+", ""))
    rows = rows.select("*", *[found(c).alias(f"class{k}") for k, c in enumerate(CLASSES)], found(SYMBOLS).cast("long").alias("n_symbols"))
    counts = [F.col("length") - F.col("word_chars"), *[F.col(f"class{k}") for k in range(len(CLASSES))]]
    return with_common(with_repeated_words(rows), common).select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_repeat_words",
        F.transform(F.array(*counts, F.col("length") - sum(counts[1:], counts[0])),
                    lambda n: n / F.greatest(F.col("length"), F.lit(1))).alias("classes"), "common")


def _references(measured: DataFrame, least_words: int, n_common: int) -> list[tuple[list[float], list[float]]]:
    """For each language, the mean shares of character classes and of common words over its sound documents."""
    sound = measured.where(F.col("lang").isNotNull() & ~F.col("base_failed") & (F.col("n_words") >= least_words))
    total = sound.agg(F.count("*")).scalar()
    means = sound.groupBy("lang").agg(F.count("*").alias("n"), F.array(*[F.avg(F.col("classes")[k]) for k in range(len(CLASSES) + 2)])
                                      .alias("classes")).where(F.col("n") * LEAST_SHARE >= total).collect()
    found = {row["lang"]: (row["classes"], [0.0] * n_common, row["n"]) for row in means}
    shares = sound.where(F.col("lang").isin(list(found))).select("lang", F.explode("common").alias("c")) \
        .groupBy("lang", "c.at").agg(F.sum("c.share").alias("share"))
    for row in shares.collect():  # a row for each language and common word
        found[row["lang"]][1][row["at"]] = row["share"] / found[row["lang"]][2]
    return [(classes, words) for classes, words, _ in found.values()]


def _part(p: Column, q: Column) -> Column:
    """What one class adds to twice the Jensen-Shannon divergence of two histograms."""
    of = lambda x: F.when(x > 0, x * F.log2(2 * x / (p + q))).otherwise(0.0)
    return of(p) + of(q)


def _distances(references: list[tuple[list[float], list[float]]]) -> Column:
    """The nearest language's distance by common words, and by character classes."""
    add = lambda total, part: total + part
    root = lambda twice: F.sqrt(F.greatest(twice / 2, F.lit(0.0)))

    def by_words(r: Column) -> Column:
        # Words that the document lacks add their share in the language, so only those present are visited.
        q = lambda c: F.get(r["words"], c["at"])
        start = F.struct(r["listed"].alias("sum"), F.lit(0.0).alias("p"))
        rest = lambda x: F.greatest(1 - x, F.lit(0.0))
        return F.aggregate("common", start, lambda s, c: F.struct((s["sum"] + _part(c["share"], q(c)) - q(c)).alias("sum"), (s["p"] + c["share"]).alias("p")),
                           lambda s: root(s["sum"] + _part(rest(s["p"]), rest(r["listed"]))))

    each = F.transform(F.array(*[F.struct(F.lit(c).alias("classes"), F.lit(w).alias("words"), F.lit(sum(w)).alias("listed")) for c, w in references]),
                       lambda r: F.struct(by_words(r).alias("word_distance"),
                                          root(F.aggregate(F.zip_with("classes", r["classes"], _part), F.lit(0.0), add)).alias("class_distance")))
    return F.array_min(each)


def judge_quality(docs: DataFrame, per_language: int = 50, tolerance: float = 0.15, chance: float = 1.5,
                  least_for_words: int = 50, least_for_classes: int = 20) -> DataFrame:
    """Counts and a verdict for every document of ``docs(doc_id, text, lang)``.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal
    an earlier one), ``n_repeat_words`` (words in runs of five that come twice or
    more), ``base_failed`` (under ten words, or over a fifth of them repeated),
    ``kept``, and both distances from the nearest language.

    ``per_language`` words form a language's histogram. A document is kept unless
    it fails the base rules or a distance exceeds ``sqrt(tolerance² + chance *
    noise²)``, where noise is what chance makes of a text of its length. Texts
    under ``least_for_words`` or ``least_for_classes`` words are not judged by
    that histogram. ``lang`` only serves to learn the references, from all
    labelled documents that pass the base rules; a document's own label has no
    part in its verdict.

    Null texts count as empty and fail, as do all texts under ten words. Every row
    gives one row, also repeated ones and those without id. Where no language can
    be learned, distances are null and the base rules decide alone. An empty table
    gives no rows.
    """
    common = common_words(docs, per_language)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = stored(_measured(docs, common).withColumn("base_failed", failed))
    references = _references(measured, least_for_words, len(common))
    nearest = _distances(references) if references else F.lit(None).cast("struct<word_distance:double,class_distance:double>")

    def too_far(distance: str, classes: int, least: int) -> Column:
        noise = classes / (8 * math.log(2) * F.col("n_words"))
        return (F.col("n_words") >= least) & (F.col(distance) > F.sqrt(tolerance ** 2 + chance * noise))

    # Characters come in words, so a text holds about half as many independent ones as it has words.
    far = too_far("word_distance", per_language, least_for_words) | too_far("class_distance", 2 * (len(CLASSES) + 1), least_for_classes)
    return measured.withColumn("nearest", nearest).select("*", "nearest.*") \
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "word_distance", "class_distance")
