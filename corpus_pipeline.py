"""Turn a table of documents into packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written and read again as the next one's ``docs``. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.llm.language import identify_language, language_profiles
from quarterlake.llm.mixing import mix_to_targets, train_domains
from quarterlake.llm.near_duplicates import near_duplicate_groups
from quarterlake.llm.packing import pack_documents
from quarterlake.llm.queries import LANGUAGE_WEIGHTS
from quarterlake.llm.repeated_passages import remove_repeated_passages
from quarterlake.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
LEAST_COSINE = 0.04  # where no labelled text is as long; unrelated random vectors lie within 0.03
STEPS = 10_000  # of a score, in which scores are counted to find limits


def _length_class(text: Column) -> Column:
    """Letters of a text as a power of two, from 4 to 256: the longer a text, the closer it comes to its language."""
    letters = F.char_length(F.regexp_replace(text, r"[^\p{L}]+", " "))
    return F.least(F.lit(8), F.greatest(F.lit(2), F.floor(F.log2(letters + 1)))).cast("int")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus labels; texts without letters or in no such language go.

    A text stays if its label is confirmed, or if it is closer to a language than the farthest hundredth of
    labelled texts of its length.
    """
    profiles = language_profiles(docs, sample=None)
    found = stored(identify_language(docs, profiles, keep=tuple(COLUMNS)).where("lang_pred != 'und'")
                   .withColumn("size", _length_class(F.col("text"))))
    confirmed = F.coalesce(F.col("lang") == F.col("lang_pred"), F.lit(False))
    counts = found.where(confirmed).groupBy("size", F.floor(F.col("score") * STEPS).alias("step")).count()
    limits = {row["size"]: row["least"] / STEPS for row in counts.groupBy("size").agg(
        F.percentile("step", 0.01, F.col("count")).alias("least")).collect()}  # seven rows at most
    least = F.element_at(F.array(*[F.lit(limits.get(k, LEAST_COSINE)) for k in range(2, 9)]), F.col("size") - 1)
    return found.where(confirmed | (F.col("score") >= least)).select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each id; rows without an id all stay."""
    kept = near_duplicate_groups(docs).where("kept").select("doc_id")
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(COLUMNS).union(docs.where("doc_id is null").select(COLUMNS))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that occurred before; those of which nothing is left go."""
    left = remove_repeated_passages(docs, keep=("lang", "source"))
    # A cut inside a character leaves a part of it, which is dropped. It turns into U+FFFD first; those that were in
    # the text before stand aside as U+FDD0, which no text uses.
    text = F.make_valid_utf8(F.replace(F.col("kept").cast("string"), F.lit("\ufffd"), F.lit("\ufdd0")))
    text = F.when(F.size("removed") > 0, F.translate(text, "\ufdd0\ufffd", "\ufffd")).otherwise(F.col("kept").cast("string"))
    return left.select("doc_id", text.alias("text"), "lang", "source") \
        .where((F.col("text") != "") | (F.size("removed") == 0)) \
        .withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the wanted mixture of languages takes them, 16 times at most.

    Without any labelled document, each is taken once.
    """
    model = train_domains(docs.withColumnRenamed("lang", "domain"))
    key = F.coalesce("doc_id", F.xxhash64("text"))  # rows without an id are known by their text
    copies = mix_to_targets(docs.select(key.alias("doc_id"), "text"), model, LANGUAGE_WEIGHTS) \
        .select(F.col("doc_id").alias("key"), "copies").dropDuplicates(["key"]).where("copies > 0")
    return docs.withColumn("key", key).join(copies, "key").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("mixture", mixed_languages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
