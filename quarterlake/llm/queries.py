"""Ready-to-run jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` holds the tables as ``<name>.parquet``. Each job applies its
operator with production settings to the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlake.llm.language import identify_language, language_profiles
from quarterlake.llm.licences import scan_licences
from quarterlake.llm.main_text import extract_main_text
from quarterlake.llm.mixing import mix_to_targets, train_domains
from quarterlake.llm.near_duplicates import near_duplicate_groups
from quarterlake.llm.nearest_neighbours import nearest_neighbours
from quarterlake.llm.packing import pack_documents
from quarterlake.llm.quality import judge_quality
from quarterlake.llm.repeated_passages import remove_repeated_passages
from quarterlake.llm.top_products import top_products
from quarterlake.llm.toxicity import score_toxicity, train_toxicity


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicate_groups(_table(spark, base_dir, "documents"), shingle=2)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences, with a checksum of each piece's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, base_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth id, by the inverted multi-index."""
    return nearest_neighbours(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def best_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty highest inner products of every twentieth embedding, exactly."""
    return top_products(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, base_dir, "pages"))


def _fold(folds: int) -> Column:
    """The fold of a document: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two folds of three."""
    docs = _table(spark, base_dir, "documents")
    held_out = _fold(3) == 1
    found = identify_language(docs, language_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four folds of five."""
    docs = _table(spark, base_dir, "documents")
    held_out = _fold(5) == 0
    labels = _table(spark, base_dir, "labels").select("doc_id", "toxic").where(~held_out)
    model = train_toxicity(docs, labels)
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes seen before, as counts and a checksum."""
    left = remove_repeated_passages(_table(spark, base_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def licence_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence statements in all documents, with their family."""
    return scan_licences(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return judge_quality(_table(spark, base_dir, "documents"))


#: Shares of all tokens that each language is to have in the mixture.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.17, "es": 0.13}


def mixture_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document for the wanted mixture of languages."""
    docs = _table(spark, base_dir, "documents")
    return mix_to_targets(docs, train_domains(docs.withColumnRenamed("lang", "domain")), LANGUAGE_WEIGHTS)
