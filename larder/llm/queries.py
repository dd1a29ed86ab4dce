"""The training-data jobs over a folder of tables, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import archives, chat, decontaminate, language, licenses, mixing, packing, pages, search, sharding, simhash
from larder.llm.shared import materialise, table
from larder.session import fresh_dir

SHARDS = 24


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is never learned from."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language.fit_language_model(docs.where(~held_out), tokenizer_file(language.VOCABULARY))
    found = docs.select("doc_id", held_out.alias("held_out"), language.language_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, up to a few edits."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), words_per_shingle=3, max_bits=2)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Logged conversations as training text, without snapshots of longer ones."""
    return chat.render_conversations(table(spark, folder, "conversations"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products for every fiftieth embedding."""
    return search.top_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256.0)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back and report each page's payload."""
    path = fresh_dir(spark, "llm-archives")
    archives.write_archives(table(spark, folder, "pages"), path)
    revisit = F.col("type") == "revisit"
    number = F.regexp_extract(F.col("record"), "<urn:page:(.*)>", 1)
    first = F.regexp_extract(F.col("refers_to"), "<urn:page:(.*)>", 1)
    return archives.read_archives(spark, path).select(
        F.when(number != "", number).cast("long").alias("page_id"),
        F.when(revisit, F.col("full_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index("digest", ":", -1)).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.when(revisit, first).cast("long").alias("refers_to"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document among 24 shards, and its shard among 25."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    return sharding.assign_shards(rows, "doc_id", SHARDS, ["text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 4096 tokens."""
    pieces = packing.tokenized(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.assign_sequences(packing.materialise(digests, "pieces"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of every document: where known phrases stand, and all labels found."""
    found = licenses.license_notices(table(spark, folder, "documents"))
    phrases = F.filter("notices", lambda n: n["phrase"])

    def labels(notices):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")

    starts = F.transform(phrases, lambda n: n["first"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.when(F.col("n_words") > 0, F.col("covered") / F.col("n_words")).otherwise(0.0).alias("score"),
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as plain text."""
    return pages.extract_articles(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mixture of the sources by weight."""
    docs = table(spark, folder, "documents").select("doc_id", "source", mixing.words_in(F.col("text")).alias("words"))
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda sum_, draw: sum_ + draw["words"])
    mixed = mixing.mix_sources(materialise(docs, "sizes"), F.col("words"), SHARDS)
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.col("draws.shard").alias("shards"))
