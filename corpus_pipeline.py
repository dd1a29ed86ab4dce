"""From raw documents to packed training sequences, one written stage after another.

Every stage takes documents with any columns, of which it reads doc_id, text and lang, and all
but the last return them unchanged. Null texts have no language, so the first stage drops them.
Rows that repeat both doc_id and text leave the second stage once. An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import decontaminate, language, packing, simhash
from larder.llm.queries import tokenizer_file
from larder.llm.shared import table
from larder.session import fresh_dir


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach, however short; those without a letter go."""
    model = language.fit_language_model(docs, tokenizer_file(language.VOCABULARY))
    return docs.where(language.language_of(F.col("text"), model)["lang"] != language.UNKNOWN)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest doc_id."""
    return simhash.without_near_duplicates(docs, words_per_shingle=3, max_bits=2)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.without_items(docs, table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, cut and placed in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language_id", identified),
    ("near_duplicates", deduplicated),
    ("decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; each is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
