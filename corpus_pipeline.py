"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept, as written to the
shared work folder, and returns the same columns; the last returns packed pieces.
A lost executor therefore costs one stage at most.  Every stage handles null and
empty texts, repeated rows and empty tables as its operator says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddyflow.llm import jaccard_join, language_id, line_dedup, packing, source_mixing
from eddyflow.session import work_dir
from eddyflow.sources.tables import read_table

#: With a lower cosine, a text's language is a guess, and its own ``lang`` counts if it has one.
SURE_SCORE = 0.2


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text; drop texts in no language, those without letters.

    If no document has a ``lang``, no language is known to compare with, and all
    documents stay as they are.
    """
    model = language_id.fit(docs)
    if not model[0]:
        return docs
    sure = F.col("score") >= SURE_SCORE
    return (
        language_id.identify(docs, model).where(F.col("lang_pred") != language_id.UNKNOWN)
        .withColumn("lang", F.when(sure, F.col("lang_pred")).otherwise(F.coalesce("lang", "lang_pred")))
        .select(*docs.columns)
    )


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove the lines that a source repeats on many of its documents."""
    cleaned = line_dedup.drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin out documents until each source has its share of words."""
    return source_mixing.take_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into pieces and give each its place in a sequence."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("language_id", known_languages),
    ("line_dedup", without_boilerplate),
    ("ngram_jaccard_join", without_near_copies),
    ("source_mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns what the last one wrote."""
    folder, docs = work_dir(spark, "corpus"), read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
