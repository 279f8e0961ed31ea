"""From raw documents to training sequences: the stages of the corpus pipeline, in order.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps of ``docs``, the table that the stage before it kept.
All but the last return the columns of the documents table. ``run`` writes every stage's result to the shared checkpoint
folder, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import language, mixing, packing, repeats, simhash
from pedalflow.llm.jobs import tokenizer_file
from pedalflow.llm.tables import stored
from pedalflow.session import read_table


def _with_text(docs: DataFrame, text: Column, changed: Column) -> DataFrame:
    """Replace changed texts, and the length that goes with them."""
    new = docs.withColumn("text", F.when(changed, text).otherwise(F.col("text")))
    return new.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType))
                          .otherwise(F.col("n_chars"))) if "n_chars" in docs.columns else new


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language; null texts, texts without letters and texts unlike any known language go.

    Documents that name no language at all teach none, so they all stay."""
    if not docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).limit(1).count():
        return docs
    model = language.train(docs)
    return (docs.withColumn("_found", language.identify(F.col("text"), model)).filter("_found.accepted")
            .select(*docs.columns))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates; repeated rows are such a group."""
    return simhash.one_of_each(docs, words_per_shingle=3, max_bits=3)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds; documents that are nothing else go.

    What stays of a text keeps its line breaks."""
    kept = repeats.remove_repeats(docs, window=50, layout=True).filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return _with_text(kept, F.col("kept"), F.col("n_removed") > 0).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; those without words are left out."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences: the pieces of all documents with their token ids."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language identification", identified),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeats),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
