"""Corpus jobs: each applies one operator of this package to a whole table in ``folder``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import (hidden_markov, hosts, language, mixing, neighbour_graph, packing, phrases, private_data,
                           range_coder, repeats, segment_search, simhash, whitening)
from pedalflow.session import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder named by the environment variable TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: str, folds: int):
    """Fold of a document: crc32 of its id, written as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of at most 1024 tokens."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "tier", "step_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), words_per_shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats runs of 50 words of earlier documents, and the digest of what is left."""
    kept = repeats.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents takes no part in training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 5) == 0, F.lit(False))
    model = language.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score",
                        "found.accepted")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document; a seventh of the documents takes no part in training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_fold("doc_id", 7) == 2, F.lit(False))
    scored = hidden_markov.score(docs.select("doc_id", held_out.alias("held_out"), "text"), ~F.col("held_out"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as coded blocks, read them back, and list what the files hold."""
    blocks = range_coder.write_token_blocks(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return range_coder.read_token_blocks(blocks).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes of every document, with sources weighted 5, 2 and 1."""
    taken = mixing.mix(read_table(spark, folder, "documents"), weights=(5, 2, 1), share=1.5, most=2.0)
    return taken.select("doc_id", "size", "source_size", "target", "taken", "rate", "copies")


def nearest_by_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best vectors for every hundredth vector, by the exact inner product of whole-number vectors."""
    found = segment_search.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10, scale=1024)
    return found.withColumnRenamed("vector_id", "vec_id").select("query_id", "rank", "vec_id", "score")


def nearest_by_graph(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 nearest vectors by inner product for every twentieth vector."""
    found = neighbour_graph.search(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.withColumnRenamed("vector_id", "vec_id").select("query_id", "rank", "vec_id", "score")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words of every language."""
    return phrases.mine(read_table(spark, folder, "documents"), least=30, covered_percent=80, top=2000)


def _is_kind(kind: str):
    return lambda span: span["kind"] == kind


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, with a digest of the finds by form alone."""
    found = private_data.find(read_table(spark, folder, "documents"))
    by_form = F.filter("spans", lambda s: s["kind"].isin(private_data.KINDS))
    counts = [F.size(F.filter("spans", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(private_data.written(by_form), 256).alias("base_sha256"),
                        private_data.written("spans").alias("spans"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the four strongest components of the whitened whole-number vectors."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"), scale=256, components=4)
    return found.withColumnRenamed("vector_id", "vec_id")


# The site owner's list: whole top-level domains and sections of sites that are always blocked or allowed.
URL_RULES = (hosts.Rule("block", "net"), hosts.Rule("allow", "example.net", "/en/"),
             hosts.Rule("block", "example.com", "/de/"), hosts.Rule("allow", "org", "/fr/"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to block or allow every page, by the owner's list or else by the words of its url."""
    judged = hosts.judge(read_table(spark, folder, "pages"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "odds")
