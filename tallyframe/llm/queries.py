"""The text operators with their production settings, each over its whole table.

Every function takes the session and the folder that holds the Parquet tables.
Tokenizer files are taken from the folder in the environment variable
TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.html_text import extract_main_text
from tallyframe.llm.language_id import fit_language_model, identify_language
from tallyframe.llm.ngram_model import fit_ngram_model, score_text
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.phrases import collocations
from tallyframe.llm.piece_lattice import segmentation_digest
from tallyframe.llm.pii import find_personal_data, fit_tagger
from tallyframe.llm.pii_patterns import KINDS
from tallyframe.llm.quality_classifier import fit_quality_model, quality_score
from tallyframe.llm.quality_rules import judge_quality
from tallyframe.llm.resampling import draw_like_target, fit_gains
from tallyframe.llm.simhash import fingerprint_hex, simhash_groups
from tallyframe.llm.vector_links import link_vectors
from tallyframe.llm.words import in_fold
from tallyframe.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS = 4, 4
GOOD_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s.kind == kind))


def personal_data_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many e-mail and IP addresses, card and phone numbers the
    fixed patterns find, a digest of where, and all spans with the tagger's."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", find_personal_data(F.col("text"), fit_tagger(docs)).alias("found")).select("doc_id", "found.*")
    counts = [_of_kind(F.col("base"), kind).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def near_copies_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint and the smallest id among its near copies."""
    groups = simhash_groups(read_table(spark, root, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.withColumn("fingerprint", fingerprint_hex(F.col("fingerprint")))


def language_model_scores_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document: log10 probabilities by a model of the other four fifths of
    the documents (of its own, too, outside the held-out fifth)."""
    docs = read_table(spark, root, "documents")
    held_out = in_fold(F.col("doc_id"), 1)
    model = fit_ngram_model(docs.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), score_text(F.col("text"), model).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def packed_sequences_query(spark: SparkSession, root: str) -> DataFrame:
    """Per piece of a document: its place in a training sequence of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def languages_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its predicted language, learned from four fifths of them."""
    docs = read_table(spark, root, "documents")
    held_out = in_fold(F.col("doc_id"), 0)
    model = fit_language_model(docs.where(~held_out))
    named = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), model).alias("l"))
    return named.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def quality_rules_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its word, symbol and repetition counts, and whether it passes."""
    return judge_quality(read_table(spark, root, "documents"))


def segmentations_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the pieces of its best segmentation, the scores and digests of
    the three best, and whether they decode to the text."""
    found = segmentation_digest(F.col("text"), tokenizer_file("piece_bpe_32k.model"), 3)
    return read_table(spark, root, "documents").select("doc_id", found.alias("s")).select("doc_id", "s.*")


def quality_scores_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the chance that it is good, learned from four fifths of the
    labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = in_fold(F.col("doc_id"), 0)
    model = fit_quality_model(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def main_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Per web page: the text of its article."""
    pages = read_table(spark, root, "pages")
    found = pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def collocations_query(spark: SparkSession, root: str) -> DataFrame:
    """Per language: the 2000 phrases whose words keep together most."""
    return collocations(read_table(spark, root, "documents"))


def vector_links_query(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding vector: its near copies and their group."""
    return link_vectors(read_table(spark, root, "embeddings"))


def target_sample_query(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its weight for the benchmark texts' domain, and its rank among
    the tenth that is drawn."""
    docs = read_table(spark, root, "documents")
    return draw_like_target(docs, fit_gains(docs, read_table(spark, root, "benchmark")))
