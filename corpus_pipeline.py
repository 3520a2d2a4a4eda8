"""From raw documents to packed training sequences, stage by stage.

Each stage takes (session, documents, folder of the tables) and returns a table,
which is written and read again before the next. All but the last return
documents with the columns they came with. Stages that read texts in Python do so
in small batches, since an executor's memory has to serve all stages in turn.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.packing import pack_documents
from tallyframe.llm.pii import fit_tagger, mask_personal_data
from tallyframe.llm.quality_classifier import fit_quality_model, quality_score
from tallyframe.llm.quality_rules import judge_quality
from tallyframe.llm.queries import GOOD_SCORE, MAX_BITS, SHINGLE_WORDS, tokenizer_file
from tallyframe.llm.simhash import simhash_groups
from tallyframe.operators.joins import broadcast_if_small
from tallyframe.session import in_small_batches, materialize
from tallyframe.sources.tables import read_table


PLACE = ["_file", "_row"]


def _placed(docs: DataFrame) -> DataFrame:
    """Stored documents with the file and row that each stands in, which tell
    rows apart whose ids are repeated or null. Others are stored first."""
    try:
        return docs.withColumns(dict(zip(PLACE, (F.col("_metadata.file_path"), F.col("_metadata.row_index")))))
    except AnalysisException:
        return _placed(materialize(docs, "documents"))


def _without(placed: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents other than those in the rejected places; texts are only shuffled
    if there are too many of those to send to every task."""
    places, _ = broadcast_if_small(rejected.select(PLACE))
    return placed.join(places, PLACE, "left_anti").drop(*PLACE)


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that the quality classifier scores low."""
    docs = in_small_batches(docs)
    model = fit_quality_model(docs, read_table(spark, root, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= GOOD_SCORE)


def keep_well_formed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that fail the quality rules."""
    placed = _placed(docs)
    judged = judge_quality(placed.withColumn("_place", F.struct(PLACE)), "_place")
    return _without(placed, materialize(judged.where("not kept").select("_place.*"), "ill-formed"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one row of every group of near copies: the first with the smallest id,
    or the first of all where no row has an id."""
    placed = _placed(docs)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *PLACE)
    groups = simhash_groups(in_small_batches(placed.withColumn("_order", order)), SHINGLE_WORDS, MAX_BITS, "_order")
    return _without(placed, materialize(groups.where("_order > component_id").select("_order.*"), "near-copies"))


def mask_personal(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by its kind, and counts the characters anew."""
    docs = in_small_batches(docs)
    found = docs.withColumn("text", mask_personal_data(F.col("text"), fit_tagger(docs)))
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return pack_documents(in_small_batches(docs), tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_well_formed),
    ("near copies", keep_one_copy),
    ("personal data", mask_personal),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; each result is stored in the shared
    checkpoint folder, so a lost executor costs no earlier stage."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"), spark)
    return docs
