"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, applies one
operator of :mod:`granary.llm` and returns the documents that stay; the last one
returns the packed pieces.  :func:`run` writes every stage's result to the
shared checkpoint folder and reads it back, so a lost executor costs one stage's
tasks at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.decontamination import find_leaks
from granary.llm.packing import pack_documents
from granary.llm.queries import default_vocabulary, is_held_out, table
from granary.llm.secrets import content_address, mask_findings, scan_history
from granary.llm.simhash import near_duplicates
from granary.llm.toxicity import learn_toxicity, toxicity_score
from granary.session import scratch_path, stage_table


def keyed(docs: DataFrame) -> DataFrame:
    """The documents as one column, so that no name of theirs can clash, beside their id and a hash of their text.

    The hash tells rows with the same id but different texts apart.
    """
    return docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"))


def same_document(id_col: str, hash_col: str) -> Column:
    return F.col("hash").eqNullSafe(F.col(hash_col)) & F.col("id").eqNullSafe(F.col(id_col))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose chance to be toxic is below one half."""
    labels = table(spark, sf_dir, "labels")
    model = learn_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return docs.where(toxicity_score(model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id (a null id is the largest)."""
    own = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    groups = near_duplicates(docs).withColumn("group", F.coalesce(F.col("component_id").cast("string"), "fingerprint"))
    kept = groups.groupBy("group").agg(F.min(own).alias("kept")).select("kept.doc_id", "kept.text_hash")
    kept = stage_table(kept, "kept-documents").select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_hash"))
    stay = keyed(docs).join(kept, same_document("kept_id", "kept_hash"), "left_semi")
    # Rows that repeat both id and text are one document.
    return stay.dropDuplicates(["id", "hash"]).select("doc.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_leaks(docs, table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash"))
    leaks = stage_table(leaks.distinct(), "leaking-documents")
    return keyed(docs).join(leaks, same_document("leak_id", "leak_hash"), "left_anti").select("doc.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask over every secret."""
    found = scan_history(docs, scratch_path(spark, "secret-ledger")).where(F.size("findings") > 0)
    found = stage_table(found.select("blob", "findings").dropDuplicates(["blob"]), "found-secrets")
    joined = keyed(docs).withColumn("blob", content_address(F.col("doc.text"))).join(found, "blob", "left")
    text = F.when(F.col("findings").isNull(), F.col("doc.text")).otherwise(mask_findings(F.col("doc.text"), F.col("findings")))
    joined = joined.withColumn("masked", text)
    changed = {"text": F.col("masked"), "n_chars": F.length("masked").cast("bigint")}
    return joined.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences, a row per piece with its token ids."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
