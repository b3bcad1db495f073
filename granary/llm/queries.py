"""The corpus operators over the tables of a folder: ``documents``, ``pages``, ``embeddings``, ``labels``, ``benchmark``.

Each function takes ``(spark, folder)`` and returns a DataFrame over all rows
of its table.  Tokenizer files come from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.collocations import mine_collocations
from granary.llm.decontamination import find_leaks
from granary.llm.filter_audit import failed_filters, filter_interactions
from granary.llm.language import learn_languages, predict_languages
from granary.llm.packing import pack_documents
from granary.llm.partitions import search_neighbours
from granary.llm.secrets import scan_history
from granary.llm.simhash import near_duplicates
from granary.llm.surrogates import replace_personal_data
from granary.llm.tokens import token_counts
from granary.llm.toxicity import learn_toxicity, toxicity_score
from granary.llm.url_filter import apply_url_rules
from granary.llm.warc import read_archives, write_archives
from granary.session import scratch_path

TOKEN_LIMIT = 512


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over the token limit."""
    counts = token_counts(table(spark, folder, "documents"), default_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(table(spark, folder, "documents"), default_vocabulary())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates(table(spark, folder, "documents")).select("doc_id", "fingerprint", "component_id")


URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The URL rule that fits each page, and its verdict."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(table(spark, folder, "pages"), rules).select("page_id", "host", "path", "rule", "verdict")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in each document, from a new ledger."""
    found = scan_history(table(spark, folder, "documents"), scratch_path(spark, "secret-ledger"))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("bigint")

    spans = F.array_join(F.transform("findings", lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages into WARC archives and list the records read back from them."""
    archives = scratch_path(spark, "archives")
    write_archives(table(spark, folder, "pages"), archives)
    records = read_archives(spark, archives)
    return records.select(
        F.col("record_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
        "error",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return search_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of the documents, whose labels are kept for measuring."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic, learned from the labels that are not held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = learn_toxicity(docs, labels.where(~is_held_out(F.col("doc_id"))))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_hash")


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with surrogates in place of personal data; the key is PII_KEY or, without it, one that nobody learns."""
    return replace_personal_data(table(spark, folder, "documents"), os.environ.get("PII_KEY") or token_hex())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from the three quarters that are not held out."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(docs, learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order, and how much of it is good or toxic."""
    labels = table(spark, folder, "labels").groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    judged = failed_filters(table(spark, folder, "documents")).join(labels, "id", "left")
    return filter_interactions(judged, "ABCDE", good=F.col("quality") == 1, toxic=F.col("toxic") == 1)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return mine_collocations(table(spark, folder, "documents"))
