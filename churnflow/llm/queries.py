"""The operators applied to stored tables, with the parameters used in production.

Every query takes the session and the folder of the Parquet tables. It reads
whole tables and returns one row for each document, piece or vector.
"""

from __future__ import annotations

import logging
import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.llm.embeddings import near_vector_groups
from churnflow.llm.fill_in_middle import fill_in_middle, restored_text
from churnflow.llm.importance import resample
from churnflow.llm.language import learn_languages
from churnflow.llm.license_scan import scan_licenses
from churnflow.llm.line_chunks import remove_repeated_chunks
from churnflow.llm.mixing import mix
from churnflow.llm.multiset_hash import compare_with_edits
from churnflow.llm.packing import pack_documents
from churnflow.llm.sharding import shard_records
from churnflow.llm.simhash import near_duplicate_groups
from churnflow.llm.surrogates import replace_personal_data
from churnflow.llm.toxicity import train_toxicity
from churnflow.sources.tables import read_table

log = logging.getLogger(__name__)

SHARDS = 40
#: A document counts as toxic from this probability on.
TOXIC = 0.3


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document among 40 of equal weight, its slot there, and its shard among 41."""
    text = F.coalesce("text", F.lit(""))
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    placed = shard_records(records, "doc_id", [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of its edited text and of the next document."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over four-word shingles and its group at 4 bits or fewer."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity. A quarter of the documents, by a hash of their id, is held out from training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train_toxicity(docs, labels.where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path(), longest=2048, end_id=1)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links and group at a cosine of 0.95 or more."""
    return near_vector_groups(read_table(spark, tables_dir, "embeddings"), similarity=0.95)


def deduplicated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the chunks of lines that stand in an earlier one, and how many characters went."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    return remove_repeated_chunks(docs).select("doc_id", "text", (F.col("chars_before") - F.length("text")).alias("removed_chars"))


def labelled_domains(labels: DataFrame) -> DataFrame:
    """Each labelled document's domain: toxic, else poor or good by its quality."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to take every document for 90 % good, 8 % poor and 2 % toxic tokens, with all good ones kept."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    return mix(docs, labelled_domains(labels), {"good": 0.90, "poor": 0.08, "toxic": 0.02}, whole="good")


def surrogate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with surrogates for personal data.

    The key comes from SURROGATE_KEY, which production keeps secret. Without it, a random key serves this run alone.
    """
    key = os.environ.get("SURROGATE_KEY")
    if not key:
        log.warning("SURROGATE_KEY is not set: the surrogates of this run won't match those of others")
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, key or secrets.token_hex(32))


def fill_in_middle_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle sample, as hashes of the new text and of the text rebuilt from it.

    Half of the documents are rearranged, four of five of them suffix first.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    samples = fill_in_middle(docs, rate=50, suffix_first=80, seed=42)
    return samples.select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )


def importance_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight towards the benchmark texts, and its rank among the tenth that is drawn by it."""
    docs, target = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    return resample(docs, target, percent=10, least_words=20, seed=2024)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language. A fifth of the documents, by a hash of their id, is held out from learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = learn_languages(docs.where(~held_out), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return model.predict(docs).select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
