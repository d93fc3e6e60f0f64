"""The corpus pipeline: from raw documents to packed training sequences.

``run`` reads the documents table and applies ``STAGES`` one after the other.
Each stage is written to shared storage and read again by the next, so a lost
executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnflow.llm.line_chunks import remove_repeated_chunks
from churnflow.llm.mixing import mixed_documents
from churnflow.llm.queries import TOXIC, labelled_domains, tokenizer_path
from churnflow.llm.packing import pack_documents
from churnflow.llm.simhash import drop_near_duplicates
from churnflow.llm.toxicity import train_toxicity
from churnflow.plans.storage import materialize
from churnflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the limit for toxic ones. The model learns from the labels table."""
    scores = train_toxicity(docs, read_table(spark, sf_dir, "labels")).score(docs)
    return docs.join(scores.where(F.col("score") >= TOXIC), "doc_id", "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the chunks of lines that stand in an earlier one."""
    return remove_repeated_chunks(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with near SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle=4, distance=4)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken at rates that make 95 % of the tokens good and 5 % poor; good documents stay whole."""
    domains = labelled_domains(read_table(spark, sf_dir, "labels"))
    return mixed_documents(docs, domains, {"good": 0.95, "poor": 0.05}, whole="good")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes among the training sequences."""
    return pack_documents(docs, tokenizer_path(), longest=2048, end_id=1)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing to target weights", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
