"""From raw documents to token files for training, in five stages.

Each stage works on all documents that the stage before it kept, and its
result is written and read again before the next begins.

Documents have a ``doc_id``, which is never NULL, and ``text``, ``lang`` and
``source``, which may be.  Every stage reads whole texts, however long, carries any
further columns along under whatever name, treats repeated rows alike and gives an
empty table for an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm import decontamination, jaccard_join, jobs, mixing, toxicity
from cellpulse.llm.tables import keep
from cellpulse.storage import new_run_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not.

    A text without any known word, NULL and empty ones too, scores the share of toxic labels.
    Documents at exactly one half go.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.drop_toxic(docs, labels)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that of the smallest id, of each group of near copies.

    NULL and empty texts are like no other and stay.  Rows that repeat the kept doc_id stay too.
    """
    groups = jaccard_join.similar_documents(docs, percent=80, shingle=5)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    NULL, empty and very short texts hold none and stay.
    """
    leaks = decontamination.leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to the target shares of source, language and topic; wanted ones may come several times.

    A NULL source or language is a category of its own.  NULL and empty texts have no
    tokens: they don't move the mix and are drawn like others of their categories.
    """
    drawn = mixing.mix_documents(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    each = drawn.select("doc_id", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
    return docs.alias("docs").join(each.alias("drawn"), F.expr("docs.doc_id = drawn.doc_id")).select("docs.*")


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return where each document's ids are.

    A NULL or empty text is its end id alone.  Copies of a document follow each other.
    """
    return jobs.write_and_digest(spark, docs, new_run_folder(spark, "tokens"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("mixing", mixed),
    ("token files", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents stored under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
