"""Corpus jobs over stored tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellpulse.llm import (
    collocations, decontamination, infill, jaccard_join, license_scan, mixing, nearest_vectors, passage_dedup, personal_data, phrase_dedup, sharding,
    token_files, toxicity,
)
from cellpulse.storage import new_run_folder


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document in one of 16 shards of near-equal bytes."""
    places, _ = sharding.shard_documents(_table(spark, tables_dir, "documents"), 16)
    return places.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def copied_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that an earlier document holds."""
    return passage_dedup.passage_digests(_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors for every hundredth vector."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their share of tokens."""
    return mixing.mix_documents(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark items, in one piece or reordered."""
    return decontamination.judge_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    return personal_data.personal_spans(_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and digest each document.

    ``tokenizer`` is a tokenizers JSON file; by default the 50k byte-level one in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = new_run_folder(spark, "tokens")
    return write_and_digest(spark, _table(spark, tables_dir, "documents"), path, tokenizer)


def write_and_digest(spark: SparkSession, documents: DataFrame, path: str, tokenizer: str | None = None) -> DataFrame:
    """Write ``documents`` as token files to ``path`` and digest what they hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(documents, tokenizer, path)
    return token_files.token_digests(spark, path)


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove sequences of 35 words or more that stand in two or more places."""
    return phrase_dedup.phrase_digests(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from four fifths of the labels."""
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity.score_documents(_table(spark, tables_dir, "documents"), labels.where(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose 3-word shingles agree to 90 percent."""
    return jaccard_join.similar_documents(_table(spark, tables_dir, "documents"), percent=90, shingle=3)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words most stand together."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which license phrases and notices each document holds."""
    found = license_scan.scan_licenses(_table(spark, tables_dir, "documents"))
    phrases = F.filter("matches", lambda m: m["exact"])
    words = F.transform(phrases, lambda m: m["word"])

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )


def infill_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reorder every document for fill-in-the-middle training; digests of the samples and of the restored texts."""
    made = infill.fill_in_middle(_table(spark, tables_dir, "documents"))
    restored = infill.restore(F.col("output"), F.col("form"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"),
    )
