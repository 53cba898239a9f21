"""The operators applied to whole tables of a data folder.

Each function takes ``(spark, data_dir)``.  Columns are digests of the
operators' outputs, so that results of any size can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaflow.llm import (decontaminate, idfiles, jaccard, mixture, personal_data, quality_model, quality_rules, spelling,
                          suffixes, vector_codes)

#: Vocabulary file below the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary() -> str:
    """The vocabulary file of the token-id jobs."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 4-word shingles agree to 85 %."""
    return jaccard.near_duplicates(table(spark, data_dir, "documents"), words=4, percent=85)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, probability and verdict of the quality rules per document."""
    return quality_rules.judged(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with their edit distances."""
    return decontaminate.contaminated(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score per document, learned without a third of the labels.

    Rows whose ``crc32(doc_id) % 3`` is 1 are held out; their labels can test
    the scores.
    """
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    labels = table(spark, data_dir, "labels").where(fold != 1)
    scores = quality_model.scored(table(spark, data_dir, "documents"), labels)
    return scores.select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of each document."""
    out = suffixes.without_repeats(table(spark, data_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return out.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def token_id_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and read sizes and checksums back."""
    return idfiles.read_checksums(idfiles.write_id_files(table(spark, data_dir, "documents"), vocabulary(), END_ID))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document the mix of all sources takes, and from which slot on."""
    plan = mixture.mix(table(spark, data_dir, "documents"))[0]
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source", "first_slot")


def vector_codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code and error of every embedding, with its label's total error."""
    coded, books = vector_codes.learned(table(spark, data_dir, "embeddings"))
    return vector_codes.with_label_errors(coded).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with their usual spelling.

    So that there are misspellings to find, one run of letters in 97 loses a
    letter first, chosen by the document and the run.
    """
    return spelling.variants(spelling.word_counts(table(spark, data_dir, "documents"), dropped=97))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: how much of each kind the patterns find,
    a digest of these spans, and all spans."""
    def listed(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.stop)))

    patterns = F.filter("spans", lambda s: s.by_pattern)
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.by_pattern AND s.kind = '{kind}')) AS bigint) AS n_{kind}")
              for kind in personal_data.KINDS]
    return personal_data.found(table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(patterns).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
