"""Jobs of this package: each takes (spark, folder), reads its table from the folder and returns the whole result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm import (
    attention_lm,
    benchmark_leaks,
    exact_copies,
    languages,
    line_copies,
    near_copies,
    packing,
    personal_data,
    repeats,
    subwords,
    token_alignment,
    vector_codes,
    vector_links,
    wrappers,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without byte strings of 400 bytes that repeat anywhere."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class, links and group of every document."""
    return near_copies.near_copies(_table(spark, folder, "documents"))


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return vector_links.link_vectors(_table(spark, folder, "embeddings"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    found = wrappers.extract_main_text(_table(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    field = languages.fit_languages(docs.where(~held_out))
    found = languages.identify_languages(docs.select("doc_id", "text"), field)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, with the scores that prove it."""
    return benchmark_leaks.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def documents_without_line_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every document without lines that repeat, and which lines were removed."""
    found = line_copies.remove_line_copies(_table(spark, folder, "documents"))
    return found.select("doc_id", "text", "removed_lines")


def personal_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data in every document, and counts of each fixed kind."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    text = personal_data.as_text
    return found.select(
        "doc_id", *map(count, personal_data.PATTERNS), F.sha2(text(F.col("base")), 256).alias("base_sha256"), text(F.col("spans")).alias("spans")
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return attention_lm.score_texts(_table(spark, folder, "documents").withColumn("held_out", held_out))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group of equal texts of every document, and which of them stays."""
    return exact_copies.exact_copies(_table(spark, folder, "documents"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Code of every embedding, with what the coding loses and a digest of the codebooks."""
    codes, books = vector_codes.compress_vectors(_table(spark, folder, "embeddings"))
    digest = F.lit(None if books is None else vector_codes.books_digest(books)).cast("string")
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))


def aligned_tokens_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how common their pairs are."""
    pieces = subwords.read_piece_model()
    found = token_alignment.align_tokens(_table(spark, folder, "documents"), subwords.read_tokenizer(), pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = found.select("doc_id", "n_a", "n_b", "n_groups", digest, "pairs")
    return token_alignment.link_counts(found, token_alignment.vocabulary_size(pieces)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
