"""Redaction and normalization of free-text tables with the audit's own rules.

Documents, web pages and conversation turns are cleaned with the same email
and tracker-URL patterns as log records. Outside record bodies the URL rule
always applies (any letter case), since there is no body-level gate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions import text
from logsieve.sources import tables


def redact_column(df: DataFrame, col: str) -> DataFrame:
    """Replace emails, then tracker URLs, in ``col``; add n_emails and n_urls.

    A null value gives null text and null counts.
    """
    emails_gone = text.redact_emails(col)
    return df.withColumns(
        {
            "n_emails": text.count_emails(col).cast("bigint"),
            "n_urls": text.count_tracker_urls(emails_gone).cast("bigint"),
            col: text.redact_tracker_urls(emails_gone),
        }
    )


def redact_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with emails and tracker URLs redacted, and the counts replaced."""
    docs = tables.read_table(spark, folder, "documents").select("doc_id", "text")
    return redact_column(docs, "text").select("doc_id", "text", "n_emails", "n_urls")


def redact_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Web pages with emails and tracker URLs redacted from the HTML."""
    pages = tables.read_table(spark, folder, "pages")
    return redact_column(pages, "html").select("page_id", "url", "html", "n_emails", "n_urls")


def redact_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversation turns with emails and tracker URLs redacted."""
    conv = tables.read_table(spark, folder, "conversations")
    return redact_column(conv, "text").select("conv_id", "turn", "role", "text", "n_emails", "n_urls")


def pii_counts_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per language: documents, documents holding email addresses, addresses found."""
    docs = tables.read_table(spark, folder, "documents")
    n = F.coalesce(text.count_emails("text"), F.lit(0))
    return (
        docs.select("lang", n.alias("n"))
        .groupBy("lang")
        .agg(
            F.count(F.lit(1)).alias("n_docs"),
            F.count_if(F.col("n") > 0).alias("n_docs_with_email"),
            F.sum("n").cast("bigint").alias("n_emails"),
        )
    )


def normalize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Document text in Unicode NFKC form, and whether it changed."""
    docs = tables.read_table(spark, folder, "documents").select("doc_id", "text")
    return docs.select(
        "doc_id",
        text.nfkc("text").alias("text"),
        (text.nfkc("text") != F.col("text")).alias("changed"),
    )
