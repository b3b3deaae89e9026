"""Find where logs mention an email address, without storing any address.

The index holds a salted hash of each address and the places that mention it.
It is laid out by hash, so a request about one person reads the few files
whose range of hashes covers theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions import patterns as P
from logsieve.sources import sinks

PLACE = ("source", "block", "seq")


def address_hash(address: Column, salt: str = "") -> Column:
    """SHA-256 of the salt and the address, whose ASCII letters count in lower case."""
    lower = F.translate(address, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.sha2(F.concat(F.lit(salt), lower), 256)


def mentions(texts: DataFrame, text: str, feed: str, salt: str = "") -> DataFrame:
    """Addresses in a text column: (address_hash, feed, source, block, seq, n_mentions).

    Repeated rows count once and null texts hold nothing. Addresses are hashed
    in the scan, before anything is shuffled.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(P.EMAIL), 0)
    hashes = texts.where(F.col(text).contains("@")).select(*PLACE, F.transform(found, lambda a: address_hash(a, salt)).alias("hashes"))
    each = hashes.where(F.size("hashes") > 0).distinct().select(*PLACE, F.explode("hashes").alias("address_hash"))
    counts = each.groupBy("address_hash", *PLACE).agg(F.count("*").alias("n_mentions"))
    return counts.select("address_hash", F.lit(feed).alias("feed"), *PLACE, "n_mentions")


def write_index(index: DataFrame, path: str, files: int | None = None) -> str:
    """Publish an index at ``path``, each file a range of hashes in order.

    An address with very many mentions is spread over several files. By
    default Spark chooses the number of files by the amount of data.
    """
    order = ("address_hash", "feed", *PLACE)
    laid_out = index.repartitionByRange(*([files] if files else []), *order).sortWithinPartitions(*order)
    sinks.publish_once(laid_out, path)
    return path


def find_address(spark: SparkSession, path: str, address: str, salt: str = "") -> DataFrame:
    """All places of a published index that mention ``address``."""
    wanted = spark.range(1).select(address_hash(F.lit(address), salt)).first()[0]
    return spark.read.parquet(path).where(F.col("address_hash") == wanted)
