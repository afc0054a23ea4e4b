"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New rows are reduced to one
winner for each digest, winners that the index knows already are removed by a
sort-merge anti-join, and the rest is appended. Everything is a built-in
expression; only digests, never texts, are shuffled.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialrecon.session import run_dir
from trialrecon.sources.tables import read_table

#: The characters that do not count when texts are compared.
IGNORED = " \t\n\x0b\x0c\r"


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for char in IGNORED:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


class DigestIndex:
    """Digests seen so far, each with the id of the row that stands for its text.

    ``path`` keeps the index between runs: opening the same path again goes on
    with what is there, in as many buckets as it was made with. Rows with a null
    id are allowed; they lose ties.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None) -> None:
        self.spark = spark
        self.name = f"digest_index_{uuid.uuid4().hex}"
        # Names that begin with an underscore are no part of the table there.
        made = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_made")
        if made.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(made):
            buckets = spark.read.parquet(f"{path}/_made").first().buckets
        else:
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(f"{path}/_made")
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
        self.buckets = buckets

    def entries(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, rows: DataFrame) -> DataFrame:
        """Add ``rows`` (id, digest, length) and return them with ``keep_id`` and ``group_size``.

        Of equal new texts the longest stays, then the one with the smallest
        id; a text that the index holds already keeps its first row.
        """
        groups = rows.groupBy("digest").agg(
            F.min(F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("unnamed"), "id")).alias("best"),
            F.count("*").alias("group_size"),
        )
        known = self.entries()
        fresh = groups.select("digest", F.col("best.id").alias("keep_id")).join(known, "digest", "left_anti")
        (
            fresh.repartition(self.buckets, "digest")
            .sortWithinPartitions("digest")
            .write.bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .mode("append")
            .format("parquet")
            .saveAsTable(self.name)
        )
        sizes = groups.select("digest", "group_size").join(self.entries(), "digest")
        return rows.join(sizes, "digest")


def exact_duplicates(documents: DataFrame, index_path: str) -> DataFrame:
    """Each row of ``documents`` (doc_id, text) with the row that stays for its text.

    Null and empty texts equal each other. Every input row comes back once,
    repeated rows and rows without an id too; other columns are ignored.
    """
    spark = documents.sparkSession
    rows = documents.select(
        F.col("doc_id").alias("id"),
        F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).alias("length"),
    )
    digests = f"{run_dir(spark, 'digests')}"
    rows.write.parquet(digests)
    rows = spark.read.parquet(digests)
    index = DigestIndex(spark, index_path, documents.schema["doc_id"].dataType.simpleString())
    return index.add(rows).select(
        F.col("id").alias("doc_id"),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat an earlier text but for white space, and which row of each group stays."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    return exact_duplicates(documents, run_dir(spark, "digest_index"))
