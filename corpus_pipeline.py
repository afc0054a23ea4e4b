"""From raw documents to training sequences, in stages that each read what the one before kept.

Every stage takes a session, the documents so far and the folder of tables. All
but the last return the columns of ``documents``. Rows without a doc_id pass the
de-duplicating stages, which name rows by it; rows that repeat a doc_id stay or
go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialrecon.llm.bpe import read_ranks
from trialrecon.llm.digest_index import exact_duplicates
from trialrecon.llm.jaccard import near_duplicates
from trialrecon.llm.language import UNKNOWN, identify_languages, learn_languages, lettered
from trialrecon.llm.packing import pack_documents
from trialrecon.llm.personal_data import find_personal_data, learn_personal_data
from trialrecon.session import run_dir
from trialrecon.sources.tables import read_table


def _wrapped(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` alone, with all others in one column ``rest``, so that no name clashes with what a stage adds."""
    return docs.select(*columns, F.struct(F.lit(0).alias("none"), *[f"`{c}`" for c in docs.columns if c not in columns]).alias("rest"))


def _unwrapped(rows: DataFrame, docs: DataFrame) -> DataFrame:
    held = rows.schema["rest"].dataType.names
    return rows.select(*[F.col("rest")[c].alias(c) if c in held else F.col(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any language, such as empty ones, and fill in missing languages.

    Where no document names its language, none is filled in and every text with a letter stays.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(lettered())
    found = identify_languages(_wrapped(docs, "doc_id", "text", "lang"), model).where(F.col("lang_pred") != UNKNOWN)
    return _unwrapped(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of those whose texts are equal but for white space."""
    copies = exact_duplicates(docs, run_dir(spark, "digest_index")).where("NOT kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    copies = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace e-mail addresses, IP addresses, card and phone numbers by their kind."""
    masked = find_personal_data(_wrapped(docs, "doc_id", "text"), learn_personal_data(docs))
    masked = _unwrapped(masked.withColumn("text", F.col("masked")), docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack_documents(docs, read_ranks())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
