"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), where ``folder`` holds the other tables,
and works on all that the stage before kept.  Its result is written as Parquet
and read again, so a lost executor never costs more than one stage.  All but the
last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.decontamination import find_leaks
from revlens.llm.language import drop_unidentified, train_language_model
from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.packing import pack_documents
from revlens.llm.queries import END_ID, documents, tokenizer
from revlens.llm.secrets import redact_column
from revlens.session import new_work_dir


def identify(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the languages that ``lang`` names, and fill it in where it is null.

    Without such a column, or without a value in it, only documents without a letter go.
    """
    return drop_unidentified(docs, train_language_model(docs) if "lang" in docs.columns else None)


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one row of a document that is stored repeatedly."""
    groups = near_duplicates(docs).where("kept").groupBy("doc_id").count().checkpoint()
    # Only repeated documents are brought together, so other texts need no shuffle for that.
    once, repeated = groups.where("count = 1"), groups.where("count > 1")
    return (docs.join(once, "doc_id", "left_semi")
            .unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns))


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that have passages of the benchmark."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).where("n_leaked > 0")
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mask, and correct ``n_chars`` if there is such a column."""
    clean = docs.withColumn("text", redact_column("text"))
    if "n_chars" not in docs.columns:
        return clean
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each piece of each document its place in a training sequence."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"), END_ID)


STAGES = [("language", identify), ("near duplicates", deduplicate), ("decontamination", decontaminate),
          ("secrets", remove_secrets), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a table folder; each leaves its result in the shared work folder."""
    docs, work = documents(spark, folder), new_work_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
