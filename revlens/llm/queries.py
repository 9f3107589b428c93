"""Corpus jobs over a table folder: (spark, folder) -> DataFrame.

Each reads the whole ``documents`` table, applies one operator with production
settings and returns a row per document (or per piece of one).  Jobs that
tokenize take their files from the folder that the environment variable
TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.decontamination import find_leaks
from revlens.llm.fill_in_middle import fill_in_middle, restored_text
from revlens.llm.lexical_search import rank_documents
from revlens.llm.licenses import scan_licenses
from revlens.llm.near_duplicates import near_duplicates
from revlens.llm.packing import pack_documents
from revlens.llm.quality import rate_quality, train_quality_model
from revlens.llm.repeated_passages import remove_repeated_passages
from revlens.llm.repeated_strings import remove_repeated_strings
from revlens.llm.secrets import scan_secrets
from revlens.llm.token_files import read_token_files, write_token_files
from revlens.llm.warc import read_archives, write_archives
from revlens.session import new_work_dir

#: The id put behind each document.
END_ID = 2


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def token_output(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, and read back where each one lies and what its ids add up to."""
    out = new_work_dir(spark, "token_files")
    write_token_files(documents(spark, folder), out, tokenizer("word_bpe_49k.json"), END_ID)
    return read_token_files(spark, out).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes left in each document once strings of 50 bytes known from earlier documents are removed."""
    return remove_repeated_strings(documents(spark, folder)).drop("kept")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of each document, by rules and by trees fitted on the labelled ones."""
    docs = documents(spark, folder)
    return rate_quality(docs, train_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document has passwords, keys and tokens."""
    return scan_secrets(documents(spark, folder)).drop("found")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by shingles of four words."""
    return near_duplicates(documents(spark, folder), words=4)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document."""
    return scan_licenses(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document has passages of."""
    return find_leaks(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of each document's pieces in training sequences of 1024 tokens."""
    return pack_documents(documents(spark, folder), tokenizer("byte_bpe_50k.json"), END_ID)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document once passages of 13 words known from earlier documents are removed."""
    return remove_repeated_passages(documents(spark, folder)).drop("kept_text")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank_documents(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def gap_filling(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the output and of the text rebuilt from it."""
    digest = {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restored_text(), 256)}
    return fill_in_middle(documents(spark, folder)).withColumns(digest).drop("output")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, and read back what each page's record says."""
    out = new_work_dir(spark, "page_archives")
    files = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), out, f"{dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}")
    page = lambda urn: F.replace(F.col(urn), F.lit("urn:page:"), F.lit("")).cast("long")
    return read_archives(files).where("problem IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
