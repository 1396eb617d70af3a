"""The operators with production parameters over the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import bpe, language, packing, quality, secret_scan, token_files
from hirelake.llm.divergence import source_divergence
from hirelake.llm.near_duplicates import near_duplicates
from hirelake.llm.simhash import near_texts
from hirelake.llm.tokens import token_ids, tokenizer_file
from hirelake.session import Steps
from hirelake.sources.tables import read_table

#: Closes each document in token files and packed sequences.
END_ID = 2


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document; a third of the documents is held out from learning."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.learn(documents.where(~held_out))
    mixed = documents.select("doc_id", held_out.alias("held_out"), language.languages("text", model).alias("mixture"))
    main = language.main_language("mixture")
    return mixed.select(
        "doc_id", "held_out", main["lang"].alias("lang_pred"), main["share"].alias("score"), "mixture"
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics, base rules and the trees' verdict for every document."""
    documents = read_table(spark, folder, "documents")
    return quality.with_quality(documents, quality.learn(documents, read_table(spark, folder, "labels")))


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern and where they are."""
    scanned = read_table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans("text").alias("found"))
    base = F.filter("found", lambda s: s["kind"] != "novel")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select(
        "doc_id",
        *map(count, ["assign", "access", "hex"]),
        F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
        secret_scan.listed(F.col("found")).alias("spans"),
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4, percent=80)


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that each source favours."""
    return source_divergence(read_table(spark, folder, "documents"))


def find_near_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of four-word shingles differ in four bits or less."""
    return near_texts(read_table(spark, folder, "documents"), words=4, distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-pair encodes and decodes every document; digests of the ids and of the decoded text."""
    path = tokenizer_file("word_bpe_49k.json")
    encoded = read_table(spark, folder, "documents").select("doc_id", bpe.encode("text", path).alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", path), 256).alias("decoded_sha256"),
    )


def write_and_read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents as bit-packed files and reads every document back."""
    path = Steps(spark, "token-files").path("ids")
    documents = read_table(spark, folder, "documents")
    token_files.write_token_files(documents, path, tokenizer_file("byte_bpe_50k.json"), END_ID)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packs the token ids of all documents into training sequences; one row for each piece."""
    ids = token_ids("text", tokenizer_file("word_bpe_49k.json"), END_ID).alias("ids")
    pieces = packing.pack(read_table(spark, folder, "documents").select("doc_id", ids))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("piece_ids").alias("ids_crc32"),
        F.col("n_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )
