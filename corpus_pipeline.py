"""The corpus pipeline: raw documents in, packed training sequences out.

Each stage takes the documents that the one before it kept and works on all of them. ``run``
writes every stage's result as Parquet to a shared folder and reads it again for the next, so a
lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import language, packing, quality, secret_scan
from hirelake.llm.near_duplicates import near_duplicates
from hirelake.llm.queries import END_ID
from hirelake.llm.tokens import token_ids, tokenizer_file
from hirelake.session import Steps
from hirelake.sources.tables import read_table

#: Share of a text that its main language needs; below it, the text has no main language.
CLEAR_LANGUAGE = 0.4


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those without a main language; fills in a missing ``lang``.

    If no document tells its language, none can be learned, and every text with a letter stays.
    """
    model = language.learn(docs)
    if not model.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    mixed = docs.withColumn("_mixture", language.languages("text", model))
    main = language.main_language("_mixture")
    clear = mixed.where((main["lang"] != language.UNDETERMINED) & (main["share"] >= CLEAR_LANGUAGE))
    return clear.withColumn("lang", F.coalesce("lang", main["lang"])).select(docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that fail the base rules or that the trees score as bad."""
    trees = quality.learn(docs, read_table(spark, sf_dir, "labels"))
    return quality.only_kept(docs, trees)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles.

    Rows that repeat both doc_id and text are one document; those without a doc_id come last in
    their group.
    """
    row = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.unhex(F.sha2("text", 256)).alias("text"))
    keyed = docs.withColumn("_row", row)
    found = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), words=5, percent=80)
    kept = found.where("kept").select(F.col("doc_id").alias("_row")).distinct()
    # Repeats are merged before the join, so that not all of them meet in one task.
    return keyed.dropDuplicates(["_row"]).join(kept, "_row", "left_semi").select(docs.columns)


def take_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; every document stays."""
    clean = secret_scan.redacted(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of all documents into sequences; one row for each piece."""
    ids = token_ids("text", tokenizer_file("word_bpe_49k.json"), END_ID).alias("ids")
    return packing.pack(docs.select("doc_id", ids))


STAGES = [
    ("language ID", identify_language),
    ("quality rules", apply_quality_rules),
    ("MinHash near-dedup", drop_near_duplicates),
    ("secret scans", take_out_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a folder and returns the packed pieces."""
    steps, docs = Steps(spark, "corpus"), read_table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = steps.store(f"stage-{k}", stage(spark, docs, sf_dir))
        if k:
            steps.drop(f"stage-{k - 1}")
    return docs
