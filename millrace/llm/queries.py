"""The jobs over a folder of corpus tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe, decontaminate, dedup, extract, language_model, licenses, packing, phrases, pii, quality, repair
from millrace.session import run_folder
from millrace.sources.tables import table_path

#: The vocabulary of the encoding jobs, a file of the folder that TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
#: The token of VOCABULARY that ends a document in a packed sequence.
END_TOKEN = 1
#: The least quality score of a document to keep.
ACCEPTED = 0.3


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def sha256_of_list(values) -> F.Column:
    return F.sha2(F.array_join(values, ","), 256)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page, without menus, notices and other furniture."""
    return extract.extract_text(table(spark, tables_dir, "pages"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, to keep them out of training."""
    found = decontaminate.find_contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        sha256_of_list("items").alias("items_sha256"), "contaminated",
    )


def fit_quality(spark: SparkSession, tables_dir: str, stats: DataFrame) -> quality.Discriminant:
    """The quality classifier, fitted on labelled documents outside the held-out fold."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    learnt = labels.where(quality.key_remainder(F.col("doc_id"), 5) != 0)
    return quality.fit(learnt.join(stats.select("doc_id", "stats"), "doc_id"))


def stored_statistics(docs: DataFrame) -> DataFrame:
    """The statistics of every document's text, computed once and written."""
    path = run_folder(docs.sparkSession, "text_statistics")
    quality.with_statistics(docs, ["doc_id"]).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good prose, by its text alone."""
    stats = stored_statistics(table(spark, tables_dir, "documents"))
    scored = quality.score_statistics(stats, fit_quality(spark, tables_dir, stats), ["doc_id"])
    return scored.select(
        "doc_id", (quality.key_remainder(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"),
    )


def read_vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.encode_texts(table(spark, tables_dir, "documents"), read_vocabulary())


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document's notices name."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"), licenses.notices(spark))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail and network addresses, card and phone numbers in every document."""
    found = pii.find_personal_data(table(spark, tables_dir, "documents"))
    counts = [pii.kind_count(F.col("base"), i).alias(f"n_{k}") for i, k in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(F.col("base")), 256).alias("base_sha256"), pii.span_list(F.col("found")).alias("spans"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return dedup.find_duplicates(table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model of the documents outside one fold of seven."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", (quality.key_remainder(F.col("doc_id"), 7) != 2).alias("learnt"))
    scored = language_model.score_texts(docs, "learnt")
    return scored.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases in each language whose words occur together far more than apart."""
    return phrases.mine_phrases(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens as training sequences of up to 2048 tokens without padding."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), read_vocabulary(), END_TOKEN, with_ids=False)


def repaired_conversations(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is broken in each conversation, the cheapest repair, and a digest of the repaired turns."""
    found = repair.repair_conversations(turns, conversations)
    lines = F.transform("repaired", lambda t: F.concat_ws(":", t["role"], t["text"]))
    return found.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n"), 256)).drop("repaired")
