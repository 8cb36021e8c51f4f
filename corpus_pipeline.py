"""Documents to training tokens: filter, deduplicate, decontaminate, redact, encode.

``STAGES`` lists the steps in order. Each takes the documents that the one before
kept and returns them with the same columns; the last returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe, decontaminate, dedup, pii, quality
from millrace.llm.fingerprints import small_side
from millrace.llm.queries import ACCEPTED, fit_quality, read_vocabulary, table
from millrace.session import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts.

    Null and empty texts are scored like any other, and repeated rows each. Statistics
    are computed for labelled documents to fit on, then for all while they are filtered.
    """
    labels = table(spark, tables_dir, "labels").select("doc_id").distinct()
    labelled = docs.join(small_side(labels, labels.count()), "doc_id", "left_semi")
    model = fit_quality(spark, tables_dir, quality.with_statistics(labelled, ["doc_id"]))
    return quality.accepted(docs, model, ACCEPTED)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id.

    Null and blank texts are no duplicates of one another. Of rows that repeat id and text,
    one stays.
    """
    kept = dedup.find_duplicates(docs).where("kept").select("row_key").distinct().withColumnRenamed("row_key", "_row")
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    return rows.join(kept, "_row").dropDuplicates(["_row"]).select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that repeat no benchmark item for a twentieth of their words or more.

    Null and empty texts have no words and stay, as do all copies of a row that stays.
    """
    found = decontaminate.find_contamination(docs, table(spark, tables_dir, "benchmark"))
    dropped = found.where("contaminated").select("doc_id").distinct().checkpoint()
    return docs.join(small_side(dropped, dropped.count()), "doc_id", "left_anti").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with addresses and numbers of persons replaced by their kind.

    Null texts stay null, and repeated rows are redacted each.
    """
    found = pii.find_personal_data(docs, columns=tuple(docs.columns))
    clean = found.withColumn("text", pii.redact(F.col("text"), F.col("found")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, with their number and digests; null and empty texts have none."""
    return bpe.encode_texts(docs, read_vocabulary(), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("personal data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written before the next reads it."""
    docs = table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
