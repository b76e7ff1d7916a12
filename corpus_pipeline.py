"""From raw documents to token ids, stage by stage.

Each stage takes the documents that the one before kept, and its result is
written and read again in between.  Toxic documents, all but one document of
each group of near-duplicates and documents that hold benchmark items are left
out; personal data is masked; what remains is encoded.

Stages keep documents with a null or empty text, and rows without an id.  All
columns come back as they were, also if a stage uses a column of the same name
itself.  Of rows with the same id and text one stays.  Tables without rows give
a result without rows.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmarts.llm.byte_pairs import encode_texts, read_vocabulary
from bizmarts.llm.columns import without_ids
from bizmarts.llm.decontamination import leaked_items
from bizmarts.llm.near_duplicates import near_duplicate_groups
from bizmarts.llm.personal_data import mask_personal_data
from bizmarts.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from bizmarts.sources.storage import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose most toxic term is less likely toxic than the threshold."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    # Numbered names cannot clash with those of the scores.
    names = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    scored = score_toxicity(docs.withColumnsRenamed(names), model, names["text"]).where(F.col("toxicity") < THRESHOLD)
    return scored.select(*[F.col(own).alias(c) for c, own in names.items()])


def with_row_key(docs: DataFrame) -> DataFrame:
    """Each document as a ``row`` beside its ``text`` and a ``row_key`` that only rows with the same id (or none) and the same text share.

    Rows without an id come last.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    return docs.select(key.alias("row_key"), "text", F.struct("*").alias("row"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike; rows with the same id and text become one."""
    keyed = with_row_key(docs)
    groups = near_duplicate_groups(keyed, "row_key", width=5).checkpoint()
    single = without_ids(keyed.select("row_key", "row"), "row_key", groups.where(~F.col("kept")).select("row_key"))
    repeated = groups.where("kept and n_shingles > 0").groupBy("row_key").count().where("count > 1").select("row_key").checkpoint()
    if repeated.isEmpty():
        return single.select("row.*")
    once = single.join(repeated, "row_key", "left_semi").select(*single.columns).dropDuplicates(["row_key"])
    return without_ids(single, "row_key", repeated).union(once).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = with_row_key(docs)
    leaks = leaked_items(keyed.select(F.col("row_key").alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return without_ids(keyed.select("row_key", "row"), "row_key", leaks.select("doc_id")).select("row.*")


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their personal data masked and ``n_chars`` counted anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the token ids of their text."""
    return encode_texts(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_private),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; results in between go to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = os.path.join(checkpoint_root(spark), f"corpus-{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
