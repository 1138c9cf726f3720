"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before left, decides about all of them and
returns what remains. ``run`` writes every stage's result to the session's shared folder, so
that a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.columns import ASIDE, brought_back, set_aside
from tripline.llm.components import stored
from tripline.llm.executors import tokenizer_path
from tripline.llm.jobs import GOOD_SCORE
from tripline.llm.mixing import mix_sources
from tripline.llm.near_duplicates import near_duplicates
from tripline.llm.packing import pack_documents
from tripline.llm.passages import remove_repeats
from tripline.llm.quality import fit_quality, score_quality


def keep_good_documents(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drops the documents that the quality classifier takes for bad ones."""
    model = fit_quality(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    scored = score_quality(set_aside(documents, "text"), model)
    return brought_back(scored.where(F.col("score") >= GOOD_SCORE), documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Keeps the first document of each group of near duplicates.

    Of rows that share an id, one stays. Rows without an id come after all others in their
    group, and stay only if they are its first.
    """
    aside = rows = set_aside(documents, "doc_id", "text")
    key = "doc_id"
    if not documents.where("doc_id is null").isEmpty():
        in_order = aside.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        rows, key = stored(in_order.withColumn("row_key", F.monotonically_increasing_id()), "keyed"), "row_key"
    groups = stored(near_duplicates(rows.select(F.col(key).alias("doc_id"), "text"), 80), "groups")
    left = rows.join(groups.where("not kept").select(F.col("doc_id").alias(key)), key, "left_anti")
    repeated = documents.where("doc_id is not null").groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    if not repeated.isEmpty():
        without_id = left.where("doc_id is null")
        left = left.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(without_id)
    return brought_back(left, documents.columns)


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Removes passages of 35 words and more that occur several times."""
    return remove_repeats(documents, 35)


def mix_by_weight(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Repeats and thins out documents so that the sources have their weights' shares."""
    mixed = mix_sources(set_aside(documents, "doc_id", "text", "source").withColumnRenamed(ASIDE, "others"))
    return brought_back(mixed.withColumnRenamed("others", ASIDE), documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Tokens of all documents, packed into sequences of 2,048."""
    return pack_documents(documents, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("mixing", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a folder."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, tables), name.replace(" ", "-"))
    return documents
