"""The operators of this package applied to whole tables, with production parameters.

Every job takes the session and the folder that holds the tables, and returns one row per
row of its table. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.llm.executors import tokenizer_path
from tripline.llm.hard_negatives import hard_negatives
from tripline.llm.importance import importance_sample
from tripline.llm.language_model import score_texts
from tripline.llm.mixing import plan_mix, words_taken
from tripline.llm.near_duplicates import near_duplicates
from tripline.llm.near_vectors import near_vectors
from tripline.llm.packing import pack_documents
from tripline.llm.passages import find_repeats
from tripline.llm.perspectives import rotate_perspectives
from tripline.llm.quality import fit_quality, score_quality
from tripline.llm.token_prefixes import count_tokens
from tripline.llm.top_matches import top_matches
from tripline.llm.warc import archive_round_trip

#: Documents that score less are taken for bad ones.
GOOD_SCORE = 0.3


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048, with their checksums."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    pieces = pack_documents(documents, tokenizer_path("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a 512-token context."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    counted = count_tokens(documents, tokenizer_path("byte_bpe_50k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return near_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), 0.9)


def duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents at a similarity of 0.85, and the one of each to keep."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"), 85)


def best_vector_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all embeddings."""
    return top_matches(spark.read.parquet(f"{tables}/embeddings.parquet"), F.col("vec_id") % 50 == 0, 5)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as it is read back from the web archives that it was written to."""
    records = archive_round_trip(spark, spark.read.parquet(f"{tables}/pages.parquet"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality scores of all documents, from a model that a fifth of the labels stay out of.

    The held-out rows, told by a checksum of their ids, show how well the model does.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(documents, fit_quality(documents, labels.where(~held_out)))
    good = (F.col("score") >= GOOD_SCORE).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", good.alias("predicted"))


def mixed_words(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of all sources, weighted 5, 2, 1 in turn, takes of each document."""
    planned = plan_mix(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source"))
    return planned.select("doc_id", "size", "source_size", "target", words_taken().alias("taken"))


def passage_removals(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that lie in repeated passages of 35, and a digest of the others."""
    found = find_repeats(spark.read.parquet(f"{tables}/documents.parquet"), 35)
    kept = F.sha2(F.col("kept_text").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_removed", F.coalesce(kept, "words_sha256").alias("kept_sha256"))


def speaker_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation as each of its speakers would be trained to continue it."""
    return rotate_perspectives(spark.read.parquet(f"{tables}/conversations.parquet"))


def target_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Weights of all documents by their likeness to the benchmark texts, and a draw of 5%."""
    documents, target = (spark.read.parquet(f"{tables}/{name}.parquet") for name in ("documents", "benchmark"))
    drawn = importance_sample(documents, target)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely a model of the corpus finds each document; a tenth of them stay out of it."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)


def contrastive_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth vector.

    Every seventh vector gets the next label, as mislabelled rows would.
    """
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
