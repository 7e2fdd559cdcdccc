"""Queries that run each operator with production parameters on full tables in a corpus folder.

The folder holds the Parquet tables `documents`, `labels`, `benchmark`, `pages` and `conversations`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import boilerplate, decontamination, toxicity
from quotelake.llm.corpus import text_or_empty
from quotelake.llm.jaccard_join import JaccardJoin
from quotelake.llm.main_text import extract_main_text
from quotelake.llm.packing import pack_documents
from quotelake.llm.perspectives import rotate_perspectives, with_token_masks
from quotelake.llm.substrings import remove_repeats
from quotelake.llm.suffix_tree import score_documents


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table_name}.parquet")


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on the folder's labels, excluding the 25% holdout set."""
    train_labels_df = read_table(spark, folder, "labels").filter(~_is_label_held_out())
    return toxicity.train_classifier(
        read_table(spark, folder, "documents"), train_labels_df
    )


def remove_cross_site_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines that appear in ten or more sources."""
    return boilerplate.remove_boilerplate(read_table(spark, folder, "documents"))


def measure_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 13-grams."""
    index = decontamination.build_index(read_table(spark, folder, "documents"))
    matches_df = decontamination.find_matches(
        index, read_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return decontamination.contamination(index, matches_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def format_chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations from each participant's perspective, with token ids and loss masks."""
    return with_token_masks(
        rotate_perspectives(read_table(spark, folder, "conversations"))
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and edge count at a word 5-gram Jaccard similarity >= 0.8."""
    return JaccardJoin(read_table(spark, folder, "documents")).classes().drop("text_id")


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id",
        _is_label_held_out().alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def score_with_suffix_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree trained on 80% of the corpus."""
    scores_df = score_documents(
        read_table(spark, folder, "documents"), _fold_id(5) != 1
    )
    return scores_df.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        *["n_tokens", "n_known", "train_tokens", "base_score", "score", "mean_depth"],
    )


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    deduplicated_df = remove_repeats(read_table(spark, folder, "documents"))
    # The pattern skips single spaces, which are by far the most common separator.
    normalized_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def pack_training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each fragment's position and checksum."""
    packed_df = pack_documents(read_table(spark, folder, "documents"))
    return packed_df.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def extract_page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main article of each web page as plain text."""
    articles_df = extract_main_text(read_table(spark, folder, "pages"))
    return articles_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _fold_id(n_folds: int) -> Column:
    """Assign a deterministic fold by hashing the document id. Null ids map to fold 0."""
    return F.crc32(text_or_empty("doc_id")) % n_folds


def _is_label_held_out() -> Column:
    return _fold_id(4) == 2
