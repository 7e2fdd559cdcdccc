"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All
stages except the last return document rows. Each result is written to Parquet and read back to
truncate lineage, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation, accepts null ids, and returns no rows
for empty input. The first four stages preserve extra columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.llm.boilerplate import remove_boilerplate
from quotelake.llm.corpus import eager_shuffle_cleanup
from quotelake.llm.decontamination import decontaminate
from quotelake.llm.jaccard_join import JaccardJoin
from quotelake.llm.packing import pack_documents
from quotelake.llm.queries import read_table, toxicity_model
from quotelake.llm.toxicity import drop_toxic
from quotelake.runtime import new_scratch_path


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in `sf_dir`.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sites, and drop documents left empty as a result.

    Texts that were already null or empty are kept. Null sources do not count as sites. Exact
    duplicates of a text count as one site, so they reach the next stage, which keeps the first.
    """
    return remove_boilerplate(docs, drop_emptied=True)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates.

    Identical rows are duplicates, all texts without words form one cluster, and null ids sort first.
    """
    return JaccardJoin(docs).deduplicated()


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words belong to a benchmark phrase.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split document tokens into segments packed into 1024-token sequences.

    Every row is packed. A null or empty text produces only the end token.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments.

    Each stage writes its table under `output_dir`, which defaults to a new directory in shared
    scratch storage. If a table already exists, the run fails instead of overwriting it.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with eager_shuffle_cleanup(spark):
            result = stage(spark, df, sf_dir)
            result.write.parquet(f"{output_dir}/{name}")
        df = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return df
