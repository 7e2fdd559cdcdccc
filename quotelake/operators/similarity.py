"""An exact similarity join on the trigram sets of names, using prefix filtering.

With trigrams sorted by ascending frequency, two similar names must share one in their prefixes.
See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). There are too
few distinct trigrams for a single one to be a selective join key at scale, so names are joined on
trigram pairs instead: they must share two trigrams in prefixes that are one longer. Very long
names, which would generate too many pairs, and very short ones, which may share only one trigram,
are joined on single trigrams.

Candidates are first pruned using a 64-bit bitmap of their trigrams. Each differing bit implies a
trigram that only one name has, which eliminates most candidates with no false negatives.
See Sandes et al., "Bitmap Filter: Speeding up Exact Set Similarity Joins" (2017).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.lookup import Lookup
from quotelake.runtime import freeze, get_shuffle_partitions, with_columns_once

# Two names are joined on trigram pairs only if the longer has at most this many trigrams.
_PAIR_SIGNATURE_LIMIT = 64


def trigrams(name: Column) -> Column:
    """Return the distinct code point trigrams of the lower-cased name."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(name), F.lit("(?s)(?=(...))."), 1)
    )


def find_similar_names(names: DataFrame, threshold: float) -> DataFrame:
    """Find all pairs of distinct `name` values with trigram Jaccard similarity >= `threshold`."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    trigrams_df = freeze(_sort_trigrams_by_frequency(names))
    size = F.col("size")
    min_overlap = _ceil_with_tolerance(size * threshold)
    min_overlap_with_longer = _ceil_with_tolerance(
        size * 2 * threshold / (1 + threshold)
    )
    use_pairs = (min_overlap >= 2) & (size <= _PAIR_SIGNATURE_LIMIT)
    long_df = _build_signatures(
        trigrams_df, "long", min_overlap, pairs=use_pairs, singles=~use_pairs
    )
    short_df = _build_signatures(
        trigrams_df,
        "short",
        min_overlap_with_longer,
        pairs=size <= _PAIR_SIGNATURE_LIMIT,
        singles=(min_overlap < 2) | (size >= _PAIR_SIGNATURE_LIMIT * threshold),
    )
    total_size = F.col("long.size") + F.col("short.size")
    required_overlap = _ceil_with_tolerance(total_size * threshold / (1 + threshold))
    hamming_distance = F.bit_count(
        F.col("long.digest").bitwiseXOR(F.col("short.digest"))
    )
    candidates_df = (
        long_df.join(short_df, "signature")
        .filter(hamming_distance <= total_size - 2 * required_overlap)
        .filter(
            (F.col("short") < F.col("long"))
            & (F.least("long_room", "short_room") >= required_overlap)
        )
        .select(
            F.least("long.name", "short.name").alias("name_a"),
            F.greatest("long.name", "short.name").alias("name_b"),
            total_size.alias("sizes"),
        )
        .groupBy("name_a", "name_b")
        .agg(F.max("sizes").alias("sizes"))
    )
    overlap = F.size(
        F.array_intersect(trigrams(F.col("name_a")), trigrams(F.col("name_b")))
    )
    similarity = F.col("shared") / (F.col("sizes") - F.col("shared"))
    return (
        with_columns_once(candidates_df, {"shared": overlap})
        .select("name_a", "name_b", similarity.alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )


def _ceil_with_tolerance(value: Column) -> Column:
    """Round up with a small tolerance so that floating-point error cannot drop a matching pair."""
    return F.ceil(value - 1e-9).cast("int")


def _sort_trigrams_by_frequency(names: DataFrame) -> DataFrame:
    # Names are small but expensive to process, so Spark must not coalesce their partitions by size.
    num_partitions = get_shuffle_partitions(names.sparkSession)
    distinct_df = freeze(names.select("name").distinct().repartition(num_partitions))
    exploded_df = distinct_df.withColumn("gram", F.explode(trigrams(F.col("name"))))
    frequencies = Lookup(exploded_df.groupBy("gram").count(), ["gram"], weight="count")
    sorted_grams = F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"]
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("gram"), 64)
    )
    size = F.count("*").cast("int")
    return (
        frequencies.attach(exploded_df)
        .groupBy("name")
        .agg(
            sorted_grams.alias("grams"),
            size.alias("size"),
            F.bit_or(bit).alias("digest"),
        )
    )


def _build_signatures(
    trigrams_df: DataFrame,
    side: str,
    min_overlap: Column,
    pairs: Column,
    singles: Column,
) -> DataFrame:
    """Build the signatures that join each name to all names sharing `min_overlap` trigrams with it.

    `{side}_room` is an upper bound on the overlap if the signature holds the first shared trigrams.
    """
    size, grams = F.col("size"), F.col("grams")

    def make_signature(pos: Column, *tokens: Column) -> Column:
        max_overlap = size - pos - 1 + len(tokens)
        return F.struct(
            F.xxhash64(*tokens).alias("signature"), max_overlap.alias(f"{side}_room")
        )

    def get_prefix(enabled: Column, num_tokens: int) -> Column:
        return F.slice(
            grams, 1, F.when(enabled, size - min_overlap + num_tokens).otherwise(0)
        )

    def make_pair_signatures(second: Column, pos: Column) -> Column:
        return F.transform(
            F.slice(grams, 1, pos), lambda first: make_signature(pos, first, second)
        )

    single_signatures = F.transform(
        get_prefix(singles, 1), lambda gram, pos: make_signature(pos, gram)
    )
    pair_signatures = F.flatten(F.transform(get_prefix(pairs, 2), make_pair_signatures))
    name_struct = F.struct("size", "name", "digest").alias(side)
    return trigrams_df.select(
        name_struct, F.inline(F.concat(single_signatures, pair_signatures))
    )
