"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(2012). Exact duplicates collapse into one node. Nodes whose MinHash signatures match in a band
share an LSH bucket. Signatures are compared incrementally, and a pair is pruned as soon as it is
unlikely to reach the threshold. Texts are fetched only for the remaining candidate pairs, whose
similarity is then computed exactly.

Large buckets are split into blocks, and each pair of blocks forms a tile of bounded size. Pairs are
generated only within a tile, which outputs one row per member. Boilerplate shared by many texts
would skew buckets with otherwise unrelated texts. These are first filtered out of skewed buckets
using an upper bound on shingle overlap, which introduces no false negatives.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.llm import minhash
from quotelake.llm.chunks import ChunkedCorpus
from quotelake.llm.corpus import (
    long_id,
    materialize,
    eager_shuffle_cleanup,
    text_or_empty,
)
from quotelake.llm.minhash import BOTH, LEFT, RIGHT, TILE_KEYS, MinHashConfig
from quotelake.operators.components import find_connected_components
from quotelake.operators.lookup import Lookup
from quotelake.runtime import get_shuffle_partitions, spread

# Approximate per-block limits on members and total shingles; the tighter limit applies.
MAX_BLOCK_MEMBERS = 1024
MAX_BLOCK_SHINGLES = 500_000
# A bucket with more blocks than this is skewed: prefiltering is cheaper than comparing its tiles.
SKEW_THRESHOLD_BLOCKS = 4

_TILE_SCHEMA = "band int, bucket long, tile long"
_MEMBER_TYPE = "struct<doc_id: long, node: long>"
_LINK_SCHEMA = (
    f"member {_MEMBER_TYPE}, anchor {_MEMBER_TYPE}, linked long, "
    "partners array<long>, similarities array<double>"
)


class JaccardJoin:
    """Near-duplicate links between the documents of a table, computed eagerly on construction.

    Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width
    counts as one shingle, so null, empty and blank texts all match each other. Texts are never
    truncated. Duplicate rows are treated like any other exact duplicates, null ids sort first, and
    other columns are ignored. If linked texts tie for the smallest id, only one becomes the cluster
    representative. Empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        matching: MinHashConfig = MinHashConfig(),
        block_members: int = MAX_BLOCK_MEMBERS,
    ):
        self._docs = docs
        self._matching = matching
        self._block_members = block_members
        self._texts = docs.select(long_id(), _text_digest(), text_or_empty())
        with eager_shuffle_cleanup(docs.sparkSession):
            self._signed = materialize(self._sign())
            self._nodes = materialize(self._distinct_texts())
            self._links = materialize(
                self._verify(materialize(self._prune(self._tiles())))
            )

    def classes(self) -> DataFrame:
        """Return `doc_id`, `class_id`, `n_links` and `text_id` for each input row.

        A class is a connected component of the similarity graph, identified by its smallest
        `doc_id`. `n_links` counts the other rows that meet the similarity threshold, including
        exact duplicates. `text_id` is the smallest id with identical text, as used by `links`.
        """
        linked_nodes = (
            self._classified()
            .filter("n_links > 0")
            .withColumnRenamed("doc_id", "text_id")
        )
        joined = Lookup(linked_nodes, ["digest"], weight="copies").attach(
            self._signed.select("doc_id", "digest"), "left"
        )

        def default_to_doc_id(name: str) -> Column:
            return (
                F.when(F.isnull("n_links"), F.col("doc_id"))
                .otherwise(F.col(name))
                .alias(name)
            )

        n_links = F.coalesce("n_links", F.lit(0)).alias("n_links")
        return joined.select(
            "doc_id",
            default_to_doc_id("class_id"),
            n_links,
            default_to_doc_id("text_id"),
        )

    def links(self) -> DataFrame:
        """Return each link between distinct texts once, as `doc_id`, `partners` and `similarities`.

        Each text is identified by its smallest id and has one row per tile in which it has partners.
        """
        matched = self._links.filter(F.size("partners") > 0)
        return matched.select("member.doc_id", "partners", "similarities")

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each class, preserving all input columns."""
        representatives = (
            self._classified().filter("is_first").select(_null_safe_join_key())
        )
        keyed_docs = self._docs.select(
            F.struct("*").alias("row"), long_id(), _text_digest()
        )
        retained = keyed_docs.select("row", _null_safe_join_key()).join(
            representatives, "identity", "left_semi"
        )
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy("identity")
        )
        return (
            retained.withColumn("repeat", row_number)
            .filter("repeat = 1")
            .select("row.*")
        )

    def _sign(self) -> DataFrame:
        return spread(self._texts).mapInArrow(
            partial(minhash.sign, matching=self._matching),
            "doc_id long, digest binary, size long, signature binary",
        )

    def _distinct_texts(self) -> DataFrame:
        return (
            self._signed.groupBy("digest", "size", "signature")
            .agg(
                F.count("*").alias("copies"),
                F.min(F.struct("doc_id")).doc_id.alias("doc_id"),
            )
            .withColumn("node", F.monotonically_increasing_id())
        )

    def _tiles(self) -> DataFrame:
        """Replicate each node in a shared bucket to every tile that contains its block."""
        band_width = self._matching.band_values
        band = F.explode(F.sequence(F.lit(0), F.lit(self._matching.bands - 1)))
        bucket = F.xxhash64(
            F.substring("signature", F.col("band") * band_width + 1, band_width)
        )
        banded = self._nodes.withColumn("band", band).select(
            "band", bucket.alias("bucket"), "node", "size"
        )
        buckets = self._shared_buckets(banded)
        if (buckets.measured["most_blocks"] or 0) > SKEW_THRESHOLD_BLOCKS:
            banded = materialize(
                self._thin_out(buckets.attach(banded)).select(banded.columns)
            )
            buckets = self._shared_buckets(banded)
        members = buckets.attach(banded).join(
            self._nodes.select("node", "signature"), "node"
        )
        block = F.pmod(F.xxhash64("node"), F.col("blocks"))
        other_block = F.col("other")
        members = members.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        tile = (
            F.least(block, other_block) * F.col("blocks")
            + F.greatest(block, other_block)
        ).alias("tile")
        side = (
            F.when(block < other_block, LEFT)
            .when(block > other_block, RIGHT)
            .otherwise(BOTH)
            .alias("side")
        )
        return members.select("band", "bucket", tile, side, "node", "signature")

    def _shared_buckets(self, banded: DataFrame) -> Lookup:
        load_factor = F.greatest(
            F.count("*") / self._block_members, F.sum("size") / MAX_BLOCK_SHINGLES
        )
        buckets = banded.groupBy("band", "bucket").agg(
            F.count("*").alias("members"),
            F.least(F.ceil(load_factor), F.count("*")).alias("blocks"),
        )
        shared = buckets.filter("members > 1")
        return Lookup(
            shared, ["band", "bucket"], weight="members", most_blocks=F.max("blocks")
        )

    def _thin_out(self, members: DataFrame) -> DataFrame:
        """Drop texts from skewed buckets if their overlap with all other texts there is too low."""
        members = materialize(members)
        is_skewed = F.col("blocks") > SKEW_THRESHOLD_BLOCKS
        skewed = members.filter(is_skewed)
        build_overlap = partial(minhash.ShingleOverlap, matching=self._matching)
        chunks = ChunkedCorpus(
            materialize(self._texts_of(skewed).select("node", "text"))
        )
        doc_freqs = chunks.pool(
            lambda chunk: build_overlap(chunk).holders(), np.add.reduceat
        )
        candidates = chunks.apply(
            lambda chunk, freqs: build_overlap(chunk).hopeful(freqs),
            "node long",
            doc_freqs,
        )
        return members.filter(~is_skewed).unionByName(
            skewed.join(candidates, "node", "left_semi")
        )

    def _prune(self, tiles: DataFrame) -> DataFrame:
        return _repartition_by_tile(tiles, "side").mapInArrow(
            partial(minhash.prune, matching=self._matching),
            f"{_TILE_SCHEMA}, node long, partners array<long>",
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        return _repartition_by_tile(
            candidates.join(self._texts_of(candidates), "node"), "node"
        ).mapInArrow(partial(minhash.verify, matching=self._matching), _LINK_SCHEMA)

    def _texts_of(self, df: DataFrame) -> DataFrame:
        """Look up `text`, `doc_id` and `copies` for each distinct `node` in `df`."""
        referenced_nodes = self._nodes.join(
            df.select("node").distinct(), "node", "left_semi"
        )
        return (
            self._texts.select(_null_safe_join_key(), "text")
            .join(
                referenced_nodes.select(
                    _null_safe_join_key(), "node", "doc_id", "copies"
                ),
                "identity",
            )
            .drop("identity")
            .repartition("node")
            .distinct()
        )

    def _classified(self) -> DataFrame:
        """Return each distinct text with its class id, link count and representative flag."""
        roots = find_connected_components(self._links.select("member", "anchor")).rows
        link_counts = self._links.groupBy("member.node").agg(
            F.sum("linked").alias("linked")
        )
        components = roots.select("node.node", "root").join(link_counts, "node")
        root = F.coalesce("root", F.struct("doc_id", "node"))
        return self._nodes.join(components, "node", "left").select(
            "digest",
            "doc_id",
            "copies",
            root.doc_id.alias("class_id"),
            (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            (root.node == F.col("node")).alias("is_first"),
        )


def _text_digest() -> Column:
    return F.unhex(F.md5(text_or_empty())).alias("digest")


def _null_safe_join_key() -> Column:
    """Build a join key shared only by duplicate rows. Using a struct lets null ids match."""
    return F.struct("doc_id", "digest").alias("identity")


def _repartition_by_tile(df: DataFrame, sort_col: str) -> DataFrame:
    """Repartition and sort by tile. Tiles are small but CPU-heavy, so prevent AQE coalescing."""
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *TILE_KEYS)
    return partitioned.sortWithinPartitions(*TILE_KEYS, sort_col)
