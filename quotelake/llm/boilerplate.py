"""Cross-site boilerplate removal using only built-in DataFrame functions.

A line repeated within one site may be real content, but a line that appears on many sites is
boilerplate, such as a cookie notice or a licence. Distinct sites per line are estimated with
HyperLogLog sketches, which are compact and mergeable across partitions and crawls. Lines whose
estimate is too close to the threshold fall back to an exact distinct count.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.corpus import materialize, row_key, eager_shuffle_cleanup
from quotelake.operators.lookup import Lookup, row_weight
from quotelake.runtime import with_columns_once

# Sketches have up to 2 ** SKETCH_BITS registers, which determines the relative standard error.
SKETCH_BITS = 12
_STANDARD_ERROR = 1.04 / math.sqrt(2**SKETCH_BITS)
# Estimates within this many standard errors of the threshold are verified with an exact count.
_ERROR_MARGIN_SIGMAS = 6
# Whitespace trimmed from both ends of a line.
_TRIM_CHARS = " \t\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 10,
    site_col: str = "source",
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` distinct sites.

    Exact duplicates of a text count as a single site, that of the copy with the smallest id, so
    republished articles are not treated as boilerplate.

    Text is split on line feeds, and lines are trimmed before comparison. Blank lines are always
    kept. All columns are preserved regardless of name; only `text` and, if present, `n_chars` are
    updated. A text that is entirely boilerplate becomes blank, or its row is dropped if
    `drop_emptied` is set. No other rows are dropped.

    Null and empty texts are unchanged, and long texts are never truncated. Null sites are not
    counted, but their documents are still cleaned. Duplicate rows do not increase the site count
    and are cleaned identically, even with null ids. Empty input returns an empty DataFrame.
    """
    lines = materialize(hash_lines(docs, site_col))
    with eager_shuffle_cleanup(docs.sparkSession):
        cross_site_lines = find_cross_site_lines(
            assign_canonical_site(lines), min_sites
        )
        lookup = Lookup(cross_site_lines, ["line_hash"], weight="occurrences")
    to_remove = (
        lookup.attach(lines)
        .groupBy("key")
        .agg(F.collect_set("line_no").alias("dropped"))
    )
    df = docs.select(F.struct("*").alias("row"), row_key()).join(
        to_remove, "key", "left"
    )
    df = with_columns_once(
        df, {"text": _remove_lines(F.col("row.text"), F.col("dropped"))}
    )
    if drop_emptied:
        df = df.filter(~F.btrim("text", F.lit(_TRIM_CHARS + "\n")).eqNullSafe(""))
    cleaned_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_row = cleaned_row.withField("n_chars", length)
    output_row = F.when(F.col("text").isNull(), F.col("row")).otherwise(cleaned_row)
    return df.select(F.inline(F.array(output_row)))


def hash_lines(docs: DataFrame, site_col: str = "source") -> DataFrame:
    """Return one row per non-blank line: document `key`, `site`, `line_no` and `line_hash`."""
    lines = docs.select(
        row_key(),
        F.col(site_col).cast("string").alias("site"),
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    trimmed = F.btrim("line", F.lit(_TRIM_CHARS))
    line_hash = F.unhex(F.md5(trimmed)).alias("line_hash")
    return lines.filter(trimmed != "").select("key", "site", "line_no", line_hash)


def assign_canonical_site(lines: DataFrame) -> DataFrame:
    """Return the `line_hash` and canonical `site` for each row from `hash_lines`.

    A text's canonical site comes from its lowest-id copy that has a non-null site.
    """
    lines = lines.select("key.*", "site", "line_hash")
    first_copy = F.min(F.when(F.col("site").isNotNull(), F.struct("doc_id", "site")))
    is_republished = F.min("site") != F.max("site")
    republished = (
        lines.groupBy("text_hash")
        .agg(
            F.when(is_republished, first_copy["site"]).alias("first_site"), row_weight()
        )
        .filter(F.col("first_site").isNotNull())
    )
    lines = Lookup(republished, ["text_hash"]).attach(lines, "left")
    return lines.select("line_hash", F.coalesce("first_site", "site").alias("site"))


def build_site_sketches(lines: DataFrame) -> DataFrame:
    """Aggregate by `line_hash` into an `occurrences` count and an HLL `sketch` of its sites."""
    # Add a prefix because HLL sketches ignore the empty string, which is a valid site name.
    prefixed_site = F.concat(F.lit("/"), F.col("site"))
    return lines.groupBy("line_hash").agg(
        F.count("*").alias("occurrences"),
        F.hll_sketch_agg(prefixed_site, SKETCH_BITS).alias("sketch"),
    )


def merge_site_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge `build_site_sketches` outputs from several crawls without rescanning their text."""
    return (
        reduce(DataFrame.unionByName, sketches)
        .groupBy("line_hash")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketches: DataFrame | None = None
) -> DataFrame:
    """Find lines that appear on at least `min_sites` distinct sites.

    Returns `line_hash`, `occurrences`, `n_sites` and `is_exact`. Pass `sketches` to reuse
    precomputed sketches of the same lines.
    """
    margin = math.ceil(_ERROR_MARGIN_SIGMAS * _STANDARD_ERROR * min_sites)
    sketches = build_site_sketches(lines) if sketches is None else sketches
    estimate = F.hll_sketch_estimate("sketch").alias("n_sites")
    candidates = materialize(
        sketches.filter(F.col("occurrences") >= min_sites)
        .select("line_hash", "occurrences", estimate)
        .filter(F.col("n_sites") >= min_sites - margin)
    )
    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline = candidates.filter(~is_above_margin).drop("n_sites")
    exact_counts = (
        Lookup(borderline, ["line_hash"], weight="occurrences")
        .attach(lines.select("line_hash", "site").distinct())
        .groupBy("line_hash", "occurrences")
        .agg(F.count("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    approx_counts = candidates.filter(is_above_margin).withColumn(
        "is_exact", F.lit(False)
    )
    return approx_counts.unionByName(exact_counts.withColumn("is_exact", F.lit(True)))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from `text`. Return null if `line_numbers` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(keep_indices, lambda i: lines[i]), "\n")

    # Bind the split to a lambda argument so it is evaluated once rather than once per line.
    cleaned_text = F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
    return F.when(line_numbers.isNotNull(), cleaned_text)
