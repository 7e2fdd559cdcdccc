"""A ledger of the pages, files or batches a job has loaded, used for exactly-once loading."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake import schemas
from quotelake.operators.lookup import Lookup
from quotelake.runtime import materialize_with_metrics
from quotelake.sources.files import Location
from quotelake.sources.tables import Table, as_they_are

# Each load appends a small claims file. Compact them after this many loads (roughly daily).
LOADS_BETWEEN_MERGES = 288


@dataclass(frozen=True)
class Load:
    """The work units claimed by one run. If `resumed`, some rows may already have been written.

    `known` holds existing claims for the candidate units, or None on the ledger's first use.
    """

    number: int
    units: Lookup
    resumed: bool
    known: DataFrame | None

    @property
    def is_empty(self) -> bool:
        """Whether the load has no units to process."""
        return self.units.count == 0


class Ledger:
    """Tracks loads: a job claims work units, writes its tables, then marks the load as finished.

    An unfinished load is retried with its original claims, including timestamps, so the retry
    produces the same rows and can append only the missing ones. The retry must receive the
    original input, which both bookmarks and streams guarantee. An optional `size` column holds
    each unit's row count and identifies units large enough to skew a join.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        unit_schema: StructType,
        keys: Sequence[str],
    ):
        self.keys = list(keys)
        self.claims = Table(
            spark, f"{path}/claims", schemas.columns(unit_schema, load_no=schemas.LONG)
        )
        self._begun = Location(spark, f"{path}/begun")
        self._finished = Location(spark, f"{path}/finished")

    def adopt(self, target: Table) -> None:
        """On first use, bootstrap the ledger with the units already in `target`."""
        if self._finished.exists():
            return
        if target.exists():
            units_df = target.read().select(self.keys).distinct()
            self.claims.append(
                units_df.withColumn("load_no", F.lit(0)), layout=as_they_are
            )
        self._finished.mark("0")

    def finished_units(self) -> DataFrame:
        """Return the units of all finished loads."""
        return self.claims.read(F.col("load_no") <= int(self._finished.note() or 0))

    def claim(self, candidates_df: DataFrame) -> Load:
        """Claim the new units in `candidates_df`, along with those of any unfinished load."""
        last_started, last_finished = (
            int(marker.note() or 0) for marker in (self._begun, self._finished)
        )
        load_no = max(last_started, last_finished + 1)
        resumed = last_started > last_finished
        weight_col = "size" if "size" in candidates_df.columns else None
        unclaimed_df, existing_claims_df = self._compare(candidates_df)
        units = new_units = Lookup(unclaimed_df, self.keys, weight_col)
        if resumed:
            unfinished_df = self.claims.read(F.col("load_no") == load_no).drop(
                "load_no"
            )
            units = Lookup(
                unfinished_df.unionByName(new_units.rows), self.keys, weight_col
            )
        elif new_units.count:
            self._begun.mark(str(load_no))
        if new_units.count:
            self.claims.append(
                new_units.rows.withColumn("load_no", F.lit(load_no)), layout=as_they_are
            )
        return Load(load_no, units, resumed, existing_claims_df)

    def finish(self, load: Load) -> None:
        """Mark `load` as finished once all of its tables have been written."""
        if load.is_empty:
            return
        self._finished.mark(str(load.number))
        if load.number % LOADS_BETWEEN_MERGES == 0:
            self.claims.rewrite(
                self.claims.revise(), layout=lambda df: df.sort(self.keys)
            )

    def _compare(self, candidates_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Return the unclaimed candidate units and the existing claims for the rest.

        Only claims within the candidates' range of the first key are read, which skips old files.
        """
        if not self.claims.exists():
            return candidates_df, None
        key = F.col(self.keys[0])
        key_type = candidates_df.schema[self.keys[0]].dataType
        candidates_df, bounds = materialize_with_metrics(
            candidates_df, low=F.min(key).cast("string"), high=F.max(key).cast("string")
        )
        in_range = key.between(
            F.lit(bounds["low"]).cast(key_type), F.lit(bounds["high"]).cast(key_type)
        )
        claims_df = self.claims.revise(in_range)
        return candidates_df.join(claims_df, self.keys, "left_anti"), claims_df.join(
            candidates_df, self.keys, "semi"
        )
