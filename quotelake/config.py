"""Environment-based settings and Spark session setup."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace

from pyspark.sql import SparkSession

from quotelake.operators.pages import DEFAULT_LAYOUT, ListingLayout
from quotelake.sources.files import fast_listing_conf
from quotelake.sources.lake import Lake
from quotelake.sources.warehouse import Warehouse

SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A pipeline generates more classes than the default cache holds, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the call site of each expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ENVIRONMENT_PREFIX = "QUOTELAKE_"
_PARSERS = {
    "legacy_parquet": lambda text: text.lower() == "true",
    "warehouse_connections": int,
}


@dataclass(frozen=True)
class Settings:
    """Lake, warehouse and page layout settings. Each field is read from `QUOTELAKE_<FIELD>`."""

    lake_root: str | None = None
    legacy_parquet: bool = False
    storage_endpoint: str | None = None
    storage_access_key: str | None = field(default=None, repr=False)
    storage_secret_key: str | None = field(default=None, repr=False)
    warehouse_url: str | None = field(default=None, repr=False)
    warehouse_user: str | None = None
    warehouse_password: str | None = field(default=None, repr=False)
    warehouse_jdbc_class: str | None = None
    warehouse_prefix: str = ""
    warehouse_connections: int = 8
    table_class: str = DEFAULT_LAYOUT.table_class
    symbol_class: str = DEFAULT_LAYOUT.symbol_class
    name_class: str = DEFAULT_LAYOUT.name_class
    link_class: str | None = DEFAULT_LAYOUT.link_class

    @classmethod
    def from_environment(cls, environment: Mapping[str, str] = os.environ) -> Settings:
        """Load settings from the environment, using defaults for unset or empty variables."""
        raw = {
            setting.name: environment.get(_ENVIRONMENT_PREFIX + setting.name.upper())
            for setting in fields(cls)
        }
        return cls(
            **{
                name: _PARSERS.get(name, str)(raw[name])
                for name in _drop_empty_values(raw)
            }
        )

    def spark_options(self) -> dict[str, str]:
        """Return the Spark options for an S3-compatible object store, omitting unset values."""
        return _drop_empty_values(
            {
                "spark.hadoop.fs.s3a.endpoint": self.storage_endpoint,
                "spark.hadoop.fs.s3a.path.style.access": self.storage_endpoint
                and "true",
                "spark.hadoop.fs.s3a.access.key": self.storage_access_key,
                "spark.hadoop.fs.s3a.secret.key": self.storage_secret_key,
            }
        )

    def layout(self) -> ListingLayout:
        """Return the listing page layout with the configured CSS classes."""
        return ListingLayout(
            self.table_class, self.symbol_class, self.name_class, self.link_class
        )

    def lake(self, spark: SparkSession, **paths: str) -> Lake:
        """Return the configured lake. `paths` overrides the locations of the named tables."""
        base = Lake(spark, self._required("lake_root"), self.legacy_parquet)
        overrides = {
            name: replace(getattr(base, name), path=path)
            for name, path in paths.items()
        }
        return Lake(spark, base.root, self.legacy_parquet, **overrides)

    def warehouse(self, spark: SparkSession) -> Warehouse:
        """Return the configured warehouse."""
        properties = {
            "user": self.warehouse_user,
            "password": self.warehouse_password,
            "driver": self.warehouse_jdbc_class,
        }
        return Warehouse(
            spark,
            self._required("warehouse_url"),
            _drop_empty_values(properties),
            self.warehouse_connections,
            self.warehouse_prefix,
        )

    def _required(self, name: str) -> str:
        if value := getattr(self, name):
            return value
        raise ValueError(f"Set {_ENVIRONMENT_PREFIX}{name.upper()}.")


def build_session(settings: Settings) -> SparkSession:
    """Build the Spark session. The master and cluster size are left to `spark-submit`."""
    options = SESSION_OPTIONS | settings.spark_options()
    spark = SparkSession.builder.appName("quotelake").config(map=options).getOrCreate()
    # Streaming queries use the session config for file listing throughout their lifetime.
    for key, value in fast_listing_conf(spark).items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def _drop_empty_values(values: Mapping[str, str | None]) -> dict[str, str]:
    return {key: value for key, value in values.items() if value}
