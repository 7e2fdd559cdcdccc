"""Tests for settings and the command-line interface."""

from __future__ import annotations

import pytest

from quotelake import cli
from quotelake.catalog import QUERIES
from quotelake.config import Settings


def test_settings_load_from_environment_and_hide_secrets():
    # The endpoint and credentials are dummy values.
    settings = Settings.from_environment(
        {
            "QUOTELAKE_STORAGE_ENDPOINT": "https://storage.example",
            "QUOTELAKE_STORAGE_ACCESS_KEY": "made-up-id",
            "QUOTELAKE_STORAGE_SECRET_KEY": "made-up-secret",
        }
    )
    assert (
        settings.spark_options()["spark.hadoop.fs.s3a.secret.key"] == "made-up-secret"
    )
    assert "made-up" not in repr(settings)
    assert Settings.from_environment({}).spark_options() == {}
    with pytest.raises(ValueError, match="QUOTELAKE_LAKE_ROOT"):
        settings.lake(None)


def test_lists_every_query_with_description(capsys):
    cli.main(["list-queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and all(descriptions.values())
