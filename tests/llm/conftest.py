"""Shared fixtures for the corpus operator tests."""

import pytest

from loanlens.llm import scratch, shards, word_blocks
from tests.support import settings


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-data code paths on small inputs: shuffle joins, many blocks and many shards."""
    monkeypatch.setattr(scratch, "SMALL_ROWS", -1)
    monkeypatch.setattr(word_blocks, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(shards, "KEYS_PER_SHARD", 3_000)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, conf_overrides):
        yield
