"""Lower the library's size limits so that small test inputs exercise the code paths for cluster-scale data."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

TINY_LIMITS = {
    "trajmill.operators.covariance.TILE_ATOMS": 4,
    "trajmill.operators.covariance.LANE_FRAMES": 16,
    "trajmill.operators.covariance.PORTION_BYTES": 1,
    "trajmill.operators.bootstrap.BLOCK_FRAMES": 16,
    "trajmill.operators.clustering.BLOCK_POINTS": 100,
    "trajmill.operators.energy_model.DENSE_FEATURES": 3,
    "trajmill.operators.ordering.BLOCK_BITS": 2,
    "trajmill.operators.principal_components.DIRECT_COORDINATES": 12,
    "trajmill.operators.principal_components.ONE_TASK_VALUES": 1000,
    "trajmill.operators.similarity.HAND_SIZE": 2,
    "trajmill.operators.similarity.LANE_SIZE": 3,
    "trajmill.operators.surface.PATCH_ATOMS": 5,
    "trajmill.operators.tiers.BLOCK_HITS": 7,
    "trajmill.skew.BROADCAST_ROWS": 0,
    "trajmill.sources.text_files.CHUNK_LINES": 50,
    "trajmill.streaming.binding_energy.BLOCK_FRAMES": 16,
    "trajmill.streaming.hbonds.BLOCK_POSITIONS": 500,
}

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
}


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch, session_conf(spark, CLUSTER_LIKE_CONF):
        for name, value in TINY_LIMITS.items():
            patch.setattr(name, value)
        yield
