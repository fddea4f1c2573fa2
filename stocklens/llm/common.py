"""Shared steps: stored intermediate results, and connected groups of linked nodes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.session import state_path


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a compressed table in the shared checkpoint folder."""
    path = state_path(df.sparkSession, f"step-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """The group of every linked node: ``node``, and ``root``, the smallest node of its group.

    ``links`` has two columns of node numbers; direction, repeats and links of a node to itself
    don't matter. Nodes that are their group's root, or that have no link, get no row.

    Large-star and small-star steps alternate until nothing changes: each hangs the neighbours
    of a node on the smallest of them. Minima are combined before the shuffle and the joins can
    be split, so a node with very many links needs no task of its own.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    links = stored(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node > root").distinct()
    )
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        large = both.join(lowest, "node").where("root > node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        large = stored(large.distinct())
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(lowest, "node").select(F.explode(F.array("node", "root")).alias("node"), F.col("low").alias("root"))
        links = stored(small.where("node > root").distinct())
        before, state = state, _state(links)
        if state == before:
            break
    return links


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
