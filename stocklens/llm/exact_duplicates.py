"""Exact duplicates by naming: equal texts get equal integers, with no trust in a hash.

A text is cut into blocks of a fixed number of bytes. All different blocks are dealt to partitions and sorted there, and a
block's place in that order is its name. Neighbouring names are then paired and the different
pairs named in the same way, which halves each text's length, until one name per text is left.
Two texts end with the same name at the same level exactly when they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.common import stored


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", block_bytes: int = 1024) -> DataFrame:
    """For each row of ``docs``, the group of equal texts it belongs to, and the one that stays.

    Returns ``doc_id``, ``keep_id`` (the group's largest id), ``group_size`` (rows), ``kept`` and
    ``text_sha256``. Texts are compared as they are; null counts as the empty text. Rows that
    repeat an id are judged each by its own text; if their texts are equal too, they count as
    rows of their group and share one verdict. A null id stays only where its group has no other.
    """
    rows = docs.select(
        F.col(f"`{doc_id}`").alias("id"), F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b"")).alias("body")
    ).withColumn("version", F.xxhash64("body"))  # tells rows that repeat an id with another text apart
    blocks = F.greatest(F.lit(1), F.ceil(F.length("body") / block_bytes)).cast("int")
    cut = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.substring(F.col("body"), i * block_bytes + 1, F.lit(block_bytes)))
    pieces = rows.select("id", "version", blocks.alias("length"), F.posexplode(cut).alias("place", "block"))

    names = _named_blocks(pieces)
    address = _address(names.seed)
    named = pieces.select("id", "version", "length", "place", *address).join(names.table, ["h1", "h2"])
    sequence = stored(named.select("id", "version", "length", "place", "name", F.lit(1).alias("copies")))

    finished, level = [], 0
    while True:
        finished.append(sequence.where("length = 1").select("id", "version", F.lit(level).alias("level"), "name", "copies"))
        longer = sequence.where("length > 1")
        if longer.isEmpty():
            break
        sequence, level = _halved(longer), level + 1

    identity = finished[0]
    for part in finished[1:]:
        identity = identity.unionByName(part)
    identity = identity.groupBy("id", "version", "level", "name").agg(F.sum("copies").alias("copies"))
    groups = identity.groupBy("level", "name").agg(F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    found = identity.join(groups, ["level", "name"]).select(
        F.col("id").alias("of_id"), F.col("version").alias("of_version"), "keep_id", "group_size"
    )
    digests = rows.select("id", "version", F.sha2("body", 256).alias("text_sha256"))
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    return digests.join(found, same).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


class _Names:
    """A table of block names, found by the pair of hashes that ``seed`` gives each block."""

    def __init__(self, table: DataFrame, seed: int):
        self.table, self.seed = table, seed


def _address(seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(seed + i), "block").alias(f"h{i + 1}") for i in range(2)]


def _named_blocks(pieces: DataFrame) -> _Names:
    """Names of all different blocks.

    The names return to the texts by a 128-bit address and not with the blocks themselves, which
    saves a second shuffle of all text. That the addresses of different blocks differ is checked,
    and another seed taken if not, so the result never depends on chance.
    """
    seed = 0
    while True:
        different = pieces.select(*_address(seed), "block").distinct().sortWithinPartitions("block")
        table = stored(different.select("h1", "h2", F.monotonically_increasing_id().alias("name")))
        if table.groupBy("h1", "h2").count().where("count > 1").isEmpty():
            return _Names(table, seed)
        seed += 2


def _halved(sequence: DataFrame) -> DataFrame:
    """Each two neighbouring names as one new name; a last name without a neighbour is paired with -1."""
    first = F.col("place") % 2 == 0
    pairs = sequence.groupBy("id", "version", "length", F.floor(F.col("place") / 2).alias("half")).agg(
        F.max(F.when(first, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(~first, F.col("name"))), F.lit(-1)).alias("right"),
        F.sum(F.when(first, F.col("copies")).otherwise(0)).alias("copies"),
    )
    names = pairs.select("left", "right").distinct().sortWithinPartitions("left", "right")
    names = names.select("left", "right", F.monotonically_increasing_id().alias("name"))
    return stored(
        pairs.join(names, ["left", "right"]).select(
            "id", "version", F.ceil(F.col("length") / 2).cast("int").alias("length"), F.col("half").alias("place"), "name", "copies"
        )
    )
