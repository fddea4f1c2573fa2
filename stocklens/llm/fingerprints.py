"""Near duplicates by fingerprint: texts whose 64-bit SimHashes differ in few bits.

Fingerprints are cut into blocks. With ``b`` blocks and at most ``d`` differing bits, at least
``b - d`` blocks of a close pair are equal, so each pair meets in a bucket for one of the choices
of ``b - d`` blocks. A bucket returns links that connect its members as all its close pairs would,
so a bucket of thousands of near copies gives thousands of links and not millions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.common import connected, stored

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text, as a signed number; 0 for a text without words.

    ASCII letters are lower-cased and words split at ASCII white space. Each shingle's hash votes
    on each bit, and a bit is set if over half of the votes are for it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0, *accumulate(len(word) + 1 for word in words)]
    last = max(0, len(words) - shingle_words)
    ends = starts[min(shingle_words, len(words)) :]
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, last + 1, SHINGLES_AT_ONCE):
        upto = min(last + 1, at + SHINGLES_AT_ONCE)
        hashes = np.array(
            [xxhash.xxh64_intdigest(line[a : b - 1], HASH_SEED) for a, b in zip(starts[at:upto], ends[at:upto], strict=False)],
            dtype="<u8",
        )
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > last + 1, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4) -> DataFrame:
    """``id`` and ``fingerprint`` of every row."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(value, shingle_words) for value in texts], dtype="int64")

    return docs.select(F.col(f"`{doc_id}`").alias("id"), fingerprint(F.col(f"`{text}`")).alias("fingerprint"))


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_bits: int = 4,
    blocks: int = 7,
    bucket_rows: int = 1 << 16,
) -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are linked if their fingerprints differ in at most ``max_bits`` bits. ``component_id`` is
    the smallest id that can be reached over links, a document's own included. Texts without words,
    null too, have fingerprint zero and are linked like any others. Rows that repeat an id are
    linked each by its own text.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle_words))
    groups = connected(close_links(prints.select("fingerprint").distinct(), max_bits, blocks, bucket_rows))
    lowest = prints.groupBy("fingerprint").agg(F.min("id").alias("lowest"))
    rooted = lowest.join(groups, lowest.fingerprint == groups.node, "left").select(
        "fingerprint", "lowest", F.coalesce("root", "fingerprint").alias("root")
    )
    components = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    of_print = rooted.join(components, "root").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def block_masks(bits: int, blocks: int, equal: int) -> list[int]:
    """For every choice of ``equal`` of the ``blocks`` into which the set bits of ``bits`` are cut: those bits."""
    places = [i for i in range(64) if bits >> i & 1]
    cut = [sum(1 << int(i) for i in part) for part in np.array_split(places, blocks)]
    return [sum(chosen) for chosen in combinations(cut, equal)]


def close_links(prints: DataFrame, max_bits: int, blocks: int, bucket_rows: int) -> DataFrame:
    """Links (``a``, ``b``) that connect the different numbers in ``prints`` as all pairs within ``max_bits`` would.

    A bucket of over ``bucket_rows`` members isn't held in a task. It is dealt out once more by
    blocks of the bits that its members needn't share, into buckets whose size those bits bound.
    """
    if blocks <= max_bits:
        raise ValueError("blocks must outnumber the bits that may differ")
    everything = (1 << 64) - 1
    masks = block_masks(everything, blocks, blocks - max_bits)
    found = stored(_bucket_links(_in_buckets(prints, masks), max_bits, bucket_rows))
    links = found.where("b is not null").select("a", "b")
    crowded = found.where("b is null").select(F.col("mask").alias("full_mask"), F.col("a").alias("full_bits"))
    if crowded.isEmpty():
        return links
    finer = {mask: [mask | more for more in block_masks(everything & ~mask, 2 * max_bits, max_bits)] for mask in masks}
    members = _in_buckets(prints, masks).join(
        crowded, (F.col("mask") == F.col("full_mask")) & (F.col("bits") == F.col("full_bits")), "left_semi"
    )
    again = F.create_map(*(x for mask in masks for x in (_long(mask), F.array(*map(_long, finer[mask])))))
    members = members.select("fingerprint", F.explode(again[F.col("mask")]).alias("mask"))
    members = members.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask"))).distinct()
    return links.unionByName(_bucket_links(members, max_bits, None).select("a", "b"))


def _long(mask: int):
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _in_buckets(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Each number once per mask, with the bits under the mask, which name its bucket."""
    return prints.select("fingerprint", F.explode(F.array(*map(_long, masks))).alias("mask")).withColumn(
        "bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )


def _bucket_links(members: DataFrame, max_bits: int, bucket_rows: int | None) -> DataFrame:
    """Links within buckets; for a bucket with over ``bucket_rows`` members one row (mask, bits, null)."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, bits, values in _runs(batches, bucket_rows):
            if values is None:
                found = [(bits, None)]
            else:
                found = spanning_links(values, max_bits)
            if found:
                a, b = zip(*found, strict=True)
                yield pa.record_batch([pa.array([mask] * len(a), pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["mask", "a", "b"])

    dealt = members.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    return dealt.select("mask", "bits", "fingerprint").mapInArrow(link, "mask long, a long, b long")


def _runs(batches: Iterator[pa.RecordBatch], bucket_rows: int | None) -> Iterator[tuple[int, int, np.ndarray | None]]:
    """Each bucket of sorted rows that has two members or more; without its members if they are too many."""
    key, held, size = None, [], 0

    def bucket():
        if size > 1:
            yield *key, np.concatenate(held) if held else None

    for batch in batches:
        if not batch.num_rows:
            continue
        mask, bits, values = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        changes = np.flatnonzero((mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])) + 1
        starts = np.concatenate([[0], changes])
        ends = np.concatenate([changes, [len(mask)]])
        inner = (ends - starts > 1) | (starts == 0) | (ends == len(mask))  # others are whole buckets of one
        for start, end in zip(starts[inner].tolist(), ends[inner].tolist(), strict=True):
            if key != (here := (int(mask[start]), int(bits[start]))):
                yield from bucket()
                key, held, size = here, [], 0
            size += end - start
            if bucket_rows is None or size <= bucket_rows:
                held.append(values[start:end].copy())
            else:
                held = []
    yield from bucket()


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the numbers as all pairs within ``max_bits`` would: each to its group's first.

    A number that was reached is never compared with another such number again, so a dense group
    costs little more than one pass over it.
    """
    rest, found = np.unique(values).view(np.uint64), []
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            near = np.bitwise_count(rest ^ reached.pop()) <= max_bits
            if near.any():
                new = rest[near]
                found += [(int(first.view(np.int64)), x) for x in new.view(np.int64).tolist()]
                reached.extend(new)
                rest = rest[~near]
    return found
