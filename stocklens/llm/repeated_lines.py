"""Near-repeated lines: lines whose words are almost those of other lines, their classes, and which of them to remove.

Lines are compared as sets of words by Jaccard similarity. Words are put in one order, rarest first.
Two similar lines must then share a word among the first few of each, so lines meet only under those
words. Their lengths and the places of the shared word rule out many pairs before any words are compared. So does a
128-bit sketch of each line, in which every word flips one bit: two sketches can't differ in more bits than the
lines do in words. Only lines that pass with some other line are fetched again with all their words, and compared.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.common import connected, stored
from stocklens.operators.joins import broadcast_if_small

COUNTERS = 20  # words are counted by this many bits of their hash, so that the counts fit in every task
COUNTER_PARTS = 64
FETCHED_ROWS = 500_000
CROWD = 32
BLOCK_LINES = 1 << 15
BLOCK_WORDS = 1 << 20
PARTNERS_AT_ONCE = 64
LINES_AT_ONCE = 1 << 12
SLACK = 1e-9
SKETCH = ["sketch_1", "sketch_2"]
PART_BYTES = 1 << 20
LONG_WORD = 64  # bytes
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
BYTE_VALUES = np.random.default_rng(1).integers(1 << 64, size=256, dtype=np.uint64)
SEEDS = np.random.default_rng(2).integers(1 << 64, size=2, dtype=np.uint64)
WIDE_SPACES = [chr(i).encode() for i in range(128, 1 << 16) if chr(i).isspace()]


def repeated_lines(docs: DataFrame, min_similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text", block_lines: int = BLOCK_LINES, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every line that has another line of at least ``min_similarity``.

    Returns ``doc_id`` and ``line_no`` (from 0); ``first_doc_id`` and ``first_line_no``, the first line of its class, that is, of all
    lines that it reaches over links; ``n_links``, the number of other lines similar to it; and ``removed``, whether one of those
    is earlier, removed or not. Lines are ordered by document id and line number.

    Lines without words, as in null and empty texts, are left out. Ids should be unique and not null: rows with a null id are
    left out, and rows that repeat one count as one document. Lines that share a word are compared in blocks of
    about ``block_lines`` lines, then of ``block_words`` words.
    """
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).where("doc_id is not null and text is not null")
    counts = rows.sparkSession.sparkContext.broadcast(_word_counts(rows))
    first = F.min(F.struct("doc_id", "line_no")).alias("first")
    sets = _lines(rows, counts, min_similarity).groupBy("h1", "h2")
    sets = stored(sets.agg(first, F.count("*").alias("copies"), *(F.any_value(name).alias(name) for name in ("size", *SKETCH, "prefix"))))

    tokens = sets.select("h1", "h2", "size", *SKETCH, F.posexplode("prefix").alias("place", "token")).where(_repeats("token"))
    met = stored(_meetings(_with_partner(_blocks(tokens, F.lit(1), block_lines), min_similarity)))
    lines = stored(met.select("h1", "h2").distinct().join(sets.select("h1", "h2", "first.*", "copies", "size", *SKETCH), ["h1", "h2"]))
    words = _fetched(rows, lines, counts, min_similarity)
    compared = met.join(lines, ["h1", "h2"]).join(words, ["h1", "h2", "doc_id", "line_no"])
    links = stored(_links(_blocks(compared, F.col("size"), block_words, met.join(lines, ["h1", "h2"])), min_similarity))

    place = F.struct("doc_id", "line_no")
    other = F.struct(F.col("of_doc_id").alias("doc_id"), F.col("of_line_no").alias("line_no"))
    groups = connected(links.where("of_line_no is not null").select(place.alias("a"), other.alias("b")))
    found = links.groupBy("h1", "h2").agg(F.sum("links").alias("links"), F.bool_or("earlier").alias("earlier"))
    found = sets.select("h1", "h2", "first", "copies").join(found, ["h1", "h2"], "left").where("copies > 1 or links > 0")
    found = stored(found.join(groups, F.col("first") == F.col("node"), "left").withColumn("root", F.coalesce("root", "first")))
    return _lines(rows).join(broadcast_if_small(found), ["h1", "h2"]).select(
        "doc_id",
        "line_no",
        F.col("root.doc_id").alias("first_doc_id"),
        F.col("root.line_no").alias("first_line_no"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.coalesce("earlier", F.lit(False)) | (place != F.col("first"))).alias("removed"),
    )


def _word_counts(rows: DataFrame) -> np.ndarray:
    """How often the words of each counter occur, in quarters of a power of two; 0 stands for a single word that occurs once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTERS, dtype=np.int64)
        for batch in batches:
            for part in text_parts(batch):
                total += np.bincount(_counter(line_words(part.column("text"))[3]), minlength=len(total))
        yield packed(dict(enumerate(np.split(total, COUNTER_PARTS))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield packed(unpacked(batches))

    def packed(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        counts = [part.astype(np.min_scalar_type(part.max())).tobytes() for part in parts.values()]
        return pa.record_batch([pa.array(list(parts), pa.int32()), pa.array(counts, pa.binary())], ["part", "counts"])

    def unpacked(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                width = len(counts) * COUNTER_PARTS >> COUNTERS
                parts[part] = parts.get(part, 0) + np.frombuffer(counts, f"u{width}").astype(np.int64)
        return parts

    # Counters are sent on in a few long rows. A row for each would take the memory of a hash table in every task.
    schema = "part int, counts binary"
    parts = unpacked(rows.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toArrow().to_batches())
    levels = np.zeros(1 << COUNTERS, dtype=np.uint8)
    for part, counts in parts.items():
        used = np.flatnonzero(counts)
        levels[used + part * len(counts)] = 4 * np.log2(counts[used])
    return levels


def _counter(word: np.ndarray) -> np.ndarray:
    return (word >> np.uint64(64 - COUNTERS)).astype(np.int64)


def _repeats(token: str) -> Column:
    """Whether a word may occur in two lines, by the count in its first bits."""
    return F.shiftrightunsigned(token, 56) > 0


def _lines(rows: DataFrame, counts=None, least: float = 1.0) -> DataFrame:
    """Each line with words: a 128-bit digest of its set of words and, given the broadcast ``counts``, more of it.

    That is its size, sketch and rarest words or, if ``rows`` name the ``wanted`` lines of each text, all words of those.
    A word is a number that begins with its count, so that rare words are small.
    """
    fetch = "wanted" in rows.columns

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch):
                doc, line_no, line, word = line_words(part.column("text"))
                if fetch:
                    wanted = part.column("wanted")
                    of = np.repeat(np.arange(len(wanted)), pc.list_value_length(wanted).to_numpy(zero_copy_only=False))
                    chosen = np.isin(doc << 32 | line_no, of << 32 | wanted.flatten().to_numpy())
                    word, line = word[chosen[line]], (np.cumsum(chosen) - 1)[line[chosen[line]]]
                    doc, line_no = doc[chosen], line_no[chosen]
                if not len(word):
                    continue
                key = word
                if counts:
                    key = counts.value[_counter(word)].astype(np.uint64) << np.uint64(56) | word >> np.uint64(8)
                order = np.argsort(key)
                order = order[np.argsort(line[order].astype(np.min_scalar_type(len(doc))), kind="stable")]
                line, word, key = line[order], word[order], key[order]
                new = np.append(True, (line[1:] != line[:-1]) | (word[1:] != word[:-1]))
                line, word, key = line[new], word[new], key[new]
                starts = np.flatnonzero(np.append(True, line[1:] != line[:-1]))
                size = np.diff(starts, append=len(line))
                digests = [np.add.reduceat(_mixed(word ^ seed), starts).view(np.int64) for seed in SEEDS]
                columns = [part.column("doc_id").take(pa.array(doc)), pa.array(line_no.astype(np.int32)), *map(pa.array, digests)]
                if fetch:
                    columns.append(pa.ListArray.from_arrays(np.append(starts, len(key)).astype(np.int32), key.view(np.int64)))
                elif counts:
                    bit, half = np.uint64(1) << (word & np.uint64(63)), word >> np.uint64(63)
                    sketch = [np.bitwise_xor.reduceat(bit * part, starts).view(np.int64) for part in (half, 1 - half)]
                    rarest = size - np.ceil(least * size - SLACK).astype(np.int64) + 1
                    chosen = key[np.arange(len(key)) - np.repeat(starts, size) < np.repeat(rarest, size)]
                    prefix = pa.ListArray.from_arrays(np.append(0, np.cumsum(rarest)).astype(np.int32), chosen.view(np.int64))
                    columns += [pa.array(size.astype(np.int32)), *map(pa.array, sketch), prefix]
                yield pa.record_batch(columns, names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    more = ", words array<long>" if fetch else ", size int, sketch_1 long, sketch_2 long, prefix array<long>" if counts else ""
    schema = f"doc_id {kind}, line_no int, h1 long, h2 long{more}"
    names = [column.split()[0] for column in schema.split(", ")]
    return rows.mapInArrow(split, schema)


def _fetched(rows: DataFrame, lines: DataFrame, counts, least: float) -> DataFrame:
    """All words of the given ``lines``. A text's lines are picked where it is read, so that no others are sent on."""
    wanted = lines.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line_no").alias("wanted"))
    if lines.count() <= FETCHED_ROWS:
        wanted = F.broadcast(wanted)
    return _lines(rows.join(wanted, F.col("doc_id") == F.col("id")).select("doc_id", "text", "wanted"), counts, least)


def text_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``PART_BYTES`` of text each; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def line_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all lines: for each line that has any its text's place and its number, and for each word its line and 64-bit hash.

    A word's hash is a polynomial of its bytes, so that running sums over the whole buffer give those of all words. Long
    words, for which such polynomials can agree on patterns, are hashed one by one.
    """
    texts = texts.cast(pa.string())
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    texts_at = (ends[:-1] - ends[0]).astype(np.int64)

    filled = np.append(_filled(data), False)
    begins, stops = filled.copy(), np.append(filled[:-1] & ~filled[1:], False)
    begins[1:] &= ~filled[:-1]
    begins[texts_at] = filled[texts_at]
    inner = texts_at[texts_at > 0]
    stops[inner - 1] = filled[inner - 1]
    start, stop = np.flatnonzero(begins), np.flatnonzero(stops) + 1

    powers, inverse = _powers(max(PART_BYTES, 1 << len(data).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers[: len(data)], dtype=np.uint64))
    word = _mixed((sums[stop] - sums[start]) * inverse[start])
    for i in np.flatnonzero(stop - start > LONG_WORD).tolist():
        word[i] = xxhash.xxh3_64_intdigest(data[start[i] : stop[i]])

    breaks = np.flatnonzero(data == ord("\n"))
    of_text = np.searchsorted(texts_at, breaks, "right") - 1
    number = np.arange(1, len(breaks) + 1) - np.searchsorted(breaks, texts_at)[of_text]
    doc, line_no = np.append(np.arange(len(texts_at)), of_text), np.append(np.zeros(len(texts_at), np.int64), number)
    order = np.lexsort((line_no, doc))
    lines_at = np.append(texts_at, breaks + 1)[order]
    count = np.diff(np.searchsorted(start, lines_at), append=len(start))
    some = order[count > 0]
    return doc[some], line_no[some], np.repeat(np.arange(len(some)), count[count > 0]), word


def _filled(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to words, that is, not to any Unicode white space."""
    filled = (data > 32) | (data < 9) | ((data > 13) & (data < 28))
    lead = np.flatnonzero((data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3)))
    for space in WIDE_SPACES:
        if len(lead):
            at = lead[data[lead] == space[0]]
            for i in range(1, len(space)):
                at = at[data[at + i] == space[i]]
            for i in range(len(space)):
                filled[at + i] = False
    return filled


@functools.lru_cache(maxsize=2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(count, x, np.uint64)), dtype=np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(BASE)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(BASE)
    return x ^ (x >> np.uint64(32))


def _blocks(rows: DataFrame, weight: Column, most: int, weighed: DataFrame | None = None) -> DataFrame:
    """``rows`` with the ``pair`` of blocks in which a line is compared under its ``token``, and its ``side`` there.

    If the lines of a word weigh more than ``most``, they are dealt to blocks, and each pair of blocks is a group of its own,
    so that no task has to hold all of them. Side 0 is compared with itself, sides 1 and 2 with each other. ``weighed`` may
    give the same rows in a form that is cheaper to weigh.
    """
    large = (rows if weighed is None else weighed).groupBy("token").agg(F.sum(weight).alias("weight")).where(F.col("weight") > most)
    large = broadcast_if_small(stored(large.select("token", F.ceil(F.col("weight") / most).cast("int").alias("blocks"))))
    dealt = rows.join(large, "token", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod("h1", "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.least("block", "other").cast("long") * F.col("blocks") + F.greatest("block", "other")
    side = F.when(F.col("block") == F.col("other"), 0).when(F.col("block") < F.col("other"), 1).otherwise(2)
    return dealt.withColumn("pair", pair).withColumn("side", side).drop("blocks", "block", "other")


def _grouped(rows: DataFrame, *columns: str) -> DataFrame:
    """The lines of each word and pair of blocks together, short ones first."""
    return rows.repartition("token", "pair").sortWithinPartitions("token", "pair", "size", "h1", "h2").select("token", "pair", "side", "h1", "h2", "size", *SKETCH, "place", *columns)


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that hold whole groups, and where each group starts and the last one ends."""
    held: list[pa.RecordBatch] = []

    def table() -> tuple[pa.Table, np.ndarray]:
        rows = pa.Table.from_batches(held).combine_chunks()
        return rows, np.concatenate([[0], _changes(rows), [rows.num_rows]])

    for batch in batches:
        if not batch.num_rows:
            continue
        edge = pa.Table.from_batches([held[-1].slice(held[-1].num_rows - 1), batch.slice(0, 1)]) if held else None
        if edge and len(_changes(edge)):
            yield table()
            held = []
        changes = _changes(batch)
        if len(changes):
            held.append(batch.slice(0, changes[-1]))
            yield table()
            held = []
            batch = batch.slice(changes[-1])
        held.append(batch)
    if held:
        yield table()


def _changes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    token, pair = rows.column("token").to_numpy(), rows.column("pair").to_numpy()
    return np.flatnonzero((token[1:] != token[:-1]) | (pair[1:] != pair[:-1])) + 1


def _fits(rows: pa.Table, least: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that tells whether lines i and j can be similar, by their sizes, sketches and the places of their shared word."""
    side, size, place, *sketch = (rows.column(name).to_numpy() for name in ("side", "size", "place", *SKETCH))

    def fits(i: np.ndarray, j: np.ndarray) -> np.ndarray:
        both = size[i] + size[j]
        shared = np.ceil(least / (1 + least) * both - SLACK).astype(np.int32)
        apart = sum(np.bitwise_count((half[i] ^ half[j]).view(np.uint64)).astype(np.int32) for half in sketch)
        near = (apart <= both - 2 * shared) & (np.minimum(size[i] - place[i], size[j] - place[j]) >= shared)
        return near & ((side[i] == 0) | (side[i] != side[j]))

    return fits


def _meetings(partners: DataFrame) -> DataFrame:
    """The words under which each line has to be compared: of those that give it the same partners, the first one.

    So two similar lines still meet under the first word that they share, and a long line isn't compared under thousands.
    """
    whole = partners.repartition("h1", "h2").groupBy("h1", "h2", "token", "place").agg(F.bit_xor("partners").alias("partners"))
    firsts = whole.groupBy("h1", "h2", "partners").agg(F.min_by("token", "place").alias("token"), F.min("place").alias("place"))
    return firsts.drop("partners")


def _with_partner(tokens: DataFrame, least: float) -> DataFrame:
    """The lines, with one of their rarest words, that can be similar to other lines with it, and a digest of these ``partners``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _whole_groups(batches):
            fits, size, h1 = _fits(rows, least), rows.column("size").to_numpy(), rows.column("h1").to_numpy()
            found, partners, first = np.zeros(len(h1), dtype=bool), np.zeros(len(h1), dtype=np.int64), np.arange(len(h1))
            count = np.diff(bounds)
            end = np.repeat(np.where(count < CROWD, bounds[1:], 0), count)
            for apart in range(1, CROWD):
                first = first[first + apart < end[first]]
                one = first[fits(first, first + apart)]
                other = one + apart
                found[one] = found[other] = True
                partners[one] ^= h1[other]
                partners[other] ^= h1[one]
            for start, stop in zip(bounds[:-1][count >= CROWD].tolist(), bounds[1:][count >= CROWD].tolist(), strict=True):
                for at in range(start, stop, PARTNERS_AT_ONCE):
                    i = np.arange(at, min(at + PARTNERS_AT_ONCE, stop))
                    near = start + np.searchsorted(size[start:stop], [size[i[0]] * least - SLACK, size[i[-1]] / least + SLACK])
                    for begin in range(near[0], near[1], LINES_AT_ONCE):
                        j = np.arange(begin, min(begin + LINES_AT_ONCE, near[1]))
                        fit = fits(i[:, None], j) & (i[:, None] != j)
                        found[j] |= fit.any(axis=0)
                        partners[j] ^= np.bitwise_xor.reduce(np.where(fit, h1[i][:, None], 0), axis=0)
            chosen = rows.select(["token", "h1", "h2", "place"]).append_column("partners", pa.array(partners))
            yield from chosen.filter(pa.array(found)).to_batches()

    return _grouped(tokens).mapInArrow(search, "token long, h1 long, h2 long, place int, partners long")


def _links(lines: DataFrame, least: float) -> DataFrame:
    """What the similar lines of each group add to the result.

    Each line with ``links`` gets their number here, counting copies, and whether one is ``earlier``. Further rows, with
    ``of_doc_id`` and ``of_line_no``, connect the group's similar lines, with one row fewer than lines. Lines that share several of
    their rarest words meet in several groups; the group of the first such word counts.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, bounds in _whole_groups(batches):
            fits = _fits(rows, least)
            h1, h2, size, place, copies, doc, line = (rows.column(name).to_numpy() for name in ("h1", "h2", "size", "place", "copies", "doc_id", "line_no"))
            words = rows.column("words").combine_chunks()
            begin = np.append(0, np.cumsum(size, dtype=np.int64))
            word = np.unique(words.flatten().to_numpy(), return_inverse=True)[1]
            own = np.zeros(len(word) + 1, dtype=bool)
            links, earlier, root = np.zeros(len(size), dtype=np.int64), np.zeros(len(size), dtype=bool), np.arange(len(size))
            joined: list[tuple[int, int]] = []
            again = np.append(False, (h1[1:] == h1[:-1]) & (h2[1:] == h2[:-1]))  # a repeated row of the input
            again[bounds[:-1]] = False
            begins, ends = (np.repeat(side, np.diff(bounds)).tolist() for side in (bounds[:-1], bounds[1:]))
            for i, (start, stop) in enumerate(zip(begins, ends, strict=True)):
                if again[i] or i + 1 == stop:
                    continue
                j = np.arange(i + 1, stop)
                j = j[fits(i, j) & ~again[i + 1 : stop]]
                if not len(j):
                    continue
                mine, starts = word[begin[i] : begin[i + 1]], np.append(0, np.cumsum(size[j][:-1], dtype=np.int64))
                at = np.arange(size[j].sum()) - np.repeat(starts, size[j])
                own[mine] = True
                hit = own[word[at + np.repeat(begin[j], size[j])]]
                own[mine] = False
                shared = np.add.reduceat(hit, starts, dtype=np.int64)
                before = np.logical_or.reduceat(hit & (at < np.repeat(place[j], size[j])), starts)
                j = j[(shared >= least * (size[i] + size[j] - shared) - SLACK) & ~before]
                if not len(j):
                    continue
                links[i] += copies[j].sum()
                links[j] += copies[i]
                sooner = (doc[j] < doc[i]) | (doc[j] == doc[i]) & (line[j] < line[i])
                earlier[i] |= sooner.any()
                earlier[j] |= ~sooner
                roots, which = np.unique(root[j], return_index=True)
                joined += [(i, other) for other in j[which[roots != root[i]]].tolist()]
                group = root[start:stop]
                group[np.isin(group, roots)] = root[i]
            some = np.flatnonzero(links)
            one, other = np.array(joined, dtype=np.int64).reshape(-1, 2).T
            ids, at = rows.column("doc_id").combine_chunks(), np.append(some, one)
            of = pa.array(np.append(some, other), mask=np.arange(len(at)) < len(some))
            count = np.append(links[some], np.zeros(len(one), dtype=np.int64))
            yield pa.record_batch([h1[at], h2[at], count, pa.array(earlier[at]), ids.take(pa.array(at)), line[at], ids.take(of), pa.array(line).take(of)], names)

    kind = lines.schema["doc_id"].dataType.simpleString()
    schema = f"h1 long, h2 long, links long, earlier boolean, doc_id {kind}, line_no int, of_doc_id {kind}, of_line_no int"
    names = [column.split()[0] for column in schema.split(", ")]
    return _grouped(lines, "copies", "doc_id", "line_no", "words").mapInArrow(compare, schema)


def without_repeated_lines(docs: DataFrame, min_similarity: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with their own columns, and with the lines that ``repeated_lines`` removes taken out of the texts."""
    removed = repeated_lines(docs, min_similarity, doc_id, text).where("removed").groupBy("doc_id").agg(F.collect_set("line_no").alias("removed"))
    rows = docs.select(F.struct(*(f"`{name}`" for name in docs.columns)).alias("doc"), F.col(f"`{doc_id}`").alias("id"))
    joined = rows.join(removed, F.col("id") == F.col("doc_id"), "left")
    kept = F.filter(F.split(F.col("doc")[text], "\n", -1), lambda line, place: ~F.array_contains("removed", place))
    changed = F.when(F.col("removed").isNull(), F.col("doc")[text]).otherwise(F.array_join(kept, "\n"))
    return joined.select(*((changed if name == text else F.col("doc")[name]).alias(name) for name in docs.columns))
