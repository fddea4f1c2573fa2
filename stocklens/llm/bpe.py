"""Byte-pair encoding of whole texts with a published vocabulary, and decoding back.

A merge can only make a symbol that is in the vocabulary. So where two neighbouring bytes stand
together inside no vocabulary entry, no merge crosses, and the text is certain to be cut there.
White space is in no entry at all. The words of a text are encoded on their own, each once while
it stays in a worker's memory, and their ids joined.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stocklens.llm.repeated_lines import text_parts

KEPT_BYTES = 64 << 20
ENTRY_BYTES = 150  # what Python adds to a kept word and its ids
NO_RANK = 1 << 40

# Text that normalisation only lower-cases: ASCII without most control characters, and the letters of Latin-1. In its
# UTF-8 form, the vocabulary's pattern for words takes all other bytes for letters.
PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
PLAIN_WORDS = re.compile(rb"[a-z\x80-\xff]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^\t-\r a-z0-9\x80-\xff]+")


class BytePairs:
    """Encoder and decoder for a vocabulary file whose white space ends words and is dropped."""

    def __init__(self, definition: str):
        """``definition``: content of a ``tokenizers`` JSON file."""
        file = json.loads(definition)
        model, self.special = file["model"], {entry["content"]: entry["id"] for entry in file["added_tokens"]}
        if any(re.search(r"\s", entry) for entry in self.special):
            raise ValueError("an added token holds white space, at which texts are cut")
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        library = Tokenizer.from_str(definition)
        self.normalized, self.pre_tokens = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        entries, end = model["vocab"], model["end_of_word_suffix"]
        self.width = max(max(entries.values()), *self.special.values(), 0) + 1
        names = {i: entry + " " for entry, i in (entries | self.special).items()}
        self.entries = pa.array([names.get(i) for i in range(self.width)], pa.large_binary())

        # The vocabulary spells bytes as characters: printable ones as themselves, the others as those from 256 on.
        hidden = [*range(33), *range(127, 161), 173]
        letters = [chr(256 + hidden.index(i) if i in hidden else i) for i in range(256)]
        self.byte_of = {ord(letter): i for i, letter in enumerate(letters)}
        self.symbols = np.array([[entries.get(letter + e, -1) for letter in letters] for e in ("", end)])  # [0] inside a word, [1] at its end
        spelled = " ".join([entry.removesuffix(end) for entry in entries]).translate(self.byte_of | {ord(" "): 256})
        codes = np.frombuffer(spelled.encode("utf-32-le"), dtype="<u4")
        inner = (codes[1:] < 256) & (codes[:-1] < 256)
        self.joined = np.zeros((256, 256), dtype=bool)  # pairs that stand together inside an entry
        self.joined[codes[:-1][inner], codes[1:][inner]] = True
        merges = sorted((entries[a] * self.width + entries[b], rank, entries[a + b]) for rank, (a, b) in enumerate(model["merges"]))
        self.pairs, self.ranks, self.results = (np.array(column) for column in zip(*merges, strict=True))
        self.words: dict[bytes, bytes] = {}  # of plain texts
        self.parts: dict[bytes, bytes] = {}  # of other texts, between white space
        self.kept = 0  # bytes in both

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers."""
        if self.kept > KEPT_BYTES:
            self.words.clear()
            self.parts.clear()
            self.kept = 0
        cut = [self._cut(text or "") for text in texts]
        self._remember(*(set().union(*(found for found, kept in cut if kept is known)).difference(known) for known in (self.words, self.parts)))
        return [b"".join([known[part] for part in found]) for found, known in cut]

    def decode(self, ids: pa.Array) -> pa.Array:
        """For each text's ids, the vocabulary entries joined by spaces."""
        bounds = np.append(0, np.cumsum(pc.binary_length(ids).to_numpy(zero_copy_only=False), dtype=np.int64)) // 4
        entries = self.entries.take(pa.array(np.frombuffer(b"".join(ids.to_pylist()), dtype="<u4")))
        ends = np.frombuffer(entries.buffers()[1], dtype=np.int64)[bounds]
        joined = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), entries.buffers()[2]])
        return pc.binary_slice(joined, 0, -1).cast(pa.string())

    def _cut(self, text: str) -> tuple[list[bytes], dict[bytes, bytes]]:
        """The words of a plain text, or the parts of another one, and where their ids are kept."""
        if PLAIN.fullmatch(text) and not (self.at_special and self.at_special.search(text)):
            return PLAIN_WORDS.findall(text.lower().encode()), self.words
        return text.encode().split(), self.parts

    def _split(self, part: str) -> list[bytes | int]:
        """The words of a part, and the ids of special entries in it."""
        found: list[bytes | int] = []
        for piece in self.at_special.split(part) if self.at_special else [part]:
            if piece in self.special:
                found.append(self.special[piece])
            elif PLAIN.fullmatch(piece):
                found += PLAIN_WORDS.findall(piece.lower().encode())
            else:
                found += [word.translate(self.byte_of).encode("latin-1") for word, _ in self.pre_tokens(self.normalized(piece))]
        return found

    def _remember(self, words: set[bytes], parts: set[bytes]) -> None:
        split = {part: self._split(part.decode()) for part in parts}
        new = list(words.union(x for found in split.values() for x in found if isinstance(x, bytes)))
        ids = dict(zip(new, self._merged(new), strict=True))
        joined = {part: b"".join([ids[x] if isinstance(x, bytes) else x.to_bytes(4, "little") for x in found]) for part, found in split.items()}
        self.words |= ids
        self.parts |= joined
        self.kept += sum(sum(map(len, kept)) + sum(map(len, kept.values())) + len(kept) * ENTRY_BYTES for kept in (ids, joined))

    def _merged(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word. In every round, each fragment merges all places of its lowest-ranked pair."""
        if not words:
            return []
        letters = np.frombuffer(b"".join(words), dtype=np.uint8)
        word_ends = np.cumsum([len(word) for word in words])
        last = np.zeros(len(letters), dtype=np.int64)
        last[word_ends - 1] = 1
        ids, place = self.symbols[last, letters], np.arange(len(letters))
        opens = np.ones(len(letters), dtype=bool)  # a symbol that begins a fragment
        opens[1:] = ~self.joined[letters[:-1], letters[1:]] | (last[:-1] == 1)
        done_ids, done_places = [], []
        while len(ids):
            rank, result = np.full(len(ids), NO_RANK), np.zeros(len(ids), dtype=np.int64)
            inner = np.flatnonzero(~opens[1:])
            code = ids[inner] * self.width + ids[inner + 1]
            at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
            known = self.pairs[at] == code
            rank[inner[known]], result[inner[known]] = self.ranks[at[known]], self.results[at[known]]
            starts = np.flatnonzero(opens)
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(ids)))
            finished = best == NO_RANK
            done_ids.append(ids[finished])
            done_places.append(place[finished])
            merge = (rank == best) & ~finished
            after = merge[1:] & merge[:-1]
            if after.any():  # of overlapping places, as in "aaa", every second one from the left
                index = np.arange(len(merge))
                begins = merge & ~np.concatenate([[False], merge[:-1]])
                merge &= (index - np.maximum.accumulate(np.where(begins, index, 0))) % 2 == 0
            ids = np.where(merge, result, ids)
            keep = ~finished
            keep[np.flatnonzero(merge) + 1] = False
            ids, place, opens = ids[keep], place[keep], opens[keep]
        ids, place = np.concatenate(done_ids), np.concatenate(done_places)
        order = np.argsort(place)
        ends = (np.searchsorted(place[order], word_ends) * 4).tolist()
        packed = ids[order].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def encoded_texts(docs: DataFrame, tokenizer_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` for each row: its text encoded, and the ids decoded again.

    ``ids`` holds little-endian unsigned 32-bit numbers, ready to be written to a token file. A null
    or empty text has no ids and decodes to the empty text. The driver reads ``tokenizer_file``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(definition.value)
        for batch in batches:
            for part in text_parts(batch):
                ids = pa.array(pairs.encode(part.column("text").to_pylist()), pa.binary())
                yield pa.record_batch([part.column("doc_id"), ids, pairs.decode(ids)], ["doc_id", "ids", "decoded"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(convert, f"doc_id {kind}, ids binary, decoded string")
