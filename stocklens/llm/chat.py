"""Chat formatting: whole conversations as one training text each, with the parts to learn from.

A turn is written as ``<turn ROLE>``, a line break, the text, ``</turn>`` and a line break. In texts a
backslash is doubled, and one is put after the ``<`` of ``<turn`` and ``</turn``, so a marker in the
output is always a real one and every text can be read back. Roles are percent-encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.repeated_lines import text_parts

TURN = re.compile(r"<turn ([^>]*)>\n(.*?)</turn>\n", re.DOTALL)
TURN_END = b"</turn>\n"


def formatted_chats(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and the loss mask: ``loss_starts`` and ``loss_ends``, byte offsets
    of the texts whose role is ``learn_from``. Turns stand in the order of ``turn``, those with the same
    number in that of role and text, nulls first. Each row is a turn, repeated rows too. A null text or role
    counts as empty. Rows without a ``conv_id`` make up one conversation without an id.
    """
    columns = ["conv_id", "turn", "role", "text"]
    dealt = turns.select(*columns).repartition("conv_id").sortWithinPartitions(*columns)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_conversations(batches):
            yield _assembled(table, starts, learn_from)

    kind = turns.schema["conv_id"].dataType.simpleString()
    return dealt.select("conv_id", "role", "text").mapInArrow(
        write, f"conv_id {kind}, formatted string, loss_starts array<long>, loss_ends array<long>"
    )


def _whole_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted rows in tables that end where a conversation ends, with the rows at which conversations start.

    Batches are cut by the bytes of their texts, so that a table holds little more than its longest conversation.
    """
    held: list[pa.Table] = []
    for batch in batches:
        for rows in text_parts(batch):
            part = pa.Table.from_batches([rows])
            if held:
                part = pa.concat_tables([held[-1].slice(held[-1].num_rows - 1), part])
            starts = _changes(part.column("conv_id"))
            if held:
                part, starts = part.slice(1), starts - 1
            if not len(starts):
                held.append(part)
                continue
            whole = pa.concat_tables([*held, part.slice(0, starts[-1])])
            if whole.num_rows:
                yield whole, np.concatenate([[0], _changes(whole.column("conv_id"))])
            held = [part.slice(starts[-1])]
    if held:
        whole = pa.concat_tables(held)
        yield whole, np.concatenate([[0], _changes(whole.column("conv_id"))])


def _changes(keys: pa.ChunkedArray) -> np.ndarray:
    """Rows whose key differs from that of the row before."""
    keys = keys.combine_chunks()
    one, other, void = keys[1:], keys[:-1], keys.is_null().to_numpy(zero_copy_only=False)
    differ = pc.fill_null(pc.not_equal(one, other), False).to_numpy(zero_copy_only=False)
    return np.flatnonzero(differ | (void[1:] != void[:-1])) + 1


def _assembled(table: pa.Table, starts: np.ndarray, learn_from: str) -> pa.RecordBatch:
    """Write all turns into one buffer, of which each conversation is a slice.

    Every turn has three segments: its header, its text and the end marker. Their lengths give the
    offsets at which they belong, and so, for each byte of the output, the byte to copy.
    """
    roles = pc.fill_null(table.column("role").combine_chunks(), "").dictionary_encode()
    headers = [f"<turn {quote(role)}>\n".encode() for role in roles.dictionary.to_pylist()]
    role_of = roles.indices.to_numpy(zero_copy_only=False)
    texts = pc.fill_null(table.column("text").combine_chunks(), "")
    for plain, escaped in (("\\", "\\\\"), ("<turn", "<\\turn"), ("</turn", "<\\/turn")):
        texts = pc.replace_substring(texts, plain, escaped)
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    text_at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    content = np.frombuffer(content or b"", dtype=np.uint8)[: text_at[-1]]

    fixed = b"".join(headers) + TURN_END
    source = np.concatenate([np.frombuffer(fixed, dtype=np.uint8), content])
    header_length = np.array([len(header) for header in headers], dtype=np.int64)
    header_at = np.cumsum(header_length) - header_length
    count = table.num_rows
    length, origin = np.empty((count, 3), dtype=np.int64), np.empty((count, 3), dtype=np.int64)
    length[:, 0], origin[:, 0] = header_length[role_of], header_at[role_of]
    length[:, 1], origin[:, 1] = np.diff(text_at), text_at[:-1] + len(fixed)
    length[:, 2], origin[:, 2] = len(TURN_END), len(fixed) - len(TURN_END)
    length, origin = length.ravel(), origin.ravel()
    ends = np.cumsum(length)
    copied = np.arange(ends[-1]) + np.repeat(origin - (ends - length), length)
    output = source[copied]

    first = np.concatenate([(ends - length)[starts * 3], ends[-1:]])  # where conversations begin
    formatted = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(first), pa.py_buffer(output)])
    wanted = np.array([role == learn_from for role in roles.dictionary.to_pylist()])[role_of]
    rows = np.flatnonzero(wanted)
    conversation = np.searchsorted(starts, rows, side="right") - 1
    lists = np.searchsorted(conversation, np.arange(len(starts) + 1)).astype(np.int32)
    loss_end = ends[rows * 3 + 1] - first[conversation]
    loss_start = loss_end - length[rows * 3 + 1]
    return pa.record_batch(
        [
            table.column("conv_id").combine_chunks().take(pa.array(starts)),
            formatted.cast(pa.string()),
            pa.ListArray.from_arrays(lists, pa.array(loss_start)),
            pa.ListArray.from_arrays(lists, pa.array(loss_end)),
        ],
        ["conv_id", "formatted", "loss_starts", "loss_ends"],
    )


def plain_text(escaped: str) -> str:
    """Undo the escapes of a text: a doubled backslash is one, a single one was put in."""
    return re.sub(r"\\(\\?)", r"\1", escaped)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unquote(role), plain_text(text)) for role, text in TURN.findall(formatted)]


def read_chats(chats: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``formatted``, ``turns`` and ``learned``.

    ``turns`` lists role and text; ``learned`` is all text under the loss mask, unescaped.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct([("role", pa.string()), ("text", pa.string())])
        for batch in batches:
            texts = batch.column("formatted").to_pylist()
            turns = [[{"role": role, "text": text} for role, text in read_turns(value)] for value in texts]
            learned = [
                "".join(plain_text(raw[a:b].decode()) for a, b in zip(starts, ends, strict=True))
                for raw, starts, ends in zip(
                    map(str.encode, texts), batch.column("loss_starts").to_pylist(), batch.column("loss_ends").to_pylist(), strict=True
                )
            ]
            yield pa.record_batch(
                [batch.column("conv_id"), batch.column("formatted"), pa.array(turns, pa.list_(turn)), pa.array(learned, pa.string())],
                ["conv_id", "formatted", "turns", "learned"],
            )

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(read, f"conv_id {kind}, formatted string, turns array<struct<role:string,text:string>>, learned string")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what their output holds when it is read back.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text, line break per turn),
    ``loss_chars`` and ``loss_sha256`` (of all text under the loss mask) and ``formatted_chars``.
    """
    back = read_chats(formatted_chats(turns))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
