"""Conversations as training text, assembled column-wise.

A turn becomes ``<|start|>role\\ntext<|end|>\\n``. Control strings inside texts get
a backslash after their first character, so a text can never open or close a
turn, and removing one backslash gives it back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from patronage.llm.text_arrays import text_bytes, text_slices

START, BREAK, END = b"<|start|>", b"\n", b"<|end|>\n"
#: What may follow the first character of a control string: this template's own marks and those of common chat models.
_CONTROL = r"(<\\*)(\|[a-z_]+\|>|/?s>|<SYS>>|</SYS>>)|(\[\\*)(/?INST\])"
_ESCAPED = re.compile(r"<\\(\\*(?:\|[a-z_]+\|>|/?s>|<SYS>>|</SYS>>))|\[\\(\\*/?INST\])")
_TURN = re.compile(r"<\|start\|>([^\n]*)\n(.*?)<\|end\|>\n", re.DOTALL)
PART_BYTES = 8 << 20


def escape(texts: pa.Array) -> pa.Array:
    """Texts whose control strings can't be taken for template marks; null becomes empty."""
    return pc.replace_substring_regex(texts.fill_null(""), _CONTROL, r"\1\3\\\2\4")


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: f"<{m[1]}" if m[1] is not None else f"[{m[2]}", text)


def _escape_roles(roles: pa.Array) -> pa.Array:
    plain = pc.replace_substring(roles.fill_null(""), "\\", "\\\\")
    return escape(pc.replace_substring(plain, "\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def _changes(keys: pa.Array) -> np.ndarray:
    """Whether each key but the first differs from the one before it; nulls equal each other."""
    now, before = keys[1:], keys[:-1]
    new = pc.or_(pc.not_equal(now, before).fill_null(False), pc.xor(pc.is_null(now), pc.is_null(before)))
    return new.to_numpy(zero_copy_only=False)


def _scatter(out: np.ndarray, to: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> None:
    """Copy each row's bytes to its place in ``out``."""
    lengths = np.diff(offsets)
    out[np.arange(len(data)) + np.repeat(to - offsets[:-1], lengths)] = data


def assemble(roles: pa.Array, texts: pa.Array, trained: np.ndarray, firsts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Formatted parts and their loss spans from turns in order.

    ``firsts`` holds the first turn of each part and the number of turns.
    ``trained`` marks the turns whose text counts for the loss. Spans are
    positions in characters, so ``part[start:end]`` is one such text.
    """
    role_data, role_at = text_bytes(_escape_roles(roles))
    data, at = text_bytes(escape(texts))
    head = len(START) + np.diff(role_at) + len(BREAK)
    starts = np.concatenate([[0], np.cumsum(head + np.diff(at) + len(END))])
    buffer = pa.allocate_buffer(int(starts[-1]))
    out = np.frombuffer(buffer, np.uint8)
    begin = starts[:-1]
    for mark, to in ((START, begin), (BREAK, begin + head - len(BREAK)), (END, starts[1:] - len(END))):
        out[to[:, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    _scatter(out, begin + len(START), role_data, role_at)
    _scatter(out, begin + head, data, at)
    formatted = pa.Array.from_buffers(
        pa.large_string(), len(firsts) - 1, [None, pa.py_buffer(starts[firsts].astype(np.int64)), buffer]
    )
    characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    part = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    origin = characters[starts[firsts[:-1]]][part]
    spans = pa.StructArray.from_arrays(
        [
            pa.array((characters[begin + head] - origin)[trained], pa.int64()),
            pa.array((characters[starts[1:] - len(END)] - origin)[trained], pa.int64()),
        ],
        names=["start", "end"],
    )
    counts = np.concatenate([[0], np.cumsum(trained)])[firsts]
    return formatted, pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)


def format_conversations(
    df: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """Conversations as training text: ``conversation``, ``part``, ``formatted``, ``loss_spans``.

    Turns stand in the order of ``turn`` (null first; equal turns by role, then
    text). A null role or text counts as empty. Each conversation is one row,
    part 0; one of more than about 8 MB goes on in further parts, cut between
    turns, so no task ever holds a whole huge conversation. ``loss_spans`` lists the
    character ranges of a part that hold a text of ``trained_role``. Other
    columns are left out. Without rows the result is empty.
    """
    key = StructField(conversation, df.schema[conversation].dataType)
    schema = StructType([key, *StructType.fromDDL(
        "part long, formatted string, loss_spans array<struct<start:long,end:long>>"
    ).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, part, waiting = None, 0, None
        for batch in batches:
            for rows in text_slices(batch, text, PART_BYTES // 4):
                table = pa.Table.from_batches([rows] if waiting is None else [waiting, rows]).combine_chunks()
                rows = table.to_batches()[0]
                keys = rows.column(conversation)
                new = _changes(keys)
                firsts = np.concatenate([[0], np.flatnonzero(new) + 1])
                # The last conversation may go on in the next batch; it waits unless it is long already.
                if rows.nbytes - rows.slice(0, int(firsts[-1])).nbytes < PART_BYTES:
                    waiting, rows, firsts = rows.slice(int(firsts[-1])), rows.slice(0, int(firsts[-1])), firsts[:-1]
                else:
                    waiting = None
                if rows.num_rows:
                    out, last, part = made(rows, firsts, last, part)
                    yield out
        if waiting is not None:
            yield made(waiting, np.array([0]), last, part)[0]

    def made(rows: pa.RecordBatch, firsts: np.ndarray, last: object, part: int) -> tuple[pa.RecordBatch, object, int]:
        trained = pc.equal(rows.column(role), trained_role).fill_null(False).to_numpy(zero_copy_only=False)
        formatted, spans = assemble(rows.column(role), rows.column(text), trained, np.append(firsts, rows.num_rows))
        keys = rows.column(conversation).take(pa.array(firsts))
        parts = np.zeros(len(firsts), np.int64)
        if last is not None and keys[0].as_py() == last[0]:
            parts[0] = part + 1
        columns = [keys, pa.array(parts), formatted.cast(pa.string()), spans]
        return pa.RecordBatch.from_arrays(columns, names=schema.names), (keys[-1].as_py(),), int(parts[-1])

    turns = df.select(conversation, turn, role, text)
    return (
        turns.repartition(conversation).sortWithinPartitions(conversation, turn, role, text).drop(turn).mapInArrow(run, schema)
    )


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What formatted conversations say when read back: one row of counts and digests each.

    Turns are parsed from the text and unescaped. ``turns_sha256`` covers role, line
    feed, text and line feed of each turn; ``loss_sha256`` and ``loss_chars`` the
    texts under the loss spans, with nothing between them.
    """
    key = StructField(conversation, formatted.schema[conversation].dataType)
    schema = StructType([key, *StructType.fromDDL(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    ).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or row[conversation] != current[0]:
                    if current is not None:
                        done.append(current)
                    current = [row[conversation], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = row["formatted"]
                for role, said in _TURN.findall(text):
                    current[1] += 1
                    current[2].update(f"{_unescape_role(role)}\n{unescape(said)}\n".encode())
                for span in row["loss_spans"]:
                    learned = unescape(text[span["start"] : span["end"]])
                    current[3] += len(learned)
                    current[4].update(learned.encode())
                current[5] += len(text)
            yield table(done)
        if current is not None:
            yield table([current])

    def table(rows: list[list]) -> pa.RecordBatch:
        plain = [[r[0], r[1], r[2].hexdigest(), r[3], r[4].hexdigest(), r[5]] for r in rows]
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in plain], arrow_schema)

    arrow_schema = to_arrow_schema(schema)
    parts = formatted.select(conversation, "part", "formatted", "loss_spans")
    return parts.repartition(conversation).sortWithinPartitions(conversation, "part").mapInArrow(run, schema)
