"""Format conversations for training, with a loss mask aligned to the tokens.

A conversation is rendered as one text, tokenized once with character offsets,
and the sorted spans of the turns to learn from are intersected with the sorted
token offsets by binary search.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.byte_level import ByteLevelTokenizer, byte_level_vocabulary
from ordermart.session import ship_package

#: A turn is TURN role line-break text END line-break.
TURN, END = "<|turn|>", "<|end|>"
#: What the template uses starts with this, with any number of backslashes between the two characters.
_CONTROL = re.compile(r"<(\\*)\|")
#: Turns are tokenized in pieces of about this many characters, so that one very long conversation needs little memory.
PIECE_CHARS = 1 << 18


def escape(text: str) -> str:
    """Add a backslash to whatever could be read as part of the template."""
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def render(turns: Iterable[tuple[str | None, str | None]]) -> tuple[list[str], list[tuple[str, int, int]]]:
    """Text of each turn, and role, start and end of the message in the whole text. Nulls count as empty."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = TURN + escape(role or "").replace("\n", "<|line|>") + "\n"
        body = escape(text or "")
        parts.append(f"{head}{body}{END}\n")
        spans.append((role or "", at + len(head), at + len(head) + len(body)))
        at += len(parts[-1])
    return parts, spans


def tokenize(parts: list[str], tokenizer: ByteLevelTokenizer) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, starts and ends of all tokens. Pieces end with a turn, where no token goes on."""
    found, piece, size, at = [], [], 0, 0
    for i, part in enumerate(parts):
        piece.append(part)
        size += len(part)
        if size >= PIECE_CHARS or i == len(parts) - 1:
            text = "".join(piece)
            ids = tokenizer.encode(text)
            starts, ends = tokenizer.places(text, ids)
            found.append((ids.astype(np.int32), starts + at, ends + at))
            piece, size, at = [], 0, at + size
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int32),) + (np.zeros(0, np.int64),) * 2


def align(spans: list[tuple[int, int]], starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Mask of the tokens that overlap a span, and the characters of each span that they cover.

    A token over the edge of a span counts, but only its part inside is covered.
    """
    mask, covered = np.zeros(len(starts), dtype=bool), []
    for start, end in spans:
        first, last = np.searchsorted(ends, start, "right"), np.searchsorted(starts, end, "left")
        if start < end and first < last:
            mask[first:last] = True
            covered.append((int(max(start, starts[first])), int(min(end, ends[last - 1]))))
    return mask, covered


def format_conversations(conversations: DataFrame, tokenizer_file: str, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``conv_id``, ``text``, ``token_ids``, ``loss_mask`` and ``loss_spans``.

    ``conversations`` has one row per turn (``conv_id``, ``turn``, ``role``,
    ``text``); equal turn numbers are ordered by role and text, and rows without
    ``conv_id`` form one conversation. ``tokenizer_file`` is the JSON file of a
    byte-level tokenizer, read here and sent to the executors. ``loss_spans``
    holds start and end (characters) of the messages to learn from. Rows stream
    through the tasks in order; a task holds one conversation at a time.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(byte_level_vocabulary(file.read()))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kinds = [("conv_id", pa.int64()), ("text", pa.string()), ("token_ids", pa.list_(pa.int32())),
             ("loss_mask", pa.list_(pa.bool_())), ("loss_spans", pa.list_(span))]

    def build(batches):
        tokenizer = ByteLevelTokenizer(vocabulary.value)

        def finished(conv_id, turns):
            parts, spans = render(turns)
            ids, starts, ends = tokenize(parts, tokenizer)
            mask, covered = align([(a, b) for role, a, b in spans if role in learn_from], starts, ends)
            return conv_id, "".join(parts), ids, mask, [{"start": a, "end": b} for a, b in covered]

        def batch(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), kinds)], names=[n for n, _ in kinds])

        turns, current, rows, held = [], None, [], 0
        for part in batches:
            for conv_id, role, text in zip(*(part.column(i).to_pylist() for i in range(3))):
                if turns and conv_id != current:
                    rows.append(finished(current, turns))
                    held, turns = held + len(rows[-1][1]), []
                    if held > 1 << 22:
                        yield batch(rows)
                        rows, held = [], 0
                current = conv_id
                turns.append((role, text))
        if turns:
            rows.append(finished(current, turns))
        if rows:
            yield batch(rows)

    ordered = (conversations.select("conv_id", "turn", "role", "text").repartition("conv_id")
               .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return ordered.mapInArrow(build, "conv_id long, text string, token_ids array<int>, loss_mask array<boolean>, "
                                     "loss_spans array<struct<start: long, end: long>>")


def read_turns(text: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, as they were before."""
    whole = F.filter(F.split(text, r"<\|end\|>\n"), lambda t: t != "")

    def turn(part):
        head = F.substring_index(part, "\n", 1)
        role = F.regexp_replace(F.substr(head, F.lit(len(TURN) + 1)), r"<\|line\|>", "\n")
        return F.struct(unescape(role).alias("role"), unescape(F.substr(part, F.length(head) + 2)).alias("text"))

    return F.transform(whole, turn)


def read_learned(text: Column, loss_spans: Column) -> Column:
    """The messages under the loss mask, as they were before."""
    return F.transform(loss_spans, lambda s: unescape(F.substr(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))))
