"""Chat transcripts for training, rebuilt from the event log of a chat service."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimcast.session import num_buckets, ship_package

TURN, SAY, END = "<|turn|>", "<|say|>", "<|end|>"
# Openings of control strings, of this template and of common tokenizers.  Inside
# texts a backslash after the first character keeps them from being read as such; one
# that has backslashes there already gets one more, which makes the way back certain.
OPENING = r"(?=\||/?s>|/?INST\])"
ESCAPE = r"([<\[])(\\*)" + OPENING
ESCAPED = re.compile(r"([<\[])\\(\\*)" + OPENING)


def _escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), ESCAPE, r"$1\\$2")


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def turn_events(conversations: DataFrame) -> DataFrame:
    """Finished conversations (``conv_id``, ``turn``, ``role``, ``text``) as an event log.

    Every row is a message of its own; rows of one turn follow each other by role
    and text.
    """
    same = Window.partitionBy("conv_id", "turn").orderBy("role", "text")
    return conversations.select(
        "conv_id",
        F.struct("turn", F.row_number().over(same).alias("copy")).alias("message"),
        F.lit(0).alias("seq"),
        F.lit("delta").alias("event"),
        "role",
        "text",
    )


def final_messages(events: DataFrame) -> DataFrame:
    """Fold an event log into the messages as they stood in the end.

    ``events`` has ``conv_id``, ``message`` (orders the messages of a conversation),
    ``seq`` (orders events), ``event``, ``role`` and ``text``.  A ``delta`` adds its text
    to the message.  An ``edit`` replaces what was there, and ``regenerate`` drops it and
    starts anew; the text of either, if any, comes first in the new version.  Other
    events, and null ones, count as ``delta``.

    Returns ``conv_id``, ``message``, ``role`` (the last one given) and ``text``.  A null
    text adds nothing.  Null ids and sequence numbers are values like others and sort
    first; events of equal number apply by text.  Each message is folded by itself, so a
    conversation of any length is spread over many tasks.
    """
    piece = F.struct("seq", F.coalesce("text", F.lit("")).alias("text"))
    restart = F.when(F.col("event").isin("edit", "regenerate"), piece)
    folded = events.groupBy("conv_id", "message").agg(
        F.max(restart).alias("start"),
        F.collect_list(piece).alias("pieces"),
        F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role")))["role"].alias("role"),
    )
    current = F.filter("pieces", lambda p: F.col("start").isNull() | (p >= F.col("start")))
    return folded.select(
        "conv_id",
        "message",
        F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(F.array_sort(current), lambda p: p["text"]), "").alias("text"),
    )


def format_messages(messages: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Render each message as its part of the training text.

    Returns ``conv_id``, ``message``, ``formatted`` and the characters to learn from,
    ``loss_start`` to ``loss_end`` (exclusive, null unless the role is ``learn_from``).
    The parts of a conversation put together in order are its text.
    """
    head = F.concat(F.lit(TURN), _escaped(F.col("role")), F.lit(SAY))
    body = _escaped(F.col("text"))
    learnt = F.col("role") == learn_from
    return messages.select(
        "conv_id",
        "message",
        F.concat(head, body, F.lit(END)).alias("formatted"),
        F.when(learnt, F.char_length(head)).alias("loss_start"),
        F.when(learnt, F.char_length(head) + F.char_length(body)).alias("loss_end"),
    )


class _Reader:
    """Reads the parts of one conversation in order, keeping only running digests."""

    def __init__(self) -> None:
        self.turns = self.loss = self.chars = 0
        self.turn_hash, self.loss_hash = sha256(), sha256()

    def add(self, part: str, start: int | None, end: int | None) -> None:
        role, text = part.removeprefix(TURN).removesuffix(END).split(SAY)
        self.turn_hash.update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
        self.turns += 1
        self.chars += len(part)
        if start is not None:
            learnt = unescaped(part[start:end])
            self.loss_hash.update(learnt.encode())
            self.loss += len(learnt)

    def row(self, conv: int | None) -> dict:
        return {
            "conv_id": conv, "n_turns": self.turns, "turns_sha256": self.turn_hash.hexdigest(), "loss_chars": self.loss,
            "loss_sha256": self.loss_hash.hexdigest(), "formatted_chars": self.chars,
        }


def read_back(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of every conversation, parsed from its formatted text.

    Parts stream through in order, so a conversation need not fit into memory.
    """
    ship_package(formatted.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        conv, reader = None, None
        for batch in batches:
            done = []
            for next_conv, part, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if reader is None or next_conv != conv:
                    done += [reader.row(conv)] if reader else []
                    conv, reader = next_conv, _Reader()
                reader.add(part, start, end)
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        yield pa.RecordBatch.from_pylist([reader.row(conv)] if reader else [], schema=schema)

    ordered = formatted.repartition(num_buckets(formatted.sparkSession), "conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.select(F.col("conv_id").cast("long"), "formatted", "loss_start", "loss_end").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format finished conversations and return what reading them back gives."""
    return read_back(format_messages(final_messages(turn_events(conversations))))
