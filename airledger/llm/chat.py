"""Chat formatting with loss masks aligned to token offsets.

A conversation is rendered whole, encoded once with character offsets, and the
sorted spans of its assistant texts are then met with the token spans by binary
search. The control strings are added to the tokenizer as tokens of their own,
so no token reaches over the edge of a text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.llm.tokens import load_tokenizer

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
FORMATTED = ("conv_id long, part long, n_turns long, text string, input_ids array<int>, "
             "token_starts array<int>, token_ends array<int>, loss_mask array<boolean>")


def escape(text: str) -> str:
    r"""Put one more backslash between ``<`` and ``|``, so that no control string can occur."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], loss_roles: frozenset[str]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text of (role, text) turns and the sorted spans of the texts to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role in loss_roles:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    turns = (turn.removesuffix(END).split(TEXT, 1) for turn in text.split(TURN)[1:])
    return [(unescape(role), unescape(body)) for role, body in turns]


def mask_tokens(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """True for tokens that share a character with one of the sorted spans."""
    if not spans:
        return np.zeros(len(starts), bool)
    first, last = np.array(spans).T
    at = np.searchsorted(last, starts, "right")  # the first span that ends after the token's start
    return (at < len(last)) & (first[np.minimum(at, len(last) - 1)] < ends)


def masked_texts(text: str, starts: list[int], ends: list[int], mask: list[bool]) -> list[str]:
    """The unescaped text under the mask, one string for each unbroken run of tokens."""
    runs: list[list[int]] = []
    before = False
    for start, end, inside in zip(starts, ends, mask):
        if inside and before:
            runs[-1][1] = max(runs[-1][1], end)
        elif inside:
            runs.append([start, end])
        before = inside
    return [unescape(text[a:b]) for a, b in runs]


@lru_cache(maxsize=2)
def _chat_tokenizer(path: str):
    from tokenizers import AddedToken

    tokenizer = load_tokenizer(path)
    tokenizer.add_tokens([AddedToken(t, normalized=False) for t in (TURN, TEXT, END)])
    return tokenizer


def format_conversations(conversations: DataFrame, tokenizer_path: str, loss_roles: tuple[str, ...] = ("assistant",),
                         turns_per_part: int = 1024) -> DataFrame:
    """Formatted text, token ids, character offsets and loss mask of every conversation.

    ``conversations`` has conv_id, turn, role and text; other columns are
    ignored. Turns follow their number, then role and text; turns without a
    number come first. A missing role or text is an empty one, repeated rows
    stay, and rows without a conv_id form one conversation. A conversation of
    more than ``turns_per_part`` turn numbers comes in several rows, numbered by
    ``part``: a part starts at a control token, so its ids are those of the
    whole, and one endless conversation is spread over many tasks.
    """
    turns = conversations.select(
        "conv_id", F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit(-(2**62))).cast("long").alias("part"),
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    parts = turns.groupBy("conv_id", "part").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    roles = frozenset(loss_roles)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _chat_tokenizer(tokenizer_path)
        for batch in batches:
            for lo in range(0, batch.num_rows, 64):
                rows = batch.slice(lo, 64).to_pylist()
                texts = [render([(t["role"], t["text"]) for t in row["turns"]], roles) for row in rows]
                out = []
                for row, (text, spans), found in zip(rows, texts, tokenizer.encode_batch(
                        [text for text, _ in texts], add_special_tokens=False)):
                    starts, ends = np.array(found.offsets, np.int32).reshape(-1, 2).T
                    out.append((row["conv_id"], row["part"], len(row["turns"]), text, np.array(found.ids, np.int32),
                                starts, ends, mask_tokens(starts, ends, spans)))
                yield _batch(out)

    return parts.mapInArrow(encode, FORMATTED)


_ARROW = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("n_turns", pa.int64()), ("text", pa.string()),
                    ("input_ids", pa.list_(pa.int32())), ("token_starts", pa.list_(pa.int32())),
                    ("token_ends", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_()))])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _ARROW)],
                                      schema=_ARROW)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted rows hold, read back from them: one row per conversation.

    conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for each
    turn), loss_chars and loss_sha256 (the text under the loss mask) and
    formatted_chars. Parts are read in order, one at a time.
    """
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        def row(key):
            return pa.RecordBatch.from_pylist([{
                "conv_id": key, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars}], pa.schema([
                    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                    ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

        current: tuple = ()
        for batch in batches:
            for i in range(batch.num_rows):
                part = batch.slice(i, 1).to_pylist()[0]
                if current != (part["conv_id"],):
                    if current:
                        yield row(*current)
                    current = (part["conv_id"],)
                    n_turns = loss_chars = chars = 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                for role, text in parse(part["text"]):
                    n_turns += 1
                    turns.update(f"{role}\n{text}\n".encode())
                for text in masked_texts(part["text"], part["token_starts"], part["token_ends"], part["loss_mask"]):
                    loss_chars += len(text)
                    loss.update(text.encode())
                chars += len(part["text"])
        if current:
            yield row(*current)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
            .select("conv_id", "part", "text", "token_starts", "token_ends", "loss_mask").mapInArrow(digest, schema))
