"""Format conversations for training, with a loss mask aligned by character offsets.

A conversation is rendered whole and encoded once. The tokens' offsets and the
turns' places in the rendered text are both sorted, so the tokens of each
assistant turn are found by binary search.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, processors

from equimeans.shipping import ship_package

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

#: Strings that some chat template or tokenizer gives a meaning.
CONTROL = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_CONTROL = re.compile("|".join(rf"({re.escape(c[0])})(\\*)({re.escape(c[1:])})" for c in CONTROL))
_TURNS_AT_ONCE = 2000


def escape(text: str) -> str:
    """Put a backslash behind the first character of each control string, escaped ones included."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _CONTROL.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of a conversation and where its assistant turns' texts lie."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = OPEN + escape(role).replace("\\", "\\\\").replace("\n", "\\n") + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, CLOSE]
        at += len(head) + len(body) + len(CLOSE)
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = []
    for part in text.split(OPEN)[1:]:
        role, _end, body = part.removesuffix(CLOSE).partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(body)))
    return turns


def masked(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Which tokens the loss covers, and the characters they cover within ``spans``.

    ``offsets`` holds each token's first and end character, in order. A token
    that reaches over the edge of a span counts only inside; characters that
    several tokens share count once.
    """
    mask = np.zeros(len(offsets), dtype=np.int8)
    covered = []
    for start, end in spans:
        a = int(np.searchsorted(offsets[:, 1], start, "right"))
        b = int(np.searchsorted(offsets[:, 0], end, "left"))
        if start < end and a < b:
            mask[a:b] = 1
            covered.append((max(start, int(offsets[a, 0])), min(end, int(offsets[b - 1, 1]))))
        else:
            covered.append((start, start))
    return mask, covered


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.encode_special_tokens = True
    return tokenizer


def formatted(turns: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Render and encode conversations.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. A conversation's turns are ordered by ``turn`` (nulls first),
    equal ones by role and text; repeated rows are repeated turns. Null roles and
    texts count as empty, and rows without ``conv_id`` form one conversation.
    Returns for each conversation ``conv_id``, ``text``, ``input_ids``,
    ``loss_mask`` (1 for tokens of assistant texts) and ``loss_spans`` (the
    characters under the mask, a span for each assistant turn).

    ``tokenizer`` is a tokenizer file, by default the 50k byte-level one in the
    folder that ``TOKENIZER_DIR`` names.
    """
    ship_package(turns.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _tokenizer(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        ready: list[tuple] = []
        held = 0
        for conversation, own in _conversations(batches):
            text, spans = render(own)
            found = encoder.encode(text, add_special_tokens=False)
            mask, covered = masked(np.array(found.offsets, dtype=np.int64).reshape(-1, 2), spans)
            ready.append((conversation, text, found.ids, mask, [{"start": a, "end": b} for a, b in covered]))
            held += len(own)
            if held >= _TURNS_AT_ONCE:
                yield _batch(ready)
                ready, held = [], 0
        if ready:
            yield _batch(ready)

    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")),
    )
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInArrow(
            encode,
            "conv_id long, text string, input_ids array<int>, loss_mask array<tinyint>, "
            "loss_spans array<struct<start:int,end:int>>",
        )
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple[str, str]]]]:
    """Group rows that arrive ordered by conversation."""
    current, turns = None, []
    for batch in batches:
        for conversation, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if turns and conversation != current:
                yield current, turns
                turns = []
            current = conversation
            turns.append((role, text))
    if turns:
        yield current, turns


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    span = pa.struct({"start": pa.int32(), "end": pa.int32()})
    kinds = {
        "conv_id": pa.int64(), "text": pa.string(), "input_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.int8()), "loss_spans": pa.list_(span),
    }
    columns = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds.values(), strict=True)]
    return pa.record_batch(columns, names=list(kinds))


def restored(conversations: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id, turns, loss_texts``, all unescaped.

    ``turns`` holds each turn's ``role`` and ``text``; ``loss_texts`` is what the
    loss mask covers, in order.
    """
    ship_package(conversations.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = pa.struct({"role": pa.string(), "text": pa.string()})
        for batch in batches:
            texts, spans = batch.column("text").to_pylist(), batch.column("loss_spans").to_pylist()
            turns = [[{"role": r, "text": t} for r, t in parse(text)] for text in texts]
            losses = [[unescape(text[s["start"] : s["end"]]) for s in own] for text, own in zip(texts, spans, strict=True)]
            yield pa.record_batch(
                {"conv_id": batch.column("conv_id"), "turns": pa.array(turns, pa.list_(turn)), "loss_texts": pa.array(losses, pa.list_(pa.string()))}
            )

    return conversations.select("conv_id", "text", "loss_spans").mapInArrow(
        read, "conv_id long, turns array<struct<role:string,text:string>>, loss_texts array<string>"
    )
