"""Pack tokenised documents into training sequences by bounded-space best fit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.llm.tokens import default_ranks, encode
from equimeans.llm.words import text_chunks
from equimeans.shipping import ship_package

#: Sequences that a task keeps open at once.
OPEN_BINS = 2048

_TEXT_BYTES = 16 << 20


class OpenBins:
    """Online best fit into a fixed number of open bins.

    The set bits of one integer say which amounts of free space occur among the
    open bins, so the tightest bin that still takes a piece is found without a
    search. When too many bins are open, the fullest one closes.
    """

    def __init__(self, room: int, limit: int = OPEN_BINS) -> None:
        self.room, self.limit = room, limit
        self.bins: list[list[int]] = [[] for _ in range(room + 1)]
        self.free = self.count = self.open = 0

    def put(self, length: int) -> tuple[int, int]:
        """Place a piece; returns its bin's number and its offset there."""
        fitting = self.free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.room, self.count
            self.count += 1
        left = space - length
        if left:
            self.bins[left].append(number)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.room - space

    def _take(self, space: int) -> int:
        number = self.bins[space].pop()
        self.open -= 1
        if not self.bins[space]:
            self.free ^= 1 << space
        return number


def packed(docs: DataFrame, room: int = 2048, end_id: int = 0, ranks: str | None = None) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``room`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A
    document is its text's ids and then ``end_id``; a null or empty text is
    ``end_id`` alone. Longer documents are cut into full pieces, of which the
    first may be shorter. Returns a row for each piece: ``doc_id``, ``piece``
    (from 0), ``start`` (ids of the document before it), ``length``, ``ids``
    (little-endian 32-bit integers), ``sequence_id`` and ``offset`` (its place in
    the sequence). Every row is packed, repeated ones too, and sequences have no
    gaps.

    Each task packs what it reads, so nothing is shuffled and a task that is run
    again gives the same sequences. Within a batch the longest pieces go first.
    ``ranks`` is the vocabulary's rank file, by default the 50k byte-level one
    in the folder that ``TOKENIZER_DIR`` names.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = ranks or default_ranks()
        bins, task = OpenBins(room), TaskContext.get().partitionId()
        for batch in text_chunks(batches, size=_TEXT_BYTES):
            tokens, at = encode(batch.column("text"), path)
            ids = np.insert(tokens, at[1:], end_id).astype("<u4")
            at = at + np.arange(len(at))
            sizes = np.diff(at)
            pieces = -(-sizes // room)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            short = sizes - (pieces - 1) * room
            start = np.where(piece > 0, short[doc] + (piece - 1) * room, 0)
            length = np.where(piece > 0, room, short[doc])
            places = np.empty((len(doc), 2), dtype=np.int64)
            for k in np.argsort(-length, kind="stable").tolist():
                places[k] = bins.put(int(length[k]))
            ends = np.append(at[doc] + start, at[-1]).astype(np.int64) * 4
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(doc)),
                    "piece": pa.array(piece.astype(np.int32)),
                    "start": pa.array(start),
                    "length": pa.array(length),
                    "ids": pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids)]).cast(pa.binary()),
                    "sequence_id": pa.array((task << 40) + places[:, 0]),
                    "offset": pa.array(places[:, 1]),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        pack, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    )


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the stored ``documents`` lies in sequences of 2048 tokens."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
