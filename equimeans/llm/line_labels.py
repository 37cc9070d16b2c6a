"""Quality rules: label each line as content or boilerplate, keep documents by their content.

A linear-chain conditional random field scores the lines of a document
together, and Viterbi decoding picks the best sequence of labels. Documents
whose content lines hold too small a share of the text are rejected, as are
those that fail the base rules on length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.llm.staging import stage
from equimeans.llm.words import mix, text_bytes, text_chunks, window_hashes, word_hashes, word_spans
from equimeans.shipping import ship_package

#: Labelled documents that the field is fitted on, at most.
TRAINING_DOCS = 3000

#: Sites that have a line before it counts as boilerplate in the sample.
MIN_SITES = 10

#: Lines of the sample that are looked up without moving all lines, at most (8 bytes each).
SENT_LINES = 1_000_000

#: Share of a document's bytes that must lie in content lines.
CONTENT_SHARE = 0.5

#: Features of a line.
FEATURES = 14

_WINDOW = 8
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), list(range(ord("A"), ord("Z") + 1)))
_DIGITS = np.isin(np.arange(256), list(range(ord("0"), ord("9") + 1)))
_SHOUTS = np.isin(np.arange(256), list(b"!?"))
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80


@dataclass
class LineField:
    """Weights of the field: ``emit[label, feature]`` and ``step[before, after]``; the labels are boilerplate, content and junk."""

    emit: np.ndarray
    step: np.ndarray


@dataclass
class Measures:
    """Counts of each document, and of its lines with words the features, sizes and numbers (from 0)."""

    docs: dict[str, np.ndarray]
    features: np.ndarray
    sizes: np.ndarray
    first: np.ndarray
    numbers: np.ndarray


def measure(texts: pa.Array) -> Measures:
    """Count words, symbols and repetition in each text and describe its lines."""
    data, offsets = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets)
    hashes = word_hashes(data, starts, ends)
    words = np.diff(first)
    doc_of_word = np.repeat(np.arange(len(words)), words)

    windows = window_hashes(hashes, _WINDOW)
    inside = doc_of_word[: len(windows)] == doc_of_word[_WINDOW - 1 :] if len(windows) else np.zeros(0, bool)
    at = np.flatnonzero(inside)
    keys = windows[at] ^ mix(doc_of_word[at].astype(np.uint64) + np.uint64(1))
    again = at[_repeated(keys)]
    covered = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(covered, again, 1)
    np.add.at(covered, again + _WINDOW, -1)
    covered = np.cumsum(covered[:-1]) > 0

    edges = np.union1d(np.flatnonzero(data == 10) + 1, offsets)
    lines = edges[:-1] if len(edges) > 1 else edges[:0]
    line_of_word = np.searchsorted(lines, starts, "right") - 1
    held = np.unique(line_of_word)
    begin, stop = lines[held], edges[held + 1] if len(held) else lines[held]
    closed = stop - (data[stop - 1] == 10) if len(held) else stop
    doc_of_line = np.searchsorted(offsets, begin, "right") - 1
    same = word_hashes(data, begin, closed) ^ mix(doc_of_line.astype(np.uint64) + np.uint64(1))
    copy = np.ones(len(held), dtype=bool)
    copy[np.unique(same, return_index=True)[1]] = False

    def by_line(marks: np.ndarray) -> np.ndarray:
        return np.bincount(np.searchsorted(held, line_of_word), weights=marks, minlength=len(held))

    def in_bytes(table: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int32)])
        return (sums[b] - sums[a]).astype(np.int64)

    size = np.maximum(closed - begin, 1)
    count = np.maximum(by_line(np.ones(len(starts))), 1)
    inner = np.searchsorted(doc_of_line, np.arange(len(words) + 1))
    starts_text, ends_text = np.zeros((2, len(held)))
    starts_text[inner[:-1][np.diff(inner) > 1]] = 1
    ends_text[inner[1:][np.diff(inner) > 1] - 1] = 1
    mean = (np.bincount(doc_of_line, weights=size, minlength=len(words)) / np.maximum(np.diff(inner), 1))[doc_of_line]
    stutter = np.concatenate([[False], hashes[1:] == hashes[:-1]]) if len(hashes) else np.zeros(0, bool)
    features = np.stack(
        [
            np.ones(len(held)),
            np.log1p(count) / 5,
            size / count / 10,
            5 * in_bytes(_SYMBOLS, begin, closed) / size,
            in_bytes(_CAPITALS, begin, closed) / size,
            in_bytes(_DIGITS, begin, closed) / size,
            5 * in_bytes(_SHOUTS, begin, closed) / size,
            by_line(covered) / count,
            by_line(stutter) / count,
            copy.astype(float),
            by_line((ends - starts == 1) & _SYMBOLS[data[starts]]) / count,
            starts_text,
            ends_text,
            size / np.maximum(mean, 1) / 2,
        ],
        axis=1,
    )
    chars = np.concatenate([[0], np.cumsum(_FIRST_BYTES[data], dtype=np.int64)])
    docs = {
        "n_words": words,
        "word_chars": np.bincount(doc_of_word, weights=chars[ends] - chars[starts], minlength=len(words)).astype(np.int64),
        "n_symbols": in_bytes(_SYMBOLS, offsets[:-1], offsets[1:]),
        "n_dup_lines": np.bincount(doc_of_line[copy], minlength=len(words)),
        "n_repeat_words": np.bincount(doc_of_word[covered], minlength=len(words)),
    }
    numbers = held - np.searchsorted(lines, offsets[:-1])[doc_of_line]
    return Measures(docs, np.minimum(features, 5), size, inner, numbers)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    ranked = keys[order]
    equal = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order[1:][equal]] = True
    out[order[:-1][equal]] = True
    return out


def _steps(first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place in a document: the documents that have a line there, and those lines."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    counts, starts = counts[order], first[:-1][order]
    for k in range(int(counts[0]) if len(counts) else 0):
        live = int(np.searchsorted(-counts, -k, "left"))
        yield order[:live], starts[:live] + k


def viterbi(field: LineField, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The best label of each line; document ``i`` has lines ``first[i]`` to ``first[i + 1]``."""
    scores = features @ field.emit.T
    back = np.zeros((len(features), len(field.emit)), dtype=np.int8)
    best = np.zeros((len(first) - 1, len(field.emit)))
    for place, (docs, lines) in enumerate(_steps(first)):
        if place:
            paths = best[docs][:, :, None] + field.step
            back[lines] = paths.argmax(axis=1)
            best[docs] = paths.max(axis=1)
        best[docs] += scores[lines]
    labels = np.zeros(len(features), dtype=np.int8)
    now = best.argmax(axis=1)
    for docs, lines in reversed(list(_steps(first))):
        labels[lines] = now[docs]
        now[docs] = back[lines, now[docs]]
    return labels


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, rounds: int = 300, decay: float = 0.01) -> LineField:
    """Maximise the likelihood of the labelled sequences by gradient ascent with momentum estimates.

    The weights start at zero, so the same data always gives the same field.
    """
    steps = list(_steps(first))
    kinds = int(labels.max()) + 1
    wanted = np.eye(kinds)[labels]
    weights = np.zeros((features.shape[1] + kinds, kinds))
    mean = np.zeros_like(weights)
    square = np.zeros_like(weights)
    documents = max(1, len(first) - 1)
    moves = np.zeros((kinds, kinds))
    for (_docs, before), (_same, after) in zip(steps, steps[1:], strict=False):
        moves += wanted[before[: len(after)]].T @ wanted[after]
    for turn in range(1, rounds + 1):
        emit, step = weights[:-kinds].T, weights[-kinds:]
        scores = features @ emit.T
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        for k, (_docs, lines) in enumerate(steps):
            ahead[lines] = scores[lines]
            if k:
                ahead[lines] += np.logaddexp.reduce(ahead[lines - 1][:, :, None] + step, axis=1)
        expected = np.zeros((kinds, kinds))
        for _docs, lines in reversed(steps[1:]):
            after = scores[lines] + behind[lines]
            behind[lines - 1] = np.logaddexp.reduce(step + after[:, None, :], axis=2)
            joint = ahead[lines - 1][:, :, None] + step + after[:, None, :]
            total = np.logaddexp.reduce(joint.reshape(-1, kinds**2), axis=1)
            expected += np.exp(joint - total[:, None, None]).sum(axis=0)
        chances = ahead + behind
        chances = np.exp(chances - np.logaddexp.reduce(chances, axis=1)[:, None])
        slope = np.concatenate([features.T @ (wanted - chances), moves - expected]) / documents - decay * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights = weights + 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return LineField(weights[:-kinds].T, weights[-kinds:])


def fit_on(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCS, min_sites: int = MIN_SITES) -> LineField:
    """Fit the field on at most ``limit`` labelled documents, chosen by a hash of their ids.

    ``labels`` has ``doc_id`` and ``quality``. Lines of bad documents are junk.
    Those of good ones are boilerplate if they stand on ``min_sites`` sources or
    more, beside different lines, and else content. Good and bad documents get half of the
    sample each, so that rare bad ones are seen. Without labels of both kinds
    every line counts as content.
    """
    ship_package(docs.sparkSession)
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("quality") == q).orderBy(order, "doc_id").limit(limit // 2) for q in (0, 1)]
    site = F.col("source").cast("string") if "source" in docs.columns else F.lit("")
    docs = docs.select("doc_id", "text", F.xxhash64(F.coalesce(site, F.lit(""))).alias("site"))
    sample = stage(docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id"), "labelled")
    texts = sample.join(_repeated_lines(docs, sample, min_sites), "doc_id", "left").select("text", "quality", "repeated")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = measure(batch.column("text"))
            spans = list(zip(found.first[:-1], found.first[1:], strict=True))
            rows = [found.features[a:b].ravel() for a, b in spans]
            content = [
                np.where(good, ~np.isin(found.numbers[a:b], repeated or []), 2)
                for (a, b), good, repeated in zip(spans, batch.column("quality").to_pylist(), batch.column("repeated").to_pylist(), strict=True)
            ]
            yield pa.record_batch(
                {
                    "quality": batch.column("quality"),
                    "features": pa.array(rows, pa.list_(pa.float64())),
                    "content": pa.array(content, pa.list_(pa.int32())),
                }
            )

    rows = texts.mapInArrow(describe, "quality int, features array<double>, content array<int>").toArrow()
    rows = rows.filter(pc.greater(pc.list_value_length(rows["features"]), 0)).combine_chunks()
    quality = rows["quality"].to_numpy()
    if len(np.unique(quality)) < 2:
        return LineField(np.eye(2, FEATURES)[::-1], np.zeros((2, 2)))
    lengths = pc.list_value_length(rows["features"]).to_numpy() // FEATURES
    order = np.lexsort((lengths, quality))
    values, content = (pc.list_flatten(rows[c].take(pa.array(order))).to_numpy() for c in ("features", "content"))
    return fit(values.reshape(-1, FEATURES), np.concatenate([[0], np.cumsum(lengths[order])]), content)


def _repeated_lines(docs: DataFrame, sample: DataFrame, min_sites: int) -> DataFrame:
    """``doc_id, repeated``: numbers of the sample's lines that many sites have, each beside lines of its own.

    A line of an article that was copied whole has the same neighbours everywhere.
    """

    def lines(table: DataFrame) -> DataFrame:
        split = table.select("doc_id", "site", F.split("text", "\n").alias("lines"))
        hashed = split.select("doc_id", "site", F.transform("lines", lambda x: F.xxhash64(F.btrim(x))).alias("lines"))
        beside = F.expr("transform(lines, (x, i) -> struct(x AS line, xxhash64(get(lines, i - 1), get(lines, i + 1)) AS beside))")
        return hashed.select("doc_id", "site", F.posexplode(beside).alias("number", "at")).select("doc_id", "site", "number", "at.*")

    own = stage(lines(sample).select("doc_id", "number", "line"), "labelled-lines")
    wanted = own.select("line").distinct()
    wanted = F.broadcast(wanted) if own.count() <= SENT_LINES else wanted
    spread = lines(docs).join(wanted, "line").groupBy("line").agg(
        F.approx_count_distinct("site").alias("sites"), F.approx_count_distinct("beside").alias("beside")
    )
    common = spread.where((F.col("sites") >= min_sites) & (F.col("beside") >= min_sites)).select("line")
    return own.join(common, "line").groupBy("doc_id").agg(F.collect_set("number").alias("repeated"))


def judged(docs: DataFrame, field: LineField, share: float = CONTENT_SHARE) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    for each row ``doc_id``, ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words`` (words in runs of eight that occur again),
    ``base_failed``, ``kept`` and ``content_share``. Null, empty and blank texts
    have no words and fail the base rules.
    """
    ship_package(docs.sparkSession)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found = measure(batch.column("text"))
            content = viterbi(field, found.features, found.first) == 1
            doc = np.repeat(np.arange(batch.num_rows), np.diff(found.first))
            good, total = (np.bincount(doc, weights=w, minlength=batch.num_rows) for w in (found.sizes * content, found.sizes))
            part = good / np.maximum(total, 1)
            words = found.docs["n_words"]
            failed = (words < 20) | (100 * found.docs["n_repeat_words"] > 30 * words)
            columns = {"doc_id": batch.column("doc_id")} | {k: pa.array(v.astype(np.int64)) for k, v in found.docs.items()}
            yield pa.record_batch(
                columns | {"base_failed": pa.array(failed), "kept": pa.array(~failed & (part >= share)), "content_share": pa.array(part)}
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        judge,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, content_share double",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the stored ``documents`` with a field fitted on the stored ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return judged(docs, fit_on(docs, spark.read.parquet(f"{folder}/labels.parquet")))
