"""Find licences and licence notices in texts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.llm import license_rules
from equimeans.llm.words import text_bytes, text_chunks, word_spans
from equimeans.shipping import ship_package

_BETWEEN = np.isin(np.arange(256), [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Letters at the beginning of a word by which keywords are looked up.
_STEM = 3

_BLANKED = bytes(0x20 if between else k for k, between in enumerate(_BETWEEN))


def _spaced(text: bytes) -> bytes:
    """The text with one blank before each word for all that separates it from others."""
    text = b" " + text.translate(_BLANKED)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


@lru_cache(maxsize=1)
def _rules() -> tuple[list[tuple[str, license_rules.re.Pattern]], dict[bytes, dict[bytes, list[license_rules.Rule]]]]:
    """The plain phrases; the other rules by the first letters of their keyword and by keyword."""
    by_stem: dict[bytes, dict[bytes, list[license_rules.Rule]]] = {}
    for rule in license_rules.rules():
        same_stem = by_stem.setdefault(rule.keyword.split()[0][:_STEM], {})
        same_stem.setdefault(b" " + rule.keyword, []).append(rule)
    return license_rules.phrases(), by_stem


def detections(text: bytes) -> list[tuple[int, int, str, float]]:
    """Licences in a text in lower case: start, end, label and score.

    Only rules whose keyword occurs are tried. A detection inside another of the
    same or a higher priority is suppressed, as the longer one says more.
    """
    _phrases, by_stem = _rules()
    spaced = _spaced(text)
    stems = by_stem.keys() & {word[:_STEM] for word in spaced.split()}
    found = [
        (-rule.priority, match.start() - match.end(), match.start(), match.end(), rule.label, rule.score)
        for stem in stems
        for keyword, rules in by_stem[stem].items()
        if keyword in spaced
        for rule in rules
        for match in rule.pattern.finditer(text)
    ]
    kept: list[tuple[int, int, str, float]] = []
    # The widest of the kept spans: none lies inside another, so starts and ends are both in order.
    starts: list[int] = []
    ends: list[int] = []
    for _priority, _length, start, end, label, score in sorted(found):
        k = bisect_right(starts, start)
        if k and end <= ends[k - 1]:
            continue
        kept.append((start, end, label, score))
        inside = slice(bisect_left(starts, start), bisect_right(ends, end))
        starts[inside], ends[inside] = [start], [end]
    return sorted(kept)


def scanned(docs: DataFrame) -> DataFrame:
    """Scan every text for licences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are
    runs of letters, digits and non-ASCII characters. Returns for each row
    ``doc_id``, ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how
    often a plain licence phrase occurs and the words at which the first and
    last one begin, from 0 (null without one); ``base_labels`` and ``labels``:
    those of the phrases, and those of the rules too, sorted and joined by
    commas; and ``score``, the highest of any detection. Null and empty texts
    have no words and no labels.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = _rules()[0]
        for batch in text_chunks(batches):
            data, offsets = text_bytes(batch.column("text"))
            starts, _ends, first = word_spans(data, offsets, _BETWEEN)
            rows = []
            for k, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                text = data[begin:end].tobytes().lower()
                base = [(m.start(), label) for label, pattern in phrases for m in pattern.finditer(text)] if b"license" in text else []
                more = detections(text)
                places = np.searchsorted(starts[first[k] : first[k + 1]], [begin + at for at, _label in base])
                own = {label for _at, label in base}
                rows.append(
                    (
                        len(base),
                        int(places.min()) if base else None,
                        int(places.max()) if base else None,
                        ",".join(sorted(own)),
                        ",".join(sorted(own | {label for _start, _end, label, _score in more})),
                        max([0.5 * bool(base), *(score for *_where, score in more)]),
                    )
                )
            names = ("n_base", "first_word", "last_word", "base_labels", "labels", "score")
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            columns = {n: pa.array(c, t) for n, c, t in zip(names, zip(*rows, strict=True), kinds, strict=True)}
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": pa.array(np.diff(first))} | columns)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(
        scan,
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences found in the stored ``documents``."""
    return scanned(spark.read.parquet(f"{folder}/documents.parquet"))
