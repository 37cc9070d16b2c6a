"""Corpus operators against short plain-Python versions, on random texts made up for the tests."""

import random
import re
import zlib
from collections import Counter, defaultdict

from equimeans.llm import license_scan, line_dedup, line_labels, sharding


def _documents(spark, texts, sources=None):
    rows = [(k, text, sources[k] if sources else "s") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)


def test_boilerplate_lines(spark):
    rng = random.Random(21)
    # Lines common to few, some or many sites, with white space around them and blank ones between.
    pool = [f"line {k} has words" for k in range(12)] + ["Menu", "Top of page", "", "  "]
    weights = [2**k for k in range(12)] + [900, 300, 200, 100]
    texts = ["\n".join(rng.choice(["", " ", "\t"]) + line for line in rng.choices(pool, weights, k=9)) for _ in range(300)]
    sources = [f"site{rng.randrange(25)}" for _ in texts]

    sites, first = defaultdict(set), {}
    for doc, text in enumerate(texts):
        for at, line in enumerate(text.split("\n")):
            sites[line.strip()].add(sources[doc])
            first.setdefault(line.strip(), (doc, at))
    gone = {line for line, on in sites.items() if line and len(on) >= (10 if len(line.split()) >= 3 else 20)}
    assert 3 < len(gone) < 14

    for r in line_dedup.without_boilerplate(_documents(spark, texts, sources)).collect():
        lines = enumerate(texts[r.doc_id].split("\n"))
        kept = [line for at, line in lines if line.strip() not in gone or first[line.strip()] == (r.doc_id, at)]
        assert r.text == "\n".join(kept)


def test_plain_licence_phrases(spark):
    rng = random.Random(22)
    bits = ["MIT", "License", "apache", "GENERAL", "public", "license", "é", "İ", "x9", "Licenses"]
    texts = ["".join(rng.choice(bits) + rng.choice([" ", "\n", ", ", "-", "", "\x00"]) for _ in range(rng.randrange(40))) for _ in range(500)]
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    some = 0
    for r in license_scan.scanned(_documents(spark, texts)).collect():
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id])
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        found = [
            (at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()
        ]
        places = [at for at, _label in found]
        assert (r.n_words, r.n_base) == (len(words), len(found))
        assert (r.first_word, r.last_word) == ((min(places), max(places)) if found else (None, None))
        assert r.base_labels == ",".join(sorted({label for _at, label in found}))
        assert {label for _at, label in found} <= set(r.labels.split(","))
        some += bool(found)
    assert some > 50


def test_base_counts_of_documents(spark):
    rng = random.Random(23)
    texts = []
    for _ in range(300):
        words = rng.choices(["a", "b", "é🙂", "#x", "$<", "|"], k=rng.randrange(60))
        words += words[: rng.randrange(30)]
        texts.append("".join(w + rng.choice([" ", " ", "\n", "\t", " ", "\n\n"]) for w in words))
    docs = _documents(spark, texts)
    field = line_labels.fit_on(docs, spark.createDataFrame([], "doc_id long, quality long"))
    for r in line_labels.judged(docs, field).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {k + j for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for j in range(8)}
        lines = text.split("\n")
        copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:k] for k, line in enumerate(lines))
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_shards_hold_every_row_and_nearly_equal_bytes(spark, tmp_path):
    rng = random.Random(24)
    texts = ["é" * rng.randrange(200) for _ in range(3000)] + [None]
    _documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sharding.document_shards(spark, str(tmp_path), shards=5).collect()
    held, places = Counter(), defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        held[r.shard] += r.size
        places[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == list(range(3001)) and set(held) == set(range(5))
    assert max(held.values()) < 1.02 * min(held.values())
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
