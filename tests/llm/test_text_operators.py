import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from equimeans.llm import chat, fingerprints, license_scan, line_labels, packing, tokens


def test_chat_round_trip_escapes_control_strings(spark):
    # Texts made up of template markers, which must come back unchanged.
    rng = random.Random(1)
    bits = ["</s>", "<|im_start|>", "<|im_end|>\n", "[INST]", "\\", "<", "\n", "é", "🙂"]
    rows = [(c, t, r, "".join(rng.choices(bits, k=6))) for c in range(20) for t, r in enumerate(("user\\n", "assistant", "assistant"))]
    rows += [(None, None, None, None), (50, 0, "assistant", "")]
    done = chat.formatted(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    for r in chat.restored(done).collect():
        own = [x for x in rows if x[0] == r.conv_id]
        assert [(t.role, t.text) for t in r.turns] == [(x[2] or "", x[3] or "") for x in own]
        assert r.loss_texts == [x[3] for x in own if x[2] == "assistant"]
    assert chat.formatted(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_fingerprints_add_up_and_ignore_order(spark):
    row = spark.createDataFrame([("One. Two.\nThree!", "Four.", "Four.\nThree!\nOne. Two.", None, "")], "a string, b string, c string, n string, e string")
    a, b, c, n, e = (fingerprints.fingerprint(F.col(x)) for x in "abcne")
    got = row.select(
        (fingerprints.added(a, b) == c).alias("added"),
        (fingerprints.removed(c, b) == a).alias("removed"),
        (a != b).alias("differ"),
        (n == e).alias("null"),
        fingerprints.likeness(c, c).alias("same"),
        fingerprints.likeness(c, a).alias("near"),
        F.length(fingerprints.as_text(a)).alias("digits"),
    ).first()
    assert got.added and got.removed and got.differ and got.null
    assert got.same == 1.0 and 0.3 < got.near < 1.0 and got.digits == 36 * 16


def test_fingerprints_count_millions_of_phrases(spark):
    texts = spark.range(1, 3).select(F.expr("repeat('x ', cast(id as int) * 1100000)").alias("text"))
    half, many = (r[0] for r in texts.repartition(1).select(fingerprints.fingerprint(F.col("text"))).collect())
    assert [half[4], many[4]] == [1_100_000, 2_200_000]
    prints = spark.createDataFrame([(half, many)], "half array<long>, many array<long>")
    assert prints.select(fingerprints.likeness(F.col("half"), F.col("many"))).first()[0] > 0.999


def test_encoding_equals_the_tokenizer():
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    # Among them the string of a control token, made up for the test.
    marked = ["a <|endoftext|> b", "<|endoftext|>", "x<|endoftext|><|endoftext|>  y<|endoftext", "\u3000<|endoftext|> \u3000b"]
    texts = [*marked, None, "", " ", "a  \nb"] + ["".join(rng.choices("ab '\n\t.1é\r 　", k=25)) for _ in range(500)]
    ids, at = tokens.encode(pa.array(texts), tokens.default_ranks())
    for k, text in enumerate(texts):
        assert list(ids[at[k] : at[k + 1]]) == exact.encode(text or "", add_special_tokens=False).ids


def test_packing_is_whole_and_gapless(odd, empty):
    rows = packing.packed(odd, room=64).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert len(r.ids) == 4 * r.length
    for places in by_sequence.values():
        ends = np.cumsum([length for _offset, length in sorted(places)])
        assert [offset for offset, _length in sorted(places)] == [0, *ends[:-1].tolist()] and ends[-1] <= 64
    long = sorted((r.piece, r.length) for r in rows if r.doc_id == 7)
    assert all(length == 64 for piece, length in long if piece)
    assert packing.packed(empty).count() == 0


def test_the_fullest_bin_closes_first():
    bins = packing.OpenBins(10, limit=2)
    assert [bins.put(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.put(2) == (1, 7)  # bin 2, with less room, is closed


def test_licences_are_found_and_nested_ones_suppressed(odd, empty, spark):
    text = "Licensed under the Apache License, Version 2.0. The MIT\nLicense. GNU Lesser General Public License v2.1"
    r = license_scan.scanned(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (r.n_base, r.first_word, r.last_word, r.base_labels) == (3, 3, 13, "apache,gpl,mit")
    assert r.labels == "apache,apache-2.0,gpl,lgpl-2.1,mit" and r.score == 0.9
    assert license_scan.scanned(odd).where("labels = '' and score = 0").count() == odd.count()
    assert license_scan.scanned(empty).count() == 0


def test_line_field_separates_held_out_lines():
    rng = np.random.default_rng(4)
    first = np.arange(0, 601, 3)
    labels = np.repeat(rng.integers(0, 2, 200), 3)
    features = np.stack([np.ones(600), labels + rng.normal(0, 0.6, 600)], axis=1)
    field = line_labels.fit(features[:300], first[:101], labels[:300])
    found = line_labels.viterbi(field, features[300:], first[:101])
    assert (found == labels[300:]).mean() > 0.9


def test_documents_get_both_kinds_of_line(spark):
    rng = random.Random(8)
    words = ["river", "stone", "letter", "morning", "garden", "window"]

    def text(good):
        # Made up for the test: prose with a short line that all sites have, or shouted symbols.
        lines = [" ".join(rng.choices(words if good else ["$$$", "WIN!!"], k=12)) for _ in range(5)]
        return "\n".join([*lines, "share this page"] if good else lines)

    rows = [(k, text(k % 4 > 0), f"site{k % 30}", int(k % 4 > 0)) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int")
    field = line_labels.fit_on(docs, docs.where("doc_id < 300").select("doc_id", "quality"))
    held_out = {r.doc_id: r for r in line_labels.judged(docs, field).where("doc_id >= 300").collect()}
    for doc, content, _site, good in rows[300:]:
        share = (len(content) - len("\nshare this page")) / len(content)
        assert abs(held_out[doc].content_share - good * share) < 0.02


def test_viterbi_finds_the_best_sequence():
    rng = np.random.default_rng(6)
    features, first = rng.normal(size=(9, 3)), np.array([0, 4, 4, 9])
    field = line_labels.LineField(rng.normal(size=(2, 3)), rng.normal(size=(2, 2)))
    found = line_labels.viterbi(field, features, first)
    for a, b in ((0, 4), (4, 9)):
        def score(path, a=a, b=b):
            emitted = sum(field.emit[y] @ features[k] for k, y in zip(range(a, b), path, strict=True))
            return emitted + sum(field.step[x, y] for x, y in zip(path, path[1:], strict=False))
        best = max(np.ndindex(*[2] * (b - a)), key=score)
        assert tuple(found[a:b]) == best


def test_quality_of_odd_rows(odd, empty, spark):
    field = line_labels.fit_on(odd, spark.createDataFrame([], "doc_id long, quality long"))
    rows = line_labels.judged(odd, field).collect()
    assert len(rows) == odd.count() and all(r.base_failed and not r.kept for r in rows)
    assert next(r.n_repeat_words for r in rows if r.doc_id == 7) == 20000
    assert line_labels.judged(empty, field).count() == 0
