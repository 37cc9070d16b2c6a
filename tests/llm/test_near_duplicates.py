import random
import re
from itertools import combinations

import numpy as np
import pytest

from equimeans.llm import ngram_join
from equimeans.llm.components import connected
from equimeans.llm.ngram_join import COUNTERS, SMALL_SET, beginning_prints, near_duplicates


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[doc] = {tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set())
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    label = {doc: doc for doc in sets}
    for _turn in sets:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    return {doc: (len(sets[doc]), label[doc]) for doc in sets}


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    rows = []
    for length in (3, 6, 9, 15, 30, 60, 120, 250):
        for _group in range(3):
            base = [rng.choice(words) for _ in range(length)]
            for _copy in range(7):
                text = list(base)
                for _edit in range(rng.randrange(0, 2 + length // 30)):
                    text[rng.randrange(length)] = rng.choice(words)
                rows.append((len(rows), " ".join(text)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)


def test_copies_in_a_large_group_are_compared_few_times(spark, monkeypatch):
    """Chained near copies of one text, with some texts that only share a part with them."""
    rows_met = []
    meetings = ngram_join._meetings

    def counted(near):
        met = meetings(near)
        rows_met.append(met.count())
        return met

    monkeypatch.setattr(ngram_join, "_meetings", counted)
    monkeypatch.setattr(ngram_join, "BLOCK", 32)
    monkeypatch.setattr(ngram_join, "REPRESENTATIVES", 8)
    rng = random.Random(11)
    base = [f"w{k}" for k in range(120)]
    rows = []
    for k in range(600):
        text = list(base)
        for at in rng.sample(range(120), rng.choice([1, 1, 1, 2])):
            text[at] = f"x{rng.randrange(9)}"
        if k % 40 == 0:
            text[60:] = [f"y{k % 200}-{j}" for j in range(60)]
        rows.append((k, " ".join(text)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)
    assert len(rows_met) == 2 and sum(rows_met) < 4 * len(rows)


def test_odd_rows_and_an_empty_table(odd, empty):
    found = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicates(odd).collect()), key=str)
    assert len(found) == odd.count()
    assert (1, 0, 1) in found and (3, 0, 3) in found
    assert (5, 1, 4) in found and found.count((6, 3, 6)) == 2 and (7, 1, 7) in found
    assert near_duplicates(empty).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    chain = [(k, k + 1) for k in range(40)]
    links = spark.createDataFrame([*chain, (100, 102), (102, 101), (101, 100), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected(links).collect()}
    assert found == {k: 0 for k in range(41)} | {100: 100, 101: 100, 102: 100}


@pytest.mark.parametrize("percent", [80, 85])
def test_small_linked_sets_always_have_a_print_in_common(percent):
    rng = np.random.default_rng(percent)
    common = rng.integers(0, 9, COUNTERS)
    for _pair in range(20_000):
        small = int(rng.integers(1, SMALL_SET + 1))
        large = int(rng.integers(small, 100 * small // percent + 1))
        shared = -(-percent * (small + large) // (100 + percent))
        if shared > small or small == large == shared:
            continue
        grams = rng.integers(0, 2**64, small + large - shared, dtype=np.uint64)
        a, b = np.sort(grams[:small]), np.sort(grams[small - shared :])
        assert np.isin(beginning_prints(a, percent, common), beginning_prints(b, percent, common)).any(), (small, large, shared)
