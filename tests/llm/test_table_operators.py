import random

import pytest
from pyspark.sql import functions as F

from equimeans.llm import archives, line_dedup, mixing, sharding
from equimeans.llm.staging import staged_path


def test_lines_on_many_sites_keep_one_copy(spark, odd, empty):
    rows = [(k, f"own line number {k}\nshared by all the sites\nfew", f"site{k % 12}") for k in range(24)]
    rows += [(100 + k, f"shared by one site only\nanother line of {k}", "site0") for k in range(30)]
    got = line_dedup.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in got.collect():
        kept = dict((a, b) for a, b, _site in rows)[r.doc_id]
        if 0 < r.doc_id < 100:
            kept = kept.replace("shared by all the sites\n", "")
        assert r.text == kept
    same = line_dedup.without_boilerplate(odd).drop("lines_removed")
    assert same.select(odd.columns).exceptAll(odd).count() == 0 and same.count() == odd.count()
    assert line_dedup.without_boilerplate(empty).count() == 0


def test_short_lines_need_twice_as_many_sites(spark):
    rows = [(k, f"own words of {k}\nMenu" + ("\nRead on" if k < 15 else "") + "\n", f"site{k}") for k in range(25)]
    got = line_dedup.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id: r.text for r in got.collect()} == {k: text if k == 0 else text.replace("Menu\n", "") for k, text, _site in rows}


def test_near_threshold_spread_is_exact(spark):
    rows = [(f, s) for f, sites in ((1, 199), (2, 200), (3, 201)) for s in range(sites)]
    docs = spark.createDataFrame([(1000 * f + s, f"line of family {f}", f"s{s}") for f, s in rows], "doc_id long, text string, source string")
    removed = line_dedup.without_boilerplate(docs, min_sites=200).where("lines_removed > 0")
    assert {r.f: r["count"] for r in removed.groupBy((F.col("doc_id") / 1000).cast("int").alias("f")).count().collect()} == {2: 199, 3: 200}


def test_rebalancing_moves_few_slots_and_evens_bytes(spark):
    rng = random.Random(2)
    sizes = spark.createDataFrame([(k, rng.randrange(1, 1000)) for k in range(512)], "virtual_slot long, bytes long").cache()
    even = sharding.rebalanced(sharding.first_map(spark, 4, 512), sizes, 4)
    path = staged_path(sizes, "map")
    sharding.save_map(even, path, 1)
    even = sharding.load_map(spark, path, 1)
    grown = sharding.rebalanced(even, sizes, 5)
    for found, shards in ((even, 4), (grown, 5)):
        held = [r[0] for r in found.join(sizes, "virtual_slot").groupBy("shard").agg(F.sum("bytes")).select("sum(bytes)").collect()]
        assert len(held) == shards and max(held) - min(held) < 1000 and found.count() == 512
    moved = grown.join(even.withColumnRenamed("shard", "old"), "virtual_slot").where("shard != old").count()
    assert moved < 512 * 0.35
    with pytest.raises(Exception, match="already exists"):
        sharding.save_map(grown, path, 1)


def test_places_are_gapless(spark, odd, empty):
    rows = sharding.slotted(odd, 16)
    placed = sharding.place(rows, sharding.first_map(spark, 3, 16)).collect()
    for shard in {r.shard for r in placed}:
        own = sorted(r.slot for r in placed if r.shard == shard)
        assert own == list(range(len(own)))
    assert len(placed) == odd.count()
    assert sharding.place(sharding.slotted(empty, 16), sharding.first_map(spark, 3, 16)).count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "en", "x", 10), ("a", "en", "y", 1000), ("a", "de", "x", 1000), ("b", "en", "x", 1000)]
    table = spark.createDataFrame(leaves, "domain string, language string, site string, tokens long")
    got = {r[:3]: r.budget for r in mixing.budgets(table, 400 / 3010, 1, {"domain": {"a": 0.5, "b": 0.5}}).collect()}
    assert got == pytest.approx({("a", "en", "x"): 10, ("a", "en", "y"): 90, ("a", "de", "x"): 100, ("b", "en", "x"): 200})


def test_mix_reads_whole_epochs_and_a_beginning(spark, odd, empty):
    docs = spark.createDataFrame([(k, "x" * 40, "en", "rare" if k < 10 else "big") for k in range(1010)], "doc_id long, text string, lang string, source string")
    rows = mixing.mixed(docs, share=0.05, domain=F.lit("all"), weights={}).collect()
    read = {site: [r.times for r in rows if r.site == site] for site in ("rare", "big")}
    assert sum(read["rare"]) == pytest.approx(25, abs=1) and set(read["rare"]) == {2, 3}
    assert sum(read["big"]) == pytest.approx(25, abs=1) and len(read["big"]) == 1000
    assert mixing.mixed(odd).count() == odd.count() and mixing.mixed(empty).count() == 0


def test_archives_round_trip_with_revisits(spark):
    # Pages made up for the test: two large copies, small copies, no text and no address.
    big = "<p>é</p>" * 300
    pages = [(1, "http://a.example/\n1", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None)]
    table = archives.with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.record_id[9:]: r for r in archives.read_packages(archives.write_packages(table, staged_path(table, "zip"))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        "1": ("revisit", "urn:page:2"), "2": ("response", None), "3": ("response", None), "4": ("response", None), "5": ("response", None)
    }
    assert bytes(got["2"].payload).decode() == big and got["1"].payload is None and got["1"].payload_bytes == len(big.encode())
    assert got["1"].payload_digest == got["2"].payload_digest and bytes(got["5"].payload) == b""
    none = archives.with_revisits(spark.createDataFrame([], "page_id long, url string, html string"))
    assert archives.read_packages(archives.write_packages(none, staged_path(none, "zip"))).count() == 0
