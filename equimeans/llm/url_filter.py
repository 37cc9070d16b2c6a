"""Judge URLs by a list of allowed and blocked places.

The list may be far longer than a task's memory. A blocked Bloom filter of its
entries, small enough to send to every task, passes the few places of a URL
that may be listed, and an exact hash join with the list removes those that are
not. Everything runs as DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from equimeans.llm.staging import stage

#: Blocks of the Bloom filter at most: 16 MB of bits. A longer list fills them
#: more, which lets more places through to the exact join and changes no verdict.
BLOCKS = 1 << 18

#: 64-bit words of a block; an entry sets one bit in each.
WORDS = 8

#: Entries of the longest list that is sent to every task for the exact join.
SENT_ENTRIES = 100_000

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Places whose pages are allowed or blocked by hand.
PAGE_RULES = """
SELECT * FROM VALUES
    ('com/', 'allow'),
    ('example.com/en/', 'block'),
    ('www.example.com/en/', 'allow'),
    ('net/es/', 'block'),
    ('net/fr/', 'block')
AS rules(rule, verdict)
"""

PAGE_VERDICTS_SQL = r"""
WITH rules(rule, verdict) AS (VALUES
    ('com/', 'allow'), ('example.com/en/', 'block'), ('www.example.com/en/', 'allow'),
    ('net/es/', 'block'), ('net/fr/', 'block')),
places AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
    FROM pages)
SELECT page_id, host, path,
    (SELECT max_by(rule, length(rule)) FROM rules
     WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
         AND starts_with(path, substr(rule, strpos(rule, '/')))) AS rule,
    coalesce((SELECT max_by(verdict, length(rule)) FROM rules
     WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
         AND starts_with(path, substr(rule, strpos(rule, '/')))), 'allow') AS verdict
FROM places
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """A URL's host, with A to Z in lower case, and its path; both empty for null and for text without ``://``."""
    known = F.coalesce(url.cast("string"), F.lit(""))
    return F.translate(F.regexp_extract(known, _URL, 1), _CAPITALS, _SMALL), F.regexp_extract(known, _URL, 2)


def judged(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Give each row of ``pages`` the verdict of the longest rule that fits its ``url``.

    ``rules`` has ``rule``, a host followed by a path such as ``example.com/en/``,
    and ``verdict``. A rule fits its host and all subdomains where the URL's path
    starts with the rule's; of equally long rules that with the longer host wins,
    and of equal rules the greatest verdict (``block`` before ``allow``). Null
    rules and rules without a host fit nothing.

    Returns all rows and columns with ``host``, ``path``, ``rule`` (null where none
    fits) and ``verdict`` (then ``otherwise``), which replace columns of those
    names. Select what you need first, as all columns take part in a join. Null
    and malformed URLs have an empty host and fit no rule. Repeated rows stay
    repeated, and each distinct place is looked up once.
    """
    listed = stage(_canonical(rules), "url-rules")
    host, path = host_and_path(F.col("url"))
    placed = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    sizes = listed.agg(F.collect_set("labels").alias("labels"), F.collect_set("reach").alias("reach"), F.count("*").alias("n")).first()
    places = placed.where("host != ''").select("host", "path").distinct()
    possible = _possible(_candidates(places, sizes.labels, sizes.reach), bloom_blocks(listed))
    exact = listed.select("rule", "verdict")
    exact = F.broadcast(exact) if sizes.n <= SENT_ENTRIES else exact.hint("shuffle_hash")
    longest = F.max(F.struct(F.char_length("rule").alias("size"), F.char_length("rule") - F.col("taken"), "rule", "verdict"))
    found = possible.join(exact, "rule").groupBy("host", "path").agg(longest.alias("_found"))
    return placed.join(found, ["host", "path"], "left").select(
        *(F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict")),
        "host",
        "path",
        F.col("_found.rule").alias("rule"),
        F.coalesce("_found.verdict", F.lit(otherwise)).alias("verdict"),
    )


def _canonical(rules: DataFrame) -> DataFrame:
    """``rule, verdict`` once each, with the number of labels of the host and the length of the path."""
    host = F.translate(F.substring_index("rule", "/", 1), _CAPITALS, _SMALL)
    path = F.expr("substring(rule, char_length(substring_index(rule, '/', 1)) + 1)")
    return (
        rules.where("rule is not null")
        .select(host.alias("host"), path.alias("path"), "verdict")
        .where("host != ''")
        .groupBy(F.concat("host", "path").alias("rule"), F.size(F.split("host", r"\.")).alias("labels"), F.char_length("path").alias("reach"))
        .agg(F.max("verdict").alias("verdict"))
    )


def _candidates(places: DataFrame, labels: list[int], reach: list[int]) -> DataFrame:
    """Every ``rule`` that would fit a place, for the sizes of host and path that the list has; ``taken`` is the path's."""

    def numbers(values: list[int]) -> Column:
        return F.array(*(F.lit(v) for v in sorted(values))).cast("array<int>")

    ends = F.transform(
        F.filter(numbers(labels), lambda n: n <= F.size(F.split("host", r"\."))), lambda n: F.call_function("substring_index", "host", F.lit("."), -n)
    )
    starts = F.filter(numbers(reach), lambda n: n <= F.char_length("path"))
    return (
        places.select("host", "path", F.explode(ends).alias("end"), starts.alias("starts"))
        .select("host", "path", "end", F.explode("starts").alias("taken"))
        .select("host", "path", "taken", F.concat("end", F.substring("path", F.lit(1), F.col("taken"))).alias("rule"))
    )


def _bits(rule: Column) -> list[Column]:
    """The bit that a rule sets in each word of its block."""
    places = (F.shiftrightunsigned(F.xxhash64(rule), 6 * k).bitwiseAND(63).cast("int") for k in range(WORDS))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def _block(rule: Column) -> Column:
    return F.pmod(F.xxhash64(rule, F.lit(1)), F.lit(BLOCKS)).cast("int")


def bloom_blocks(listed: DataFrame) -> DataFrame:
    """The Bloom filter of all rules: ``block, word0, word1, ...`` for each block that has any."""
    words = [F.bit_or(bit).alias(f"word{k}") for k, bit in enumerate(_bits(F.col("rule")))]
    return listed.groupBy(_block(F.col("rule")).alias("block")).agg(*words)


def _possible(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    """Candidates all of whose bits are set; the blocks are few, whatever the length of the list."""
    rule = F.col("rule")
    held = reduce(lambda a, b: a & b, (F.col(f"word{k}").bitwiseAND(bit) != 0 for k, bit in enumerate(_bits(rule))))
    return candidates.withColumn("block", _block(rule)).join(F.broadcast(blocks), "block").where(held).select(*candidates.columns)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each of the stored ``pages`` is allowed, by ``PAGE_RULES``; pages that no rule fits are."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    return judged(pages, spark.sql(PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")
