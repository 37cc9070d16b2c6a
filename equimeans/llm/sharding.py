"""Sharding through fixed virtual slots.

Records are hashed into a few thousand slots whose number never changes. A
small versioned map says which shard holds each slot. Balancing the shards, or
changing their number, edits the map: only slots of overfull or removed shards
move, and no record changes its slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equimeans.llm.staging import stage, staged_path

SLOTS = 4096


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual_slot`` of each row.

    ``size`` is the UTF-8 length of ``text`` plus 8; a null text counts as
    empty. Rows without an id, and repeated ids, share a slot. Other columns are
    ignored.
    """
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    return docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slots)).alias("virtual_slot"),
    )


def first_map(spark: SparkSession, shards: int, slots: int = SLOTS) -> DataFrame:
    """Deal the slots to shards in turn: ``virtual_slot, shard``."""
    return spark.range(slots).select(F.col("id").alias("virtual_slot"), (F.col("id") % shards).cast("int").alias("shard"))


def rebalanced(slot_map: DataFrame, slot_bytes: DataFrame, shards: int) -> DataFrame:
    """Edit a map so that ``shards`` shards hold nearly equal bytes.

    ``slot_bytes`` has ``virtual_slot, bytes``; slots it lacks are empty. Each
    shard keeps slots, in their order, up to its fair share. The others, largest
    first, go to whichever shard is then the emptiest.
    """
    known = slot_map.join(slot_bytes.select("virtual_slot", "bytes"), "virtual_slot", "left").fillna(0, ["bytes"])
    share = known.agg((F.sum("bytes") / shards).alias("share"))
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, 0))
    held = known.withColumn("filled", filled).join(F.broadcast(share)).withColumn("stays", F.expr(f"shard < {shards} and filled <= share"))
    state = held.agg(
        F.expr("sort_array(collect_list(if(stays, null, named_struct('bytes', bytes, 'slot', virtual_slot))), false)").alias("moving"),
        F.expr("collect_list(if(stays, named_struct('slot', virtual_slot, 'shard', shard, 'bytes', bytes), null))").alias("staying"),
    )
    dealt = state.select(
        F.expr(f"""
        aggregate(moving,
            named_struct(
                'loads', transform(sequence(0, {shards - 1}), s -> named_struct(
                    'bytes', aggregate(filter(staying, x -> x.shard = s), 0L, (sum, x) -> sum + x.bytes), 'shard', s)),
                'slots', transform(staying, x -> named_struct('virtual_slot', x.slot, 'shard', x.shard))),
            (done, next) -> transform(array(array_min(done.loads)), least -> named_struct(
                'loads', transform(done.loads, x -> if(x.shard = least.shard,
                    named_struct('bytes', x.bytes + next.bytes, 'shard', x.shard), x)),
                'slots', array_append(done.slots, named_struct('virtual_slot', next.slot, 'shard', least.shard))))[0]
        ).slots""").alias("slots")
    )
    return dealt.select(F.inline("slots"))


def save_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Store a version of the map; a version that is there already is never overwritten."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot long, shard int").parquet(f"{path}/version={version}")


def place(rows: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard counted from 0, to slotted rows.

    Rows of a shard are ordered by virtual slot and then by id. Places come from
    the slots' row counts, so that no task sees a whole shard.
    """
    counts = rows.groupBy("virtual_slot").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.join(counts, "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("within", within)
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", (F.col("start") + F.col("within") - 1).cast("long"))
        .drop("start", "within")
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Put the stored ``documents`` into shards of nearly equal bytes.

    The map starts with the slots dealt in turn (version 1) and is then edited
    for the slots' sizes (version 2). ``grown_shard`` is null: the shard follows
    from the sizes, not from the id alone.
    """
    rows = stage(slotted(spark.read.parquet(f"{folder}/documents.parquet")), "slotted")
    path = staged_path(rows, "slot-map")
    save_map(first_map(spark, shards), path, 1)
    slot_bytes = rows.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    save_map(rebalanced(load_map(spark, path, 1), slot_bytes, shards), path, 2)
    return place(rows, load_map(spark, path, 2)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )
