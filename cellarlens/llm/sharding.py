"""Put records into shards through fixed virtual slots.

A record's slot is the hash of its key modulo a number of slots that never
changes. The bytes in each slot are summed, and a stored, versioned map says
which shard holds which slot. Rebalancing edits the map: it moves the slots
that even out the shards' bytes and leaves all others where they are. Shards
hold near-equal numbers of bytes.

Defined cases: a null text has no bytes; every record counts one byte more
than its text, so that empty ones weigh something too; records with equal keys
share a slot; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarlens.session import output_path

SLOTS = 4096
SHARDS = 16
MAP_SCHEMA = "version int, virtual_slot int, shard int"


def slot_of(key: str, slots: int = SLOTS):
    """The virtual slot of a key column."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def edit_map(sizes: dict[int, int], shards: int, previous: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of every slot in ``sizes``, changing ``previous`` little.

    Slots without a valid shard go, largest first, to the lightest shard. Then
    the heaviest shard gives slots to the lightest, or exchanges them, for as
    long as that narrows the difference between the two.
    """
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    new = []
    for slot, size in sizes.items():
        shard = (previous or {}).get(slot, -1)
        if 0 <= shard < shards:
            held[shard][slot] = size
        else:
            new.append((-size, slot))
    load = [sum(h.values()) for h in held]
    for size, slot in sorted(new):
        light = min(range(shards), key=load.__getitem__)
        held[light][slot] = -size
        load[light] -= size
    while True:
        heavy, light = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[heavy] - load[light]
        moves = [(abs(gap - 2 * size), slot, None) for slot, size in held[heavy].items() if 0 < size < gap]
        if not moves:
            lighter = sorted((size, slot) for slot, size in held[light].items())
            moves = [(abs(gap - 2 * (size - s)), slot, other) for slot, size in held[heavy].items()
                     for s, other in lighter if 0 < size - s < gap]
        if not moves:
            return {slot: shard for shard, h in enumerate(held) for slot in h}
        _, slot, other = min(moves, key=lambda m: (m[0], m[1]))
        for source, target, moved in ((heavy, light, slot), (light, heavy, other)):
            if moved is not None:
                size = held[source].pop(moved)
                held[target][moved] = size
                load[source] -= size
                load[target] += size


def read_map(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the slot map at ``path``."""
    versions = spark.read.schema(MAP_SCHEMA).parquet(path)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest)


def rebalance(sizes: DataFrame, path: str, shards: int = SHARDS, previous: DataFrame | None = None) -> DataFrame:
    """Write the next version of the slot map to ``path`` and return it.

    ``sizes`` has one row per slot (virtual_slot, bytes), so it is as small as
    the number of slots, whatever the table's size.
    """
    old = {r["virtual_slot"]: r for r in previous.collect()} if previous is not None else {}
    version = 1 + max((r["version"] for r in old.values()), default=0)
    edited = edit_map({r["virtual_slot"]: r["bytes"] for r in sizes.collect()}, shards,
                      {slot: r["shard"] for slot, r in old.items()})
    kept = {slot: r["shard"] for slot, r in old.items() if r["shard"] < shards}
    rows = [(version, slot, shard) for slot, shard in sorted((kept | edited).items())]
    sizes.sparkSession.createDataFrame(rows, MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return read_map(sizes.sparkSession, path)


def shard_documents(docs: DataFrame, shards: int = SHARDS, slots: int = SLOTS,
                    map_path: str | None = None) -> DataFrame:
    """Every document with its size, virtual slot, shard and place in the shard.

    ``map_path`` names the folder of an earlier map, whose next version is
    then written there; by default a new map is begun in the shared folder.
    ``slot`` counts a shard's records from 0 without gaps: each virtual slot is
    numbered by itself and begins where the one before it ends.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"), slot_of("doc_id", slots).alias("virtual_slot"))
    sizes = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("records"))
    sizes = spark.createDataFrame(sizes.collect(), sizes.schema)
    previous = read_map(spark, map_path) if map_path else None
    slot_map = rebalance(sizes, map_path or output_path(spark, "slot_map"), shards, previous)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    places = sizes.join(slot_map, "virtual_slot").select(
        "virtual_slot", "shard", "version", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id")) - 1
    return (records.withColumn("inside", inside).join(places, "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("before") + F.col("inside")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                    "virtual_slot", F.col("version").alias("map_version")))


def sharded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table in 16 shards of near-equal bytes."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
