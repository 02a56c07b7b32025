"""Put documents into equally filled shards, linked ones together, by label propagation.

Documents start in order of their groups, cut into equal shards, so few groups are apart. In each
round, documents move to the shard that holds most of their group. A place is free there if a
linked document leaves it in the same round, or if an unlinked one can give it up; unlinked
documents then take the places that are left over, so the counts of all shards stay as even as
they were. Rounds go on while they bring documents together. A group larger than a shard fills
several.

Documents are linked through the group that they share, never pair by pair, and places are
counted with distributed positions, so a group with a third of all rows needs no large task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartflow.operators.sequence import dense_positions
from chartflow.sources.scratch import stage

SHARDS = 40


def _homes(rows: DataFrame, room: int) -> DataFrame:
    """For each group, the shards that hold most of it, as many as it needs."""
    held = rows.filter("linked").groupBy("group", "shard").agg(F.count(F.lit(1)).alias("n"))
    order = F.array_sort(F.collect_list(F.struct(
        (-F.col("n")).alias("less"), F.xxhash64("group", "shard").alias("tie"), "shard")))
    return held.groupBy("group").agg(order.alias("order"), F.sum("n").alias("members")).select(
        "group", F.slice(F.transform("order", lambda x: x["shard"]), F.lit(1),
                         F.ceil(F.col("members") / room).cast("int")).alias("homes"))


def _accepted(wishes: dict[tuple[int, int], int], free: dict[int, int]) -> dict[tuple[int, int], int]:
    """How many of the moves from one shard to another fit, when unlinked documents free some places.

    All are tried at once. Where more come than leave or make room, some stay, and so keep places
    taken in the shards that they come from, until everything fits.
    """
    moves, full = dict(wishes), True
    while full:
        full = False
        for shard in {target for _, target in moves}:
            surplus = (sum(n for (_, target), n in moves.items() if target == shard)
                       - sum(n for (source, _), n in moves.items() if source == shard) - free.get(shard, 0))
            for pair in sorted(pair for pair in moves if pair[1] == shard):
                stay = min(moves[pair], max(surplus, 0))
                moves[pair] -= stay
                surplus -= stay
                full = full or stay > 0
    return {pair: n for pair, n in moves.items() if n}


def _one_round(rows: DataFrame, shards: int, homes: DataFrame) -> DataFrame | None:
    """``rows`` after one round of moves, or None when nothing can move."""
    away = ~F.array_contains("homes", F.col("shard"))
    wish = F.element_at("homes", (F.pmod(F.xxhash64("row"), F.size("homes")) + 1).cast("int"))
    wishes = rows.join(homes, "group", "left").withColumn(
        "wish", F.when(F.col("linked") & away, wish)).drop("homes")
    # Movers queue up by where they are and want to be, unlinked documents by where they are.
    queued = wishes.filter("wish is not null or not linked").withColumn(
        "queue", F.col("shard") * (shards + 1) + F.coalesce("wish", F.lit(shards)))
    placed = stage(dense_positions(queued, ["queue"], ["group", "row"], "place"), "queues")
    sizes = {divmod(r[0], shards + 1): r[1] for r in placed.groupBy("queue").count().collect()}
    flows = _accepted({pair: n for pair, n in sizes.items() if pair[1] < shards},
                      {pair[0]: n for pair, n in sizes.items() if pair[1] == shards})
    if not flows:
        return None
    gain = dict.fromkeys(range(shards), 0)
    for (source, target), n in flows.items():
        gain[source] -= n
        gain[target] += n
    # Unlinked documents leave the shards that gained and fill those that lost, in order.
    before, offsets, vacant, total = 0, {}, [], 0
    for shard in range(shards):
        offsets[shard] = before
        before += max(gain[shard], 0)
        total += max(-gain[shard], 0)
        vacant.append(total)
    here = F.col("shard") + 1
    leaves = F.col("place") < F.element_at(_table(gain, shards), here)
    number = F.col("place") + F.element_at(_table(offsets, shards), here)
    filled = F.size(F.filter(F.array(*map(F.lit, vacant)), lambda end: end <= number))
    accepted = rows.sparkSession.createDataFrame(
        [(source * (shards + 1) + target, n) for (source, target), n in flows.items()],
        "queue int, accepted long")
    changed = placed.join(F.broadcast(accepted), "queue", "left").select("row", F.when(
        F.col("place") < F.col("accepted"), F.col("wish")).when(
        F.col("wish").isNull() & leaves, filled).alias("to")).filter("to is not null")
    return stage(rows.join(changed, "row", "left").withColumn(
        "shard", F.coalesce("to", "shard").cast("int")).drop("to"), "shards")


def _apart(rows: DataFrame, homes: DataFrame) -> int:
    """The number of linked documents outside the shards that hold most of their groups."""
    return rows.join(homes, "group").filter(~F.array_contains("homes", F.col("shard"))).count()


def _table(values: dict[int, int], shards: int):
    return F.array(*[F.lit(values.get(k, 0)).cast("long") for k in range(shards)])


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    Documents with equal texts are linked. The numbers of documents in two shards differ by one at
    most. ``slot`` counts from 0 within a shard. ``size`` is the text's length in UTF-8 bytes plus
    16. Null texts count as empty and are linked with each other and with empty ones. Repeated rows
    and rows without an id are documents like any other. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = dense_positions(documents.select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.length(text)).alias("group")),
        [], ["group", "doc_id"], "row")
    groups = rows.groupBy("group").agg((F.count(F.lit(1)) > 1).alias("linked"))
    rows = stage(rows.join(stage(groups, "groups"), "group"), "rows")
    total = rows.count()
    room = max(1, total // shards)
    rows = rows.withColumn("shard", F.floor(F.col("row") * shards / max(1, total)).cast("int"))
    homes = stage(_homes(rows, room), "homes")
    apart = _apart(rows, homes)
    while apart:
        moved = _one_round(rows, shards, homes)
        if moved is None:
            break
        homes = stage(_homes(moved, room), "homes")
        before, apart = apart, _apart(moved, homes)
        if apart >= before:
            break
        rows = moved
    return dense_positions(rows, ["shard"], ["group", "row"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")
