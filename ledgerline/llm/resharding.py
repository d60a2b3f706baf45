"""Moves a dataset to new shards while moving as few bytes as possible.

Each file is an old shard, made of small blocks of documents. A minimum-cost flow from old sizes to
new capacities says how many bytes go where; bytes that stay in their shard cost nothing. Blocks are
then dealt out to match the flow, and only files that lose a block are written anew.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import scratch_folder

BLOCKS_PER_SHARD = 512


def cheapest_flow(supply: list[int], capacity: list[int], cost: np.ndarray) -> np.ndarray:
    """Amounts to send from each source to each sink at the least total cost.

    Sends along the cheapest path while supply is left; a path may take back what was sent before.
    """
    left, room = np.array(supply, np.int64), np.array(capacity, np.int64)
    if left.sum() > room.sum():
        raise ValueError("the new shards are too small for the data")
    flow = np.zeros(cost.shape, np.int64)
    cost = cost.astype(np.float64)
    while left.any():
        source, sink = np.where(left > 0, 0.0, np.inf), np.full(len(room), np.inf)
        sender, entered = np.full(len(room), -1), np.full(len(left), -1)  # where the paths come from
        while True:
            reach = source[:, None] + cost
            nearer = reach.min(axis=0) < sink
            sink[nearer], sender[nearer] = reach.min(axis=0)[nearer], reach.argmin(axis=0)[nearer]
            back = np.where(flow > 0, sink[None, :] - cost, np.inf)
            better = back.min(axis=1) < source
            if not better.any():
                break
            source[better], entered[better] = back.min(axis=1)[better], back.argmin(axis=1)[better]
        end = int(np.where(room > 0, sink, np.inf).argmin())
        path, at = [], end
        while True:
            start = int(sender[at])
            path.append((start, at, 1))
            if entered[start] < 0:
                break
            at = int(entered[start])
            path.append((start, at, -1))
        amount = min([left[start], room[end], *(flow[i, j] for i, j, sign in path if sign < 0)])
        for i, j, sign in path:
            flow[i, j] += sign * amount
        left[start] -= amount
        room[end] -= amount
    return flow


def even_capacities(total: int, shards: int) -> list[int]:
    return [total // shards + (k < total % shards) for k in range(shards)]


def least_moves(supply: list[int], shards: int) -> np.ndarray:
    """Bytes that each file sends to each of ``shards`` even shards so that the fewest leave their place.

    File k is at home in shard k. The files beyond the last shard all pay the same everywhere, so the
    flow is solved for their sum and then cut at the files' borders. Its size depends on the shards only.
    """
    home, others = supply[:shards], np.array(supply[shards:], np.int64)
    away = np.arange(len(home) + 1)[:, None] != np.arange(shards)[None, :]
    away[-1] = True
    flow = cheapest_flow([*home, int(others.sum())], even_capacities(sum(supply), shards), away)
    file_ends, shard_ends = np.cumsum(others)[:, None], np.cumsum(flow[-1])[None, :]
    common = np.minimum(file_ends, shard_ends) - np.maximum(file_ends - others[:, None], shard_ends - flow[-1])
    return np.concatenate([flow[:-1], np.maximum(common, 0)])


def deal_blocks(blocks: dict[tuple[int, int], int], flow: np.ndarray) -> dict[tuple[int, int], int]:
    """A new shard for each block (file, number) so that a file sends each shard about its flow.

    Files that the flow leaves where they are go first, to stay whole. Then large blocks go before small
    ones, which even out what is left. A block goes where most of it is still owed by its file and has
    room. Room counts double: what files round up or down would otherwise add up in a shard, and this
    way a block leaves its flow once less than half of it fits.
    """
    owed, room, shard = flow.copy(), flow.sum(axis=0), {}
    leaves = flow.sum(axis=1) > np.pad(flow.diagonal(), (0, max(0, len(flow) - flow.shape[1])))
    for (file, number), size in sorted(blocks.items(), key=lambda b: (leaves[b[0][0]], -b[1], b[0])):
        fit = np.clip(owed[file], 0, size) + 2 * np.minimum(room, size)
        to = int(np.lexsort((owed[file], fit))[-1])
        shard[file, number] = to
        owed[file, to] -= size
        room[to] -= size
    return shard


def blocks_of_files(sizes: list[int], blocks: int) -> list[int]:
    """How many blocks each file gets: in proportion to its bytes, about ``blocks`` in all, at least one."""
    total = sum(sizes)
    return [max(1, -(-size * blocks // total)) for size in sizes]


def reshard(docs: DataFrame, shards: int, blocks_per_shard: int = BLOCKS_PER_SHARD) -> DataFrame:
    """The rows of file-backed ``docs`` with their new ``shard``, from 0; sizes in bytes are near equal.

    A row's size is that of its text in UTF-8, plus one. File k is the old shard k; files beyond the
    new number of shards are given up. Rows of files that stay whole are read where they are, the
    others from new files in a folder per shard. The driver sees file and block sizes only: about
    ``blocks_per_shard`` blocks for each new shard, and at most one more for each file.

    Null text counts one byte. Rows are told apart by their number in the Parquet file, so repeated
    rows and null ids are placed like any other. An input column named ``shard`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard")
    file = F.col("_metadata.file_path")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    sizes = {r.file: r.size for r in docs.groupBy(file.alias("file")).agg(F.sum(size).alias("size")).collect()}
    if not sizes:
        return docs.withColumn("shard", F.lit(None).cast("int"))
    names = sorted(sizes)
    supply = [sizes[name] for name in names]
    parts = spark.createDataFrame(list(zip(names, blocks_of_files(supply, blocks_per_shard * shards))), "__file string, __blocks int")
    cut = docs.withColumns({"__file": file, "__row": F.xxhash64("_metadata.row_index")}).join(F.broadcast(parts), "__file")
    cut = cut.withColumn("__block", F.pmod("__row", "__blocks").cast("int"))
    found = cut.groupBy("__file", "__block").agg(F.sum(size).alias("size")).collect()
    number = {name: k for k, name in enumerate(names)}
    blocks = {(number[r["__file"]], r["__block"]): r.size for r in found}
    target = deal_blocks(blocks, least_moves(supply, shards))
    homes: dict[int, set[int]] = {}
    for (k, _), to in target.items():
        homes.setdefault(k, set()).add(to)
    whole = [(names[k], k) for k, to in homes.items() if to == {k}]
    stays = {name for name, _ in whole}
    moves = spark.createDataFrame([(names[k], b, to) for (k, b), to in target.items() if names[k] not in stays], "__file string, __block int, shard int")
    folder = scratch_folder(docs)
    columns = docs.columns
    moved = cut.join(F.broadcast(moves), ["__file", "__block"]).select(*columns, "shard")
    moved.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    result = spark.read.schema(moved.schema).parquet(folder)
    if whole:
        homes_of = spark.createDataFrame(whole, "__file string, shard int")
        kept = docs.where(file.isin(list(stays))).withColumn("__file", file)
        result = result.unionByName(kept.join(F.broadcast(homes_of), "__file").select(*columns, "shard"))
    return result
