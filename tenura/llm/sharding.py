"""Sharding by balanced label propagation, using only DataFrame operations.

Rows that share a link key are each connected to one leader, so a group of any size needs one edge
per row. Rows are first assigned round-robin. In each iteration, connected rows propose a move to the
shard with the highest total edge weight, and quotas accept as many moves as shard capacities allow,
highest gain first. Edge weight is inversely proportional to group size, so large groups cannot
dominate small ones. Isolated rows can move at no cost, so they are used to rebalance at the end.
"""

from collections import Counter, defaultdict, deque
from itertools import accumulate, count
from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenura.functions.expressions import to_aliased_columns
from tenura.llm.frames import join_decisions, select_id_and_text, repeat_rows, row_key
from tenura.operators.ordering import SLICE_COLUMN, running_totals_from_slices
from tenura.sources.scratch import materialize

MAX_STEPS = 4
# Total weight split across a key's edges. Integer weights keep sums independent of addition order.
KEY_WEIGHT = 1 << 30
# Approximate maximum size of the hash buckets used to number rows in parallel.
ROWS_PER_BUCKET = 1 << 16
MIN_BUCKETS = 64

RouteCounts = Counter[tuple[int, int]]


def _array_lookup(values: list[int], index: Column) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")[
        index.cast("int")
    ]


def _places(
    df: DataFrame, slice_id: Column, order_by: list[Column], partition_by: list[str]
) -> DataFrame:
    """Add `place`, a zero-based row number per `partition_by` group, ordered by slice and then `order_by`."""
    numbered = running_totals_from_slices(
        df.withColumn(SLICE_COLUMN, slice_id), order_by, {"place": "1L"}, partition_by
    )
    return numbered.withColumn("place", F.col("place") - 1).drop("place_final")


def _assign_round_robin(df: DataFrame, num_shards: int, num_buckets: int) -> DataFrame:
    """Assign sequential `node` ids in hash order and distribute the rows across shards round-robin."""
    columns = [F.col(name) for name in df.columns]
    row_hash = F.xxhash64(*columns)
    # Aggregate duplicate rows and give them one contiguous id range, so they cannot skew a task.
    distinct = df.groupBy(*columns).agg(
        F.count("*").alias("repeats"), F.pmod(row_hash, num_buckets).alias(SLICE_COLUMN)
    )
    id_ranges = running_totals_from_slices(
        distinct, [row_hash, *columns], {"end": "repeats"}
    )
    nodes = repeat_rows(id_ranges, "repeats").select(
        *columns, F.expr("end - repeats + repeat AS node")
    )
    return nodes.withColumn("shard", (F.col("node") % num_shards).cast("int"))


def _select_leaders(node_keys: DataFrame, num_nodes: int, num_shards: int) -> DataFrame:
    """Return (key, shard, leader, holders): each shared key's leader per shard and its total node count.

    The leader is the node with the smallest id. A group too large for one shard gets a leader for each
    range of shards whose members would roughly fill one. Small groups prefer leaders outside the
    shards that large groups are expected to fill.
    """
    shared_keys = materialize(
        node_keys.groupBy("key", "shard")
        .agg(F.min("node").alias("first"), F.count("*").alias("holders"))
        .withColumn("holders", F.sum("holders").over(Window.partitionBy("key")))
        .filter("holders > 1")
        .withColumn("run", F.expr(f"shard DIV ({num_nodes} DIV holders)"))
    )
    is_large = F.col("holders") * 2 * num_shards > num_nodes
    large_group_shards = (
        shared_keys.filter(is_large)
        .groupBy("key", "run")
        .agg(F.min_by("shard", "first").alias("shard"))
    )
    reserved_shards = [
        row.shard for row in large_group_shards.select("shard").distinct().collect()
    ]
    sort_key = F.struct(F.col("shard").isin(reserved_shards) & ~is_large, "first")
    leader = F.min_by("first", sort_key).over(Window.partitionBy("key", "run"))
    return shared_keys.select("key", "shard", leader.alias("leader"), "holders")


def _build_edges(nodes: DataFrame, num_nodes: int, num_shards: int) -> DataFrame:
    """Return edges (node, neighbour, follows, weight) in both directions between nodes and their leaders."""
    node_keys = nodes.select(
        "node", "shard", F.explode(F.array_distinct("link_keys")).alias("key")
    )
    # Materialize first so that the join is planned separately and Spark can split skewed keys.
    leaders = materialize(_select_leaders(node_keys, num_nodes, num_shards))
    edge_pair_sql = "array(struct(node, leader, true), struct(leader AS node, node AS leader, false))"
    weight_sql = f"greatest({KEY_WEIGHT} DIV holders, 1) AS weight"
    followers = node_keys.join(leaders, ["key", "shard"]).filter("node != leader")
    return followers.selectExpr(
        f"inline({edge_pair_sql}) AS (node, neighbour, follows)", weight_sql
    )


def _propose_moves(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each connected node's shard, its highest-weight shard (`wanted`) and the `gain` from moving.

    `follows` is true if one of the node's edges into that shard goes to its leader. Followers and
    non-followers move in separate iterations; otherwise two neighbours would keep swapping shards.
    """
    labelled_edges = edges.join(
        labels.withColumnRenamed("node", "neighbour"), "neighbour"
    )
    votes = labelled_edges.selectExpr(
        "node", "shard", "weight AS votes", "follows", "false AS own"
    )
    vote_totals = (
        votes.union(labels.selectExpr("node", "shard", "0", "false", "true"))
        .groupBy("node", "shard")
        .agg(
            *to_aliased_columns(
                votes="sum(votes)", follows="any(follows)", own="any(own)"
            )
        )
    )
    aggregations = to_aliased_columns(
        best="max(struct(votes, follows, -shard AS lowest_first))",
        here="max(struct(votes, shard)) FILTER (WHERE own)",
    )
    move_columns = to_aliased_columns(
        wanted="-best.lowest_first", gain="best.votes - here.votes"
    )
    return (
        vote_totals.groupBy("node")
        .agg(*aggregations)
        .select("node", "here.shard", *move_columns, "best.follows")
    )


def _find_augmenting_path(
    granted: RouteCounts, available: list[int], target: int
) -> list[tuple[int, int]]:
    """Find the shortest path of granted routes from a shard with spare capacity to `target`."""
    paths, queue = {target: []}, deque([target])
    while available[shard := queue.popleft()] <= 0:
        for source in range(len(available)):
            if source not in paths and granted[source, shard]:
                paths[source] = [(source, shard), *paths[shard]]
                queue.append(source)
    return paths[shard]


def allocate_quotas(requested: RouteCounts, spare_capacity: list[int]) -> RouteCounts:
    """Return the number of moves allowed per (source, target) route within each shard's spare capacity.

    Outgoing moves free up capacity, so full shards can swap rows. A shard over capacity rejects incoming
    moves, and the rejections propagate back through the source shards to one that can keep the rows.
    """
    granted = Counter(requested)
    available = list(spare_capacity)
    for (source, target), num_moves in granted.items():
        available[source] += num_moves
        available[target] -= num_moves
    for target in range(len(available)):
        while available[target] < 0:
            path = _find_augmenting_path(granted, available, target)
            source = path[0][0]
            num_rejected = min(
                -available[target],
                available[source],
                *(granted[route] for route in path),
            )
            granted.subtract(dict.fromkeys(path, num_rejected))
            available[source] -= num_rejected
            available[target] += num_rejected
    return +granted


def allocate_quotas_by_gain(
    requested: dict[int, RouteCounts], spare_capacity: list[int]
) -> RouteCounts:
    """Allocate quotas to moves grouped by gain magnitude. Smaller gains get the remaining capacity."""
    granted = Counter()
    pending = Counter()
    available = list(spare_capacity)
    for magnitude in sorted(requested, reverse=True):
        pending += requested[magnitude]
        for (source, target), num_moves in allocate_quotas(pending, available).items():
            granted[source, target] += num_moves
            pending[source, target] -= num_moves
            available[source] += num_moves
            available[target] -= num_moves
    return granted


def _apply_moves(
    proposals: DataFrame, capacities: list[int], num_buckets: int
) -> DataFrame | None:
    """Return the labels (node, shard) after one iteration, or None if no move can be applied."""
    num_shards = len(capacities)
    spare_capacity = list(capacities)
    requested = {is_follower: defaultdict(Counter) for is_follower in (True, False)}
    proposals = proposals.withColumn("magnitude", F.floor(F.log2("gain")))
    for route in (
        proposals.groupBy("shard", "wanted", "follows", "magnitude").count().collect()
    ):
        spare_capacity[route.shard] -= route["count"]
        if route.magnitude is not None:
            requested[route.follows][route.magnitude][route.shard, route.wanted] = (
                route["count"]
            )
    for is_follower in (True, False):
        if granted := allocate_quotas_by_gain(requested[is_follower], spare_capacity):
            break
    else:
        return None

    rejected = sum(requested[is_follower].values(), Counter()) - granted
    quotas = {
        source * num_shards + target: granted[source, target]
        for source, target in rejected
    }
    eligible_sql = f"gain > 0 AND follows = {is_follower}"
    route = f"shard * {num_shards} + wanted"
    is_capped = F.expr(eligible_sql) & F.expr(route).isin(list(quotas))
    labels = proposals.filter(~is_capped).selectExpr(
        "node", f"if({eligible_sql}, wanted, shard) AS shard"
    )
    if not quotas:
        return labels
    # On routes capped by a quota, apply the highest-gain moves first.
    slice_id = F.pmod("node", num_buckets) - F.col("magnitude") * num_buckets
    ranked = _places(
        proposals.filter(is_capped), slice_id, [F.col("node")], ["shard", "wanted"]
    )
    quota_sql = f"map({', '.join(f'{route_id}, {num_moves}L' for route_id, num_moves in quotas.items())})[{route}]"
    return labels.union(
        ranked.selectExpr("node", f"if(place < {quota_sql}, wanted, shard)")
    )


def _fill(
    nodes: DataFrame, labels: DataFrame, capacities: list[int], num_buckets: int
) -> DataFrame:
    """Assign slots in each shard, connected rows first, and move overflow rows to shards under capacity."""
    assigned = materialize(
        nodes.drop("link_keys")
        .join(labels.withColumnRenamed("shard", "label"), "node", "left")
        .withColumn("shard", F.coalesce("label", "shard"))
    )
    shard_sizes = Counter(dict(assigned.groupBy("shard").count().collect()))
    surpluses = [
        shard_sizes[shard] - capacity for shard, capacity in enumerate(capacities)
    ]
    overflow_starts = list(
        accumulate((max(surplus, 0) for surplus in surpluses), initial=0)
    )
    free_slot_ends = list(accumulate(max(-surplus, 0) for surplus in surpluses))

    slice_id = (
        F.pmod(F.xxhash64("node"), num_buckets)
        + F.isnull("label").cast("int") * num_buckets
    )
    overflow_index = F.col("place") - _array_lookup(capacities, F.col("shard"))
    free_slot_index = F.when(
        overflow_index >= 0,
        overflow_index + _array_lookup(overflow_starts, F.col("shard")),
    )
    target_shard = F.expr(
        f"size(filter(array({', '.join(map(str, free_slot_ends))}), bound -> bound <= vacancy))"
    )
    slot_offsets = [capacity - end for capacity, end in zip(capacities, free_slot_ends)]
    target_slot = F.col("vacancy") + _array_lookup(slot_offsets, F.col("shard"))
    return (
        _places(assigned, slice_id, [F.col("node")], ["shard"])
        .withColumn("vacancy", free_slot_index)
        .withColumn(
            "shard", F.when(F.isnull("vacancy"), F.col("shard")).otherwise(target_shard)
        )
        .select("content", "shard", F.coalesce(target_slot, "place").alias("slot"))
    )


def assign_balanced_shards(
    df: DataFrame,
    link_keys: Column,
    output_columns: list[Column],
    num_shards: int,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return each row's `output_columns`, its `shard` and its zero-based `slot` within that shard.

    Shard sizes differ by at most one row. Subject to that limit, rows that share an element of the
    `link_keys` array are co-located where possible. Null keys and arrays create no edges. Duplicate rows
    each get a slot. Ties are broken by content hash, so the result is deterministic regardless of
    input partitioning.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    projected = materialize(
        df.select(
            F.struct(*output_columns).alias("content"), link_keys.alias("link_keys")
        )
    )
    base_size, remainder = divmod(projected.count(), num_shards)
    capacities = [base_size + (shard < remainder) for shard in range(num_shards)]
    num_buckets = MIN_BUCKETS + sum(capacities) // ROWS_PER_BUCKET
    nodes = materialize(_assign_round_robin(projected, num_shards, num_buckets))
    # Every iteration reads the edges, so repartition up front to avoid skew from large groups.
    edges = materialize(
        _build_edges(nodes, sum(capacities), num_shards).repartition(
            "node", "neighbour"
        )
    )
    labels = materialize(
        edges.selectExpr("node", f"int(node % {num_shards}) AS shard").distinct()
    )
    # A shard's node ids are `num_shards` apart, so they cover all buckets only if the counts are coprime.
    buckets_per_shard = next(
        n for n in count(-(-num_buckets // num_shards)) if gcd(n, num_shards) == 1
    )
    for _ in range(max_steps):
        new_labels = _apply_moves(
            materialize(_propose_moves(edges, labels)), capacities, buckets_per_shard
        )
        if new_labels is None:
            break
        labels = materialize(new_labels)
    return _fill(nodes, labels, capacities, buckets_per_shard).select(
        "content.*", "shard", "slot"
    )


def duplicate_text_keys() -> Column:
    """Return link keys that connect rows with identical text. Null text is treated as empty."""
    return F.array(F.unhex(F.md5(F.coalesce("text", F.lit("")))))


def shard_documents(documents: DataFrame, num_shards: int) -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot) per document, co-locating equal texts where possible.

    `size` is the text's UTF-8 byte length plus 8 for the id. Null text has length 0 and checksum 0.
    Null and duplicate ids are assigned like any other. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("long") + 8
    checksum = F.crc32(text)
    output_columns = [F.col("doc_id"), size.alias("size"), checksum.alias("text_crc32")]
    return assign_balanced_shards(
        select_id_and_text(documents), duplicate_text_keys(), output_columns, num_shards
    )


def write_shards(
    documents: DataFrame, link_keys: Column, num_shards: int, folder: str
) -> None:
    """Write the documents as Parquet, partitioned by shard and sorted by slot. Never overwrites.

    Label propagation runs on keys only. Each shard is written by multiple tasks, one slot range per task.
    """
    assignments = assign_balanced_shards(
        documents, link_keys, [row_key().alias("row_key")], num_shards
    )
    sharded = join_decisions(documents, row_key(), assignments).repartitionByRange(
        "shard", "slot"
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
