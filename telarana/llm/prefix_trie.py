"""The trie of conversation prefixes: which conversations begin with the same turns, and how many bytes that saves.

Conversations are sequences of turn ids. Spark deals them out in ranges of their order, so that the
conversations below a node lie side by side, in one range or in neighbouring ones. Each range is
sorted as a matrix of turn ids, padded at the ends. Where a column, or one before it, changes from
one row to the next, a node starts; sums over the rows from one start to the next describe the nodes
of all depths at once. Nodes that reach the border of a range get a key, by which their parts meet.

All figures of a node are sums over its conversations, given how many turns each one shares with its
neighbours in the order:

- a conversation starts a child of a node if it has turns beyond the node and shares none of them
  with the one before it;
- it ends a leaf if the next one does not go on from it;
- the bytes of its turns are saved as far as it shares them with the one before it.

Only neighbours in different ranges do not see each other. Their shared turns are settled afterwards
from one row per range.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telarana.llm.links import stored

#: Turns per range, which bounds the working memory of a task.
RANGE_TURNS = 1 << 18

#: Columns of a matrix. Longer conversations go on in further matrices, with only their own rows.
COLUMNS = 32

_PAD = -1
_NO_ENDS = hashlib.sha256(b"").hexdigest()

_PARTS = (
    "range int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_bytes long, ends string, ends_sha256 string, path array<binary>, path_bytes array<long>, is_last boolean"
)
_PART_SCHEMA = pa.schema(
    [
        ("range", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
        ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_bytes", pa.int64()),
        ("ends", pa.string()), ("ends_sha256", pa.string()), ("path", pa.list_(pa.binary())), ("path_bytes", pa.list_(pa.int64())), ("is_last", pa.bool_()),
    ]
)


def turn_sequences(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn_ids, turn_bytes) from rows (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, and those of one number by their ids. A null role or
    text counts as empty. An id is a hash of role and text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # Ids are not negative, so that padding comes before all of them.
    turn_id = F.shiftrightunsigned(F.xxhash64(role, text), 1)
    one = F.struct("turn", turn_id.alias("id"), F.octet_length(text).cast("long").alias("n_bytes"))
    listed = turns.select("conv_id", one.alias("one")).groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("turns"))
    return listed.select("conv_id", F.col("turns.id").alias("turn_ids"), F.col("turns.n_bytes").alias("turn_bytes"))


def _sorted_rows(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the conversations by turn ids, then by number, and how many turns each shares with the one before it."""
    order, shared = np.arange(len(conv)), np.zeros(len(conv), np.int64)
    # Rows that are equal so far form a group; places are those of the rows still to be told apart.
    places, group, first = np.arange(len(conv)), np.zeros(len(conv), np.int64), 0
    while len(places):
        rows = order[places]
        at = first + np.arange(COLUMNS)
        inside = at < lengths[rows, None]
        matrix = np.full(inside.shape, _PAD, np.int64)
        matrix[inside] = ids[(starts[rows, None] + at)[inside]]
        by = np.lexsort((conv[rows], *matrix.T[::-1], group))
        order[places], matrix, inside = rows[by], matrix[by], inside[by]
        changed = np.ones(matrix.shape, bool)
        changed[1:] = matrix[1:] != matrix[:-1]
        changed[1:] |= (group[1:] != group[:-1])[:, None]
        changed = np.logical_or.accumulate(changed, axis=1)
        # The first row of a group was settled when the group was formed.
        member = np.append(False, group[1:] == group[:-1])
        shared[places[member]] = first + (~changed & inside)[member].sum(axis=1)
        new_group = np.cumsum(changed[:, -1])
        # Only rows that fill all columns can go on.
        goes_on = inside[:, -1] & (np.bincount(new_group)[new_group] > 1)
        places, group, first = places[goes_on], new_group[goes_on], first + COLUMNS
    return order, shared


def _path_keys(ids: np.ndarray) -> list[bytes]:
    """Keys of the nodes on the way to a sequence, the root first."""
    keys = [b""]
    for one in ids:
        keys.append(hashlib.blake2b(keys[-1] + int(one).to_bytes(8, "little"), digest_size=16).digest())
    return keys


def _range_nodes(rows: pa.Table, number: int) -> pa.Table:
    """Nodes of one range; those that touch its first or last conversation may go on in other ranges and have a key."""
    listed = rows["turn_ids"].combine_chunks()
    ids, bounds = listed.values.to_numpy(), listed.offsets.to_numpy().astype(np.int64)
    sizes = rows["turn_bytes"].combine_chunks().values.to_numpy()
    order, shared = _sorted_rows(ids, bounds[:-1], np.diff(bounds), rows["conv_id"].to_numpy())
    conv, starts, lengths = rows["conv_id"].to_numpy()[order], bounds[:-1][order], np.diff(bounds)[order]
    # One cell per conversation and depth, the root included, ordered by depth and then by conversation.
    first_cell = np.cumsum(lengths + 1) - lengths - 1
    row = np.repeat(np.arange(len(conv)), lengths + 1)
    depth = np.arange(len(row)) - first_cell[row]
    by_depth = np.argsort(depth, kind="stable")
    row, depth = row[by_depth], depth[by_depth]
    begins = np.append(True, depth[1:] != depth[:-1]) | (shared[row] < depth)
    begin = np.flatnonzero(begins)
    node_of_cell = np.empty(len(row), np.int64)
    node_of_cell[by_depth] = np.cumsum(begins) - 1
    # Bytes of all turns up to each one, to sum those between two depths.
    total = np.append(0, np.cumsum(sizes))
    upto = lambda turns: total[starts[row] + turns]
    saved = np.where(shared[row] >= np.maximum(depth, 1), upto(shared[row]) - upto(np.maximum(depth, 1) - 1), 0)
    next_shared = np.append(shared[1:], 0)
    is_leaf = next_shared < lengths
    # The last conversation has no next one here; an empty one is the end of the root all the same.
    is_leaf[-1] = True
    summed = lambda values: np.add.reduceat(values.astype(np.int64), begin)
    lowest = np.minimum.reduceat(conv[row], begin)
    first_row, node_depth = row[begin], depth[begin]
    last_row = row[np.append(begin[1:], len(row)) - 1]
    parent = np.where(node_depth > 0, node_of_cell[first_cell[first_row] + np.maximum(node_depth, 1) - 1], -1)
    ended = summed(lengths[row] == depth)
    is_open = (first_row == 0) | (last_row == len(conv) - 1)
    paths = [_path_keys(ids[starts[i] : starts[i] + lengths[i]]) for i in (0, len(conv) - 1)]
    keys = [paths[0 if first == 0 else 1][level] if is_open_ else None for first, level, is_open_ in zip(first_row, node_depth, is_open, strict=True)]
    ends, digests = [], []
    for first, count, is_open_ in zip(first_row, ended, is_open, strict=True):
        # Shorter conversations come first, so those that end at a node are its first ones.
        text = ",".join(map(str, conv[first : first + count].tolist()))
        ends.append(text if is_open_ and count else None)
        digests.append(None if is_open_ else hashlib.sha256(text.encode()).hexdigest() if count else _NO_ENDS)
    under_open = (parent >= 0) & is_open[parent]
    nodes = pa.table(
        {
            "range": pa.array(np.full(len(begin), number, np.int32)),
            "key": pa.array(keys, pa.binary()),
            "parent_key": pa.array([keys[p] if open_ else None for p, open_ in zip(parent, under_open, strict=True)], pa.binary()),
            "conv_id": lowest,
            "depth": node_depth,
            "parent_conv_id": pa.array(lowest[parent], mask=under_open | (parent < 0)),
            "n_convs": summed(np.ones(len(row))),
            "n_children": summed((lengths[row] > depth) & (shared[row] <= depth)),
            "n_leaves": summed(is_leaf[row]),
            "saved_bytes": summed(saved),
            "ends": pa.array(ends, pa.string()),
            "ends_sha256": pa.array(digests, pa.string()),
            "path": pa.nulls(len(begin), pa.list_(pa.binary())),
            "path_bytes": pa.nulls(len(begin), pa.list_(pa.int64())),
            "is_last": pa.nulls(len(begin), pa.bool_()),
        }
    )
    # The two ends of the range, for the turns that they share with other ranges.
    bytes_upto = lambda i: (total[starts[i] : starts[i] + lengths[i] + 1] - total[starts[i]]).tolist()
    borders = [{"range": number, "path": paths[i], "path_bytes": bytes_upto(-i), "is_last": bool(i)} for i in (0, 1)]
    return pa.concat_tables([nodes.cast(_PART_SCHEMA), pa.Table.from_pylist(borders, _PART_SCHEMA)])


def _settled(borders: DataFrame) -> DataFrame:
    """What the nodes that two neighbouring ranges share counted twice, or did not see, as further parts of them."""
    # Two rows per range, so this table is as small as the list of ranges.
    before = F.lag("path").over(Window.orderBy("range", "is_last"))
    met = borders.withColumn("before", before).filter("not is_last and before is not null")
    shared = F.size(F.filter(F.zip_with("path", "before", lambda a, b: a == b), lambda same: same)) - 1
    nodes = met.withColumn("shared", shared).select("shared", "before", "path_bytes", F.posexplode(F.slice("path", 1, F.col("shared") + 1)).alias("depth", "key"))
    bytes_upto = lambda turns: F.element_at("path_bytes", turns + 1)
    return nodes.select(
        "key",
        F.lit(0).alias("n_convs"),
        (-(F.col("depth") < F.col("shared")).cast("long")).alias("n_children"),
        (-(F.col("shared") == F.size("before") - 1).cast("long")).alias("n_leaves"),
        (bytes_upto(F.col("shared")) - bytes_upto(F.greatest("depth", F.lit(1)) - 1)).alias("saved_bytes"),
    )


def _digests(ends: DataFrame) -> DataFrame:
    """The digest of each node's conversations from lists of them in several ranges, read one after another."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done = []
            for new, text in zip(batch["key"].to_pylist(), batch["ends"].to_pylist(), strict=True):
                if new == key:
                    digest.update(b",")
                else:
                    if digest:
                        done.append((key, digest.hexdigest()))
                    key, digest = new, hashlib.sha256()
                digest.update(text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["key", "ends_sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], names=["key", "ends_sha256"])

    return ends.repartition("key").sortWithinPartitions("key", "range").mapInArrow(digested, "key binary, ends_sha256 string")


def prefix_nodes(conversations: DataFrame) -> DataFrame:
    """One row per distinct sequence of first turns in ``conversations`` (conv_id, turn_ids, turn_bytes).

    A node's members are the conversations that begin with its turns; every conversation, also one
    without turns, is a member of the root. Columns:

    - ``conv_id``: the smallest member; ``depth``: turns of the node; ``parent_conv_id``: the parent's ``conv_id``, null for the root;
    - ``n_convs``: members; ``n_children``: children; ``n_leaves``: nodes without children below the node, itself included;
    - ``saved_bytes``: bytes of repeated turns at and below the node, if each node's last turn is kept once;
    - ``ends_sha256``: digest of the numbers of the members that end at the node, ascending and joined by commas.

    Equal conversations with different numbers count each. No conversations give no nodes. Other
    columns are left out. One conversation must fit in a task, with 16 bytes per turn.
    """
    spark = conversations.sparkSession
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn_ids", "turn_bytes")
    turns = rows.agg(F.sum(F.size("turn_ids"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), turns // RANGE_TURNS + 1)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield from _range_nodes(pa.Table.from_batches(held), TaskContext.get().partitionId()).to_batches()

    parts = stored(rows.repartitionByRange(ranges, "turn_ids", "conv_id").mapInArrow(listed, _PARTS), "prefix_nodes")
    opened = parts.filter("key is not null")
    sums = ("n_convs", "n_children", "n_leaves", "saved_bytes")
    counted = opened.select("key", *sums, "conv_id", "depth", "parent_key").unionByName(_settled(parts.filter("path is not null")), allowMissingColumns=True)
    merged = counted.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"), *(F.sum(name).alias(name) for name in sums))
    joined = stored(merged.join(_digests(opened.filter("ends is not null").select("key", "range", "ends")), "key", "left"), "shared_nodes")
    names = joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("name"))
    # Nodes look up their parents by range, so that the children of the root do not meet in one task.
    per_range = stored(opened.select("range", F.col("key").alias("parent_key")).join(names, "parent_key"), "parent_names")
    inner = parts.filter("key is null and path is null").join(per_range, ["range", "parent_key"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "name"))
    outer = joined.join(names, "parent_key", "left").withColumn("parent_conv_id", F.col("name")).withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
    columns = ["conv_id", "depth", "parent_conv_id", *sums, "ends_sha256"]
    return inner.select(*columns).unionByName(outer.select(*columns))
