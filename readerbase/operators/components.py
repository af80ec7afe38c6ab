"""Connected components of accounts that share devices."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from readerbase.operators.frames import aggregate, assign, project
from readerbase.operators.identity import distinct_user_devices
from readerbase.operators.joins import lookup_join
from readerbase.sources.scratch import ScratchSpace, materialize

# Arrow batches that a task processes at a time: one million edges at the default batch size.
BATCHES_PER_CHUNK = 100


def identity_components(events: DataFrame) -> DataFrame:
    """Return each account's component id (the component's minimum user id) and component size.

    Every user of a device gets an edge to that device's minimum user id, its hub. This gives the
    same components as connecting all pairs of users, with at most one edge per user-device pair.
    """
    pairs = materialize(distinct_user_devices(events))
    devices = aggregate(pairs, "user_pseudo_id", hub="min(user_id)", users="count(*)")
    shared_devices = devices.filter("users > 1").drop("users")
    pairs_with_hub = lookup_join(
        pairs, shared_devices, "user_pseudo_id", spread_by="user_id"
    )
    edges = materialize(
        project(pairs_with_hub.filter("user_id <> hub"), a="user_id", b="hub")
    )

    # Count each device once per component: credit it to the hub and cancel it for the other users.
    device_counts = project(pairs, node="user_id", devices="1")
    device_counts = device_counts.unionByName(project(edges, node="a", devices="-1"))
    users = aggregate(device_counts, "node", devices="sum(devices)")
    members = users.join(connected_components(edges), "node", "left")
    members = project(members, "devices", user_id="node", label="coalesce(label, node)")
    components = aggregate(
        members,
        "label",
        component_id="min(user_id)",
        component_users="count(*)",
        component_devices="sum(devices)",
    )
    return lookup_join(members, components, "label", spread_by="user_id").drop(
        "label", "devices"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``label``, unique to its component, for every ``node`` in the edges ``(a, b)``.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each round rehashes the nodes,
    maps each to the neighbourhood node with the lowest hash, and drops self-loops. The graph
    shrinks by a constant factor per round, so even a long chain takes O(log n) rounds.
    """
    mappings = []
    with ScratchSpace() as scratch:
        while True:
            mapping = scratch.keep(_contraction_mapping(edges, seed=len(mappings)))
            mappings.append(mapping)
            contracted = _follow(
                _follow(edges, "a", mapping, spread_by="b"), "b", mapping, spread_by="a"
            )
            remaining = project(
                contracted.filter("a <> b"), a="least(a, b)", b="greatest(a, b)"
            )
            edges = scratch.keep(remaining.distinct())
            if edges.isEmpty():
                break

        # A label is the node id left in the round where its component fully contracted. Nodes are
        # only mapped within their component, so different components get different labels.
        labels = mappings.pop()
        while mappings:
            composed = _follow(mappings.pop(), "label", labels, spread_by="node")
            labels = scratch.keep(composed) if mappings else composed
        return materialize(labels)


def _contraction_mapping(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node reachable from it within any single chunk of edges."""
    hashed_edges = project(
        edges.hint("rebalance", "b", "a"),
        "a",
        "b",
        draw_a=f"xxhash64({seed}, a)",
        draw_b=f"xxhash64({seed}, b)",
    )
    node_type = edges.schema["a"].dataType.simpleString()
    candidates = hashed_edges.mapInArrow(
        _label_chunk_components, f"node {node_type}, label {node_type}, draw bigint"
    )
    return aggregate(candidates, "node", label="min(struct(draw, label)).label")


def _label_chunk_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, BATCHES_PER_CHUNK)):
        endpoints = pa.concat_arrays(
            [batch[end] for end in "ab" for batch in chunk]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        indices = endpoints.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[indices] = np.concatenate(
            [batch[f"draw_{end}"] for end in "ab" for batch in chunk]
        )

        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[indices], 2)
        roots = hash_order[_min_component_labels(a, b, len(nodes))]
        yield pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "label": nodes.take(roots),
                "draw": hashes[roots],
            }
        )


def _min_component_labels(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the minimum node index in each node's component, using union-find over the edges."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _follow(
    df: DataFrame, column: str, mapping: DataFrame, spread_by: str
) -> DataFrame:
    """Replace the nodes in ``column`` with their labels in ``mapping``, keeping unmapped nodes."""
    lookup = project(mapping, moved_to="label", **{column: "node"})
    joined = lookup_join(df, lookup, column, spread_by)
    return assign(joined, **{column: f"coalesce(moved_to, {column})"}).drop("moved_to")
