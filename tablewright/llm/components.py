"""Connected components of a graph with integer node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import count_partitions
from tablewright.operators.graphs import connected_components
from tablewright.operators.joins import lookup_join

_LINKS_PER_SHARD = 250_000


def min_connected_ids(links: DataFrame, link_count: int) -> DataFrame:
    """Return each ``node`` in ``links`` with the minimum id in its connected component as ``least``.

    Each edge connects a ``source`` to a different ``target``. Edges are hash-partitioned into shards of bounded size
    and contracted locally into star graphs. Components that span shards are then merged in a distributed pass.
    """
    num_shards = count_partitions(link_count, _LINKS_PER_SHARD)
    shard_id = F.pmod(F.xxhash64("source", "target"), F.lit(num_shards))
    star_edges = links.groupBy(shard_id).applyInArrow(
        _contract_edges, "node bigint, least bigint"
    )
    if num_shards == 1:
        return star_edges
    labels = connected_components(star_edges.toDF("source", "target"))
    min_ids = labels.groupBy("component").agg(F.min("node").alias("least"))
    return lookup_join(labels, min_ids, ["component"], "inner").select("node", "least")


def _contract_edges(links: pa.Table) -> pa.Table:
    """Run vectorized union-find: attach each edge's larger root to the smaller and compress paths until convergence."""
    nodes, endpoints = np.unique(
        [links["source"].to_numpy(), links["target"].to_numpy()], return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.table({"node": nodes, "least": nodes[parent]})
