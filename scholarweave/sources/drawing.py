"""Export a co-author subgraph as node and link files for visualization in a browser."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scholarweave.operators.bibliography import Bibliography
from scholarweave.operators.link_list import compute_node_sizes
from scholarweave.plans.concurrency import run_in_parallel
from scholarweave.plans.workspace import materialize

DEFAULT_HOPS = 2


def export_ego_network(
    bibliography: Bibliography, ego: DataFrame, folder: str, hops: int = DEFAULT_HOPS
) -> DataFrame:
    """Write the authors within ``hops`` of ``ego``, and all links among them, as JSON Lines.

    ``nodes/`` contains ``(id, name, radius)`` and ``links/`` contains ``(source, target, weight)``.
    Returns ``(src, dst, weight, src_radius, dst_radius)``, one row per link with ``src < dst``.
    """
    # One extra hop is needed to include links between two of the outermost authors.
    network = bibliography.around(ego, hops + 1).coauthors
    subgraph = network.among(network.near(ego, hops))
    links = materialize(subgraph.edges().filter(col("src") < col("dst")))
    radii = (
        compute_node_sizes(links)
        .join(ego.select("id"), "id", "full")
        .fillna(0.0, ["radius"])
    )
    radii = materialize(radii.select("id", "radius"))
    outputs = {
        "nodes": bibliography.authors.join(radii, "id").select("id", "name", "radius"),
        "links": links.toDF("source", "target", "weight"),
    }
    write_tasks = (
        partial(df.write.json, f"{folder}/{name}", ignoreNullFields=False)
        for name, df in outputs.items()
    )
    run_in_parallel(network.spark, write_tasks)
    for endpoint in ("src", "dst"):
        links = links.join(radii.toDF(endpoint, f"{endpoint}_radius"), endpoint)
    return links.select("src", "dst", "weight", "src_radius", "dst_radius")
