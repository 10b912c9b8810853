"""Personalised PageRank over the host link graph, using only DataFrame functions.

Trust propagates forward along links from trusted seeds (TrustRank), and distrust propagates backward from
blocked seeds (Anti-TrustRank). The edges are shuffled once into a bucketed table. Each iteration then shuffles
only the residual mass (the mass not yet absorbed) and accumulates incoming mass into one row per host.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from wardline.llm import corpus
from wardline.sources import datasets, paths, scratch

_SENDER_KEYS = ["trusted", "host"]
_SLICE_KEYS = [*_SENDER_KEYS, "slice"]


def is_distrusted(threshold: float) -> Column:
    """Return true for blocked seeds and for hosts whose distrust is at least `threshold` and exceeds their trust."""
    return F.col("blocked_seed") | (F.col("distrust") >= threshold) & (
        F.col("distrust") > F.col("trust")
    )


@contextmanager
def _bucketed_edges(
    links: DataFrame, slice_edges: int, folder: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the bucketed edges in both directions, with weights normalized per sender as `share`, and the hubs.

    A hub is a sender with more than `slice_edges` edges. Its edges are salted into `slices` to spread them across buckets.
    """
    spark = links.sparkSession
    table_name = f"link_graph_{uuid.uuid4().hex}"
    bidirectional_edges = (
        links.select("source", "target", "weight")
        .dropna()
        .filter("weight > 0")
        .selectExpr(
            "stack(2, true, source, target, false, target, source) AS (trusted, host, next)",
            "weight",
        )
    )
    edges, metrics = scratch.materialize_and_measure(
        bidirectional_edges, "edges", folder, edges=F.count("*")
    )
    num_slices = F.ceil(F.count("*") / slice_edges).alias("slices")
    senders = edges.groupBy(*_SENDER_KEYS).agg(
        F.sum("weight").alias("total"), num_slices
    )
    senders = corpus.spill(senders, "senders", folder)
    normalized_edges = edges.join(senders, _SENDER_KEYS).selectExpr(
        *_SENDER_KEYS,
        "pmod(xxhash64(next), slices) AS slice",
        "next",
        "weight / total AS share",
    )
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    num_buckets = min(corpus.bucket_count(metrics["edges"], slice_edges), max_buckets)
    writer = normalized_edges.repartition(num_buckets, *_SLICE_KEYS).write.bucketBy(
        num_buckets, *_SLICE_KEYS
    )
    writer.saveAsTable(table_name, "parquet", path=paths.join(folder, "shares"))
    try:
        yield spark.table(table_name), corpus.spill(
            senders.filter("slices > 1").drop("total"), "hubs", folder
        )
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _propagate_step(hosts: DataFrame, edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Propagate residual mass by one hop, returning a (`host`, `trusted`, `mass`) message per edge."""
    residuals = hosts.selectExpr(
        "host",
        "stack(2, true, moving_trust, false, moving_distrust) AS (trusted, mass)",
    )
    salted = residuals.filter("mass > 0").join(hubs, _SENDER_KEYS, "left")
    salted = salted.withColumn(
        "slice", F.expr("explode(sequence(0L, coalesce(slices, 1) - 1))")
    )
    messages = salted.join(edges, _SLICE_KEYS)
    return messages.selectExpr(
        "next AS host", "trusted", "mass * share AS mass", "false AS blocked_seed"
    )


def _update_scores(
    messages: DataFrame, previous_scores: DataFrame | None, damping: float
) -> DataFrame:
    """Add 1 - `damping` of the incoming mass to each host's scores and return the rest as its residual mass."""
    trust, distrust = (
        F.when(F.col("trusted") == is_trusted, F.col("mass")).otherwise(0.0)
        for is_trusted in (True, False)
    )
    mass_columns = {
        "trust": trust * (1 - damping),
        "distrust": distrust * (1 - damping),
    }
    mass_columns |= {
        "moving_trust": trust * damping,
        "moving_distrust": distrust * damping,
    }
    contributions = messages.withColumns(mass_columns)
    if previous_scores is not None:
        contributions = contributions.unionByName(
            previous_scores.drop("moving_trust", "moving_distrust"),
            allowMissingColumns=True,
        )
    sums = (F.sum(name).alias(name) for name in mass_columns)
    return contributions.groupBy("host").agg(
        *sums, F.max("blocked_seed").alias("blocked_seed")
    )


def _checkpoint_and_check_convergence(
    hosts: DataFrame, folder: str, tolerance: float, threshold: float | None
) -> tuple[DataFrame, bool]:
    """Checkpoint the host scores and check in the same pass whether the residual mass can be ignored."""
    observation = Observation()
    cutoff = threshold or 0.0
    trust = F.col("trust")
    distrust = F.col("distrust")
    distrusted = is_distrusted(cutoff)
    observed = hosts.observe(
        observation,
        F.sum("moving_trust").alias("trust"),
        F.sum("moving_distrust").alias("distrust"),
        F.min(F.when(distrusted & ~F.col("blocked_seed"), distrust - trust)).alias(
            "to_clear"
        ),
        F.min(F.when(~distrusted, F.greatest(trust, F.lit(cutoff)) - distrust)).alias(
            "to_block"
        ),
    )
    checkpointed = datasets.replace(observed, folder)
    metrics = {
        name: value for name, value in observation.get.items() if value is not None
    }
    # The minimum trust or distrust mass that could reclassify a host, including hosts not yet reached.
    margins = {
        "trust": metrics.get("to_clear", math.inf),
        "distrust": min(metrics.get("to_block", cutoff), cutoff),
    }
    residuals = {kind: metrics.get(kind, 0.0) for kind in margins}
    converged = (
        mass <= tolerance or threshold is not None and mass < margins[kind]
        for kind, mass in residuals.items()
    )
    return checkpointed, all(converged)


def propagate(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-4,
    threshold: float | None = None,
    slice_edges: int = 1_000_000,
) -> DataFrame:
    """Compute `trust`, `distrust` and a `blocked_seed` flag for each `host` reachable from a seed.

    `links` has `source`, `target` and `weight`; `seeds` has `host`, `trusted` and an optional `mass`, which
    defaults to 1, so scores do not shrink as the graph grows. A seed is blocked only if its distrust mass is
    at least 1, in which case its seed trust is discarded; a smaller mass only marks it as suspicious. Rows with
    nulls are ignored.

    Each host absorbs 1 - `damping` of its incoming mass and forwards the rest. Iteration stops once residual
    trust and distrust are each at most `tolerance`, which also bounds how far any score is underestimated. If
    `threshold` is set, it also stops as soon as the residual mass can no longer change `is_distrusted` for any
    host, and the scores are lower bounds.
    """
    weighted_seeds = (
        seeds if "mass" in seeds.columns else seeds.withColumn("mass", F.lit(1.0))
    )
    weighted_seeds = weighted_seeds.select(
        "host", "trusted", F.col("mass").cast("double")
    ).dropna()
    mass_per_host = weighted_seeds.groupBy("host").agg(
        F.expr("max(IF(trusted, mass, 0))"), F.expr("max(IF(trusted, 0, mass))")
    )
    messages = mass_per_host.toDF("host", "good", "bad").selectExpr(
        "host",
        "stack(2, true, IF(bad >= 1, 0D, good), false, bad) AS (trusted, mass)",
        "bad >= 1 AS blocked_seed",
    )
    with (
        scratch.temporary_folder(links.sparkSession, "link-graph") as folder,
        _bucketed_edges(links, slice_edges, folder) as (edges, hubs),
    ):
        hosts = None
        for iteration in count():
            # Each iteration reads only the previous one, so alternate between two checkpoint folders.
            checkpoint_path = paths.join(folder, f"hosts-{iteration % 2}")
            hosts, converged = _checkpoint_and_check_convergence(
                _update_scores(messages, hosts, damping),
                checkpoint_path,
                tolerance,
                threshold,
            )
            if converged:
                return corpus.spill(
                    hosts.select("host", "trust", "distrust", "blocked_seed"),
                    "host-scores",
                )
            messages = _propagate_step(hosts, edges, hubs)
