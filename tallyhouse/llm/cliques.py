"""Find cliques within buckets of near-duplicate candidates, using one comparison per text.

Jaccard distance is a metric, so any two shingle sets within half the distance threshold of a centroid are near
duplicates. A bucket's centroid is the set of shingles found in the majority of a small sample of its texts, which
approximates the original they were derived from. Buckets with the same centroid share one clique. A poor centroid
only shrinks a clique and never causes false positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import rebatch_by_bytes
from tallyhouse.llm.minhash import shingle_sets
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import pickle_module_by_value
from tallyhouse.storage.scratch import ScratchDir

pickle_module_by_value(__name__)

# Number of texts sampled per bucket to compute its centroid.
CENTROID_SAMPLE_SIZE = 15

_BATCH_BYTES = 1 << 20


def find_cliques(
    memberships: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the ``clique`` of each ``node`` that has one. Pairwise similarity within a clique exceeds ``threshold``.

    ``memberships`` has one row per ``node`` and bucket (``crowd``), with the bucket's ``size``, and ``texts`` has
    each node's ``text``. A node in several buckets is compared with the centroid of the largest.
    """
    largest_bucket = F.max(F.struct("size", "crowd"))["crowd"]
    assignments = scratch.save(
        memberships.groupBy("node").agg(largest_bucket.alias("crowd"))
    )
    members = scratch.save(texts.join(assignments, "node").dropDuplicates(["node"]))

    # Spark applies this window's limit in each task before the shuffle, so a whole bucket is never sent to one task.
    sample_rank = F.row_number().over(
        Window.partitionBy("crowd").orderBy(F.xxhash64("node"), "node")
    )
    sampled_nodes = memberships.withColumn("turn", sample_rank).filter(
        F.col("turn") <= CENTROID_SAMPLE_SIZE
    )
    sampled_nodes = sampled_nodes.join(
        assignments.select("crowd").distinct(), "crowd", "left_semi"
    )
    samples = (
        sampled_nodes.join(members.drop("crowd"), "node")
        .select("crowd", "text")
        .groupBy("crowd")
    )
    centroids = samples.applyInArrow(
        lambda sample: _compute_centroid(sample, width),
        "crowd long, clique binary, centre binary",
    )

    candidates = lookup_join(members, scratch.save(centroids), ["crowd"]).drop("crowd")
    filter_batches = partial(
        _filter_near_centroid, width=width, similarity=(1 + threshold) / 2
    )
    return scratch.save(
        candidates.mapInArrow(
            filter_batches, candidates.select("node", "clique").schema
        )
    )


def _compute_centroid(sample: pa.Table, width: int) -> pa.Table:
    batch_hashes = [
        shingle_sets(batch["text"], width).hashes
        for batch in rebatch_by_bytes(sample.to_batches(), _BATCH_BYTES)
    ]
    shingles, doc_frequencies = np.unique(
        np.concatenate(batch_hashes), return_counts=True
    )
    centroid = shingles[2 * doc_frequencies > len(sample)].tobytes()
    return pa.table(
        {
            "crowd": sample["crowd"][:1],
            "clique": [xxhash.xxh3_128_digest(centroid)],
            "centre": [centroid],
        }
    )


def _filter_near_centroid(
    batches: Iterable[pa.RecordBatch], width: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        shingles = shingle_sets(batch["text"], width)
        is_near = []
        for doc_shingles, centroid_bytes in zip(
            np.split(shingles.hashes, shingles.bounds[1:-1]), batch["centre"]
        ):
            centroid = np.frombuffer(centroid_bytes.as_py(), np.uint64)
            intersection_size = len(
                np.intersect1d(doc_shingles, centroid, assume_unique=True)
            )
            is_near.append(
                intersection_size
                / (len(doc_shingles) + len(centroid) - intersection_size)
                > similarity
            )
        yield batch.select(["node", "clique"]).filter(pa.array(is_near))
