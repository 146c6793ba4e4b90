"""A self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning (BayesLSH-Lite in
Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).

1. Documents with identical shingle sets are collapsed into one weighted node with a MinHash signature.
2. Nodes whose signatures match in a band share an LSH bucket. Large buckets are split into slices, and each pair of
   slices forms a tile of bounded size. If a large bucket contains a clique of near-duplicates, its internal links are
   proven and counted without enumerating pairs, and its slices are compared only with the rest of the bucket.
3. Within a tile, signatures are compared incrementally, and a pair is pruned as soon as it is unlikely to reach the
   threshold. The remaining candidate pairs are stored as a bitmap rather than as one row per pair.
4. Only the candidates' texts are shuffled to their tiles, where the exact similarity is computed. Each tile emits
   per-node link counts and a spanning forest, so its output scales with the number of nodes rather than pairs.
5. The connected components of the forests and cliques are the similarity classes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import to_list_array, iter_groups, rebatch_by_bytes
from tallyhouse.llm.cliques import CENTROID_SAMPLE_SIZE, find_cliques
from tallyhouse.llm.columns import (
    MAX_DOC_ID,
    document_key,
    with_document_key,
    select_texts,
)
from tallyhouse.llm.minhash import (
    NUM_BANDS,
    jaccard,
    min_matches_per_step,
    shingle_sets,
    compute_signatures,
    filter_candidate_pairs,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import get_initial_shuffle_partitions, pickle_module_by_value
from tallyhouse.storage.scratch import ScratchDir, materialize

pickle_module_by_value(__name__)

THRESHOLD = 0.8
SHINGLE_WORDS = 5
TOLERANCE = 1e-6
# Approximate upper bounds on the node count and text size of a bucket slice.
MAX_SLICE_NODES = 512
MAX_SLICE_BYTES = 4 << 20

_BATCH_BYTES = 1 << 20
_DOCUMENT_KEY_TYPE = "struct<id: long, text_hash: long>"
_BUCKET_KEY = ["band", "key"]


def similarity_classes(
    docs: DataFrame,
    *,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tolerance: float = TOLERANCE,
    slice_nodes: int = MAX_SLICE_NODES,
) -> DataFrame:
    """Cluster near-duplicate documents, given their ``doc_id`` and ``text``.

    Returns one row per document with ``doc_id``, ``class_id``, ``n_links``, ``is_first`` and the ``document`` key.

    Two documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``; matching is sensitive to case and punctuation. A class is a connected component, identified by its
    smallest id, with exactly one document flagged ``is_first``. There are no false positives. A true link is missed
    only if the pair shares no band or is pruned. At a similarity of 0.8 this has a probability of about ``tolerance``,
    which drops sharply at higher similarities. The banding is suitable for thresholds of 0.7 and above.

    Rows with the same id and text are deduplicated into one document. Different texts with the same id are separate
    documents, and null ids sort last. A text shorter than one shingle is linked only to its duplicates. Texts that
    are null or contain no words are never linked.
    """
    texts = select_texts(docs, document_key().alias("document")).drop("doc_id")
    signature_fn = partial(_compute_signature_batches, width=shingle_words)
    with ScratchDir(docs.sparkSession) as scratch:
        signatures = texts.mapInArrow(
            signature_fn,
            f"document {_DOCUMENT_KEY_TYPE}, digest binary, bytes int, bands array<long>",
        )
        signatures = scratch.save(signatures.dropDuplicates(["document"]))
        nonempty_docs = signatures.filter("digest IS NOT NULL")
        nodes = scratch.save(
            nonempty_docs.groupBy("digest").agg(
                F.min("document").alias("node"),
                F.count("*").alias("copies"),
                F.max("bytes").alias("bytes"),
                F.first("bands").alias("bands"),
            )
        )
        bucket_members = _candidate_bucket_members(nodes, slice_nodes, scratch)
        node_texts = texts.withColumnRenamed("document", "node")
        large_bucket_members = bucket_members.filter("is_crowded").select(
            "node", "size", F.xxhash64(*_BUCKET_KEY).alias("crowd")
        )
        cliques = find_cliques(
            large_bucket_members, node_texts, shingle_words, threshold, scratch
        )

        prune_fn = partial(
            _prune_candidates, least=min_matches_per_step(threshold, tolerance)
        )
        tiles = _repartition_by_tile(
            _assign_tiles(
                bucket_members.join(cliques, "node", "left"),
                nodes,
                slice_nodes,
                scratch,
            ),
            "node",
        )
        candidates = tiles.mapInArrow(
            prune_fn,
            f"tile binary, node {_DOCUMENT_KEY_TYPE}, copies long, place int, partners binary",
        )
        verify_fn = partial(
            _verify_candidates, width=shingle_words, threshold=threshold
        )
        candidate_texts = _repartition_by_tile(
            _with_texts(scratch.save(candidates), node_texts), "place"
        )
        tile_links = candidate_texts.mapInArrow(
            verify_fn,
            f"node {_DOCUMENT_KEY_TYPE}, root {_DOCUMENT_KEY_TYPE}, links long",
        )
        verified_links = scratch.save(
            tile_links.unionByName(_count_clique_links(cliques, nodes, scratch))
        )

        roots = connected_components(verified_links.select("node", "root"))
        link_counts = verified_links.groupBy("node").agg(F.sum("links").alias("links"))
        node_classes = (
            nodes.join(roots, "node", "left")
            .join(link_counts, "node", "left")
            .select(
                "digest",
                F.coalesce("root", "node").alias("root"),
                (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            )
        )
        doc_classes = lookup_join(
            nonempty_docs.select("document", "digest"),
            scratch.save(node_classes),
            ["digest"],
        ).drop("digest")
        empty_doc_classes = signatures.filter("digest IS NULL").selectExpr(
            "document", "document AS root", "0 AS n_links"
        )
        return materialize(
            doc_classes.unionByName(empty_doc_classes).select(
                F.nullif("document.id", F.lit(MAX_DOC_ID)).alias("doc_id"),
                F.nullif("root.id", F.lit(MAX_DOC_ID)).alias("class_id"),
                "n_links",
                (F.col("document") == F.col("root")).alias("is_first"),
                "document",
            )
        )


def deduplicate_by_class(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Keep one row of ``docs``, with all its columns, per class returned by ``similarity_classes``.

    If several rows match a class's first document, keep the one whose non-text columns sort first as JSON.
    """
    representatives = with_document_key(docs).join(
        classes.filter("is_first"), "document", "left_semi"
    )
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return (
        representatives.groupBy("document")
        .agg(F.min_by("row", tiebreaker).alias("row"))
        .select("row.*")
    )


def _slice_count(size: Column, text_bytes: Column, slice_nodes: int) -> Column:
    return F.least(
        size, F.ceil(F.greatest(size / slice_nodes, text_bytes / MAX_SLICE_BYTES))
    )


def _candidate_bucket_members(
    nodes: DataFrame, slice_nodes: int, scratch: ScratchDir
) -> DataFrame:
    """Return one row per member of each multi-node bucket, with the bucket's ``size`` and ``is_crowded`` flag."""
    bucket_members = nodes.select(
        "node", "bytes", F.posexplode("bands").alias(*_BUCKET_KEY)
    )
    size = F.count("*")
    is_large = (_slice_count(size, F.sum("bytes"), slice_nodes) > 1) & (
        size >= CENTROID_SAMPLE_SIZE
    )
    buckets = bucket_members.groupBy(*_BUCKET_KEY).agg(
        size.alias("size"), is_large.alias("is_crowded")
    )
    return scratch.save(
        lookup_join(
            bucket_members, scratch.save(buckets.filter("size > 1")), _BUCKET_KEY
        )
    )


def _assign_tiles(
    bucket_members: DataFrame, nodes: DataFrame, slice_nodes: int, scratch: ScratchDir
) -> DataFrame:
    """Return one row per node and ``tile``, where ``side`` distinguishes the tile's two slices.

    A bucket's largest clique is its ``core``. Core slices are numbered last and are never paired with each other.
    """
    clique_stats = bucket_members.groupBy(*_BUCKET_KEY, "clique").agg(
        F.count("*").alias("size"), F.sum("bytes").alias("bytes")
    )
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("size", "bytes", "clique"))
    ).alias("largest")
    buckets = clique_stats.groupBy(*_BUCKET_KEY).agg(
        F.sum("size").alias("size"), F.sum("bytes").alias("bytes"), largest_clique
    )
    core_size, core_bytes = (
        F.coalesce(f"largest.{name}", F.lit(0)) for name in ("size", "bytes")
    )
    slice_counts = buckets.select(
        *_BUCKET_KEY,
        F.col("largest.clique").alias("core"),
        _slice_count(core_size, core_bytes, slice_nodes).alias("core_slices"),
        _slice_count(
            F.col("size") - core_size, F.col("bytes") - core_bytes, slice_nodes
        ).alias("rest_slices"),
    )
    members = lookup_join(
        bucket_members.select("node", "clique", *_BUCKET_KEY),
        scratch.save(slice_counts.filter("rest_slices > 0")),
        _BUCKET_KEY,
    )
    # Join signatures late, to the few nodes that share a bucket, to avoid replicating them across all bands.
    members = members.join(nodes.select("node", "copies", "bands"), "node")

    in_core = F.col("clique") == F.col("core")
    node_hash = F.xxhash64("node")
    core_slices = F.col("core_slices")
    rest_slices = F.col("rest_slices")
    other_slice = F.col("other")
    node_slice = F.when(
        in_core, rest_slices + F.pmod(node_hash, core_slices)
    ).otherwise(F.pmod(node_hash, rest_slices))
    num_paired_slices = F.when(in_core, rest_slices).otherwise(
        rest_slices + core_slices
    )
    tile_id = F.unhex(
        F.md5(
            F.concat_ws(
                ",",
                *_BUCKET_KEY,
                F.least(node_slice, other_slice),
                F.greatest(node_slice, other_slice),
            )
        )
    )
    return members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_paired_slices - 1))
    ).select(
        "node",
        "copies",
        "clique",
        "bands",
        "band",
        tile_id.alias("tile"),
        F.sign(node_slice - other_slice).alias("side"),
    )


def _count_clique_links(
    cliques: DataFrame, nodes: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Count each clique member's ``links`` to the other members' documents, using the smallest node as ``root``."""
    members = cliques.join(nodes.select("node", "copies"), "node")
    totals = members.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("documents")
    )
    return lookup_join(members, scratch.save(totals), ["clique"]).selectExpr(
        "node", "root", "documents - copies AS links"
    )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_texts = texts.join(
        candidates.select("node").distinct(), "node", "left_semi"
    )
    return candidates.join(candidate_texts.dropDuplicates(["node"]), "node")


def _repartition_by_tile(rows: DataFrame, order: str) -> DataFrame:
    """Range-partition by tile and sort each partition by tile and ``order``.

    Range partitioning balances row counts, whereas hash partitioning could assign several full tiles to one task.
    The rows are small but expensive to process, so the partition count is set explicitly rather than left to AQE.
    """
    num_partitions = get_initial_shuffle_partitions(rows.sparkSession)
    return rows.repartitionByRange(num_partitions, "tile").sortWithinPartitions(
        "tile", order
    )


def _compute_signature_batches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        sets = shingle_sets(batch["text"], width)
        shingles_per_doc = np.split(sets.hashes, sets.bounds[1:-1])
        digests = [
            xxhash.xxh3_128_digest(shingles.data) if len(shingles) else None
            for shingles in shingles_per_doc
        ]
        yield pa.record_batch(
            {
                "document": batch["document"],
                "digest": pa.array(digests, pa.binary()),
                "bytes": pc.binary_length(batch["text"]).cast(pa.int32()),
                "bands": to_list_array(
                    compute_signatures(sets).ravel(), np.full(len(batch), NUM_BANDS)
                ),
            }
        )


def _prune_candidates(
    batches: Iterable[pa.RecordBatch], least: list[int]
) -> Iterator[pa.RecordBatch]:
    """Prune each tile's candidate pairs and yield the nodes that still belong to a pair.

    ``place`` is the node's index among those nodes, and ``partners`` is its row of the adjacency bitmap.
    """
    for tile in iter_groups(batches, "tile"):
        sides = tile["side"].to_numpy()
        bands = tile["bands"].flatten().to_numpy().reshape(-1, NUM_BANDS)
        left, right = filter_candidate_pairs(
            bands, sides, tile["band"][0].as_py(), least
        )
        clique_ids = tile["clique"].dictionary_encode().indices.fill_null(-1).to_numpy()
        needs_verification = (clique_ids[left] != clique_ids[right]) | (
            clique_ids[left] < 0
        )
        left = left[needs_verification]
        right = right[needs_verification]
        if len(left):
            bitmap = np.zeros((len(tile), len(tile)), bool)
            bitmap[left, right] = True
            node_indices = np.flatnonzero(bitmap.any(axis=0) | bitmap.any(axis=1))
            bitmap_rows = [
                row.tobytes()
                for row in np.packbits(
                    bitmap[np.ix_(node_indices, node_indices)], axis=1
                )
            ]
            candidates = tile.select(["tile", "node", "copies"]).take(node_indices)
            candidates = candidates.append_column(
                "place", pa.array(np.arange(len(node_indices), dtype=np.int32))
            )
            yield candidates.append_column(
                "partners", pa.array(bitmap_rows, pa.binary())
            )


def _verify_candidates(
    batches: Iterable[pa.RecordBatch], width: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs using exact Jaccard similarity.

    Yields each linked node with its number of linked documents and its component root, both local to the tile.
    """
    for tile in iter_groups(batches, "tile"):
        bitmap = np.frombuffer(
            b"".join(tile["partners"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        left, right = np.nonzero(np.unpackbits(bitmap, axis=1))
        is_match = jaccard(shingle_sets(tile["text"], width), left, right) >= threshold
        if is_match.any():
            src = np.append(left[is_match], right[is_match])
            dst = np.append(right[is_match], left[is_match])
            link_counts = np.bincount(
                src, tile["copies"].to_numpy()[dst], len(tile)
            ).astype(np.int64)
            roots = tile["node"].take(_component_roots(len(tile), src, dst))
            yield pa.record_batch(
                {"node": tile["node"], "root": roots, "links": link_counts}
            ).filter(link_counts > 0)


def _component_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    roots = np.arange(size)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
