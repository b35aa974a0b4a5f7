"""Near-duplicate detection using connected components of SimHash fingerprints by Hamming distance.

Text is split on ASCII whitespace, with A-Z lowercased. Every shingle of ``shingle_words`` words is
hashed, including repeats, and a fingerprint bit is set if it is set in more than half the hashes.
Fingerprints are deduplicated, then indexed and probed as described in ``pigeonhole``. Skewed
buckets are split into tiles, which emit a spanning forest instead of all matching pairs.

A text shorter than one shingle is treated as a single shingle. Null or blank text has fingerprint
zero and is matched like any other. Long texts are hashed in full. Every row, including duplicates,
is assigned a group. A group's id is null only if all its ``doc_id`` values are null. Other columns
do not affect the result, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from wingbeat.llm import pigeonhole
from wingbeat.llm.characters import concat_ranges, passages
from wingbeat.llm.rows import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    select_distinct_by_identity,
    exclude_by_identity,
)
from wingbeat.llm.tasks import (
    ColumnBatch,
    map_batches,
    map_partitions,
    apply_text_udf,
    flatten_lists,
)
from wingbeat.operators.graph import connected_components
from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import materialize_with_count, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIZE = 2048
_SEED = 42
_PAIRS_PER_BATCH = 1 << 20


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a text as a signed 64-bit integer."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little")
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        n_shingles += len(hashes)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


def _iter_shingles(text: str, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles one passage at a time to bound memory use on very long texts."""
    words: list[bytes] = []
    n_words = 0
    for _, passage in passages(text):
        new_words = passage.encode().lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + new_words
        n_words += len(new_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    if 0 < n_words < shingle_words:
        yield iter([b" ".join(words)])


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` (minimum id) and group size."""
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id",
        "fingerprint",
        F.col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest ``doc_id``."""
    members = materialize(
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .filter("component_size > 1")
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.expr("bool_or(own = keeper) AS stays"), F.expr("count(*) > 1 AS repeated")
        )
    )
    unique_docs = exclude_by_identity(docs, members.filter("repeated OR NOT stays"))
    repeated_representatives = members.filter("repeated AND stays")
    return (
        unique_docs
        if repeated_representatives.isEmpty()
        else unique_docs.union(
            select_distinct_by_identity(docs, repeated_representatives)
        )
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's sort key (``own``) and the minimum sort key in its group (``keeper``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = apply_text_udf(
        docs.sparkSession,
        F.col("text"),
        lambda texts: [simhash(text, shingle_words) for text in texts],
        "bigint",
    )
    rows = materialize(
        docs.select(
            "doc_id", *build_identity_columns(), fingerprint.alias("fingerprint")
        )
    )
    rows = rows.selectExpr(
        "*", "struct(doc_id IS NULL AS unnamed, doc_id, text_part) AS own"
    )
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.expr("min(own) AS own"), F.expr("count(*) AS n_rows")
        )
    )
    roots = connected_components(
        find_spanning_edges(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    root_lookup = roots.selectExpr("node AS fingerprint", "root").union(
        roots.selectExpr("root AS fingerprint", "root").distinct()
    )
    duplicates, n_duplicates = materialize_with_count(
        lookup_join(
            distinct_fingerprints,
            root_lookup,
            ["fingerprint"],
            "left",
            2 * roots.count(),
        )
        .filter("root IS NOT NULL OR n_rows > 1")
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = duplicates.groupBy("root").agg(
        F.expr("min(own) AS keeper"), F.expr("sum(n_rows) AS component_size")
    )
    members = duplicates.select("fingerprint", "root")
    group_lookup = lookup_join(members, groups, ["root"], n_lookup=n_duplicates)
    return lookup_join(
        rows, group_lookup, ["fingerprint"], "left", n_duplicates
    ).withColumns(
        {
            "keeper": F.coalesce("keeper", "own"),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
    )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` that span each near-duplicate component.

    ``fingerprints`` must be a single column of distinct values. It is scanned several times.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    sc = fingerprints.sparkSession.sparkContext
    broadcast_plan = sc.broadcast(plan_search(fingerprints, max_distance))

    def emit_entries_and_probes(batch: pa.RecordBatch) -> Iterator[ColumnBatch]:
        for is_probe, assign_buckets in (
            (False, broadcast_plan.value.entries),
            (True, broadcast_plan.value.probes),
        ):
            for buckets, values in assign_buckets(batch[0].to_numpy()):
                yield {
                    "bucket": buckets,
                    "value": values,
                    "probe": np.full(len(values), is_probe),
                }

    bucket_rows = map_batches(
        fingerprints, emit_entries_and_probes, "bucket long, value long, probe boolean"
    )
    tiles = (
        _split_into_tiles(bucket_rows, tile_size)
        .groupBy("bucket", "probe_slice", "entry_slice")
        .agg(
            F.expr("collect_list(value) FILTER (WHERE probe) AS probes"),
            F.expr("collect_list(value) FILTER (WHERE NOT probe) AS entries"),
        )
        .filter("array_max(probes) > array_min(entries)")
        .select("probes", "entries")
    )
    return map_batches(
        tiles,
        lambda batch: _verify_candidate_pairs(batch, max_distance),
        "node long, root long",
    )


def plan_search(
    fingerprints: DataFrame, max_distance: int
) -> pigeonhole.HammingSearchPlan:
    """Build a search plan by partitioning the bits and computing histograms over all fingerprints."""
    n_fingerprints = fingerprints.count()

    def count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = ((values[:, None] >> np.arange(64)) & 1).astype(float)
        return (bits.T @ bits).ravel().astype(np.int64)

    cooccurrences = _sum_count_arrays(
        fingerprints, count_bit_cooccurrences, 64 * 64
    ).reshape(64, 64)
    n_parts = pigeonhole.choose_part_count(n_fingerprints, max_distance)
    parts = pigeonhole.partition_bits(cooccurrences, n_fingerprints, n_parts)
    slices = [bits for part in parts for bits in pigeonhole.split_into_slices(part)]
    offsets = np.cumsum([0, *(1 << len(bits) for bits in slices)])

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        bins = [
            offset + pigeonhole.project_bits(values, bits)
            for offset, bits in zip(offsets, slices)
        ]
        return np.bincount(np.concatenate(bins), minlength=offsets[-1])

    counts = iter(
        np.split(
            _sum_count_arrays(fingerprints, compute_histograms, offsets[-1]),
            offsets[1:-1],
        )
    )
    distributions = [
        [
            pigeonhole.compute_distance_distributions(next(counts), max_distance)
            for _ in pigeonhole.split_into_slices(part)
        ]
        for part in parts
    ]
    return pigeonhole.HammingSearchPlan(
        max_distance, n_fingerprints, parts, distributions
    )


def _sum_count_arrays(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], n_bins: int
) -> np.ndarray:
    """Sum fixed-size count arrays, first within each partition and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        total = sum(
            (count_fn(batch[0].to_numpy()) for batch in batches),
            np.zeros(n_bins, np.int64),
        )
        yield {"cell": np.flatnonzero(total), "n": total[total > 0]}

    partial_counts = map_partitions(fingerprints, sum_partition, "cell long, n long")
    bins, sums = partial_counts.groupBy("cell").sum("n").toArrow().columns
    totals = np.zeros(n_bins, np.int64)
    totals[bins.to_numpy()] = sums.to_numpy()
    return totals


def _split_into_tiles(bucket_rows: DataFrame, tile_size: int) -> DataFrame:
    """Salt skewed buckets into slices and pair every probe slice with every entry slice."""
    skewed_buckets, n_skewed = materialize_with_count(
        bucket_rows.groupBy("bucket")
        .agg(
            F.expr(f"ceil(count_if(probe) / {tile_size}) AS probe_slices"),
            F.expr(f"ceil(count_if(NOT probe) / {tile_size}) AS entry_slices"),
        )
        .filter("probe_slices > 1 OR entry_slices > 1")
    )
    return (
        lookup_join(bucket_rows, skewed_buckets, ["bucket"], "left", n_skewed)
        .fillna(1, ["probe_slices", "entry_slices"])
        .filter("probe_slices > 0 AND entry_slices > 0")
        .selectExpr(
            "*",
            "pmod(xxhash64(value), IF(probe, probe_slices, entry_slices)) AS own",
            "explode(sequence(0, IF(probe, entry_slices, probe_slices) - 1)) AS other",
        )
        .selectExpr(
            "*",
            "IF(probe, own, other) AS probe_slice",
            "IF(probe, other, own) AS entry_slice",
        )
    )


def _verify_candidate_pairs(
    tiles: pa.RecordBatch, max_distance: int
) -> Iterator[ColumnBatch]:
    """Compare each probe with its tile's entries and yield a spanning forest of matching pairs."""
    (probes, n_probes), (entries, n_entries) = flatten_lists(
        tiles["probes"]
    ), flatten_lists(tiles["entries"])
    entry_starts = np.repeat(np.cumsum(n_entries) - n_entries, n_probes)
    entry_counts = np.repeat(n_entries, n_probes)
    batch_boundaries = (
        np.flatnonzero(np.diff(np.cumsum(entry_counts) // _PAIRS_PER_BATCH)) + 1
    )
    nodes = roots = np.empty(0, np.int64)
    for values, starts, counts in zip(
        *(
            np.split(array, batch_boundaries)
            for array in (probes, entry_starts, entry_counts)
        )
    ):
        left = values.repeat(counts)
        right = entries[starts.repeat(counts) + concat_ranges(counts)]
        is_match = (
            np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        ) & (left != right)
        nodes, roots = _build_spanning_forest(
            np.append(nodes, left[is_match]), np.append(roots, right[is_match])
        )
    yield {"node": nodes, "root": roots}


def _build_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        edges = parents[edges]
    has_parent = parents != np.arange(len(nodes))
    return nodes[has_parent], nodes[parents[has_parent]]
