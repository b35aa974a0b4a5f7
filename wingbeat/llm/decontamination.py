"""Detect benchmark contamination in documents with SimHash, using only Spark SQL.

Texts are tokenized into case-insensitive alphanumeric words and split into overlapping shingles.
Shingles are IDF-weighted across items, so a common instruction contributes little.

1. For each item length, slide a window of that length over each document, one word at a time.
2. Compute a weighted 64-bit SimHash per window. Its features are the shingles that occur in items
   of that length; others would only add noise, and dropping them avoids shuffling the corpus.
   Windows with too few features to reach the threshold are skipped.
3. Split the fingerprint into blocks. Two fingerprints within the Hamming radius are within
   ``radius // n_blocks`` in some block, so a join on blocks finds every such item (Norouzi et al.,
   "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
4. Verify each candidate by the weighted Jaccard similarity of all window and item shingles.

A document shorter than an item forms a single window, and long documents are never truncated.
Documents and items that are null, empty or shorter than a shingle never match. Items with the same
words are deduplicated to their smallest ``item_id``, and duplicate documents also count once. Null
IDs are reported as null. Empty input produces no matches. Extra columns are ignored regardless of
name.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.llm.rows import (
    IDENTITY_COLUMNS,
    build_identity_columns,
    exclude_by_identity,
)
from wingbeat.operators.skew import lookup_join, repartition_across_cores
from wingbeat.workspace import materialize_with_count, materialize

# Weight of a shingle that occurs in at most one item. Integer weights keep all sums exact.
FULL_WEIGHT = 64
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Caps the filter at 64 MB, for a false positive rate of 1 in 500 at ten million benchmark shingles.
_MAX_BLOOM_FILTER_BITS = 22
_DOCUMENT_KEY_COLUMNS = ["doc_id", *IDENTITY_COLUMNS]
_TOTAL_WEIGHT_SQL = "aggregate({}, 0L, (total, feature) -> total + feature.weight)"
_SIMHASH_SQL = """
    aggregate(sequence(0, 63), 0L, (bits, place) -> bits | shiftleft(bigint(
        aggregate({}, 0L, (votes, f) -> votes + f.weight * (2 * getbit(f.shingle, place) - 1)) > 0
    ), place))"""
# Weight of the multiset symmetric difference: sort by shingle and sum each run's absolute net weight.
_UNSHARED_WEIGHT_SQL = """
    aggregate(
        sort_array(concat(
            transform(features, f -> struct(f.shingle AS shingle, f.weight AS weight)),
            transform(item_features, f -> struct(f.shingle AS shingle, -f.weight AS weight)))),
        struct(0L AS shingle, 0L AS net, 0L AS earlier),
        (run, f) -> IF(
            f.shingle = run.shingle,
            struct(f.shingle AS shingle, run.net + f.weight AS net, run.earlier AS earlier),
            struct(f.shingle AS shingle, f.weight AS net, run.earlier + abs(run.net) AS earlier)),
        run -> run.earlier + abs(run.net))"""


@dataclass(frozen=True)
class Matching:
    """Match criteria: Hamming distance at most ``radius`` and similarity at least ``threshold``.

    A window exactly at the default threshold differs from its item by 7 bits on average, so the
    default radius leaves a margin of three standard deviations. ``n_blocks`` only affects speed.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 14
    n_blocks: int = 5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be in (0, 1]"
            )
        if self.radius < 0 or not 2 <= self.n_blocks <= 64:
            raise ValueError(
                "the radius must not be negative, and there must be 2 to 64 blocks"
            )

    def block_bits(self) -> list[range]:
        """Return the bit positions of each block."""
        boundaries = [64 * block // self.n_blocks for block in range(self.n_blocks + 1)]
        return [range(low, high) for low, high in zip(boundaries, boundaries[1:])]

    def blocks_sql(self, fingerprint: str) -> str:
        """Return SQL that splits a fingerprint into an array of block values."""
        values = [
            f"shiftrightunsigned({fingerprint}, {bits.start}) & {2 ** len(bits) - 1}"
            for bits in self.block_bits()
        ]
        return f"array({', '.join(values)})"

    def flips(self) -> list[list[int]]:
        """Return, for each block, all XOR masks with at most ``radius // n_blocks`` bits set."""
        return [
            [
                sum(1 << bit for bit in flipped)
                for n_flipped in range(self.radius // self.n_blocks + 1)
                for flipped in combinations(range(len(bits)), n_flipped)
            ]
            for bits in self.block_bits()
        ]


def find_contamination(
    docs_df: DataFrame, benchmark_df: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    Each row has ``doc_id``, ``item_id``, and the ``similarity``, Hamming ``distance``, zero-based
    ``first_word`` and ``n_words`` of the most similar window. Ties go to the earliest window.
    """
    best_match = F.min(
        F.struct(
            -F.col("similarity"), "first_word", "n_words", "distance", "similarity"
        )
    )
    return (
        _find_matches(docs_df, benchmark_df, config)
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "item_id")
        .agg(best_match.alias("best"))
        .select(
            "doc_id",
            "item_id",
            "best.similarity",
            "best.distance",
            "best.first_word",
            "best.n_words",
        )
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Drop documents that contain any item from ``benchmark_df``."""
    return exclude_by_identity(docs_df, _find_matches(docs_df, benchmark_df, config))


def _find_matches(
    docs_df: DataFrame, benchmark_df: DataFrame, config: Matching
) -> DataFrame:
    """Return all matching (window, item) pairs."""
    item_shingles_df, n_shingles, n_items = _build_weighted_shingles(
        benchmark_df, config
    )
    items_df = materialize(
        item_shingles_df.groupBy("item", "item_id", "size")
        .agg(F.expr("collect_list(struct(shingle, weight)) AS item_features"))
        .withColumn("item_print", F.expr(_SIMHASH_SQL.format("item_features")))
    )
    shingles_df = _explode_shingles(
        docs_df.select("doc_id", *build_identity_columns(), "text"), config
    )
    features_df = lookup_join(
        materialize(
            _with_overlap_bound(
                _apply_bloom_filter(shingles_df, item_shingles_df, n_shingles),
                items_df,
                config,
            )
        ),
        item_shingles_df.select("shingle", "size", "weight").distinct(),
        ["shingle"],
        n_lookup=n_shingles,
    ).filter(f"most_together / least(size, n_shingles) >= {config.threshold}D")
    windows_df = materialize(_build_candidate_windows(features_df, config))
    candidates_df = _join_within_radius(
        _fingerprint_windows(windows_df), items_df, n_items, config
    )
    item_features_df = items_df.select("item", "item_id", "item_features")
    matches_df, n_matches = materialize_with_count(
        _filter_by_weighted_jaccard(
            lookup_join(candidates_df, item_features_df, ["item"], n_lookup=n_shingles),
            config,
        )
    )
    return lookup_join(
        windows_df.drop("features"), matches_df, ["content"], n_lookup=n_matches
    )


def _explode_shingles(texts_df: DataFrame, config: Matching) -> DataFrame:
    """Explode ``text`` into rows of hashed ``shingle``, ``position`` and ``n_shingles``."""
    passthrough_cols = [name for name in texts_df.columns if name != "text"]
    words_sql = ", ".join(f"words[position + {i}]" for i in range(config.shingle_words))
    # Wrapping the expression in a generator stops the optimizer re-evaluating it for the filter.
    words = F.explode(
        F.array(F.regexp_extract_all(F.upper("text"), F.lit(_WORD_PATTERN), 0))
    )
    return (
        texts_df.select(*passthrough_cols, words.alias("words"))
        .withColumn("n_shingles", F.size("words") - (config.shingle_words - 1))
        .filter("n_shingles > 0")
        .selectExpr("*", "explode(sequence(0, n_shingles - 1)) AS position")
        .selectExpr(
            *passthrough_cols,
            "n_shingles",
            "position",
            f"xxhash64({words_sql}) AS shingle",
        )
    )


def _apply_bloom_filter(
    shingles_df: DataFrame, known_df: DataFrame, n_known: int
) -> DataFrame:
    """Drop most shingles that are absent from ``known_df``, using a Bloom filter.

    The filter is broadcast regardless of benchmark size, to avoid shuffling the corpus.
    """
    n_cells = 1 << min(n_known.bit_length(), _MAX_BLOOM_FILTER_BITS)
    cell = F.expr(f"shiftright(shingle, 18) & {n_cells - 1} AS cell")
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {n}) & 63))" for n in (0, 6, 12)
    )
    bloom_filter_df = known_df.groupBy(cell).agg(
        F.expr(f"bit_or({mask_sql}) AS known_bits")
    )
    joined_df = shingles_df.select("*", cell).join(F.broadcast(bloom_filter_df), "cell")
    return joined_df.filter(f"(({mask_sql}) & ~known_bits) = 0").select(
        shingles_df.columns
    )


def _with_overlap_bound(
    shingles_df: DataFrame, items_df: DataFrame, config: Matching
) -> DataFrame:
    """Add ``most_together``, an upper bound on the nearby shingles in any one matching window.

    Common phrases occur in most documents and in items of every length, but only sparsely. Shingles
    too sparse to match even the shortest item are pruned before the join with item lengths.
    """
    min_size, max_size = (
        size or 1 for size in items_df.selectExpr("min(size)", "max(size)").first()
    )
    # Regions overlap by the longest item's length, so every window is fully contained in a region.
    regions_sql = f"sequence((position - {max_size}) DIV {8 * max_size}, position DIV {8 * max_size})"
    # A window with at least n hits has n consecutive hits with under twice their share of its gaps.
    gaps_sql = "seen[i + n - 1].position - seen[i].position + 1 - n"
    max_gaps_sql = f"2 * n * {1 / config.threshold - 1}D"
    has_dense_run_sql = f"n <= size(seen) AND exists(sequence(0, size(seen) - n), i -> {gaps_sql} <= {max_gaps_sql})"
    doublings_sql = "sequence(1, length(bin(size(seen))))"
    exclusive_bound_sql = (
        f"aggregate({doublings_sql}, 1, (n, step) -> IF({has_dense_run_sql}, 2 * n, n))"
    )
    return (
        shingles_df.selectExpr("*", f"explode({regions_sql}) AS region")
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "n_shingles", "region")
        .agg(F.expr("sort_array(collect_set(struct(position, shingle))) AS seen"))
        .withColumn("most_together", F.expr(f"{exclusive_bound_sql} - 1"))
        .filter(f"most_together / least({min_size}, n_shingles) >= {config.threshold}D")
        .selectExpr(
            *_DOCUMENT_KEY_COLUMNS, "n_shingles", "most_together", "inline(seen)"
        )
    )


def _build_weighted_shingles(
    benchmark_df: DataFrame, config: Matching
) -> tuple[DataFrame, int, int]:
    """Return the IDF-weighted shingles of distinct items, their row count and the item count."""
    normalized_text = F.array_join(
        F.regexp_extract_all(F.upper("text"), F.lit(_WORD_PATTERN), 0), " "
    )
    items_df, n_items = materialize_with_count(
        benchmark_df.groupBy(normalized_text.alias("text"))
        .agg(F.expr("min(item_id) AS item_id"))
        .filter(f"text != '' AND size(split(text, ' ')) >= {config.shingle_words}")
        .withColumn("item", F.md5("text"))
    )
    shingles_df, n_shingles = materialize_with_count(
        _explode_shingles(items_df, config).selectExpr(
            "item", "item_id", "n_shingles AS size", "shingle"
        )
    )
    idf_sql = f"ln(1 + {n_items} / count(DISTINCT item)) / ln(1 + {max(n_items, 1)})"
    weights_df = shingles_df.groupBy("shingle").agg(
        F.expr(f"bigint(round({FULL_WEIGHT} * {idf_sql})) AS weight")
    )
    weighted_df = lookup_join(shingles_df, weights_df, ["shingle"], n_lookup=n_shingles)
    return materialize(weighted_df), n_shingles, n_items


def _build_candidate_windows(features_df: DataFrame, config: Matching) -> DataFrame:
    """Build windows that could reach the threshold, with ``features`` and their hash, ``content``.

    Windows are grouped into buckets of ``size`` start positions, each covering twice that many
    shingles. Group size is therefore bounded by the item length, regardless of document length.

    A window's other shingles occur in no item of this size, so similarity is at most the features'
    share of the total weight. No feature outweighs those shingles, so it is also at most the
    features' share of the shingle count.
    """
    buckets_df = (
        features_df.selectExpr(
            "*",
            "explode(sequence(greatest(position DIV size - 1, 0), position DIV size)) AS part",
        )
        .withColumns(
            {"low": F.expr("int(part * size)"), "width": F.least("size", "n_shingles")}
        )
        .filter("low <= n_shingles - width")
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "n_shingles", "size", "width", "low")
        .agg(
            F.expr("sort_array(collect_set(struct(position, shingle, weight))) AS seen")
        )
        .filter(f"size(seen) / width >= {config.threshold}D")
    )
    features_sql = "filter(seen, f -> f.position >= first_word AND f.position < first_word + width)"
    hash_exprs = [f"xxhash64({seed}, size, width, features.shingle)" for seed in (0, 1)]
    return (
        buckets_df.selectExpr(
            "*",
            "explode(sequence(low, least(low + size - 1, n_shingles - width))) AS first_word",
        )
        .selectExpr(
            *_DOCUMENT_KEY_COLUMNS,
            "size",
            "width",
            "first_word",
            f"explode(array({features_sql})) features",
        )
        .filter(f"size(features) / width >= {config.threshold}D")
        .withColumn(
            "features", F.transform("features", lambda f: f.dropFields("position"))
        )
        .withColumn("content", F.struct(*map(F.expr, hash_exprs)))
    )


def _fingerprint_windows(windows_df: DataFrame) -> DataFrame:
    """Deduplicate windows across documents by ``content`` and add their SimHash ``fingerprint``."""
    distinct_df = windows_df.select("content", "size", "width", "features").distinct()
    return repartition_across_cores(distinct_df, "content").selectExpr(
        "*",
        f"(width - size(features)) * {FULL_WEIGHT}L AS foreign_weight",
        f"explode(array({_SIMHASH_SQL.format('features')})) AS fingerprint",
    )


def _join_within_radius(
    windows_df: DataFrame, items_df: DataFrame, n_items: int, config: Matching
) -> DataFrame:
    """Join windows to all items of the same size whose fingerprints are within the Hamming radius.

    Items are indexed under every block value within the per-block radius of their own. Each pair is
    kept only at its first matching block, which deduplicates pairs without a shuffle.
    """
    flip_masks = config.flips()
    masks_sql = ", ".join(
        f"array({', '.join(f'{mask}L' for mask in block)})" for block in flip_masks
    )
    index_df = (
        items_df.selectExpr(
            "*", f"posexplode({config.blocks_sql('item_print')}) AS (block, own)"
        )
        .selectExpr("*", f"explode(array({masks_sql})[block]) AS flip")
        .selectExpr("size", "block", "own ^ flip AS value", "item", "item_print")
    )
    probes_df = windows_df.selectExpr(
        "*", f"posexplode({config.blocks_sql('fingerprint')}) AS (block, value)"
    )
    n_entries = n_items * sum(map(len, flip_masks))
    block_diffs_sql = config.blocks_sql("fingerprint ^ item_print")
    block_matches_sql = f"transform({block_diffs_sql}, d -> bit_count(d) <= {config.radius // config.n_blocks})"
    return (
        lookup_join(probes_df, index_df, ["size", "block", "value"], n_lookup=n_entries)
        .withColumn("distance", F.expr("bit_count(fingerprint ^ item_print)"))
        .filter(
            f"distance <= {config.radius} AND array_position({block_matches_sql}, true) = block + 1"
        )
    )


def _filter_by_weighted_jaccard(
    candidates_df: DataFrame, config: Matching
) -> DataFrame:
    """Keep candidate pairs whose weighted Jaccard similarity meets the threshold."""
    total_weight_sql = " + ".join(
        map(_TOTAL_WEIGHT_SQL.format, ["features", "item_features"])
    )
    sums_sql = f"struct({total_weight_sql} + foreign_weight, {_UNSHARED_WEIGHT_SQL} + foreign_weight)"
    return (
        candidates_df.selectExpr("*", f"inline(array({sums_sql})) AS (total, unshared)")
        .selectExpr(
            "content",
            "item_id",
            "(total - unshared) / (total + unshared) AS similarity",
            "distance",
            f"width + {config.shingle_words - 1} AS n_words",
        )
        .filter(f"similarity >= {config.threshold}D")
    )
