"""Exact top-k song similarity by listener overlap, using prefix filtering.

Most song pairs share only one listener, so pairs are counted and filtered in the same task: each
listener emits one array of more popular songs for each of their songs, and the task that owns that
song explodes and counts its arrays.

Enumerating all pairs has quadratic cost for *heavy* (``avid``) listeners, who have played much of
the catalogue. Each song's heavy listeners are therefore ranked, with the heaviest at ``depth`` 1.
Two songs that reach the required overlap of ``need`` listeners must share either a regular listener
or a heavy one at ``depth >= need``. Only those listeners generate candidate pairs. The skipped,
heavier listeners are looked up during verification, so the counts remain exact.

``need`` is derived from a song's *threshold* (``bar``), a similarity that ``k`` other songs are
known to reach. Songs with the same listener prefix share at least that many listeners, so
thresholds can be computed without generating pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wingbeat.operators.genres import aggregate_listener_songs
from wingbeat.operators.ordering import SortedRows, top_k_per_group
from wingbeat.operators.skew import (
    broadcast_if_small,
    lookup_join,
    repartition_by_size,
    skew_join,
)
from wingbeat.workspace import materialize_with_count, materialize

# Up to this many songs, enumerating a listener's pairs is cheaper than a verification lookup.
_HEAVY_LISTENER_THRESHOLD = 384
# A listener's songs, least popular first, are split into pages that grow by a factor of four.
_PAGE_SCALE = 64
# Partition sizing weight: unlike a streamed row, a counted pair stays in memory for the whole task.
_ROWS_PER_PAIR = 4
_PAIR_JOIN_KEYS = ["depth", "listener", "more_avid"]
_NO_THRESHOLD = "struct(0L AS shared, 1L AS sizes, -1L AS code)"
# The ``song`` key is packed as audience size * this + ``code``, where ``code`` preserves id order.
_SONG_CODE_RANGE = 1 << 32


def find_song_neighbours(
    plays: DataFrame,
    k: int = 10,
    min_shared: int = 2,
    heavy_cutoff: int = _HEAVY_LISTENER_THRESHOLD,
) -> DataFrame:
    """Find each song's ``k`` nearest neighbours by Jaccard similarity of their listeners.

    Neighbours share at least ``min_shared`` listeners. Ties are broken by ascending ``song_id``.
    Listeners with more than ``heavy_cutoff`` songs count as heavy; this only affects performance.
    """
    index = AudienceIndex(plays, k, min_shared, heavy_cutoff)
    code_sql = _song_code_sql("song")
    other_code_sql = _song_code_sql("other")
    overlaps = index.overlaps().selectExpr(
        f"stack(2, {code_sql}, {other_code_sql}, {other_code_sql}, {code_sql}) AS (code, other_code)",
        "n_shared",
        f"n_shared / ({_audience_size_sql('song')} + {_audience_size_sql('other')} - n_shared) AS jaccard",
    )
    similarity_order = [F.desc("jaccard"), "other_code"]
    neighbours = materialize(top_k_per_group(overlaps, ["code"], similarity_order, k))
    song_ids = index.songs.selectExpr(f"{code_sql} AS code", "song_id")
    other_song_ids = song_ids.toDF("other_code", "other_song_id")
    return (
        lookup_join(neighbours, other_song_ids, ["other_code"], n_lookup=index.n_songs)
        .join(broadcast_if_small(song_ids, index.n_songs), "code")
        .select("song_id", "place", "other_song_id", "n_shared", "jaccard")
    )


class AudienceIndex:
    """Index of listeners by song, with a similarity threshold for each song.

    A song's ``mask`` is a hashed bitmask of its heavy listeners. Songs with disjoint masks have no
    heavy listeners in common.
    """

    def __init__(
        self,
        plays: DataFrame,
        k: int,
        min_shared: int,
        heavy_cutoff: int = _HEAVY_LISTENER_THRESHOLD,
    ) -> None:
        self._min_shared = min_shared
        is_heavy = F.col("n_heard") > heavy_cutoff
        listener_songs = materialize(
            aggregate_listener_songs(plays).select("listener", "n_heard", "song_id")
        )
        self.songs, self.n_songs = materialize_with_count(
            _index_songs(listener_songs, is_heavy, min_shared)
        )
        self._ordinary = listener_songs.filter(~is_heavy & F.expr("n_heard > 1"))

        heavy_listener_songs = lookup_join(
            listener_songs.filter(is_heavy),
            self.songs,
            ["song_id"],
            n_lookup=self.n_songs,
        )
        entries = (
            SortedRows(heavy_listener_songs.drop("song_id"), ["listener"], ["song"])
            .numbered()
            .withColumn("page", F.expr(f"int(log(4, 1 + place / {_PAGE_SCALE}))"))
            .drop("place")
        )
        sorted_entries = SortedRows(entries, ["song"], [F.desc("n_heard"), "listener"])
        self._n_entries = sorted_entries.n_rows
        # Fingerprint each listener prefix with a running sum of hashes.
        totals = {
            "depth": F.lit(1),
            "more_avid": F.xxhash64("listener").cast("decimal(20)"),
        }
        self._entries = materialize(
            sorted_entries.with_running_totals(totals).withColumn(
                "depth", F.col("depth") + 1
            )
        )
        self._bars, self._n_bars = materialize_with_count(self._find_bars(k))

    def candidates(self) -> DataFrame:
        """Generate a song pair, less popular song first, for each shared listener not skipped.

        If ``in_doubt`` is false on any row, that pair shares no skipped listener and needs no
        verification. The result is partitioned by ``song``.
        """
        probes = self._probes()
        n_regular_pairs = (
            self._ordinary.agg(F.expr("sum(n_heard - 1) DIV 2")).first()[0] or 0
        )
        n_probed_pairs = probes.agg(F.sum("page_size")).first()[0] or 0
        candidate_lists = self._ordinary_lists().unionByName(self._avid_lists(probes))
        return (
            repartition_by_size(
                candidate_lists,
                "song",
                n_rows=_ROWS_PER_PAIR * (n_regular_pairs + n_probed_pairs),
            )
            .selectExpr("song", "explode_outer(others) AS other")
            .selectExpr("song", "abs(other) AS other", "other < 0 AS in_doubt")
        )

    def overlaps(self) -> DataFrame:
        """Return one row per pair that meets either song's threshold, with its exact ``n_shared``.

        Pairs below both thresholds are pruned only when that avoids a listener lookup.
        """
        pair_keys = ["song", "other"]
        pair_counts = materialize(
            self.candidates()
            .groupBy(*pair_keys)
            .agg(F.expr("count(*) AS n_shared"), F.expr("every(in_doubt) AS in_doubt"))
            .filter(f"in_doubt OR n_shared >= {self._min_shared:d}")
        )
        unverified = self._with_bar(
            pair_counts.filter("in_doubt"), "other", "other_bar"
        )
        unverified = self._with_bar(unverified, "song", "bar").selectExpr(
            "*", f"{_pair_order_sql()} in_turn"
        )
        size_filter_sql = f"{_audience_size_sql('least(song, other)')} >= need"
        depths_sql = f"IF({size_filter_sql}, sequence(1L, greatest(need - 1, 1)), NULL)"
        skipped_depths = (
            unverified.selectExpr(
                "IF(in_turn, song, other) AS song",
                "IF(in_turn, other, song) AS other",
                "IF(in_turn, bar, other_bar) AS bar",
                "n_shared",
            )
            .select(*pair_keys, "n_shared", self._need().alias("need"))
            .selectExpr("*", f"explode({depths_sql}) AS depth")
        )
        listeners_by_depth = self._entries.select("song", "depth", "listener")
        other_listeners = self._entries.selectExpr(
            "song AS other", "listener", "true AS is_shared"
        )
        other_listeners = broadcast_if_small(other_listeners, self._n_entries)
        skipped_listeners = lookup_join(
            skipped_depths,
            listeners_by_depth,
            ["song", "depth"],
            n_lookup=self._n_entries,
        )
        # Keep the confirmed shared listeners, and one row for pairs that already meet ``need``.
        verified = (
            skipped_listeners.join(other_listeners, ["other", "listener"], "left")
            .withColumn("is_shared", F.expr("is_shared AND depth < need"))
            .filter("is_shared OR (depth = 1 AND n_shared >= need)")
        )
        return (
            verified.groupBy(*pair_keys, "need")
            .agg(F.expr("max(n_shared) + count_if(is_shared) AS n_shared"))
            .filter("n_shared >= need")
            .drop("need")
            .unionByName(pair_counts.filter("NOT in_doubt").drop("in_doubt"))
        )

    def _ordinary_lists(self) -> DataFrame:
        """For each song of a regular listener, collect their more popular songs into ``others``.

        Song keys are negated when the pair may need verification.
        """
        listener_songs = lookup_join(
            self._ordinary.drop("n_heard"),
            self.songs,
            ["song_id"],
            n_lookup=self.n_songs,
        )
        later_songs_sql = "slice(songs, n + 2, size(songs))"
        signed_key_sql = (
            "other -> IF((own.mask & other.mask) = 0, other.song, -other.song)"
        )
        return (
            repartition_by_size(
                listener_songs.select("listener", "song", "mask"), "listener"
            )
            .groupBy("listener")
            .agg(F.expr("sort_array(collect_list((song, mask))) AS songs"))
            .selectExpr(
                "songs", "posexplode(slice(songs, 1, size(songs) - 1)) AS (n, own)"
            )
            .selectExpr(
                "own.song", f"transform({later_songs_sql}, {signed_key_sql}) AS others"
            )
        )

    def _probes(self) -> DataFrame:
        """Return one probe row per heavy listener, song and page that may contain a match."""
        page_stats = self._entries.groupBy("listener", "page").agg(
            F.expr("min(song) AS other"), F.expr("count(*) AS page_size")
        )
        head_masks = (
            self._entries.filter(f"depth < {self._min_shared:d}")
            .groupBy("song")
            .agg(F.bit_or(_listener_bitmask()).alias("head_mask"))
        )
        eligible = self._entries.filter(f"depth >= {self._min_shared:d}")
        eligible = self._with_bar(
            eligible.select("song", "listener", "depth"), "song", "bar"
        )
        eligible = lookup_join(
            eligible, head_masks, ["song"], "left", self._n_entries
        ).fillna(0, ["head_mask"])
        # A page's first song has its lowest required overlap, so it can be used to prune the page.
        probes = lookup_join(
            eligible, page_stats, ["listener"], n_lookup=self._n_entries
        )
        return materialize(probes.filter(F.col("depth") >= self._need()).drop("other"))

    def _avid_lists(self, probes: DataFrame) -> DataFrame:
        """Build lists like ``_ordinary_lists`` for heavy listeners shared at ``depth >= need``."""
        page_keys = ["listener", "page"]
        other_songs = self._entries.selectExpr(
            *page_keys, "song AS other", "mask AS other_mask"
        )
        sign_sql = (
            f"IF(need = {self._min_shared:d} AND (head_mask & other_mask) = 0, 1, -1)"
        )
        return (
            skew_join(
                probes, self._with_bar(other_songs, "other", "other_bar"), page_keys
            )
            .withColumn("need", self._need())
            .filter(_pair_order_sql())
            .filter(f"least(depth, {_audience_size_sql('other')}) >= need")
            .selectExpr(
                "least(song, other) AS song",
                f"array({sign_sql} * greatest(song, other)) AS others",
            )
        )

    def _with_bar(self, df: DataFrame, song_col: str, threshold_col: str) -> DataFrame:
        """Add the similarity threshold of the song in ``song_col`` as ``threshold_col``."""
        joined = lookup_join(
            df,
            self._bars.toDF(song_col, threshold_col),
            [song_col],
            "left",
            self._n_bars,
        )
        return joined.withColumn(
            threshold_col, F.expr(f"coalesce({threshold_col}, {_NO_THRESHOLD})")
        )

    def _need(self) -> Column:
        """Return how many listeners ``song`` must share with ``other`` to meet its threshold."""
        tie_break_sql = f"int(least({_song_code_sql('song')}, {_song_code_sql('other')}) <= bar.code)"
        audience_sum_sql = (
            f"({_audience_size_sql('song')} + {_audience_size_sql('other')})"
        )
        min_overlap_sql = (
            f"(bar.shared * {audience_sum_sql} - {tie_break_sql}) DIV bar.sizes + 1"
        )
        return F.expr(f"greatest({min_overlap_sql}, {self._min_shared:d})")

    def _find_bars(self, k: int) -> DataFrame:
        """Compute song thresholds as an overlap (``shared``) and summed audiences (``sizes``).

        Among songs with the same listener prefix, the least popular give the highest similarity
        bound. The first ``k + 1`` are taken, since one may be the song itself, and the threshold's
        ``code`` comes from the last of them.
        """
        eligible = self._entries.filter(f"depth >= {self._min_shared:d}")
        boundary_songs, n_boundary_songs = materialize_with_count(
            top_k_per_group(eligible, _PAIR_JOIN_KEYS, ["song"], k + 1)
            .filter(f"place = {k + 1:d}")
            .selectExpr(*_PAIR_JOIN_KEYS, "song AS other")
        )
        sizes_sql = (
            f"{_audience_size_sql('song')} + {_audience_size_sql('other')} AS sizes"
        )
        return (
            lookup_join(
                eligible, boundary_songs, _PAIR_JOIN_KEYS, n_lookup=n_boundary_songs
            )
            .selectExpr(
                "song",
                f"struct(depth AS shared, {sizes_sql}, {_song_code_sql('other')} AS code) bar",
            )
            .groupBy("song")
            .agg(
                F.expr(f"max_by(bar, struct({_threshold_sort_keys_sql('bar')})) AS bar")
            )
        )


def _index_songs(
    listener_songs: DataFrame, is_heavy: Column, min_shared: int
) -> DataFrame:
    """Assign a packed ``song`` key and a ``mask`` to songs with at least ``min_shared`` listeners."""
    songs = (
        listener_songs.groupBy("song_id")
        .agg(
            F.expr("count(*) AS audience"),
            F.bit_or(F.when(is_heavy, _listener_bitmask())).alias("mask"),
        )
        .filter(f"audience >= {min_shared:d}")
    )
    return (
        SortedRows(songs, [], ["song_id"])
        .numbered("code")
        .selectExpr(
            "song_id",
            f"audience * {_SONG_CODE_RANGE} + code AS song",
            "coalesce(mask, 0) AS mask",
        )
    )


def _listener_bitmask() -> Column:
    return F.expr("shiftleft(1L, pmod(hash(listener), 64))")


def _audience_size_sql(song_sql: str) -> str:
    return f"({song_sql} DIV {_SONG_CODE_RANGE})"


def _song_code_sql(song_sql: str) -> str:
    return f"({song_sql} % {_SONG_CODE_RANGE})"


def _threshold_sort_keys_sql(threshold_col: str) -> str:
    return f"{threshold_col}.shared / {threshold_col}.sizes AS height, -{threshold_col}.code AS strictness"


def _pair_order_sql() -> str:
    """Return a predicate that puts the song with the lower threshold first.

    That song generates the pair, since its required overlap is low enough to cover both songs.
    """
    return f"struct({_threshold_sort_keys_sql('bar')}, song) < struct({_threshold_sort_keys_sql('other_bar')}, other AS song)"
