"""Assemble individual WARC records into one nested row per capture.

Each capture has a primary record: a response, revisit or resource. Auxiliary records (requests and
metadata) are assigned to it through ``WARC-Concurrent-To`` links, which are treated as undirected
and transitive and may cross files. A record linked to several captures is assigned to the one with
the fewest hops, with ties broken by the smallest ID.

An auxiliary record with no linked capture gets its own row with a null response. Records are
deduplicated by ID, or by content hash if they have no ID. Other record types, such as ``warcinfo``,
are ignored. Empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import materialize_with_count, materialize

_IS_PRIMARY_RECORD = "record_type IN ('response', 'revisit', 'resource')"
_IS_AUXILIARY_RECORD = "record_type IN ('request', 'metadata')"
_CONTENT_HASH_SQL = (
    "md5(to_json(struct(record_type, target_uri, date, start_line, payload_digest)))"
)
_RESPONSE_STRUCT_SQL = """struct(
    record_type, refers_to, start_line, fields, payload, payload_bytes, payload_digest, file
) AS response"""


def assemble_captures(records: DataFrame) -> DataFrame:
    """Group the output of ``warc.read_records`` into one row per capture.

    Returns ``capture_id``, ``target_uri``, ``date``, ``response``, ``requests``, ``metadata`` and
    ``intact``. Links are resolved using IDs alone, so payloads are shuffled only once.
    """
    records = materialize(
        records.filter(f"{_IS_PRIMARY_RECORD} OR {_IS_AUXILIARY_RECORD}").withColumn(
            "record_id", F.expr(f"coalesce(record_id, {_CONTENT_HASH_SQL})")
        )
    )
    auxiliary_by_capture = (
        records.filter(_IS_AUXILIARY_RECORD)
        .select(
            "record_id",
            "record_type",
            "target_uri",
            "date",
            "start_line",
            "fields",
            "intact",
        )
        .dropDuplicates(["record_id"])
        .join(_propagate_capture_ids(records), "record_id", "left")
        .groupBy(F.coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            F.expr(
                f"{_collect_records_sql('request', 'record_id, start_line, fields')} AS requests"
            ),
            F.expr(
                f"{_collect_records_sql('metadata', 'record_id, fields')} AS metadata"
            ),
            F.expr(
                "struct(min(target_uri) uri, min(date) date, every(intact) intact) AS others"
            ),
        )
    )
    primary_records = (
        records.filter(_IS_PRIMARY_RECORD)
        .selectExpr(
            "record_id AS capture_id",
            "target_uri",
            "date",
            _RESPONSE_STRUCT_SQL,
            "intact",
        )
        .dropDuplicates(["capture_id"])
    )
    return primary_records.join(auxiliary_by_capture, "capture_id", "full").selectExpr(
        "capture_id",
        "coalesce(target_uri, others.uri) AS target_uri",
        "try_to_timestamp(coalesce(date, others.date)) AS date",
        "response",
        "coalesce(requests, array()) AS requests",
        "coalesce(metadata, array()) AS metadata",
        "coalesce(intact, true) AND coalesce(others.intact, true) AS intact",
    )


def with_originals(captures: DataFrame) -> DataFrame:
    """Add ``original``: the ``response`` and ``metadata`` of the capture that a revisit refers to.

    The column is null for other captures and for revisits whose original is not in ``captures``.
    """
    captures = materialize(captures)
    revisits = captures.filter("response.refers_to IS NOT NULL").selectExpr(
        "*", "response.refers_to AS original_id"
    )
    original_ids, n_original_ids = materialize_with_count(
        revisits.select("original_id").distinct()
    )
    originals = lookup_join(
        captures.selectExpr(
            "capture_id AS original_id", "struct(response, metadata) AS original"
        ),
        original_ids,
        ["original_id"],
        "left_semi",
        n_original_ids,
    )
    resolved = lookup_join(revisits, originals, ["original_id"], "left").drop(
        "original_id"
    )
    return resolved.unionByName(captures.filter("response.refers_to IS NULL"), True)


def _collect_records_sql(record_type: str, columns: str) -> str:
    collect_sql = (
        f"collect_list(struct({columns})) FILTER (WHERE record_type = '{record_type}')"
    )
    return f"array_sort({collect_sql}, (a, b) -> IF(a.record_id < b.record_id, -1, 1))"


def _propagate_capture_ids(records: DataFrame) -> DataFrame:
    """Map each linked ``record_id`` to a ``capture_id`` by BFS from the primary records."""
    directed_edges = records.selectExpr("record_id", "explode(concurrent_to) AS other")
    edges = directed_edges.union(directed_edges.select("other", "record_id"))
    auxiliary_ids = records.filter(_IS_AUXILIARY_RECORD).select("record_id")
    edges = materialize(
        lookup_join(edges, auxiliary_ids.distinct(), ["record_id"], "left_semi")
    )
    frontier = (
        records.filter(_IS_PRIMARY_RECORD)
        .selectExpr("record_id", "record_id AS capture_id")
        .distinct()
    )
    assignments = frontier.limit(0)
    while not edges.isEmpty():
        frontier = materialize(
            lookup_join(
                edges, frontier.withColumnRenamed("record_id", "other"), ["other"]
            )
            .groupBy("record_id")
            .agg(F.expr("min(capture_id) AS capture_id"))
        )
        if frontier.isEmpty():
            break
        assignments = assignments.union(frontier)
        edges = materialize(edges.join(frontier, "record_id", "left_anti"))
    return assignments
