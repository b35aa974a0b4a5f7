"""The keyed flight table: every field of a record, as text, under the record's row key.

Cells ``c0`` to ``c54`` are Parquet columns of their own, so a scan reads only those it needs and
its conditions reach the files. The cells of an overlong line follow in the array ``more_cells``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wingbeat.functions.flights import KEY_FIELDS, row_key
from wingbeat.sources.schemas import FLIGHT_FULL_WIDTH, FLIGHT_POSITION_OF
from wingbeat.sources.versioned import VersionedTable

_KEY_POSITIONS = [FLIGHT_POSITION_OF[name] for name in KEY_FIELDS]
_YEAR_POSITION = FLIGHT_POSITION_OF["flight_year"]
_CELL_COLUMNS = [f"c{position}" for position in range(FLIGHT_FULL_WIDTH)]
# The partition of the one row that counts the lines without a key, in the same pass as the load.
_NULL_KEY_PARTITION = -1


def _year_partition(year_text: Column) -> Column:
    """The partition for a year cell. Text that is no plausible year shares partition 0."""
    return F.when(
        year_text.rlike(r"\A(19|20)[0-9]{2}\z"), year_text.try_cast("int")
    ).otherwise(0)


def get_cell(position: int) -> Column:
    """A stored row's text at a position counted from 0; null if its line ended before that."""
    if position < FLIGHT_FULL_WIDTH:
        return F.col(f"c{position}")
    return F.get("more_cells", position - FLIGHT_FULL_WIDTH)


def load_keyed(lines: DataFrame, path: str, order_by: str | None = None) -> int:
    """Replace the table at ``path`` with ``lines``, which are split into an array ``cells``.

    Of the records that share a key, the one with the greatest ``order_by`` column stays, or else
    the greatest when compared cell by cell. Returns how many lines were too short to have a key.
    """
    key = row_key(*[F.expr(f"cells[{position}]") for position in _KEY_POSITIONS])
    has_key = F.size("cells") > max(_KEY_POSITIONS)
    cells = F.when(has_key, F.col("cells")).alias("cells")
    winner = (
        F.max(cells) if order_by is None else F.max(F.struct(order_by, cells))["cells"]
    )
    records = lines.groupBy(F.when(has_key, key).alias("row_key")).agg(
        winner.alias("cells"), F.expr("count(*) AS n_lines")
    )
    year = _year_partition(get_cell(_YEAR_POSITION))
    stored = records.selectExpr(
        "row_key",
        "n_lines",
        "size(cells) AS n_cells",
        *[
            f"get(cells, {position}) AS {name}"
            for position, name in enumerate(_CELL_COLUMNS)
        ],
        f"slice(cells, {FLIGHT_FULL_WIDTH + 1}, size(cells)) AS more_cells",
    ).withColumn(
        "year", F.when(F.col("row_key").isNull(), _NULL_KEY_PARTITION).otherwise(year)
    )
    table = _table(lines.sparkSession, path)
    table.replace(stored.sortWithinPartitions("year", "row_key"))
    return (
        table.read([_NULL_KEY_PARTITION])
        .selectExpr("coalesce(sum(n_lines), 0)")
        .first()[0]
    )


def _table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, partition_by="year")


def _read_keyed_rows(spark: SparkSession, path: str) -> DataFrame:
    return _table(spark, path).read().filter(f"year != {_NULL_KEY_PARTITION}")


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row as ``row_key`` and ``cells``, the array of all its fields."""
    cells = f"slice(concat(array({', '.join(_CELL_COLUMNS)}), more_cells), 1, n_cells) AS cells"
    return _read_keyed_rows(spark, path).selectExpr("row_key", cells)


def scan_keyed(
    spark: SparkSession,
    path: str,
    equals: Mapping[int, str],
    columns: Mapping[str, int],
) -> DataFrame:
    """The rows whose cells are exactly the texts in ``equals``, by position.

    Returns ``row_key`` and the cells that ``columns`` names. A condition on the year skips the
    other years' folders.
    """
    rows = _read_keyed_rows(spark, path)
    for position, text in equals.items():
        rows = rows.filter(get_cell(position) == text)
    if _YEAR_POSITION in equals:
        rows = rows.filter(
            F.col("year") == _year_partition(F.lit(equals[_YEAR_POSITION]))
        )
    return rows.select(
        "row_key", *[get_cell(at).alias(name) for name, at in columns.items()]
    )
