"""External catalog tables over directories. The catalog never manages the underlying files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wingbeat.sources import filesystem, schemas, text
from wingbeat.sources.schemas import Schema

_TEXT_SUFFIX = "_text"
_DROPPABLE_TABLE_TYPES = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}


def _create_table(
    spark: SparkSession,
    name: str,
    schema: Schema,
    path: str,
    source: str,
    **options: str,
) -> None:
    spark_schema = StructType.fromDDL(schemas.to_ddl(schema))
    # Qualify the path, since the catalog resolves relative paths against the warehouse directory.
    spark.catalog.createTable(
        name, filesystem.qualified(spark, path), source, spark_schema, **options
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table registered by this module, if it exists, without deleting its files.

    Raises ``ValueError`` for a managed table, because dropping it would delete its data.
    """
    for table in filter(spark.catalog.tableExists, (name, name + _TEXT_SUFFIX)):
        object_type = _DROPPABLE_TABLE_TYPES.get(
            spark.catalog.getTable(table).tableType
        )
        if object_type is None:
            raise ValueError(f"{table} is not an external table")
        spark.sql(f"DROP {object_type} {table}")


def register_external_table(
    spark: SparkSession, name: str, schema: Schema, path: str, sep: str = "\t"
) -> None:
    """Register a directory of unquoted delimited text as a table, replacing any existing definition.

    Spark's CSV source parses numbers differently from this library's file readers. To match them,
    a schema with non-string columns is registered as the all-string table ``<name>_text``, with
    ``name`` as a typed view over it.
    """
    drop_table(spark, name)
    string_schema = dict.fromkeys(schema, "string")
    if string_schema == schema:
        _create_table(
            spark, name, schema, path, "csv", **text.unquoted_csv_options(sep)
        )
    else:
        _create_table(
            spark,
            name + _TEXT_SUFFIX,
            string_schema,
            path,
            "csv",
            **text.unquoted_csv_options(sep),
        )
        select_list = ", ".join(text.build_cast_exprs(schema))
        spark.sql(
            f"CREATE VIEW {name} AS SELECT {select_list} FROM {name}{_TEXT_SUFFIX}"
        )


def register_result_table(
    spark: SparkSession, name: str, schema: Schema, path: str, sep: str | None = None
) -> None:
    """Register a directory as an appendable table, preserving any existing rows.

    The format is Parquet by default, or delimited text with ``\\N`` for null if ``sep`` is given.
    """
    drop_table(spark, name)
    filesystem.make_folder(spark, path)
    if sep is None:
        _create_table(spark, name, schema, path, "parquet")
    else:
        no_trim_options = {
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }
        _create_table(
            spark,
            name,
            schema,
            path,
            "csv",
            sep=sep,
            nullValue=r"\N",
            **no_trim_options,
        )


def append_to_table(df: DataFrame, name: str) -> None:
    """Append rows to a table, matching columns by position."""
    df.write.insertInto(name)
