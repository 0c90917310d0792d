"""CSV dumps of the source tables: ``<root>/biome=<name>/*.csv`` with hex-encoded geometries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    unhex,
)

from landledger.sources.table import Layout, Table

# RFC 4180 quoting with a header. An unquoted empty field is null, and "" is an empty string.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
SCHEMA = "uid bigint, class_name string, geom string, biome string"
CONSOLIDATED_LAYOUT = Layout(
    {"biome": "string", "uid": "bigint", "class_name": "string", "geom": "binary"}
)


def consolidate_dumps(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the dumps of all biomes as one new typed table at ``path``, and return it."""
    table = Table(spark, path, CONSOLIDATED_LAYOUT)
    table.create(read_dumps(spark, root))
    return table.read()


def read_dumps(spark: SparkSession, root: str) -> DataFrame:
    """Read ``biome``, ``uid``, ``class_name`` and ``geom`` from all dumps.

    Malformed records raise an error. Labels may contain line breaks, so files are not splittable
    and each is read by one task. Export large tables as multiple files.
    """
    # Spark reads fields equal to nullValue as null, so use a sentinel that cannot match a label.
    reader = spark.read.options(**CSV_OPTIONS, nullValue=uuid.uuid4().hex)
    raw_df = reader.csv(
        root, SCHEMA, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    is_valid = isnotnull("uid") & (
        isnull("geom") | col("geom").rlike(r"\A(?:\p{XDigit}{2})*+\z")
    )
    error_message = format_string(
        "malformed record in the dump of %s, uid %s", "biome", "uid"
    )
    return raw_df.where(isnull(assert_true(is_valid, error_message))).select(
        coalesce("biome", lit("")).alias("biome"),
        "uid",
        "class_name",
        unhex("geom").alias("geom"),
    )
