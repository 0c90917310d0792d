"""JDBC access to the dimension and fact tables in the dashboard's relational database."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from landledger.functions import jvm
from landledger.sources.store import LAYOUTS


@dataclass(frozen=True)
class DashboardDatabase:
    """A database with a ``Store``-like read API. ``properties`` holds JDBC options and credentials.

    ``tables`` maps store table names to database table names where they differ. Geometries are
    transferred as WKB, so with PostGIS map the zones to a view that selects ``ST_AsEWKB(geom)``,
    and set ``shape_sql`` to ``ST_GeomFromWKB({}, 4674)``. As with a store, concurrent writers are
    not supported.
    """

    spark: SparkSession
    url: str
    tables: Mapping[str, str] = field(default_factory=dict)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    shape_sql: str = "{}"
    max_connections: int = 8

    def __post_init__(self) -> None:
        jvm.register(self.spark)

    def read(self, name: str) -> DataFrame:
        """Read a table using the schema of the corresponding store table."""
        layout = LAYOUTS[name]
        query = f"(SELECT {', '.join(layout.columns)} FROM {self.tables.get(name, name)}) listed"
        # Disable predicate pushdown because string comparison varies between databases.
        options = {
            "fetchsize": "1000",
            "pushDownPredicate": "false",
            "customSchema": layout.schema,
        }
        properties = {**options, **self.properties}
        return self.spark.read.jdbc(self.url, query, properties=properties).toDF(
            *layout.columns
        )

    def scan(self, name: str) -> DataFrame:
        """Read over one connection and repartition across all cores for expensive per-row work."""
        return self.read(name).repartition(self.spark.sparkContext.defaultParallelism)

    def insert_missing(
        self, name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> int:
        """Atomically insert rows whose key is not in the table and return the number inserted.

        Tasks write to a staging table in parallel, then a single INSERT loads the target. A task
        retried after its commit would leave duplicates in the staging table, which raises an error.
        """
        columns = list(LAYOUTS[name].columns)
        target_table = self.tables.get(name, name)
        staging_table = f"arrivals_{uuid.uuid4().hex}"
        select_exprs = [
            self.shape_sql.format(col) if col == "geom" else col for col in columns
        ]
        key_sql = ", ".join(key_columns)
        missing_df = df.join(
            self.read(name).select(*key_columns), list(key_columns), "left_anti"
        )
        with closing(self._connect()) as connection, closing(
            connection.createStatement()
        ) as stmt:
            self.create(staging_table, missing_df.select(*columns))
            try:
                duplicates_sql = f"SELECT {key_sql} FROM {staging_table} GROUP BY {key_sql} HAVING COUNT(*) > 1"
                with closing(stmt.executeQuery(duplicates_sql)) as duplicates:
                    if duplicates.next():
                        raise RuntimeError(
                            f"rows for {target_table} arrived twice; run the load again"
                        )
                return stmt.executeUpdate(
                    f"INSERT INTO {target_table} ({', '.join(columns)})"
                    f" SELECT {', '.join(select_exprs)} FROM {staging_table}"
                )
            finally:
                stmt.executeUpdate(f"DROP TABLE {staging_table}")

    def create(self, table: str, df: DataFrame) -> None:
        """Create a table, matching the database's identifier case because Spark quotes columns."""
        with closing(self._connect()) as connection:
            uses_upper_case = connection.getMetaData().storesUpperCaseIdentifiers()
        renamed_df = df.toDF(
            *(name.upper() if uses_upper_case else name for name in df.columns)
        )
        options = {"numPartitions": str(self.max_connections), **self.properties}
        if "gid_polygon" in df.columns:
            # Some databases cannot compare values of Spark's default JDBC type for strings.
            options["createTableColumnTypes"] = "gid_polygon VARCHAR(1024)"
        renamed_df.write.jdbc(self.url, table, properties=options)

    def _connect(self):
        """Connect through Spark's JDBC connection factory, so drivers added with --jars work."""
        spark_sql = self.spark._jvm.org.apache.spark.sql
        properties = self.spark._jvm.PythonUtils.toScalaMap(dict(self.properties))
        options = spark_sql.execution.datasources.jdbc.JDBCOptions(
            self.url, "unused", properties
        )
        return (
            spark_sql.jdbc.JdbcDialects.get(self.url)
            .createConnectionFactory(options)
            .apply(-1)
        )
