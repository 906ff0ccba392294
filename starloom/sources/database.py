"""Publish tables to a relational database over JDBC.

Spark's JDBC writer commits per task and cannot upsert, so the executors write to a staging table
in parallel, and the database then merges it into the target in a single transaction.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from starloom.model import ENTITIES, MAX_TEXT_LENGTH, Table

URL_SETTING = "spark.starloom.jdbc.url"
CREDENTIAL_VARIABLES = {
    "user": "STARLOOM_JDBC_USER",
    "password": "STARLOOM_JDBC_PASSWORD",
}

SQL_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "float": "REAL",
    "timestamp_ntz": "TIMESTAMP",
    "string": f"VARCHAR({MAX_TEXT_LENGTH})",
}
# Derby measures strings in UTF-16 code units, and Spark can only send it null strings as CLOBs.
DERBY_TYPES = SQL_TYPES | {"string": f"VARCHAR({2 * MAX_TEXT_LENGTH})"}
DERBY_UPLOAD_TYPES = SQL_TYPES | {"string": "CLOB"}


@dataclass(frozen=True)
class Database:
    """Connection settings for a database that supports standard MERGE, such as PostgreSQL 15+.

    `properties` holds the credentials. Both it and the URL are excluded from the repr.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured in `spark.starloom.jdbc.url`, or None if it is unset.

    Credentials are read from environment variables.
    """
    url = spark.conf.get(URL_SETTING, None)
    credentials = {
        key: os.environ.get(env_var) for key, env_var in CREDENTIAL_VARIABLES.items()
    }
    return (
        Database(url, {key: value for key, value in credentials.items() if value})
        if url
        else None
    )


def create_in_memory_database(spark: SparkSession) -> Database:
    """Create an in-memory Derby database, visible only within a local session's process."""
    # Reject `local-cluster[...]` too, because its executors run in separate processes.
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    null_stream_method = "java.io.OutputStream.nullOutputStream"
    spark._jvm.System.setProperty("derby.stream.error.method", null_stream_method)
    return Database(f"jdbc:derby:memory:trial_{uuid.uuid4().hex};create=true")


def publish(df: DataFrame, table: Table, database: Database) -> None:
    """Upsert `df` into the table, creating it if needed. `df` must have one row per key.

    The upsert is atomic and idempotent. The database enforces the warehouse's foreign keys, so
    parent tables must be published first.
    """
    types = DERBY_TYPES if database.is_derby else SQL_TYPES
    upload_types = DERBY_UPLOAD_TYPES if database.is_derby else SQL_TYPES
    ddl_with_pk = (
        f"{_columns_ddl(table, types)}, PRIMARY KEY ({_quote_identifier(table.key)})"
    )
    casts = ", ".join(
        f"CAST({_quote_identifier(c)} AS {types[dtype]})"
        for c, dtype in table.types.items()
    )

    with _statement(df.sparkSession, database) as statement:
        if not _table_exists(statement, table.name):
            statement.execute(
                f"CREATE TABLE {table.name} ({ddl_with_pk}{_foreign_keys_ddl(table)})"
            )
        with (
            _temp_table(statement, _columns_ddl(table, upload_types)) as staging_table,
            _temp_table(statement, ddl_with_pk) as deduped_table,
        ):
            writer = df.select(table.columns).write.option(
                "numPartitions", database.connections
            )
            writer.jdbc(
                database.url, staging_table, "append", dict(database.properties)
            )
            # Deduplicate, since a task lost after committing is retried and writes its rows again.
            statement.execute(
                f"INSERT INTO {deduped_table} SELECT DISTINCT {casts} FROM {staging_table}"
            )
            statement.execute(build_merge_statement(table, deduped_table))


def build_merge_statement(table: Table, source: str) -> str:
    """Build a single MERGE statement that atomically upserts `source` into the table."""
    key = _quote_identifier(table.key)
    columns = [_quote_identifier(column) for column in table.columns]
    return f"""MERGE INTO {table.name} stored USING {source} fresh ON stored.{key} = fresh.{key}
        WHEN MATCHED THEN UPDATE SET {", ".join(f"{c} = fresh.{c}" for c in columns[1:])}
        WHEN NOT MATCHED THEN INSERT ({", ".join(columns)})
            VALUES ({", ".join(f"fresh.{c}" for c in columns)})"""


def read_published(spark: SparkSession, table: Table, database: Database) -> DataFrame:
    """Read a published table over parallel JDBC connections, partitioned by key range."""
    key = _quote_identifier(table.key)
    with _statement(spark, database) as statement:
        bounds = statement.executeQuery(
            f"SELECT MIN({key}), MAX({key}) FROM {table.name}"
        )
        bounds.next()
        min_key = bounds.getLong(1)
        max_key = bounds.getLong(2)
    properties = {
        **database.properties,
        "customSchema": table.schema,
        "fetchsize": "10000",
    }
    return spark.read.jdbc(
        database.url,
        table.name,
        table.key,
        min_key,
        max_key,
        database.connections,
        None,
        properties,
    )


def _quote_identifier(column: str) -> str:
    return f'"{column}"'


def _columns_ddl(table: Table, types: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_quote_identifier(column)} {types[dtype]}"
        for column, dtype in table.types.items()
    )


def _foreign_keys_ddl(table: Table) -> str:
    foreign_keys = [
        fk for e in ENTITIES if e.table_name == table.name for fk in e.foreign_keys
    ]
    return "".join(
        f", FOREIGN KEY ({_quote_identifier(fk.column)}) REFERENCES {fk.parent.table_name}"
        for fk in foreign_keys
    )


@contextmanager
def _statement(spark: SparkSession, database: Database) -> Iterator[JavaObject]:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    with closing(connection), closing(connection.createStatement()) as statement:
        yield statement


def _table_exists(statement: JavaObject, name: str) -> bool:
    connection = statement.getConnection()
    metadata = connection.getMetaData()
    stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    # getTables treats underscores in the name as wildcards, so check for an exact match.
    with closing(
        metadata.getTables(None, connection.getSchema(), stored_name, None)
    ) as tables:
        while tables.next():
            if tables.getString("TABLE_NAME") == stored_name:
                return True
    return False


@contextmanager
def _temp_table(statement: JavaObject, columns: str) -> Iterator[str]:
    name = f"starloom_work_{uuid.uuid4().hex[:12]}"
    statement.execute(f"CREATE TABLE {name} ({columns})")
    try:
        yield name
    finally:
        statement.execute(f"DROP TABLE {name}")
