"""Relational tables over JDBC: batched appends and an idempotent keyed merge.

Credentials and connection settings come from the caller's options (``user``,
``password``, driver properties), never from code.

* :func:`append_once` stages rows and inserts them in a few transactions, each of which also notes itself in a
  ledger table of the same database.  A part that fails is tried again, and one that the ledger names is never
  inserted twice, even if the answer to its commit was lost.
* :func:`append_rows` inserts with Spark's JDBC writer: ``batchsize`` rows per round
  trip and one transaction per partition, so a failed partition rolls back whole and
  is retried by Spark's task retries (``spark.task.maxFailures``, 4 on clusters: three
  retries).  Rows that violate a key fail the write; the error is raised, not hidden.
  A blind re-run of a finished append would insert committed partitions again, so the
  function itself never re-runs a write.
* :func:`merge_rows` stages rows in a separate table (a plain overwrite, safe to retry)
  and applies them to the target with one ``MERGE`` statement, a single transaction on
  the database: applying the same staged rows twice leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ROWS = 100
#: Connections that an append opens at once.
CONNECTIONS = 32
RETRIES = 3
MYSQL = ("jdbc:mysql:", "jdbc:mariadb:")
VARCHAR_LENGTH = 4000


def append_rows(df: DataFrame, url: str, table: str, options: dict[str, str], batch_rows: int = BATCH_ROWS) -> None:
    """Insert every row of ``df`` into ``table`` in batches of ``batch_rows``."""
    (
        df.write.format("jdbc")
        .options(**options)
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_rows)
        .option("numPartitions", CONNECTIONS)
        .option("isolationLevel", "READ_COMMITTED")
        .mode("append")
        .save()
    )


def read_table(spark: SparkSession, url: str, table: str, options: dict[str, str]) -> DataFrame:
    return spark.read.format("jdbc").options(**options).option("url", url).option("dbtable", table).load()


def execute(spark: SparkSession, url: str, statement: str | list[str], options: dict[str, str]) -> None:
    """Run one SQL statement, or several, in a transaction of their own from the driver (DDL, ``MERGE``)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in options.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for text in [statement] if isinstance(statement, str) else statement:
                stmt.execute(text)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def _stage(rows: DataFrame, url: str, staging: str, options: dict[str, str]) -> None:
    """Replace a staging table by the given rows."""
    # Text columns are staged as VARCHAR: some databases cannot compare a large-object
    # column (the JDBC writer's default for strings) with the target's key.
    text = [f.name for f in rows.schema.fields if f.dataType.typeName() == "string"]
    writer = rows.write.format("jdbc").options(**options).option("url", url).option("dbtable", staging).option("truncate", "true")
    if text:
        writer = writer.option("createTableColumnTypes", ", ".join(f"{c} VARCHAR({VARCHAR_LENGTH})" for c in text))
    writer.option("batchsize", BATCH_ROWS).option("numPartitions", CONNECTIONS).mode("overwrite").save()


def _retried(step: Callable[[], None], retries: int) -> None:
    for left in range(retries, -1, -1):
        try:
            return step()
        except Exception:
            if not left:
                raise


def append_once(df: DataFrame, url: str, table: str, batch: str, options: dict[str, str], parts: int = 16,
                retries: int = RETRIES) -> None:
    """Insert every row of ``df`` once, each of its ``parts`` in a transaction that is tried up to ``retries`` times again.

    ``batch`` names the rows: calling again with the same name and rows inserts only the parts that were not committed.
    The ledger is the table ``<table>_batches``, the staging table ``<table>_incoming``.
    """
    spark, ledger, staging = df.sparkSession, f"{table}_batches", f"{table}_incoming"
    names = [f"{batch}/{n}" for n in range(parts)]

    def committed() -> set[str]:
        return {r[0] for r in read_table(spark, url, ledger, options).where(F.col("batch").isin(names)).collect()}

    def prepare() -> None:
        try:
            committed()
        except Exception:
            execute(spark, url, f"CREATE TABLE {ledger} (batch VARCHAR(250) PRIMARY KEY)", options)
        # A row's part follows from its values, so it is the same in every attempt.
        _stage(df.withColumn("part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)).cast("int")), url, staging, options)

    _retried(prepare, retries)
    quote = "`" if url.startswith(MYSQL) else '"'
    into, staged = ", ".join(df.columns), ", ".join(f"{quote}{c}{quote}" for c in df.columns)
    for n, name in enumerate(names):
        def insert() -> None:
            if name not in committed():
                execute(spark, url, [
                    f"INSERT INTO {ledger} VALUES ('{name}')",
                    f"INSERT INTO {table} ({into}) SELECT {staged} FROM {staging} WHERE {quote}part{quote} = {n}"], options)

        _retried(insert, retries)


def merge_statement(table: str, staging: str, key: str, fields: list[str]) -> str:
    """A standard SQL ``MERGE`` of ``staging`` into ``table`` on ``key``.

    Staging columns are quoted because Spark creates the staging table with quoted
    (case-preserving) column names.
    """
    sets = ", ".join(f'{f} = s."{f}"' for f in fields)
    cols = ", ".join([key] + fields)
    vals = ", ".join(f's."{c}"' for c in [key] + fields)
    return (
        f'MERGE INTO {table} t USING {staging} s ON t.{key} = s."{key}" '
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def mysql_upsert_statement(table: str, staging: str, key: str, fields: list[str]) -> str:
    """The same merge for MySQL, which has no ``MERGE``; ``key`` must be a unique key of ``table``."""
    cols = ", ".join([key] + fields)
    vals = ", ".join(f"s.{c}" for c in [key] + fields)
    sets = ", ".join(f"{table}.{f} = s.{f}" for f in fields)
    return f"INSERT INTO {table} ({cols}) SELECT {vals} FROM {staging} s ON DUPLICATE KEY UPDATE {sets}"


def merge_rows(
    spark: SparkSession,
    staged: DataFrame,
    url: str,
    table: str,
    key: str,
    fields: list[str],
    options: dict[str, str],
    staging: str | None = None,
    retries: int = RETRIES,
) -> None:
    """Upsert ``staged`` (one row per key) into ``table``: stage, then one statement.

    Both steps are idempotent, so each is retried up to ``retries`` times.
    """
    staging = staging or f"{table}_staging"
    statement = mysql_upsert_statement if url.startswith(MYSQL) else merge_statement

    def merge() -> None:
        _stage(staged.select(key, *fields), url, staging, options)
        execute(spark, url, statement(table, staging, key, fields), options)

    _retried(merge, retries)
