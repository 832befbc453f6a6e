"""The bar merge against a relational database: bulk staging, then one merge statement.

Executors write the updates into a staging table in parallel through Spark's
JDBC writer (``batchsize`` rows per round trip, at most ``connections``
connections). The Spark driver then runs the DDL, the merge and the statistics
refresh over one JDBC connection in one transaction, so the load is all or
nothing: after a failure the target is as it was.

Two merge dialects are written out: PostgreSQL's ``INSERT ... ON CONFLICT`` and
the SQL-standard ``MERGE``. The JDBC driver class of the database must be on the
cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barsmith import schemas

BAR_TABLE_DDL = """CREATE TABLE IF NOT EXISTS {table} (
    ts_code VARCHAR(10) NOT NULL,
    trade_date DATE NOT NULL,
    cycle VARCHAR(10) NOT NULL,
    open DOUBLE PRECISION, high DOUBLE PRECISION, low DOUBLE PRECISION, close DOUBLE PRECISION,
    pre_close DOUBLE PRECISION, change DOUBLE PRECISION, pct_chg DOUBLE PRECISION,
    vol DOUBLE PRECISION, amount DOUBLE PRECISION,
    PRIMARY KEY (ts_code, trade_date, cycle)
)"""

STAGING_COLUMN_TYPES = "ts_code VARCHAR(10), cycle VARCHAR(10)"


def stage_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 100_000, connections: int = 4) -> None:
    """Bulk-loads ``df`` into staging table ``table``, replacing it; NULLs load as NULL."""
    writer = (df.select(*[f.name for f in schemas.BARS.fields]).write.format("jdbc")
              .option("url", url)
              .option("dbtable", table)
              .option("batchsize", batch_size)
              .option("numPartitions", connections)
              .option("createTableColumnTypes", STAGING_COLUMN_TYPES)
              .option("truncate", "true")
              .mode("overwrite"))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def merge_statement(target: str, staging: str, keys: Sequence[str] = tuple(schemas.BAR_KEY),
                    measures: Sequence[str] = tuple(schemas.MEASURES), dialect: str = "postgresql") -> str:
    """The statement that inserts new keys and replaces all measures on a match."""
    cols = [*keys, *measures]
    col_list = ", ".join(cols)
    if dialect == "postgresql":
        updates = ", ".join(f"{m} = EXCLUDED.{m}" for m in measures)
        return (f"INSERT INTO {target} ({col_list}) SELECT {col_list} FROM {staging} "
                f"ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {updates}")
    if dialect == "merge":
        on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
        updates = ", ".join(f"{m} = s.{m}" for m in measures)
        values = ", ".join(f"s.{c}" for c in cols)
        return (f"MERGE INTO {target} t USING {staging} s ON {on} "
                f"WHEN MATCHED THEN UPDATE SET {updates} "
                f"WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({values})")
    raise ValueError(f"unknown dialect {dialect!r}")


def analyze_statement(target: str, dialect: str = "postgresql") -> str | None:
    """The statement that refreshes the target's planner statistics; standard SQL has none."""
    return f"ANALYZE {target}" if dialect == "postgresql" else None


def _execute_in_one_transaction(spark: SparkSession, url: str, properties: dict, statements: Sequence[str]) -> None:
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        try:
            for sql in statements:
                stmt.execute(sql)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def upsert_jdbc(updates: DataFrame, url: str, target: str, properties: dict | None = None,
                staging: str | None = None, dialect: str = "postgresql",
                batch_size: int = 100_000, connections: int = 4, analyze_sql: str | None = None) -> None:
    """Merges bar ``updates`` into database table ``target``.

    Creates the target with its primary key if absent, stages the updates in
    bulk, merges them in one transaction and refreshes the table's statistics
    (``analyze_sql``, or the dialect's own statement when it has one).
    Repeated keys in the updates make the merge statement fail, which rolls the
    transaction back. Loading the same updates twice leaves the table unchanged.
    """
    spark = updates.sparkSession
    properties = dict(properties or {})
    staging = staging or f"{target}_staging"
    _execute_in_one_transaction(spark, url, properties, [BAR_TABLE_DDL.format(table=target)])
    stage_jdbc(updates, url, staging, properties, batch_size, connections)
    _execute_in_one_transaction(spark, url, properties, [merge_statement(target, staging, dialect=dialect)])
    analyze = analyze_sql or analyze_statement(target, dialect)
    if analyze:
        _execute_in_one_transaction(spark, url, properties, [analyze])


def read_jdbc_bars(spark: SparkSession, url: str, target: str, properties: dict | None = None) -> DataFrame:
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", target)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in schemas.BARS.fields])
