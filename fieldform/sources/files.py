"""Text dumps (CSV) and database queries.

CSV dumps are read as all-text: only an empty field is null and the text ``NA`` stays text;
quoted fields may span lines. Writers keep leading and trailing spaces (Spark's CSV writer
trims by default) and quote fields with quotes or line breaks. A file whose fields may span lines
can't be split, so one task reads it whole; writers start a new file after ``RECORDS_PER_FILE``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 10_000

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "inferSchema": "false",
    "mode": "PERMISSIVE",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "maxRecordsPerFile": str(RECORDS_PER_FILE),
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSxxx",
}


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """A CSV dump with every column as text; empty fields are null, ``NA`` stays ``NA``."""
    return spark.read.options(**CSV_READ_OPTIONS).csv(path)


def write_csv(df: DataFrame, path: str, *, skip_empty: bool = False) -> bool:
    """Write ``df`` as CSV with a header. With ``skip_empty`` nothing is written for an empty
    table. Complex columns are written as JSON text. Returns whether anything was written."""
    if skip_empty and df.isEmpty():
        return False
    cols = []
    for f in df.schema.fields:
        t = f.dataType.typeName()
        cols.append(F.to_json(F.col(f.name)).alias(f.name) if t in ("array", "map", "struct") else F.col(f.name))
    df.select(*cols).write.options(**CSV_WRITE_OPTIONS).mode("errorifexists").csv(path)
    return True


def read_jdbc_query(spark: SparkSession, url: str, query: str, *, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """The result of a SQL query run by a database over JDBC.

    Without a partition column the database returns the result to one task. For large results
    give a numeric ``partition_column`` with bounds: the query becomes a derived table read by
    ``num_partitions`` parallel range queries.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.option("query", query).load()
    return (reader.option("dbtable", f"({query}) AS q")
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 8)).load())


def run_catalog_query(spark: SparkSession, query: str, views: dict[str, DataFrame]) -> DataFrame:
    """The result of a user's SQL query over tables registered under the given view names."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
