"""Text dumps keep quotes, line breaks, padding and the text NA through a write and read."""

from __future__ import annotations

import os
import tempfile

from fieldform.sources.files import read_text_csv, write_csv


def test_csv_round_trip(spark, scratch):
    rows = [("1", 'a "quoted" text', "NA"), ("2", "multi\nline\ncell", "  padded  "), ("3", None, "x, y"),
            ("4", "ünïcode", "")]
    df = spark.createDataFrame(rows, "id string, a string, b string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir=scratch), "dump")
    assert write_csv(df, path)
    back = read_text_csv(spark, path)
    assert back.columns == ["id", "a", "b"]
    got = sorted(tuple(r) for r in back.collect())
    # an empty cell reads back as null, like a missing one
    assert got == [("1", 'a "quoted" text', "NA"), ("2", "multi\nline\ncell", "  padded  "), ("3", None, "x, y"),
                   ("4", "ünïcode", None)]


def test_empty_table_writes_nothing(spark, scratch):
    df = spark.createDataFrame([], "id string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir=scratch), "dump")
    assert not write_csv(df, path, skip_empty=True)
    assert not os.path.exists(path)


def test_jdbc_query_single_and_parallel(spark, small_dir):
    """The JDBC reader against an in-memory embedded database (in-process, no server)."""
    from pyspark.sql import functions as F

    from fieldform.sources.files import read_jdbc_query
    url = "jdbc:derby:memory:fieldform_tests;create=true"
    driver = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    subs = spark.read.parquet(f"{small_dir}/submissions.parquet").select(
        "cce_id", "response_id", "project_id", "submitted_by_id")
    subs.write.format("jdbc").option("url", url).option("dbtable", "SUBMISSIONS").options(**driver) \
        .mode("overwrite").save()
    # the columns were created with quoted lower-case names
    query = 'SELECT "cce_id", "response_id", "submitted_by_id" FROM SUBMISSIONS WHERE "project_id" = 41'
    want = sorted(tuple(r) for r in subs.where("project_id = 41").drop("project_id").collect())
    one = read_jdbc_query(spark, url, query, properties=driver)
    assert sorted(tuple(r) for r in one.collect()) == want
    bounds = subs.agg(F.min("submitted_by_id"), F.max("submitted_by_id")).first()
    many = read_jdbc_query(spark, url, query, properties=driver, partition_column="submitted_by_id",
                           lower_bound=bounds[0], upper_bound=bounds[1], num_partitions=4)
    assert many.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in many.collect()) == want


def test_large_dumps_are_many_files(spark, scratch):
    """A dump file is read by one task, so its size must not grow with the table."""
    path = f"{scratch}/many_files"
    write_csv(spark.range(25_000).coalesce(1), path)
    written = read_text_csv(spark, path)
    assert len(written.inputFiles()) == 3 and written.distinct().count() == 25_000
