"""Answer documents are the largest part of an upload: a query parses each of them once."""
from fieldform.plans import audit_queries


def parses(df) -> int:
    """How often the plan parses the document of a row."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("from_json(")


def test_failures_per_question(spark, small_dir):
    assert parses(audit_queries.audit_failures_by_question(spark, small_dir)) == 1


def test_preview_of_failures(spark, small_dir):
    assert parses(audit_queries.audit_failure_preview(spark, small_dir)) == 1
