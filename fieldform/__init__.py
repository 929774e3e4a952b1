"""fieldform: turn raw questionnaire submissions into clean, analysis-ready tables on Spark.

The package is organised by role:

- ``fieldform.spec``        the declarative description of a questionnaire;
- ``fieldform.functions``   Column expressions shared by every job (cleaning, numbers, lists, JSON);
- ``fieldform.sources``     readers and writers (Parquet, CSV, JDBC, run-stamped outputs);
- ``fieldform.operators``   DataFrame -> DataFrame transforms (extract, reshape, rules, pivots,
                            audit checks, ordering, de-duplication, linking, statistics);
- ``fieldform.plans``       end-to-end batch jobs built from the operators;
- ``fieldform.streaming``   Structured Streaming ingestion and counts.
"""

from fieldform.spec import Questionnaire, VALUE_CHAIN

__all__ = ["Questionnaire", "VALUE_CHAIN"]
