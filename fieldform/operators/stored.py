"""Summaries of a stored long table (one row per response x question x category x item).

All are aggregates with map-side combining. Only :func:`presence_rates` counts rows, so only it needs the
table without exact copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldform.functions.numbers import lenient_number
from fieldform.functions.text import clean_text, column_key
from fieldform.operators.rules import CATEGORY_KEY, FLAGS, QUANTITY_KEYS


def number_readings(answers: DataFrame, keys: tuple[str, ...] = QUANTITY_KEYS) -> DataFrame:
    """(value, number) for every distinct non-null value text of the quantity questions."""
    values = answers.where(F.col("question_key").isin(list(keys)) & F.col("value").isNotNull()).select("value").distinct()
    return values.select("value", lenient_number(F.col("value")).alias("number"))


def selected_categories(answers: DataFrame) -> DataFrame:
    """(response_id, selected): the sorted distinct categories of each response's category rows;
    empty for a response without any."""
    cat = F.when(F.col("question_key") == CATEGORY_KEY, F.col("category"))
    return answers.groupBy("response_id").agg(F.sort_array(F.collect_set(cat)).alias("selected"))


def presence_rates(answers: DataFrame) -> DataFrame:
    """Per question: stored rows, rows with a present (trimmed, non-blank) value, and the share."""
    agg = answers.groupBy("question_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(clean_text(F.col("value")).isNotNull()).alias("present"),
    )
    return agg.select("question_key", "rows", "present", (F.col("present") / F.col("rows")).alias("present_rate"))


def column_keys(answers: DataFrame, sep: str = "__") -> DataFrame:
    """Distinct (question_key, category) pairs with their wide-table column key."""
    pairs = answers.select("question_key", "category").distinct()
    return pairs.select("question_key", "category", column_key(F.col("question_key"), F.col("category"), sep).alias("column_key"))


def flag_pass_rates(flagged: DataFrame) -> DataFrame:
    """Per quality flag (the six and dq_pass): answers, answers passing, and the pass rate.
    One aggregate over the flagged table, unpivoted to seven rows."""
    names = list(FLAGS) + ["dq_pass"]
    totals = flagged.agg(F.count(F.lit(1)).alias("answers"),
                         *[F.count_if(F.col(n)).alias(f"_p_{n}") for n in names])
    rows = F.array(*[F.struct(F.lit(n).alias("flag"), F.col(f"_p_{n}").alias("passed")) for n in names])
    out = totals.select("answers", F.inline(rows))
    return out.select("flag", F.col("answers").cast("long"), F.col("passed").cast("long"),
                      F.when(F.col("answers") > 0, F.col("passed") / F.col("answers")).alias("pass_rate"))
