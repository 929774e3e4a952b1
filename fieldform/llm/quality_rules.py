"""Weakly supervised quality filter: rules vote or abstain, and their accuracies are learnt.

No single rule decides. Each rule votes good or bad on a text, or abstains. Expectation-maximisation
over the whole corpus estimates how often each rule is right when it votes, and gives every text the
probability of being good.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldform.llm.words import word_count
from fieldform.sources.tables import save_shared

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROUNDS = 50


def _without(text: Column, letters: str) -> Column:
    """Number of code points left without ``letters``."""
    return F.char_length(F.translate(text, letters, "")).cast("long")


def measure(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts over each whole text (null text: none), with the columns in ``keep``.

    ``n_dup_lines`` are lines with a word that equal an earlier line; ``n_repeat_words`` are words
    inside any three-word window that the text has twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(*keep, text.alias("_t"), F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("_w"))
    # windows in order of their hash, so equal windows are neighbours
    windows = F.expr("""case when size(_w) > 2 then array_sort(transform(sequence(0, size(_w) - 3),
        i -> struct(xxhash64(_w[i], _w[i + 1], _w[i + 2]) as h, i as at))) end""")
    rows = rows.withColumn("_s", windows)
    repeated = F.expr("""array_sort(transform(filter(_s, (x, i) -> coalesce(x.h = get(_s, i - 1).h, false)
        or coalesce(x.h = get(_s, i + 1).h, false)), x -> x.at))""")
    rows = rows.withColumn("_r", repeated)
    covered = F.expr("""aggregate(transform(_r, (at, i) -> least(3, coalesce(get(_r, i + 1) - at, 3))), 0L,
        (n, x) -> n + x)""")
    t = F.col("_t")
    rows = rows.withColumn("_l", F.filter(F.split(t, "\n"), lambda x: F.translate(x, SPACES, "") != ""))
    return rows.select(
        *keep, F.size("_w").cast("long").alias("n_words"), _without(t, SPACES).alias("word_chars"),
        (F.char_length(t) - _without(t, SYMBOLS)).alias("n_symbols"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.size("_l").cast("long").alias("n_lines"),
        (F.char_length(t) - _without(t, CAPITALS)).alias("n_capitals"),
        (F.char_length(t) - _without(t, "!")).alias("n_shouts"))


def votes() -> dict[str, Column]:
    """The rules over :func:`measure`'s columns: 1 good, -1 bad, 0 no opinion.

    Most rules know one kind of bad text and abstain on all others; ``plain`` sees both sides.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    marks = (F.col("n_symbols") + F.col("n_shouts") + F.col("n_capitals")) / chars
    bad_if = lambda found: F.when(found, -1).otherwise(0)
    return {
        "plain": F.when(marks <= 0.06, 1).when(marks >= 0.1, -1).otherwise(0),
        "repetition": bad_if(F.col("n_repeat_words") / words >= 0.4),
        "symbols": bad_if(F.col("n_symbols") / words >= 0.2),
        "capitals": bad_if(F.col("n_capitals") / chars >= 0.4),
        "shouting": bad_if(F.col("n_shouts") / words >= 0.3),
        "lines": bad_if(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)) >= 0.5),
        "word_length": bad_if(~(chars / words).between(2, 15)),
    }


def learn(patterns: list[tuple[tuple[int, ...], int]]) -> tuple[float, list[float]]:
    """The log-odds of good before any vote, and the weight of each rule's vote.

    ``patterns`` are the vote patterns with their number of texts, at most 3 to the number of rules.
    A rule's weight is the log-odds that it is right when it votes, never below zero. The first guess
    is that most votes are right.
    """
    rules = len(patterns[0][0]) if patterns else 0
    start, weights = 1.0, [2.0] * rules
    for _ in range(ROUNDS):
        odds = [start + sum(v * w for v, w in zip(p, weights)) for p, _ in patterns]
        good = [1 / (1 + math.exp(-max(-500.0, min(500.0, x)))) for x in odds]
        share = (1 + sum(g * n for g, (_, n) in zip(good, patterns))) / (2 + sum(n for _, n in patterns))
        start = math.log(share / (1 - share))
        for r in range(rules):
            cast = sum(n for p, n in patterns if p[r])
            right = sum(n * (g if p[r] > 0 else 1 - g) for g, (p, n) in zip(good, patterns) if p[r])
            accuracy = max(0.5, (right + 1) / (cast + 2))
            weights[r] = math.log(accuracy / (1 - accuracy))
    return start, weights


def judge(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """:func:`measure` with ``base_failed``, ``good_probability`` and ``kept``.

    Texts under 50 words, and texts with over half of their words in repeated windows, fail at
    once; all others are kept if they are good with at least ``threshold``.
    """
    measured = save_shared(measure(documents), "measures")
    rules = votes()
    counted = measured.groupBy(*[v.alias(k) for k, v in rules.items()]).count().collect()
    start, weights = learn(sorted((tuple(r[:-1]), r[-1]) for r in counted))
    odds = F.lit(start)
    for vote, weight in zip(rules.values(), weights):
        odds = odds + vote * weight
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (measured.withColumn("base_failed", failed).withColumn("good_probability", 1 / (1 + F.exp(-odds)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= threshold)))
