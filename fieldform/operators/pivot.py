"""Wide tables: one row per submission, one value column (and optional flag columns) per key.

Two families:

* ``wide_from_extract`` folds the answer groups of :mod:`fieldform.operators.reshape` inside
  each row. Every pivot group comes from one submission, so no shuffle, join or aggregate is
  needed: a narrow projection over the scan.
* ``joined_answers`` / ``pivot_stored_by_question`` / ``pivot_stored_by_category`` pivot a
  stored long table. They aggregate per (response, key, value) first, then per (response, key),
  then per response; each step shrinks the data before the next shuffle, and a response with
  very many rows costs no more than one row per key after the second step.

Merged cells hold the distinct trimmed values in first-seen order joined by `` | ``; a flag is
the AND over the key's answers (null when the key has none); reasons are the distinct non-empty
reason strings joined by ``;``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldform.functions import sql
from fieldform.functions.text import clean_text, column_key
from fieldform.operators.reshape import Element, Group, ReshapeOptions, group_array, staged_groups
from fieldform.operators.rules import ALL_FLAG_COLUMNS
from fieldform.spec import Questionnaire

DEFAULT_JOINER = " | "


# ---- folding answer groups inside the row --------------------------------------------------

def _join_distinct(values: str, joiner: str) -> str:
    """Distinct non-null texts of an array in first-seen order, joined; null when none."""
    return f"nullif(array_join(array_distinct({values}), {sql.lit(joiner)}), '')"


def _fold(groups: list[Group], joiner: str, flags: Sequence[str]) -> list[tuple[str, str]]:
    """(suffix, SQL) pairs: the merged value and each requested flag of a list of groups."""
    static = [e for g in groups for e in g.static]
    dynamic = [d for g in groups for d in g.dynamic]
    out: list[tuple[str, str]] = []
    if not dynamic:
        def member(e: Element, name: str) -> str:
            return e.member(name) if e.exists is None else f"CASE WHEN {e.exists} THEN {e.member(name)} END"
        out.append(("", _join_distinct("array(" + ", ".join(member(e, "value") for e in static) + ")", joiner)))
        any_exists = "true" if any(e.exists is None for e in static) else "(" + " OR ".join(e.exists for e in static) + ")"
        for flag in flags:
            if flag == "dq_failed_reason":
                reasons = ", ".join(f"nullif({member(e, flag)}, '')" for e in static)
                out.append((flag, _join_distinct(f"array({reasons})", ";")))
            else:
                parts = [e.member(flag) if e.exists is None else f"(NOT {e.exists} OR {e.member(flag)})"
                         for e in static]
                out.append((flag, f"CASE WHEN {any_exists} THEN ({' AND '.join(parts)}) END"))
        return out
    # Lambda-free folds: ``(arr).field`` extracts one field of every struct as an array, so no
    # per-element function is interpreted. array_join skips nulls; flags are never null, so a
    # flag holds for all answers when no answer has it false.
    arr = group_array(Group("", None, static=static, dynamic=dynamic))
    out.append(("", _join_distinct(f"({arr}).value", joiner)))
    for flag in flags:
        if flag == "dq_failed_reason":
            out.append((flag, _join_distinct(f"array_remove(({arr}).{flag}, '')", ";")))
        else:
            out.append((flag, f"CASE WHEN size({arr}) > 0 THEN NOT array_contains(({arr}).{flag}, false) END"))
    return out


def _check_flags(flags: Iterable[str] | None) -> list[str]:
    if flags is None:
        return list(ALL_FLAG_COLUMNS)
    return [f for f in flags if f in ALL_FLAG_COLUMNS]


def wide_from_extract(df: DataFrame, spec: Questionnaire, *, by: str = "question", include_flags: bool = True,
                      flags: Iterable[str] | None = None, joiner: str = DEFAULT_JOINER, col_sep: str = "__",
                      label_categories: bool = False, keys: Sequence[str] | None = None) -> DataFrame:
    """The wide table of a flat extract, one row per extract row.

    ``by="question"`` gives one value column per question key, categories merged, with flag
    columns ``<key>__<flag>``; ``by="category"`` gives one column per ``question<sep>category``
    key with flag columns ``<key><sep><flag>``. ``flags`` picks flag columns (unknown names are
    skipped). The column set is fixed by the questionnaire: a key that no row answers still gets
    its columns (with nulls). Pass ``keys`` to restrict or reorder them.
    """
    flag_list = _check_flags(flags) if include_flags else []
    staged, groups, meta_names = staged_groups(
        df, spec, ReshapeOptions(label_categories=label_categories, with_flags=bool(flag_list)), structs=False)
    by_key: dict[str, list[Group]] = {}
    for g in groups:
        name = g.key if by == "question" else (
            g.key if g.category in (None, "", "all") else f"{g.key}{col_sep}{g.category}")
        by_key.setdefault(name, []).append(g)
    wanted = list(keys) if keys is not None else _all_keys(spec, df, by, col_sep)
    sep = "__" if by == "question" else col_sep
    value_cols: list[tuple[str, str]] = []
    flag_cols: list[tuple[str, str]] = []
    for name in wanted:
        gs = by_key.get(name)
        if gs is None:
            value_cols.append((name, sql.NULL_STRING))
            flag_cols += [(f"{name}{sep}{f}", sql.NULL_STRING if f == "dq_failed_reason" else "CAST(NULL AS BOOLEAN)")
                          for f in flag_list]
            continue
        for suffix, c in _fold(gs, joiner, flag_list):
            if suffix == "":
                value_cols.append((name, c))
            else:
                flag_cols.append((f"{name}{sep}{suffix}", c))
    if by == "question":
        named = value_cols + flag_cols
        order = in_question_order([n for n, _ in named], spec.meta_columns, spec.column_order, sep)
        exprs = dict(named)
        body = [f"{exprs[n]} AS {sql.ident(n)}" for n in order]
    else:
        # by category: all values first, then one block per flag, each in key order
        body = [f"{e} AS {sql.ident(n)}" for n, e in value_cols + _flag_blocks(flag_cols, wanted, flag_list)]
    return staged.selectExpr(*[sql.ident(c) for c in meta_names], *body)


def _flag_blocks(flag_cols: list[tuple[str, str]], keys: list[str], flags: list[str]) -> list[tuple[str, str]]:
    per_key = len(flags)
    ordered = []
    for fi in range(per_key):
        for ki in range(len(keys)):
            ordered.append(flag_cols[ki * per_key + fi])
    return ordered


def _all_keys(spec: Questionnaire, df: DataFrame, by: str, col_sep: str) -> list[str]:
    passthrough = spec.passthrough_columns(df.columns)
    if by == "question":
        return list(spec.question_keys(passthrough))
    keys = [k if c in (None, "", "all") else f"{k}{col_sep}{c}" for k, c in spec.key_categories(passthrough)]
    return sorted(dict.fromkeys(keys))


# ---- column order ------------------------------------------------------------------------------

def in_question_order(columns: Iterable[str], first: Sequence[str], questions: Sequence[str], sep: str = "__") -> list[str]:
    """``first``, then each question of ``questions`` with its own flag columns, then all other columns.

    Flags follow their question's value by name, and the others are sorted by name as well.
    """
    place = {question: i for i, question in enumerate(questions)}
    groups: list[list[str]] = [[] for _ in range(len(questions) + 1)]
    for column in set(columns) - set(first):
        groups[place.get(column.split(sep)[0], len(questions))].append(column)
    return [c for c in first if c in columns] + [c for group in groups for c in sorted(group)]


def order_question_columns(df: DataFrame, spec: Questionnaire) -> DataFrame:
    """Meta columns first, then the question columns in the questionnaire's order."""
    return df.select(*in_question_order(df.columns, spec.meta_columns, spec.column_order))


# ---- stored long tables ----------------------------------------------------------------------

def first_seen_values(long_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Per group and distinct trimmed non-blank value, the smallest ``ord`` it appears at.

    Null and blank values are kept as a null value row so that every group still appears.
    Exact copies of rows do not change the result.
    """
    v = clean_text(F.col("value")).alias("_v")
    return long_df.select(*group_cols, "ord", v).groupBy(*group_cols, "_v").agg(F.min("ord").alias("_o"))


def join_values(firsts: DataFrame, group_cols: Sequence[str], joiner: str = DEFAULT_JOINER,
                name: str = "joined") -> DataFrame:
    """Join the first-seen values of each group in ``ord`` order; null when the group has none."""
    entries = F.collect_list(F.when(F.col("_v").isNotNull(), F.struct(F.col("_o"), F.col("_v"))))
    joined = F.nullif(F.array_join(F.transform(F.array_sort(entries), lambda x: x["_v"]), joiner), F.lit(""))
    return firsts.groupBy(*group_cols).agg(joined.alias(name))


def joined_answers(long_df: DataFrame, joiner: str = DEFAULT_JOINER, key_col: str = "question_key") -> DataFrame:
    """One row per (response_id, key) with its distinct answers in first-seen order, joined."""
    cols = ["response_id", key_col]
    return join_values(first_seen_values(long_df, cols), cols, joiner)


def _pivot_joined(joined: DataFrame, keys: Sequence[str], key_col: str) -> DataFrame:
    """Turn (response_id, key, joined) rows into one row per response with a column per key. A response
    that has none of the keys keeps its row, with null cells."""
    m = F.map_from_entries(F.collect_list(F.when(F.col(key_col).isin(list(keys)),
                                                 F.struct(F.col(key_col), F.col("joined")))))
    per_response = joined.groupBy("response_id").agg(m.alias("_m"))
    return per_response.select("response_id", *[F.col("_m")[k].alias(k) for k in keys])


def pivot_stored_by_question(long_df: DataFrame, spec: Questionnaire, keys: Sequence[str] | None = None,
                             joiner: str = DEFAULT_JOINER) -> DataFrame:
    """One row per response, one merged-value column per question key (categories merged)."""
    keys = list(keys) if keys is not None else list(spec.question_keys())
    return _pivot_joined(joined_answers(long_df, joiner), keys, "question_key")


def pivot_stored_by_category(long_df: DataFrame, spec: Questionnaire, keys: Sequence[str] | None = None,
                             joiner: str = DEFAULT_JOINER, col_sep: str = "__") -> DataFrame:
    """One row per response, one merged-value column per ``question<sep>category`` key."""
    if keys is None:
        pairs = spec.key_categories()
        keys = sorted(dict.fromkeys(k if c in (None, "", "all") else f"{k}{col_sep}{c}" for k, c in pairs))
    with_key = long_df.withColumn("column_key", column_key(F.col("question_key"), F.col("category"), col_sep))
    return _pivot_joined(joined_answers(with_key, joiner, key_col="column_key"), keys, "column_key")


def fold_stored_flags(flagged: DataFrame, key_col: str = "question_key") -> DataFrame:
    """Per (response_id, key): ``all_pass`` (AND of dq_pass) and ``reasons`` (distinct non-empty
    reason strings in first-seen order joined by ``;``, null when all rows pass)."""
    cols = ["response_id", key_col]
    reason = F.nullif(F.col("dq_failed_reason"), F.lit(""))
    firsts = flagged.groupBy(*cols, reason.alias("_v")).agg(F.min("ord").alias("_o"),
                                                          F.bool_and("dq_pass").alias("_p"))
    entries = F.collect_list(F.when(F.col("_v").isNotNull(), F.struct(F.col("_o"), F.col("_v"))))
    return firsts.groupBy(*cols).agg(
        F.bool_and("_p").alias("all_pass"),
        F.nullif(F.array_join(F.transform(F.array_sort(entries), lambda x: x["_v"]), ";"), F.lit("")).alias("reasons"),
    )


def pivot_stored_with_flags(flagged: DataFrame, keys: Sequence[str], *, key_col: str = "question_key",
                            flags: Iterable[str] | None = None, joiner: str = DEFAULT_JOINER, sep: str = "__",
                            layout: str = "question", meta: Sequence[str] = (),
                            questions: Sequence[str] = ()) -> DataFrame:
    """One row per response of a flagged long table: per key its merged value and, per chosen flag,
    the AND over the key's answers (``dq_failed_reason``: distinct non-empty reason strings in
    first-seen order joined by ``;``, null when all pass).

    ``layout="question"`` orders the columns as the wide table by question (meta first, then as in
    ``questions``); ``layout="category"`` puts all values first, then one block per
    flag in key order. Every step groups on ``response_id`` first, so a table partitioned by
    response (see the loading helpers) is aggregated without a new shuffle; a key absent from a
    response gives null cells.
    """
    flag_list = _check_flags(flags)
    bool_flags = [f for f in flag_list if f != "dq_failed_reason"]
    group = ["response_id", key_col]
    v = clean_text(F.col("value"))
    r = F.nullif(F.col("dq_failed_reason"), F.lit(""))
    step1 = flagged.groupBy(*group, v.alias("_v"), r.alias("_r")).agg(
        F.min("ord").alias("_o"), *[F.bool_and(f).alias(f) for f in bool_flags])

    def first_seen(col: str, join_with: str) -> Column:
        entries = F.collect_list(F.when(F.col(col).isNotNull(), F.struct(F.col("_o"), F.col(col))))
        ordered = F.transform(F.array_sort(entries), lambda e: e[col])
        return F.nullif(F.array_join(F.array_distinct(ordered), join_with), F.lit(""))

    measures = [first_seen("_v", joiner).alias("value")]
    measures += [F.bool_and(f).alias(f) for f in bool_flags]
    if "dq_failed_reason" in flag_list:
        measures.append(first_seen("_r", ";").alias("dq_failed_reason"))
    per_key = step1.groupBy(*group).agg(*measures)
    cells = F.struct(*[F.col(c) for c in ["value", *flag_list]])
    m = F.map_from_entries(F.collect_list(F.when(F.col(key_col).isin(list(keys)), F.struct(F.col(key_col), cells))))
    per_response = per_key.groupBy("response_id").agg(m.alias("_m"))
    value_cols = [(k, F.col("_m")[k]["value"]) for k in keys]
    flag_cols = [(f"{k}{sep}{f}", F.col("_m")[k][f]) for k in keys for f in flag_list]
    if layout == "question":
        named = dict(value_cols + flag_cols)
        order = in_question_order(list(named), ["response_id", *meta], questions, sep)
        return per_response.select("response_id", *[named[n].alias(n) for n in order if n != "response_id"])
    blocks = _flag_blocks(flag_cols, list(keys), flag_list)
    return per_response.select("response_id", *[c.alias(n) for n, c in value_cols + blocks])
