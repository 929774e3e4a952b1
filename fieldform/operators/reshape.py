"""Reshape a flat extract (one row per submission) into answers, one per question x category x item.

The layout of the questionnaire says which columns feed which question key. For every key the
answers of one submission are known at plan time, except multi-select items, so each key becomes
a short list of answer structs built inside the row: single answers as plain expressions (kept in
whole-stage code generation), multi-select items through ``transform``. The long table is the
concatenation of all lists exploded once; the wide tables fold the same lists without any
shuffle (see :mod:`fieldform.operators.pivot`).

Every answer struct carries ``question_key, category, value, source, original_field`` and, when
rules are given, the six flags, ``dq_pass`` and ``dq_failed_reason``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from fieldform.functions import sql
from fieldform.operators.rules import (ALL_FLAG_COLUMNS, Context, Rule, needs_number, rule_hits_for_key, rules_for,
                                       verdict_fields)
from fieldform.spec import Emit, Questionnaire

ANSWER_FIELDS = ("question_key", "category", "value", "source", "original_field")


@dataclass
class Element:
    """One answer (SQL text of its struct) whose existence is known per row (``exists`` None
    means always). ``stages`` are (level, column, SQL) the struct refers to: level 0 the value
    read as a number, level 1 each rule's failure condition; each is computed once per row."""

    struct: str
    exists: str | None = None
    stages: list[tuple[int, str, str]] = field(default_factory=list)
    fields: dict[str, str] | None = None   # SQL of each struct field, for folds that skip the struct

    def member(self, name: str) -> str:
        """SQL of one field of the answer."""
        return self.fields[name] if self.fields is not None else f"{self.struct}.{name}"

    def or_null(self) -> str:
        return self.struct if self.exists is None else f"CASE WHEN {self.exists} THEN {self.struct} END"


@dataclass
class Group:
    """The answers of one (question key, category) pair of a submission: fixed answers and
    answer lists (SQL text of ``array<struct>`` values)."""

    key: str
    category: str | None
    static: list[Element] = field(default_factory=list)
    dynamic: list[str] = field(default_factory=list)


@dataclass(frozen=True)
class ReshapeOptions:
    label_categories: bool = False   # prefix per-category answers with their category code
    with_flags: bool = True          # attach the quality flags to every answer


def _name(prefix: str, column: str) -> str:
    return f"__{prefix}_{column}"


def _ref(prefix: str, column: str) -> str:
    return sql.ident(_name(prefix, column))


def prepare(df: DataFrame, spec: Questionnaire) -> DataFrame:
    """First stage: every cell the layout reads, cleaned once, plus the row's rule context.

    Later stages refer to these columns by name, so each cleaning expression is evaluated once
    per row however many rules read it.
    """
    cols = list(df.columns)
    present = set(cols)
    meta = [c for c in spec.meta_columns if c in present]
    out: list[str] = [sql.ident(c) for c in meta]
    done: set[str] = set()
    # multi-select cells are trimmed once in a stage of their own: the decoder reads them often
    list_cells = [c for e in spec.layout if e.kind in ("list", "per_category_list")
                  for c in ([e.column.format(s=s) for s in (e.only or spec.suffixes)] if "{s}" in e.column else [e.column])
                  if c in present]
    list_cells = list(dict.fromkeys(list_cells))
    if list_cells:
        df = df.selectExpr("*", *[f"{sql.strip_text(sql.ident(c))} AS {_ref('s', c)}" for c in list_cells])

    def add(name: str, expr: str) -> None:
        if name not in done:
            done.add(name)
            out.append(f"{expr} AS {sql.ident(name)}")

    for c in spec.categories:
        if c.flag_key in present:
            add(_name("t", c.flag_key), sql.is_truthy(sql.ident(c.flag_key), spec.truthy))
    for emit in spec.layout:
        if emit.column is None:
            continue
        names = [emit.column.format(s=s) for s in (emit.only or spec.suffixes)] if "{s}" in emit.column else [emit.column]
        for column in names:
            if column not in present:
                continue
            cell = sql.ident(column)
            if emit.kind in ("list", "per_category_list"):
                add(_name("l", column), sql.list_items(_ref("s", column)))
            elif emit.kind == "gps":
                text = f"CASE WHEN from_json({cell}, 'map<string,string>') IS NOT NULL THEN {cell} ELSE {sql.python_literals_as_json(cell)} END"
                point = f"from_json({text}, 'struct<latitude:string,longitude:string>')"
                add(_name("gobj", column), sql.json_object_test(cell))
                add(_name("glat", column), sql.clean_text(f"{point}.latitude"))
                add(_name("glon", column), sql.clean_text(f"{point}.longitude"))
                add(_name("v", column), sql.clean_text(cell))
            else:
                add(_name("v", column), sql.clean_text(cell))
    for column in spec.passthrough_columns(cols):
        add(_name("v", column), sql.clean_text(sql.ident(column)))

    def clean(c: str) -> str:
        return sql.clean_text(sql.ident(c)) if c in present else sql.NULL_STRING

    picks = [f"CASE WHEN {sql.is_truthy(sql.ident(c.flag_key), spec.truthy)} THEN {sql.lit(c.suffix)} END"
             if c.flag_key in present else sql.NULL_STRING for c in spec.categories]
    add("__sel", f"array_compact(array({', '.join(picks)}))")
    add("__has_tin", f"({clean('q_tin_number')} IS NOT NULL)")
    add("__has_id", f"(coalesce({clean('q_vca_id_number')}, {clean('fr_id_number')}) IS NOT NULL)")
    return df.selectExpr(*out)


def prepared_context(spec: Questionnaire) -> Context:
    return Context(selected="__sel", has_tin="__has_tin", has_id="__has_id",
                   other_selected=f"array_contains(__sel, {sql.lit(spec.other_suffix)})")


def _answer_fields(key: str, category: str | None, value: str, source: str, original: str,
                   rules: tuple[Rule, ...] | None, ctx: Context, hits: list[tuple[str, str, str]] | None = None
                   ) -> list[tuple[str, str]]:
    cat = sql.lit(category)
    fields = [("question_key", sql.lit(key)), ("category", cat), ("value", value), ("source", sql.lit(source)),
              ("original_field", sql.lit(original))]
    if rules is not None:
        fields += verdict_fields(value, hits if hits is not None else rule_hits_for_key(rules, key, value, cat, ctx))
    return fields


def _struct(fields: list[tuple[str, str]]) -> str:
    return "named_struct(" + ", ".join(f"'{n}', {e}" for n, e in fields) + ")"


def _answer(key: str, category: str | None, value: str, source: str, original: str,
            rules: tuple[Rule, ...] | None, ctx: Context, hits: list[tuple[str, str, str]] | None = None) -> str:
    return _struct(_answer_fields(key, category, value, source, original, rules, ctx, hits))


class _Stager:
    """Builds fixed answers whose number reading and rule conditions are staged columns, so the
    answer struct, its flags, its verdict and its reasons all read each condition once."""

    def __init__(self, rules: tuple[Rule, ...] | None, ctx: Context):
        self.rules, self.ctx, self.count = rules, ctx, 0

    def element(self, key: str, category: str | None, value: str, source: str, original: str,
                exists: str | None = None) -> Element:
        if self.rules is None:
            fields = _answer_fields(key, category, value, source, original, None, self.ctx)
            return Element(_struct(fields), exists, fields=dict(fields))
        i = self.count
        self.count += 1
        stages: list[tuple[int, str, str]] = []
        n = None
        if needs_number(self.rules, key):
            n = f"__n{i}"
            stages.append((0, n, sql.lenient_number(value)))
        hits = []
        for j, (flag, cond, reason) in enumerate(rule_hits_for_key(self.rules, key, value, sql.lit(category),
                                                                   self.ctx, n=n)):
            name = f"__h{i}_{j}"
            stages.append((1, name, f"coalesce({cond}, false)"))
            hits.append((flag, name, reason))
        fields = _answer_fields(key, category, value, source, original, self.rules, self.ctx, hits)
        return Element(_struct(fields), exists, stages, dict(fields))


def answer_groups(spec: Questionnaire, source_columns: list[str], options: ReshapeOptions = ReshapeOptions()
                  ) -> list[Group]:
    """The answer groups of every submission row, in emission order, over :func:`prepare` output.

    ``source_columns`` are the columns of the extract before preparation.
    """
    cols = set(source_columns)
    rules = rules_for(spec) if options.with_flags else None
    ctx = prepared_context(spec)
    stager = _Stager(rules, ctx)
    groups: list[Group] = []

    def value_of(c: str) -> str:
        return _ref("v", c) if c in cols else sql.NULL_STRING

    def labelled(v: str, suffix: str, emit: Emit) -> str:
        if options.label_categories and emit.labelled:
            return f"concat({sql.lit(spec.category(suffix).code + ': ')}, {v})"
        return v

    def list_answers(emit: Emit, column: str, category: str | None, suffix: str | None) -> str:
        items = _ref("l", column) if column in cols else sql.EMPTY_STRINGS
        padded = f"CASE WHEN size({items}) = 0 THEN array({sql.NULL_STRING}) ELSE {items} END"
        body = _answer(emit.key, category, labelled("x", suffix, emit) if suffix else "x", emit.source, column, rules, ctx)
        return f"transform({padded}, x -> {body})"

    for emit in spec.layout:
        if emit.kind == "flags":
            for c in spec.categories:
                if c.flag_key not in cols:
                    continue
                el = stager.element(emit.key, c.suffix, sql.lit(c.label), emit.source, c.flag_key,
                                    _ref("t", c.flag_key))
                groups.append(Group(emit.key, c.suffix, static=[el]))
        elif emit.kind == "scalar":
            if emit.column not in cols and emit.optional:
                continue
            el = stager.element(emit.key, emit.category, value_of(emit.column), emit.source, emit.column)
            groups.append(Group(emit.key, emit.category, static=[el]))
        elif emit.kind == "per_category":
            for s in emit.only or spec.suffixes:
                column = emit.column.format(s=s)
                if column not in cols:
                    continue
                v = labelled(value_of(column), s, emit)
                groups.append(Group(emit.key, s, static=[stager.element(emit.key, s, v, emit.source, column)]))
        elif emit.kind == "list":
            groups.append(Group(emit.key, emit.category, dynamic=[list_answers(emit, emit.column, emit.category, None)]))
        elif emit.kind == "per_category_list":
            for s in emit.only or spec.suffixes:
                column = emit.column.format(s=s)
                if column in cols:
                    groups.append(Group(emit.key, s, dynamic=[list_answers(emit, column, s, s)]))
        elif emit.kind == "gps":
            if emit.column not in cols:
                continue
            lat_key, lon_key, raw_key = spec.gps_question_keys()
            is_object = _ref("gobj", emit.column)
            lat = stager.element(lat_key, None, _ref("glat", emit.column), emit.source, emit.column, is_object)
            lon = stager.element(lon_key, None, _ref("glon", emit.column), emit.source, emit.column, is_object)
            raw = stager.element(raw_key, None, value_of(emit.column), emit.source, emit.column, f"NOT {is_object}")
            groups += [Group(lat_key, None, static=[lat]), Group(lon_key, None, static=[lon]),
                       Group(raw_key, None, static=[raw])]
        else:
            raise ValueError(f"unknown layout step {emit.kind}")

    for column in spec.passthrough_columns(source_columns):
        groups.append(Group(column, None, static=[stager.element(column, None, value_of(column), "responses", column)]))
    return groups


def materialize(prepared: DataFrame, groups: list[Group], keep: list[str], structs: bool = True
                ) -> tuple[DataFrame, list[Group]]:
    """Second stage: every answer list, and with ``structs`` every fixed answer's struct, becomes
    a column of its own, so the folds and the explode that follow read each one without
    rebuilding it. Before it, the staged numbers and then the rule conditions of the fixed answers
    are added as columns. Without ``structs`` the fixed answers stay as field expressions over
    those columns (a fold reads each field once, so no struct needs to be built)."""
    for level in (0, 1):
        staged = [f"{expr} AS {name}" for g in groups for e in g.static for lv, name, expr in e.stages if lv == level]
        if staged:
            prepared = prepared.selectExpr("*", *staged)
    if not structs:
        lists = [f"{d} AS __d{i}" for i, d in enumerate(d for g in groups for d in g.dynamic)]
        renamed, i = [], 0
        for g in groups:
            ng = Group(g.key, g.category, static=list(g.static))
            for _ in g.dynamic:
                ng.dynamic.append(f"__d{i}")
                i += 1
            renamed.append(ng)
        return prepared.selectExpr("*", *lists), renamed
    cols: list[str] = [sql.ident(c) for c in keep]
    out: list[Group] = []
    i = 0
    for g in groups:
        ng = Group(g.key, g.category)
        for e in g.static:
            cols.append(f"{e.struct} AS __e{i}")
            exists = None
            if e.exists is not None:
                cols.append(f"{e.exists} AS __x{i}")
                exists = f"__x{i}"
            ng.static.append(Element(f"__e{i}", exists))
            i += 1
        for d in g.dynamic:
            cols.append(f"{d} AS __d{i}")
            ng.dynamic.append(f"__d{i}")
            i += 1
        out.append(ng)
    return prepared.selectExpr(*cols), out


def staged_groups(df: DataFrame, spec: Questionnaire, options: ReshapeOptions = ReshapeOptions(),
                  structs: bool = True) -> tuple[DataFrame, list[Group], list[str]]:
    """Prepare, build and materialise the answer groups of an extract.

    Returns the staged DataFrame, its groups and the meta columns it carries.
    """
    meta = [c for c in spec.meta_columns if c in df.columns]
    prepared = prepare(df, spec)
    groups = answer_groups(spec, list(df.columns), options)
    staged, groups = materialize(prepared, groups, meta, structs)
    return staged, groups, meta


def group_array(g: Group) -> str:
    """All answers of a group as one array (absent ones removed)."""
    parts = []
    if g.static:
        if all(e.exists is None for e in g.static):
            parts.append("array(" + ", ".join(e.struct for e in g.static) + ")")
        else:
            parts.append("array_compact(array(" + ", ".join(e.or_null() for e in g.static) + "))")
    parts.extend(g.dynamic)
    return parts[0] if len(parts) == 1 else "concat(" + ", ".join(parts) + ")"


def all_answers(groups: list[Group]) -> str:
    """The answers of all groups as one array, in emission order."""
    return "concat(" + ", ".join(group_array(g) for g in groups) + ")"


def answer_counts(df: DataFrame, spec: Questionnaire) -> DataFrame:
    """``answers``: how many rows each row of the extract has in the long table."""
    staged, groups, _ = staged_groups(df, spec, ReshapeOptions(with_flags=False))
    return staged.selectExpr(f"size({all_answers(groups)}) AS answers")


def reshape_long(df: DataFrame, spec: Questionnaire, options: ReshapeOptions = ReshapeOptions()) -> DataFrame:
    """One row per answer: the meta columns, ``ord`` (1-based emission order within the
    submission), the answer fields and, with ``with_flags``, the quality flags.

    A single ``posexplode`` over the concatenated answer lists: one scan, no shuffle.
    """
    staged, groups, meta = staged_groups(df, spec, options)
    answers = all_answers(groups)
    fields = list(ANSWER_FIELDS) + (list(ALL_FLAG_COLUMNS) if options.with_flags else [])
    metas = [sql.ident(c) for c in meta]
    exploded = staged.selectExpr(*metas, f"posexplode({answers}) AS (_pos, _a)")
    return exploded.selectExpr(*metas, "CAST(_pos + 1 AS INT) AS ord", *[f"_a.{f} AS {f}" for f in fields])
