"""Declarative description of a questionnaire.

A :class:`Questionnaire` says which columns carry submission metadata, which business categories
exist, which answers are choices from a vocabulary, and how the columns of a flat extract map to
question keys (the *layout*). Operators read everything from the spec; none hard-codes a
question name. :data:`VALUE_CHAIN` is the built-in profiling form for coffee value-chain actors.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class Category:
    """A business category: its suffix in column names, its yes/no flag column and its label."""

    suffix: str
    flag_key: str
    label: str

    @property
    def code(self) -> str:
        """Label prefix used when answers are labelled with their category (``HS: ...``)."""
        return self.suffix.upper()


@dataclass(frozen=True)
class Emit:
    """One step of the layout: which extract columns feed which question key.

    kind:
      ``flags``         one row per selected category flag, valued with the category label;
      ``scalar``        one row from ``column``; a null row when the column is absent unless
                        ``optional`` (then no row);
      ``per_category``  ``column`` is a template with ``{s}``; one row per category whose column
                        exists (``only`` restricts the categories);
      ``list``          a multi-select cell: one row per item, one null row when empty or absent;
      ``per_category_list`` a multi-select template, one list per existing category column;
      ``gps``           a GPS object: latitude and longitude rows, or one raw row.
    """

    kind: str
    key: str
    column: str | None = None
    category: str | None = None
    source: str = "responses"
    labelled: bool = False
    optional: bool = False
    only: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Questionnaire:
    meta_columns: tuple[str, ...]
    id_column: str
    categories: tuple[Category, ...]
    vocabularies: dict[str, tuple[str, ...]]
    choice_lists: dict[str, str]
    truthy: tuple[str, ...]
    category_aliases: tuple[str, ...]
    layout: tuple[Emit, ...]
    ignored_columns: tuple[str, ...] = ()
    gps_keys: tuple[str, str, str] = ("latitude", "longitude", "raw")
    other_suffix: str = "other"
    stored_passthrough: tuple[str, ...] = field(default_factory=tuple)
    column_order: tuple[str, ...] = ()  # question keys in the order of their columns in a wide table

    # ---- derived views -------------------------------------------------------------------

    @property
    def suffixes(self) -> tuple[str, ...]:
        return tuple(c.suffix for c in self.categories)

    def category(self, suffix: str) -> Category:
        for c in self.categories:
            if c.suffix == suffix:
                return c
        raise KeyError(suffix)

    def labels_except_other(self) -> tuple[str, ...]:
        return tuple(c.label for c in self.categories if c.suffix != self.other_suffix)

    def keys_of(self, kind: str) -> tuple[str, ...]:
        return tuple(dict.fromkeys(e.key for e in self.layout if e.kind == kind))

    def gps_question_keys(self) -> tuple[str, str, str]:
        gps = next(e for e in self.layout if e.kind == "gps")
        lat, lon, raw = self.gps_keys
        return (f"{gps.key}_{lat}", f"{gps.key}_{lon}", f"{gps.key}_{raw}")

    def question_keys(self, passthrough: tuple[str, ...] | None = None) -> tuple[str, ...]:
        """All question keys in emission order, followed by pass-through columns."""
        keys: list[str] = []
        for e in self.layout:
            if e.kind == "gps":
                keys.extend(self.gps_question_keys())
            else:
                keys.append(e.key)
        keys.extend(self.stored_passthrough if passthrough is None else passthrough)
        return tuple(dict.fromkeys(keys))

    def key_categories(self, passthrough: tuple[str, ...] | None = None) -> tuple[tuple[str, str | None], ...]:
        """Every (question key, category) pair the layout can emit, in emission order."""
        pairs: list[tuple[str, str | None]] = []
        for e in self.layout:
            if e.kind == "flags":
                pairs.extend((e.key, s) for s in self.suffixes)
            elif e.kind in ("per_category", "per_category_list"):
                pairs.extend((e.key, s) for s in (e.only or self.suffixes))
            elif e.kind == "gps":
                pairs.extend((k, None) for k in self.gps_question_keys())
            else:
                pairs.append((e.key, e.category))
        pairs.extend((k, None) for k in (self.stored_passthrough if passthrough is None else passthrough))
        return tuple(dict.fromkeys(pairs))

    def consumed_columns(self) -> set[str]:
        """Extract columns the layout reads (everything else passes through as its own question)."""
        cols: set[str] = {c.flag_key for c in self.categories}
        for e in self.layout:
            if e.column is None:
                continue
            if "{s}" in e.column:
                cols.update(e.column.format(s=s) for s in (e.only or self.suffixes))
            else:
                cols.add(e.column)
        return cols

    def passthrough_columns(self, columns: list[str]) -> tuple[str, ...]:
        skip = self.consumed_columns() | set(self.meta_columns) | set(self.ignored_columns)
        return tuple(c for c in columns if c not in skip)

    def with_tables(self, categories: DataFrame | None = None, choice_options: DataFrame | None = None,
                    max_rows: int = 10_000) -> "Questionnaire":
        """A copy whose categories and vocabularies come from reference tables.

        The tables are configuration (a few dozen rows); their size is checked before they are
        read into the plan as literals.
        """
        spec = self
        if categories is not None:
            rows = _bounded_rows(categories.select("suffix", "flag_key", "label", "position"), max_rows)
            rows.sort(key=lambda r: (r["position"], r["suffix"]))
            spec = replace(spec, categories=tuple(Category(r["suffix"], r["flag_key"], r["label"]) for r in rows))
        if choice_options is not None:
            rows = _bounded_rows(choice_options.select("list_name", "option", "position").distinct(), max_rows)
            lists: dict[str, list[tuple[int, str]]] = {}
            for r in rows:
                lists.setdefault(r["list_name"], []).append((r["position"], r["option"]))
            vocab = {k: tuple(o for _, o in sorted(v)) for k, v in lists.items()}
            spec = replace(
                spec,
                vocabularies={**spec.vocabularies, **vocab},
                truthy=vocab.get("truthy", spec.truthy),
                category_aliases=vocab.get("business_category_alias", spec.category_aliases),
            )
        return spec


def _bounded_rows(df: DataFrame, max_rows: int) -> list:
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"reference table has more than {max_rows} rows; it is not configuration")
    return rows


# ---- the built-in questionnaire -------------------------------------------------------------

# Submission metadata columns, in output order.
_META = (
    "response_id", "project_id", "questionnaire_id", "questionnaire_id_text", "uai_id", "adm_2_id",
    "submitted_by_id", "user_id", "created", "modified", "date_modified", "start_time", "end_time",
    "is_test", "farm_id",
)

# Business categories in emission order: suffix, flag column, label (exact spelling).
_CATEGORIES = (
    Category("gf", "q_vca_grading_facility", "Grading facilities"),
    Category("hs", "q_vca_hulling_station", "Hulling station"),
    Category("wh", "q_vca_warehouse", "Warehouses"),
    Category("mill", "q_vca_mill", "Wet mills/Pulperly"),
    Category("shop", "q_vca_shop", "Coffee shops/ brewers"),
    Category("store", "q_vca_store", "Stores"),
    Category("trader", "q_vca_trader", "Traders"),
    Category("roaster", "q_vca_roaster", "Roasters/Roasteries"),
    Category("exporter", "q_vca_exporter", "Exporters"),
    Category("extractor", "q_vca_extractor", "Coffee extractors"),
    Category("other", "q_vca_other", "Other"),
)

# Allowed answers per vocabulary, in the form's order.
_VOCABULARIES = {
    "type_of_vca": ("Individual", "Registered Company", "Cooperative"),
    "vca_position": ("Owner", "Manager"),
    "gender": ("Male", "Female"),
    "yes_no": ("Yes", "No"),
    "type_of_coffee": ("Arabica", "Robusta", "Both", "Does not apply"),
    "coffee_form": ("Red Cherries", "Kiboko", "Parchment", "DRUGAR", "FAQ (clean)", "Graded", "Roasted",
                    "Does not apply"),
    "receive_coffee_from": ("Farmers", "Trader", "Cooperative", "Exporter", "Other", "Does not apply"),
}

# Texts that mark a category flag as selected (compared lower-cased).
_TRUTHY = ("yes", "true", "1", "y", "on", "checked")

# Accepted spellings of a named other category besides the exact labels (compared lower-cased).
_ALIASES = ("trader", "huller", "grader", "roaster", "exporter", "extractor", "shop", "coffee shop", "store",
            "warehouse", "mill", "wet mill")

# Question key -> vocabulary checked with exact case.
_CHOICE_LISTS = {
    "q1_type_of_vca": "type_of_vca",
    "q2_vca_position": "vca_position",
    "q22_type_of_coffee": "type_of_coffee",
    "q22_type_of_coffee_all": "type_of_coffee",
    "q23_coffee_form": "coffee_form",
    "q23_coffee_form_all": "coffee_form",
    "q26_receive_coffee_from": "receive_coffee_from",
    "q26_receive_coffee_from_all": "receive_coffee_from",
}

_NOT_OTHER = tuple(c.suffix for c in _CATEGORIES if c.suffix != "other")

# Extract column -> question key, in emission order.
_LAYOUT = (
    Emit("flags", "q13_business_category"),
    Emit("scalar", "q1_type_of_vca", "q_type_of_vca"),
    Emit("scalar", "q2_vca_position", "q_vca_position"),
    Emit("scalar", "q3_full_name", "fr_name", source="farmer_responses"),
    Emit("scalar", "q4_age", "fr_age", source="farmer_responses"),
    Emit("scalar", "q5_gender", "fr_gender", source="farmer_responses"),
    Emit("scalar", "q6_phone_number", "fr_phone_number", source="farmer_responses"),
    Emit("scalar", "q7_email", "q_vca_email_address"),
    Emit("scalar", "q8_has_national_id", "q_vca_id_number_available"),
    Emit("scalar", "q9_national_id_number", "q_vca_id_number"),
    Emit("scalar", "q11_is_legally_registered", "q_legally_registered"),
    Emit("scalar", "q12_tin_number", "q_tin_number"),
    Emit("per_category", "q15_business_name", "q_{s}_business_name", labelled=True),
    Emit("per_category", "q16_business_address", "q_{s}_bussines_address", labelled=True),
    Emit("per_category", "q18_max_operating_capacity", "q_{s}_max_operating_capacity", labelled=True),
    Emit("per_category", "q19_max_storage", "q_{s}_max_storage", labelled=True),
    Emit("per_category", "q21_total_processing_per_year", "q_total_processing_per_year_{s}", labelled=True,
         only=("hs",)),
    Emit("scalar", "q20_hullers_operated", "q_huller_operated"),
    Emit("list", "q22_type_of_coffee_all", "q_type_coffee_sourced_json", category="all"),
    Emit("per_category_list", "q22_type_of_coffee", "q_type_coffee_sourced_{s}_json", labelled=True,
         only=_NOT_OTHER),
    Emit("list", "q23_coffee_form_all", "q_coffee_form_json", category="all"),
    Emit("per_category_list", "q23_coffee_form", "q_coffee_form_{s}_json", labelled=True, only=_NOT_OTHER),
    Emit("list", "q26_receive_coffee_from_all", "q_recieve_coffee_from_json", category="all"),
    Emit("per_category_list", "q26_receive_coffee_from", "q_recieve_coffee_from_{s}_json", labelled=True,
         only=_NOT_OTHER),
    Emit("scalar", "q24_districts_received_from", "q_district_coffee_received", category="all"),
    Emit("per_category", "q24_districts_received_from", "q_district_coffee_received_{s}", labelled=True,
         only=_NOT_OTHER),
    Emit("scalar", "q25_annual_kgs_received", "q_coffee_recieved_in_a_year_kgs", category="all"),
    Emit("per_category", "q25_annual_kgs_received", "q_coffee_recieved_in_a_year_kgs_{s}", labelled=True,
         only=_NOT_OTHER),
    Emit("gps", "q28_vca_gps", "q28_vca_gps_json", optional=True),
    Emit("scalar", "q_candidate_name", "q_candidate_name"),
    Emit("scalar", "q_candidate_phone", "q_candidate_phone"),
    Emit("scalar", "q_candidate_id_number", "q_candidate_id_number"),
    Emit("scalar", "q14_other_business_category", "q_other_business_category", optional=True),
)

# Questions in the order of the printed form.
_COLUMN_ORDER = (
    "q1_type_of_vca", "q2_vca_position", "q3_full_name", "q4_age", "q5_gender", "q6_phone_number", "q7_email",
    "q8_has_national_id", "q9_national_id_number", "q11_is_legally_registered", "q12_tin_number",
    "q13_business_category", "q14_other_business_category", "q15_business_name", "q16_business_address",
    "q18_max_operating_capacity", "q19_max_storage", "q20_hullers_operated", "q21_total_processing_per_year",
    "q22_type_of_coffee", "q22_type_of_coffee_all", "q23_coffee_form", "q23_coffee_form_all",
    "q24_districts_received_from", "q25_annual_kgs_received", "q26_receive_coffee_from",
    "q26_receive_coffee_from_all", "q28_vca_gps", "q28_vca_gps_latitude", "q28_vca_gps_longitude", "q28_vca_gps_raw",
)

VALUE_CHAIN = Questionnaire(
    meta_columns=_META,
    id_column="response_id",
    categories=_CATEGORIES,
    vocabularies=_VOCABULARIES,
    choice_lists=_CHOICE_LISTS,
    truthy=_TRUTHY,
    category_aliases=_ALIASES,
    layout=_LAYOUT,
    ignored_columns=("metadata_json",),
    # Columns a stored long table of the standard extract carries beyond the layout.
    stored_passthrough=("cce_id", "q_vca_gender", "fr_id_number"),
    column_order=_COLUMN_ORDER,
)
