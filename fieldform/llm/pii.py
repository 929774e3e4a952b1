"""Personal data in texts, and the terms around it that would still give it away.

Mail addresses, IP addresses, payment cards and phone numbers are found by pattern. Masking them is
not enough where a nearby term, such as a name, occurs almost only together with one of them. The
corpus shows how strongly a term reveals an entity: its disclosure is the pointwise mutual
information of term and entity as a share of the entity's own information. Terms above the threshold
are masked as well, in every text that holds them. So are passwords, keys and tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldform.sources.tables import save_shared

KINDS = ("email", "ip", "card", "phone")
# Possessive repeats and the start conditions only keep long runs from being tried again and again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){12,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A value counts as a secret if it has letters and digits and such a name stands before it.
SECRET_NAME = r"""(?i)(?:token|secret|passw(?:or)?d|pwd|api[_-]?key|(?:access|private|secret|auth)[_-]?key|credential)s?["\x27]?\s{0,3}[:=]"""
SECRET = (r"""(?<![A-Za-z0-9_+/.~-])(?<=""" + SECRET_NAME.replace("(?i)", "(?i:", 1) + r""")\s{0,3}["\x27]?)[A-Za-z0-9_+/.~-]{8,}+={0,2}""")
TERM = r"\p{L}{2,}+"
NEAR_CHARS = 400
LEAST_CONTEXTS = 3
LEAST_DISCLOSURE = 0.95
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"


def find_spans(text: str, pattern: str, kind: str) -> Column:
    """Matches of a pattern column in a text column, as an array of (kind, start, end, value).

    Offsets are code points, the end is exclusive. The text between the matches gives the offsets.
    """
    gaps, found = f"split({text}, {pattern}, -1)", f"regexp_extract_all({text}, {pattern}, 0)"
    return F.expr(f"""aggregate(cast(arrays_zip({found}, {gaps}) as array<struct<m:string,g:string>>), cast(struct(0 as at, array() as spans) as
        struct<at:int,spans:{SPAN}>), (a, x) -> if(x.m is null, a, cast(struct(
            a.at + char_length(x.g) + char_length(x.m) as at,
            concat(a.spans, array(struct('{kind}' as kind, a.at + char_length(x.g) as start,
                a.at + char_length(x.g) + char_length(x.m) as end, x.m as value))) as spans)
            as struct<at:int,spans:{SPAN}>)), a -> a.spans)""")


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        number = lambda part: F.regexp_replace(part, "^0+", "")
        return F.forall(F.split(value, r"\."), lambda p: (F.length(number(p)) < 3) | (F.length(number(p)) == 3) & (number(p) <= "255"))
    if kind == "card":  # Luhn: from the right, every second digit counts double, less 9 above 9
        digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), F.lit(0)))
        worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
        return F.length(_digits(value)).between(13, 19) & (F.aggregate(worth, F.lit(0), lambda a, x: a + x) % 10 == 0)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def find_entities(documents: DataFrame) -> DataFrame:
    """Adds ``spans``: the personal data in each whole text, by kind and then start."""
    hints = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+")),
             "ip": F.col("text").rlike(r"[0-9]\.[0-9]"), "card": F.col("text").rlike(r"[0-9][\x20-]?[0-9][\x20-]?[0-9]")}
    none = F.expr(f"cast(array() as {SPAN})")
    rows = documents.withColumn("text", F.coalesce("text", F.lit("")))
    for kind in KINDS:
        pattern = "r'" + PATTERNS[kind] + "'"
        rows = rows.withColumn(f"_{kind}", F.when(hints[kind], find_spans("text", pattern, kind)).otherwise(none))
    check = lambda kind: lambda s: _valid(kind, s["value"])
    valid = [F.filter(f"_{kind}", check(kind)) for kind in KINDS]
    return rows.withColumn("spans", F.concat(*valid)).drop(*[f"_{kind}" for kind in KINDS])


def find_secrets(documents: DataFrame) -> DataFrame:
    """Adds ``secrets``: passwords, keys and tokens that a text gives to a name such as ``token = ...``."""
    mixed = lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
    found = F.filter(find_spans("text", "r'" + SECRET + "'", "secret"), mixed)
    return documents.withColumn("secrets", F.when(F.col("text").rlike(SECRET_NAME), found).otherwise(F.expr(f"cast(array() as {SPAN})")))


def _words(text: Column | str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def revealing_terms(found: DataFrame, documents: DataFrame) -> DataFrame:
    """The distinct ``term`` values that give an entity away.

    ``found`` has ``row``, ``text`` and ``spans`` of the texts with personal data. A term counts if it
    stands near the entity in at least three different surroundings, and in at least half as many as
    texts, so copies of one text prove nothing, edited or not. The term itself is no part of its
    surroundings. How often it occurs elsewhere is counted over all documents.
    """
    near = found.select("row", "text", F.explode("spans").alias("s")).select(
        "row", F.lower("s.value").alias("entity"),
        F.expr(f"substring(text, greatest(1, s.start + 1 - {NEAR_CHARS}), least(s.start, {NEAR_CHARS}))").alias("before"),
        F.expr(f"substring(text, s.end + 1, {NEAR_CHARS})").alias("after"))
    words = near.withColumn("words", F.array_union(_words("before"), _words("after"))).withColumn(
        "hashes", F.slice(F.array_sort(F.transform("words", lambda w: F.xxhash64(w))), 1, 2))
    terms = words.select("row", "entity", "hashes", F.explode("words").alias("term"))
    others = F.when(F.get("hashes", F.lit(0)) == F.xxhash64("term"), F.get("hashes", F.lit(1))).otherwise(F.get("hashes", F.lit(0)))
    by_text = terms.groupBy("entity", "term", "row").agg(F.min(others).alias("surroundings"))
    together = save_shared(by_text.groupBy("entity", "term").agg(
        F.count(F.lit(1)).alias("both"), F.count_distinct("surroundings").alias("contexts"))
        .where((F.col("contexts") >= LEAST_CONTEXTS) & (2 * F.col("contexts") >= F.col("both"))), "terms")
    entities = found.select(F.explode(F.array_distinct(F.transform("spans", lambda s: F.lower(s["value"])))).alias("entity")).groupBy(
        "entity").agg(F.count(F.lit(1)).alias("with_entity"))
    with_term = (documents.select(F.explode(_words("text")).alias("term"))
                 .join(together.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.count(F.lit(1)).alias("with_term")))
    total = documents.count()
    given_term = F.ln(F.least(F.lit(1.0), F.col("both") / F.col("with_term")))
    disclosure = 1 - given_term / F.ln(F.col("with_entity") / F.lit(float(total + 1)))
    strong = together.join(with_term, "term").join(entities, "entity").where(disclosure >= LEAST_DISCLOSURE)
    return save_shared(strong.select("term").distinct(), "revealing")


def find_private(documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in ``keep`` with ``text`` (null becomes empty), ``spans`` (personal data) and ``terms``
    (spans of secrets and then of revealing terms, which count in every text that holds them)."""
    rows = find_secrets(find_entities(documents.select(*keep, *{"text"} - set(keep))))
    rows = save_shared(rows.withColumn("row", F.monotonically_increasing_id()), "private")
    revealing = revealing_terms(rows.where(F.size("spans") > 0).select("row", "text", "spans"), rows.select("text"))
    own = rows.select("row", F.explode(_words("text")).alias("term")).join(revealing, "term", "left_semi").groupBy("row").agg(F.concat(
        F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(F.sort_array(F.collect_set("term")), "|"), F.lit(r")(?!\p{L})")).alias("pattern"))
    given = rows.join(save_shared(own, "own-terms"), "row", "left")
    terms = F.when(F.col("pattern").isNotNull(), find_spans("text", "pattern", "term")).otherwise(F.expr(f"cast(array() as {SPAN})"))
    return given.withColumn("terms", F.concat("secrets", terms)).drop("row", "secrets", "pattern")


def mask(text: str, spans: str) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    return F.expr(f"""aggregate(array_sort({spans}, (a, b) -> case when a.start <> b.start then a.start - b.start else b.end - a.end end),
        struct(0 as at, '' as done), (a, s) -> if(s.start < a.at, struct(greatest(a.at, s.end) as at, a.done as done),
            struct(s.end as at, concat(a.done, substring({text}, a.at + 1, s.start - a.at), '<', s.kind, '>') as done)),
        a -> concat(a.done, substring({text}, a.at + 1)))""")


def sanitise(documents: DataFrame) -> DataFrame:
    """The documents with personal data, secrets and revealing terms masked in ``text``; null text becomes empty."""
    rest = F.struct(F.lit(True), *[c for c in documents.columns if c != "text"]).alias("rest")  # keeps clashing names apart
    private = find_private(documents.select(rest, "text"), ("rest",))
    masked = F.when(F.size("spans") + F.size("terms") > 0, mask("text", "concat(spans, terms)")).otherwise(F.col("text"))
    return private.select(*[(masked if c == "text" else F.col("rest")[c]).alias(c) for c in documents.columns])
