"""Personal data in texts: four kinds found by form, and identifiers found by context.

Emails, IP addresses, payment cards and phone numbers are found by their form. They and long
random keys are seeds: the two words before a seed make a pattern, and a graph of patterns and
the values that follow them is scored in turns, a pattern by the share of its values that are
known, a value by its best pattern. Random keys and what follows a pattern of high confidence are
identifiers, wherever else they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from churnscope.llm.storage import stored


KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
CONFIDENCE = 0.9

#: Where each form may begin is stated first, so that a failed attempt is not repeated at every byte.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A text without this has no match of the form.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}

#: A word that holds a digit, without the marks around it.
CODE = r"(?<![A-Za-z0-9._%+@-])(?=[^\s0-9]*+[0-9])[A-Za-z0-9](?:[^\s]*[A-Za-z0-9])?"
SHORTEST_CODE = 8
RANDOM_KEY = r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]{32,}$"


def _matches(text: Column, form: str) -> Column:
    """value, start and end (code points, end exclusive) of the leftmost matches, none overlapping."""
    with_gap = rf"\G[\s\S]*?({form})"
    gaps = F.regexp_extract_all(text, F.lit(with_gap), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(with_gap), F.lit(1))
    nothing = F.expr("named_struct('at', 0, 'found', cast(array() as array<struct<value: string, start: int, end: int>>))")

    def advance(so_far: Column, match: Column) -> Column:
        end = so_far["at"] + F.length(match["gap"])
        span = F.struct(match["value"].alias("value"), (end - F.length(match["value"])).alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(span)).alias("found"))

    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value")))
    return F.aggregate(pairs, nothing, advance, lambda last: last["found"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def worth(place: Column) -> Column:
        doubled = F.substring(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + worth(place)) % 10 == 0


def _is_part(part: Column) -> Column:
    short = F.regexp_replace(part, "^0+(?=[0-9])", "")
    return F.when(F.length(short) > 3, False).otherwise(short.cast("int") <= 255)


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: F.forall(F.split(value, r"\."), _is_part),
    "card": lambda value: _passes_luhn(_digits(value)),
    "phone": lambda value: F.length(_digits(value)).between(9, 15),
}


def found_by_form(text: Column) -> Column:
    """start, place of the kind in KINDS, end and kind of all spans with the form of personal data."""
    none = F.expr("cast(array() as array<struct<start: int, place: int, end: int, kind: string>>)")

    def spans(place: int, kind: str) -> Column:
        valid = F.filter(_matches(text, FORMS[kind]), lambda match: CHECKS[kind](match["value"]))
        named = F.transform(valid, lambda m: F.struct(m["start"], F.lit(place).alias("place"), m["end"], F.lit(kind).alias("kind")))
        return F.when(text.rlike(HINTS[kind]), named).otherwise(none)

    return F.array_sort(F.concat(*(spans(place, kind) for place, kind in enumerate(KINDS))))


def _after_pattern(text: Column, matches: Column) -> Column:
    """Adds pattern, the two words before each match, in lower case."""

    def described(match: Column) -> Column:
        before = F.substring(text, F.greatest(match["start"] - 59, F.lit(1)), F.least(match["start"], F.lit(60)))
        pattern = F.regexp_extract(F.lower(before), r"(\S+)\s+(\S+)\s+\S*$", 0)
        return match.withField("pattern", F.regexp_replace(F.trim(pattern), r"\s+", " "))

    return F.transform(matches, described)


def _codes(text: Column, by_form: Column) -> Column:
    """Long words with a digit, and all spans of by_form: value, start, end and pattern."""

    def whole(span: Column) -> Column:
        value = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return F.struct(value.alias("value"), span["start"].alias("start"), span["end"].alias("end"))

    long = F.filter(_matches(text, CODE), lambda match: F.length(match["value"]) >= SHORTEST_CODE)
    spans = F.transform(by_form, whole)
    return _after_pattern(text, F.when(text.rlike("[0-9]"), F.array_union(long, spans)).otherwise(spans))


def identifiers(codes: DataFrame, rounds: int = ROUNDS, confidence: float = CONFIDENCE) -> DataFrame:
    """Values of codes (pattern, value, has_form, known) that are identifiers wherever they stand.

    Each round scores patterns by their values and then values by their best pattern. One unknown
    value is added to each pattern, so a rare one is never trusted; values that are known without
    it stay known. A value with the form of personal data, or within it, says nothing about the same text elsewhere.
    """
    value = ["value", "has_form"]
    graph = stored(codes.groupBy("pattern", *value).agg(F.max(F.col("known").cast("double")).alias("seed")))
    values = graph.groupBy(*value).agg(F.max("seed").alias("score"))
    for _ in range(rounds):
        patterns = graph.where("pattern <> ''").join(values, value).groupBy("pattern")
        patterns = stored(patterns.agg((F.sum("score") / (F.count(F.lit(1)) + 1)).alias("trust")).where(F.col("trust") >= confidence))
        reached = graph.join(patterns, "pattern", "left")
        values = reached.groupBy(*value).agg(F.greatest(F.max("seed"), F.coalesce(F.max("trust"), F.lit(0.0))).alias("score"))
    return values.where((F.col("score") >= confidence) & ~F.col("has_form")).select("value")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each row of docs (doc_id, text): by_form and spans, arrays of start, place, end and kind.

    by_form holds emails, ip addresses, cards and phones; spans adds keys and other identifiers
    found by context (kind `identifier`) where they do not overlap these. Offsets count code
    points, ends are exclusive. A null text counts as empty. Rows with the same doc_id and text
    get the same spans. Other columns are not read.
    """
    text = F.coalesce("text", F.lit(""))
    read = stored(
        docs.select("doc_id", text.alias("text")).select("doc_id", "text", found_by_form(F.col("text")).alias("by_form"))
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "by_form", _codes(F.col("text"), F.col("by_form")).alias("codes"))
    )
    codes = read.select("doc_id", "text_hash", "by_form", F.explode("codes").alias("code")).select(
        "doc_id", "text_hash", "code.*",
        F.exists("by_form", lambda span: (span["start"] < F.col("code.end")) & (F.col("code.start") < span["end"])).alias("has_form"),
    )
    codes = codes.withColumn("known", F.col("has_form") | F.col("value").rlike(RANDOM_KEY))
    named = F.struct("start", F.lit(len(KINDS)).alias("place"), "end", F.lit("identifier").alias("kind"))
    found = (
        codes.where("not has_form").join(identifiers(codes), "value", "left_semi")
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash")).agg(F.collect_set(named).alias("by_context"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    added = F.when(F.col("by_context").isNull(), F.col("by_form")).otherwise(F.array_sort(F.concat("by_form", "by_context")))
    return read.join(found, same, "left").select("doc_id", "by_form", added.alias("spans"))


def _written(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def personal_data_in_documents(spark, data_dir: str) -> DataFrame:
    """Personal data of all documents: counts by form, a digest of those spans, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("by_form", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_written("by_form"), 256).alias("base_sha256"), _written("spans").alias("spans"))
