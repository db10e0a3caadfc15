"""Personal identifiers in texts: those of a known form, and others that stand where such identifiers stand.

Mail addresses, IP addresses, card and phone numbers are found by their form and check digits.  They are the seeds of a
bootstrapping search: the words around them are lexical patterns, and a pattern is trusted as far as the different values
that it surrounds are known identifiers of one kind.  Number and address like strings of other forms are believed as far as
their best pattern is trusted, and in turn count for the other patterns that surround them.  After a few rounds over this
graph of patterns and values, believed values are identifiers wherever they occur.

Everything is DataFrame code.  A text is read once; what is shuffled afterwards are the strings found in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.common import id_and_text, stored

# The forms.  A repetition that can't give back what it took, and a look at the character before, keep the search linear in
# texts without blanks.
FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
OTHER = r"(?<![^\s@])[^\s@]++@[^\s@]++|(?<![0-9A-Za-z.+-])[0-9]++(?:[ ()./-]{1,2}+[0-9]++)*+(?![0-9A-Za-z])"
NEAR = 80  # characters beside a value in which its neighbouring words are looked for
ROUNDS = 3
MIN_KNOWN = 3  # known values that a trusted pattern surrounds at least
TRUST = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _holds(kind: str, value: Column) -> Column:
    """Whether a string of the kind's form is valid."""
    digits = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike(
            "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return digits.between(12, 19) & F.call_function("luhn_check", _digits(value))
    return digits.between(9, 15) if kind == "phone" else F.lit(True)


def _strings(kind: str) -> Column:
    """The strings of ``<kind>_values``, with the lengths that tell where they stand and the words beside them.

    ``<kind>_parts`` are the texts before, between and after them.
    """
    parts = F.col(f"{kind}_parts")
    strings = F.arrays_zip(F.col(f"{kind}_values").alias("value"), parts.alias("part"), F.slice(parts, F.lit(2), F.size(parts)).alias("next"))

    def string(s: Column, place: Column) -> Column:
        before = F.lower(F.regexp_extract(F.right(s["part"], F.lit(NEAR)), r"((?:\S+\s+)?\S+)\s*$", 1))
        after = F.lower(F.regexp_extract(F.left(s["next"], F.lit(NEAR)), r"^\s*(\S+)", 1))
        return F.struct(F.lit(kind).alias("kind"), place.alias("place"), F.length(s["part"]).alias("gap"), s["value"].alias("value"),
                        before.alias("before"), after.alias("after"))

    return F.transform(F.slice(strings, F.lit(1), F.size(parts) - 1), string)


def _occurrences(texts: DataFrame) -> DataFrame:
    """``row, doc_id, kind, start, end, value, before, after`` of all strings found, and a row without a kind for each text.

    ``kind`` is ``other`` for strings that may turn out to be identifiers.  Strings of a known form that don't hold, and
    others that overlap a known identifier, are left out.
    """
    forms = {**FORMS, "other": OTHER}
    cut = texts.select("row", "doc_id", *[F.split("text", form, -1).alias(f"{kind}_parts") for kind, form in forms.items()],
                       *[F.regexp_extract_all("text", F.lit(form), F.lit(0)).alias(f"{kind}_values") for kind, form in forms.items()])
    text_itself = F.array(F.lit(None))
    strings = (cut.select("row", "doc_id", F.explode(F.concat(text_itself, *map(_strings, forms))).alias("s"))
               .select("row", "doc_id", "s.*").repartition("row"))
    along = Window.partitionBy("row", "kind").orderBy("place")
    placed = strings.withColumn("end", F.sum(F.col("gap") + F.length("value")).over(along))
    placed = placed.withColumn("start", F.col("end") - F.length("value"))
    valid = F.size(_possible_kinds(F.col("value"))) > 0
    for kind in FORMS:
        valid = F.when(F.col("kind") == kind, _holds(kind, F.col("value"))).otherwise(valid)
    placed = placed.where(F.col("kind").isNull() | valid)
    by_place, known = Window.partitionBy("row").orderBy("start", F.col("kind") == "other"), F.col("kind") != "other"
    reached = F.max(F.when(known, F.col("end"))).over(by_place)
    next_known = F.min(F.when(known, F.col("start"))).over(by_place.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(reached, F.lit(0)) <= F.col("start")) & (F.coalesce(next_known >= F.col("end"), F.lit(True)))
    return (placed.withColumn("free", free).where(F.col("kind").isNull() | known | F.col("free"))
            .select("row", "doc_id", "kind", "start", "end", "value", "before", "after"))


def _possible_kinds(value: Column) -> Column:
    """The kinds that a string of no known form can have."""
    digits = F.length(_digits(value))
    return F.array_compact(F.array(
        F.when(value.contains("@"), F.lit("email")),
        F.when(~value.contains("@") & digits.between(7, 15), F.lit("phone")),
        F.when(~value.contains("@") & digits.between(12, 19) & F.call_function("luhn_check", _digits(value)), F.lit("card"))))


def discovered_values(occurrences: DataFrame) -> DataFrame:
    """``value, kind`` of strings of no known form that trusted patterns surround."""
    found = occurrences.where("kind is not null")
    patterns = F.array(F.concat(F.col("before"), F.lit(" _")), F.concat(F.element_at(F.split("before", r"\s+"), -1), F.lit(" _ "), F.col("after")))
    links = found.where("before <> ''").select(F.explode(patterns).alias("pattern"), "value", "kind").distinct()
    open_links = links.where("kind = 'other'")
    links = stored(links.join(open_links.select("pattern").distinct(), "pattern", "left_semi"), "identifier_links")
    sizes = links.groupBy("pattern").agg(F.count_distinct("value").alias("size"))
    believed = seeds = links.where("kind <> 'other'").select("value", "kind", F.lit(1.0).alias("belief")).distinct()
    values = links.where("kind = 'other'").select("pattern", "value", F.explode(_possible_kinds(F.col("value"))).alias("kind"))
    for _ in range(ROUNDS):
        trusted = (links.select("pattern", "value").distinct().join(believed, "value").groupBy("pattern", "kind")
                   .agg(F.sum("belief").alias("known")).where(F.col("known") >= MIN_KNOWN).join(sizes, "pattern")
                   .select("pattern", "kind", (F.col("known") / F.col("size")).alias("trust")).where(F.col("trust") >= TRUST))
        new = stored(values.join(trusted, ["pattern", "kind"]).groupBy("value", "kind").agg(F.max("trust").alias("belief")), "believed")
        believed = seeds.unionByName(new)
    return new.groupBy("value").agg(F.max_by("kind", F.struct("belief", "kind")).alias("discovered"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, spans`` for every row: structs of ``start, end`` (in characters, the end exclusive), ``kind`` and ``by_form``.

    Spans stand in the order of their starts, then of the kinds in ``FORMS``.  ``by_form`` is false for those that only their
    surroundings give away.  A text without identifiers, such as a null or empty one, has an empty list.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    occurrences = stored(_occurrences(texts), "identifiers")
    known = occurrences.join(discovered_values(occurrences), "value", "left")
    by_form, kind = F.col("kind") != "other", F.when(F.col("kind") == "other", F.col("discovered")).otherwise(F.col("kind"))
    order = F.array_position(F.array(*map(F.lit, FORMS)), kind)
    span = F.when(kind.isNotNull(), F.struct("start", order.alias("order"), "end", kind.alias("kind"), by_form.alias("by_form")))
    return (known.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans"))
            .select("doc_id", F.transform("spans", lambda s: F.struct(*[s[c].cast("long").alias(c) for c in ("start", "end")], s["kind"].alias("kind"),
                                                                      s["by_form"].alias("by_form"))).alias("spans")))
