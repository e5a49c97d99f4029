"""Search for personal data: fixed patterns, then identifiers that their context gives away.

Fixed patterns find e-mail addresses, IP addresses, payment card and phone numbers. These seed a
graph between the words in front of identifiers (cues) and the identifiers behind them. A cue that
is mostly followed by known identifiers of one kind gains confidence in that kind, and identifiers
behind confident cues become known in turn and support further cues. Once nothing changes any more,
those that the fixed patterns missed are added.

All of it runs as built-in column functions and joins of small rows; texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize

KINDS = ["email", "ip", "card", "phone"]
# Possessive repeats and the look-behind keep a search linear in long runs; \G goes on from the last match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_SPACE = r"\x20\x09-\x0D"
_WORD = rf"[^{_SPACE}0-9@]*+[0-9@][^{_SPACE}]*+"  # a word with a digit or an at sign
RUN = rf"(?:\G|(?<![^{_SPACE}])){_WORD}(?:[{_SPACE}]++{_WORD})*+"  # identifiers side by side
_MARK = rf"[^{_SPACE}0-9@\p{{L}}]*+"
_SHORT, _LONG = (rf"(?:{_MARK}[0-9]){{{n}}}+{_MARK}(?![^{_SPACE}])" for n in ("1,5", "6,"))  # groups of digits
# One of a run: groups of digits that belong together, with one long group at most, or else a single word.
IDENTIFIER = (rf"(?<![^{_SPACE},;|])(?:{_SHORT}(?:\x20{_SHORT})*+(?:\x20{_LONG})?+|{_LONG}(?:(?:\x20{_SHORT})++(?!\x20{_LONG}))?+"
              rf"|[^{_SPACE},;|0-9@]*+[0-9@][^{_SPACE},;|]*+)")
CONTEXT = 64  # characters before an identifier in which its cue is sought


def _luhn(digits: Column) -> Column:
    """Whether a card number's check digit is right."""
    n = F.length(digits)
    doubled = F.transform(F.sequence(F.lit(1), n), lambda i: (
        F.substring(digits, i, F.lit(1)).cast("int") * F.when((n - i) % 2 == 1, 2).otherwise(1)))
    return F.aggregate(doubled, F.lit(0), lambda s, d: s + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, hit: Column) -> Column:
    digits = F.regexp_replace(hit, "[^0-9]", "")
    if kind == "ip":
        # at most three digits after leading zeros, so that a part of any length compares
        part = F.transform(F.split(hit, r"\."), lambda p: F.ltrim(p, F.lit("0")))
        return F.forall(part, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def matches(texts: DataFrame, pattern: str, needs: str) -> DataFrame:
    """Every match of ``pattern``: ``doc_id``, ``hit``, ``start`` and ``end`` (code points, end
    exclusive) and ``before``, the end of the text between the previous match and this one.
    Only texts with a character of the class ``needs`` are searched."""
    cut = texts.where(F.col("text").rlike(f"[{needs}]")).select(
        "doc_id", F.split("text", pattern, -1).alias("gaps"), F.regexp_extract_all("text", F.lit(pattern), 0).alias("hits"))
    pieces = F.transform("hits", lambda h, i: F.struct(
        h.alias("hit"), F.length(F.get("gaps", i)).alias("gap"), F.right(F.get("gaps", i), F.lit(CONTEXT)).alias("before")))
    rows = cut.where(F.size("hits") > 0).select("doc_id", F.posexplode(pieces).alias("at", "m")).select("doc_id", "at", "m.*")
    so_far = Window.partitionBy("doc_id").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("hit")).over(so_far)
    return rows.select("doc_id", "hit", "before", (end - F.length("hit")).alias("start"), end.alias("end"))


def fixed_spans(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``kind``, ``start``, ``end`` and ``hit`` of all matches of the fixed patterns."""
    found = None
    for kind in KINDS:
        rows = matches(texts, PATTERNS[kind], "@" if kind == "email" else r"+" if kind == "phone" else "0-9")
        rows = rows.where(_valid(kind, F.col("hit"))).select("doc_id", F.lit(kind).alias("kind"), "start", "end", "hit")
        found = rows if found is None else found.union(rows)
    return found


def _identifiers(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Every identifier behind a cue: ``doc_id``, ``run`` (where its run starts), ``cue``, ``name``, ``start``,
    ``end`` and ``kind``, which is null unless it is one of the ``known`` spans."""
    cue = F.lower(F.regexp_extract("before", rf"([^{_SPACE}]++)[{_SPACE}]++$", 1))
    spans = known.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end", "kind", "hit"))).alias("spans"))
    inside = F.filter("spans", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    runs = materialize(matches(texts, RUN, "0-9@").select("doc_id", cue.alias("cue"), "hit", "start", "end").where("cue <> ''")
                       .join(spans, "doc_id", "left").withColumn("spans", inside), "identifier-runs")

    def without(text: Column, span: Column) -> Column:
        start = F.greatest(span["start"], F.col("start"))
        length = (F.least(span["end"], F.col("end")) - start).cast("int")
        return F.overlay(text, F.repeat(F.lit("\n"), length), (start - F.col("start") + 1).cast("int"), length)

    rest = F.coalesce(F.aggregate("spans", F.col("hit"), without), F.col("hit"))
    marks = ".,;:!?()[]{}<>\"'"
    name = F.trim("hit", F.lit(marks))
    start = F.col("doc_id.start") + F.col("start") + F.length("hit") - F.length(F.ltrim("hit", F.lit(marks)))
    others = matches(runs.select(F.struct("doc_id", "start", "cue").alias("doc_id"), rest.alias("text")), IDENTIFIER, "0-9@").select(
        "doc_id.doc_id", F.col("doc_id.start").alias("run"), "doc_id.cue", name.alias("name"), start.alias("start"),
        (start + F.length(name)).alias("end"), F.lit(None).cast("string").alias("kind")).where(
        F.contains("name", F.lit("@")) | (F.length(F.regexp_replace("name", "[^0-9]", "")) > 5))
    return others.union(runs.select("doc_id", F.col("start").alias("run"), "cue", F.explode("spans").alias("s")).select(
        "doc_id", "run", "cue", F.trim("s.hit", F.lit(marks)), "s.start", "s.end", "s.kind"))


def discovered_spans(texts: DataFrame, known: DataFrame, support: int = 3, least: float = 0.5) -> DataFrame:
    """Spans like those of ``known`` that only their cues give away.

    A cue is the word before an identifier, or before a run of them. Its confidence in a kind is the sum
    over its occurrences in the corpus of the best score that an identifier of that kind has behind it; it
    counts from ``support`` distinct identifiers and confidence ``least`` on. An identifier scores one minus
    the chance that all its cues are wrong. Identifiers found this way support further cues, until neither
    identifiers nor scores change.
    """
    seen = materialize(_identifiers(texts, known), "identifiers")
    cues = seen.groupBy("cue").agg(F.count_distinct("name").alias("names"), F.count_distinct("doc_id", "run").alias("runs")).where(
        F.col("names") >= support)
    words = texts.select(F.explode(F.split(F.lower("text"), rf"[{_SPACE}]+")).alias("cue"))
    # a cue that mostly stands before other words can't reach the confidence, whatever becomes known
    often = materialize(words.groupBy("cue").agg(F.count("*").alias("n")).join(cues, "cue").where(
        F.col("runs") >= least * F.col("n")).select("cue", "n"), "cues")

    runs = (seen.join(often, "cue").groupBy("doc_id", "run", "cue", "n").agg(F.array_sort(F.collect_set("name")).alias("names"))
            .groupBy("cue", "n", "names").agg(F.count("*").alias("times")))
    one = Window.partitionBy("cue", "name").orderBy(F.desc("alone"), "list")
    edges = materialize(runs.select("cue", "n", "times", F.md5(F.array_join("names", "\n")).alias("list"),
                                    (F.size("names") == 1).alias("alone"), F.explode("names").alias("name"))
                        .withColumn("first", F.row_number().over(one) == 1), "cue-edges")
    # in a mixed run, only what looks like the kind takes it from the cue
    fits = F.col("alone") | (F.contains("name", F.lit("@")) == (F.col("kind") == "email"))
    seeds = seen.where("kind is not null").select("name", "kind", F.lit(1.0).alias("score")).distinct()
    scored, before, total = seeds, -1, 0
    while total > before:
        sure = (edges.join(scored, "name").groupBy("cue", "kind", "n", "list", "times")
                .agg(F.max("score").alias("score"), F.count_if("first").alias("names")).groupBy("cue", "kind", "n")
                .agg(F.sum(F.col("score") * F.col("times")).alias("weight"), F.sum("names").alias("names"))
                .where((F.col("names") >= support) & (F.col("weight") >= least * F.col("n")))
                .select("cue", "kind", F.least(F.col("weight") / F.col("n"), F.lit(0.99)).alias("sure")))
        behind = (edges.where("first").join(sure, "cue").where(fits).groupBy("name", "kind")
                  .agg((1 - F.exp(F.sum(F.log(1 - F.col("sure"))))).alias("score")).where(F.col("score") >= least))
        scored = materialize(seeds.union(behind.join(seeds, "name", "left_anti")), "scored-identifiers")
        # scores never fall, so an equal sum of thousandths means that nothing has changed
        before, total = total, scored.agg(F.sum(F.round(F.col("score") * 1000).cast("long"))).first()[0] or 0
    best = scored.groupBy("name").agg(F.max_by("kind", F.struct("score", "kind")).alias("found"))
    return seen.where("kind is null").join(best, "name").select(
        "doc_id", F.col("found").alias("kind"), "start", "end").distinct()


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with the spans found in it: ``base`` by the fixed patterns and ``added``
    by context, as arrays of (``rank`` of the kind in KINDS, ``start``, ``end``), in that order.

    Positions are code points, ends exclusive. Null and empty texts have no spans. Ids must be
    unique; rows with a null id get empty arrays. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    known = materialize(fixed_spans(texts), "personal-data")
    rows = known.select("doc_id", "kind", "start", "end", F.lit(True).alias("is_base")).union(
        discovered_spans(texts, known).withColumn("is_base", F.lit(False)))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")) - 1
    span = F.struct(rank.cast("int").alias("rank"), F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"))
    grouped = rows.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("is_base"), span))).alias("base"),
        F.sort_array(F.collect_list(F.when(~F.col("is_base"), span))).alias("added"))
    none = F.array().cast("array<struct<rank:int,start:bigint,end:bigint>>")
    return texts.select("doc_id").join(grouped, "doc_id", "left").select(
        "doc_id", F.coalesce("base", none).alias("base"), F.coalesce("added", none).alias("added"))


def count_of(kind: str, spans: Column) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == KINDS.index(kind))).cast("long")


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
