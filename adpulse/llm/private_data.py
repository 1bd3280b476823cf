"""Personal data in documents: fixed patterns, and contexts learned from what they find.

E-mail and IP addresses, card and phone numbers are found by pattern.  They seed
a bootstrap of two kinds of patterns.  The words next to them become contexts;
contexts and the identifiers beside them score each other over a few passes, and
identifiers of other shapes in contexts that nearly always hold personal data are
added.  Shapes of identifiers that keep company with personal data far more often
than chance would have it, such as access keys, are added wherever they stand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.common import fits_broadcast, join_back, keyed_rows, stored, with_row_key

KINDS = ("email", "ip", "card", "phone")
#: The kind of what only its shape and company mark as personal data.
OTHER = "identifier"
#: Possessive repeats and start conditions keep the search linear in the text's length; a match
#: may start only where a run of its first characters starts, or where the last match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Quick tests that every text with a valid match passes.
HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
#: Tokens with a digit: identifiers that a context may prove to be personal data.
IDENTIFIER = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"


def is_valid(kind: Column, match: Column) -> Column:
    """The conditions a match must meet besides its pattern."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (
        F.when(kind == "ip", match.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", F.length(digits).between(13, 19) & F.expr("luhn_check(regexp_replace(match, '[^0-9]', ''))"))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .when(kind == "identifier", F.length(digits) >= 4)
        .otherwise(True)
    )


def next_word(text: Column, step: int) -> Column:
    """The lower-case word nearest to one end of ``text``: the last with ``step`` -1, the first with 1; null without one.

    A word has white space on both sides.  What touches the end belongs to the match there.
    """
    spaced = F.translate(text, "\t\n\x0b\f\r", " " * 5)
    touching = F.length(F.substring_index(spaced, " ", step))
    rest = F.length(spaced) - touching
    whole = F.rtrim(F.substring(spaced, F.lit(1), rest)) if step < 0 else F.ltrim(F.substring(spaced, touching + 1, rest))
    return F.when(F.contains(whole, F.lit(" ")), F.lower(F.substring_index(whole, " ", step)))


def matches(docs: DataFrame) -> DataFrame:
    """Valid matches in ``docs`` (``doc_id, text, text_key``): ``kind, start, end`` in code points, ``match``, the words beside it, and ``text_length``.

    Repeated rows give one match, ``copies`` says how many.  A text is split at its matches; the lengths of what lies between them give the places.
    A blank at both ends of the text puts its first and last words between white space too.
    """

    def found(kind: str, pattern: str, hint: str) -> Column:
        between = F.transform(
            F.split(F.concat(F.lit(" "), "text", F.lit(" ")), pattern, -1),
            lambda x: F.struct(F.length(x).alias("n"), next_word(x, -1).alias("last"), next_word(x, 1).alias("first")),
        )
        return F.when(F.col("text").rlike(hint), F.struct(F.lit(kind).alias("kind"), F.regexp_extract_all("text", F.lit(pattern), 0).alias("match"), between.alias("between")))

    kinds = F.array(*(found(k, PATTERNS[k], HINTS[k]) for k in KINDS), found("identifier", IDENTIFIER, "[0-9]"))
    each = docs.select("doc_id", "text_key", F.length("text").alias("text_length"), F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("k"))
    each = each.select("doc_id", "text_key", "text_length", "k.kind", F.posexplode(F.arrays_zip("k.match", "k.between", F.expr("slice(k.between, 2, size(k.between))").alias("after"))).alias("i", "m"))
    each = each.select("doc_id", "text_key", "text_length", "kind", "i", "m.match", (F.col("m.between.n")).alias("gap"), F.col("m.between.last").alias("before"), F.col("m.after.first").alias("after"))
    each = each.groupBy("doc_id", "text_key", "kind", "i").agg(*(F.first(c).alias(c) for c in ("text_length", "match", "gap", "before", "after")), F.count("*").alias("copies"))
    order = Window.partitionBy("doc_id", "text_key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.coalesce(F.length("match"), F.lit(0))).over(order) - 1
    return (
        each.withColumn("end", end).where(F.col("match").isNotNull())
        .where(is_valid(F.col("kind"), F.col("match"))).withColumn("start", F.col("end") - F.length("match")).drop("i", "gap")
    )


def uncovered(found: DataFrame) -> DataFrame:
    """``found`` without the identifiers that overlap a match of a fixed pattern."""
    place = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    base_end, base_start = F.when(F.col("kind") != "identifier", F.col("end")), F.when(F.col("kind") != "identifier", F.col("start"))
    return (
        found.withColumn("reached", F.coalesce(F.max(base_end).over(place.rowsBetween(Window.unboundedPreceding, Window.currentRow)), F.lit(0)))
        .withColumn("next", F.min(base_start).over(place.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .where((F.col("kind") != "identifier") | ((F.col("reached") <= F.col("start")) & (F.col("next").isNull() | (F.col("next") >= F.col("end")))))
        .drop("reached", "next")
    )


def shape(match: Column) -> Column:
    """The form of an identifier: ``9`` for runs of digits, ``x`` for runs with letters, then its length; marks around it don't count."""
    inner = F.regexp_replace(match, r"^[^0-9A-Za-z]++|[^0-9A-Za-z]++$", "")
    runs = F.regexp_replace(F.regexp_replace(inner, r"[0-9]*+[A-Za-z][0-9A-Za-z]*+", "x"), r"[0-9]++", "9")
    return F.concat_ws(":", runs, F.length(inner))


def accompanied_spans(docs: DataFrame, free: DataFrame, *, reach: int = 1000, passes: int = 3, min_different: int = 5, confidence: float = 0.4) -> DataFrame:
    """Identifiers in ``free`` whose shape keeps company with personal data; ``kind`` is ``OTHER``.

    An identifier has company if known personal data stands within ``reach`` code points.  A shape's share is the mean over
    its different identifiers, so copies don't change it; its score is how far that share lies above the part of all text within
    reach of known personal data, which chance alone would give.  Sure shapes, with ``min_different`` identifiers or more, count as
    known in the next pass.
    """
    near = Window.partitionBy("doc_id", "text_key").orderBy("start").rangeBetween(-reach, reach)
    rows = free.select("doc_id", "text_key", "text_length", "kind", "start", "end", "match", "copies", shape(F.col("match")).alias("shape"), (F.col("kind") != "identifier").alias("known"))
    total = docs.agg(F.sum(F.length("text"))).first()[0] or 1
    for _ in range(passes):
        rows = stored(rows, "identifier-shapes")
        covered = rows.where("known").groupBy("doc_id", "text_key").agg((F.max("copies") * F.least(F.max("text_length"), F.count("*") * 2 * reach)).alias("n"))
        chance = (covered.agg(F.sum("n")).first()[0] or 0) / total
        company = rows.withColumn("near", F.max("known").over(near)).groupBy("shape", "match").agg((F.sum(F.when(F.col("near"), F.col("copies")).otherwise(0)) / F.sum("copies")).alias("share"))
        shapes = company.groupBy("shape").agg(F.avg("share").alias("share"), F.count("*").alias("different"))
        sure = shapes.where((F.col("different") >= min_different) & (F.col("share") - chance >= confidence * (1 - chance)) & F.lit(chance < 1))
        rows = rows.join(sure.select("shape", F.lit(True).alias("sure")), "shape", "left").withColumn("known", F.col("known") | F.coalesce("sure", F.lit(False))).drop("sure")
    return rows.where("known and kind = 'identifier'").select("doc_id", "text_key", "start", "end", F.lit(OTHER).alias("kind"))


def learned_spans(docs: DataFrame, free: DataFrame, *, passes: int = 3, min_seeds: int = 3, confidence: float = 0.8) -> DataFrame:
    """Identifiers in ``free`` (from ``uncovered``) whose contexts mark personal data; ``kind`` is the contexts' kind.

    A context is the word before or after, between white space.  Its score for a kind is the summed score of the identifiers seen there
    over all occurrences of that word in ``docs``.  Both count every place, so copies of a text don't change it.  An
    identifier scores as its contexts on average over its places, both sides together; seeds score 1.  Contexts need
    ``min_seeds`` different seeds.
    """
    sides = F.array(F.struct(F.lit("before").alias("side"), F.col("before").alias("word")), F.struct(F.lit("after").alias("side"), F.col("after").alias("word")))
    links = free.select("doc_id", "text_key", "kind", "start", "end", "match", "copies", F.explode(sides).alias("c")).select("*", "c.side", "c.word").drop("c").where("word is not null")
    links = stored(links, "context-links")
    seeds = links.where("kind <> 'identifier'").groupBy("kind", "side", "word", "match").agg(F.sum("copies").alias("n"))
    seeds = seeds.groupBy("kind", "side", "word").agg(F.sum("n").alias("seeds"), F.count("*").alias("different")).where(F.col("different") >= min_seeds)
    contexts = stored(seeds.drop("different"), "contexts")
    words = contexts.select("word").distinct()
    if fits_broadcast(contexts, F.octet_length("word") + 64):
        words = F.broadcast(words)
    seen = docs.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).join(words, "word").groupBy("word").agg(F.count("*").alias("seen"))
    graph = contexts.join(stored(seen, "context-counts"), "word")
    score = graph.select("kind", "side", "word", "seen", "seeds", (F.col("seeds") / F.col("seen")).alias("score"))
    unknown = links.where("kind = 'identifier'").drop("kind")
    places = stored(unknown.groupBy("side", "word", "match").agg(F.sum("copies").alias("n")), "identifier-places")
    total = places.groupBy("side", "match").agg(F.sum("n").alias("total"))
    places = stored(places.join(contexts.select("side", "word").distinct(), ["side", "word"]).join(total, ["side", "match"]), "context-places")
    for _ in range(passes):
        score = stored(score, "context-scores")
        average = places.join(score, ["side", "word"]).groupBy("kind", "side", "match").agg(F.sum(F.col("score") * F.col("n") / F.col("total")).alias("average"))
        instances = average.groupBy("kind", "match").agg((1 - F.exp(F.sum(F.log1p(-F.least("average", F.lit(0.999)))))).alias("instance"))
        gained = places.join(instances, "match").groupBy("kind", "side", "word").agg(F.sum(F.col("n") * F.col("instance")).alias("gained"))
        score = score.join(gained, ["kind", "side", "word"], "left").select(
            "kind", "side", "word", "seen", "seeds", F.least(F.lit(1.0), (F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / F.col("seen")).alias("score")
        )
    sure = unknown.join(score.where(F.col("score") >= confidence), ["side", "word"])
    return sure.groupBy("doc_id", "text_key", "start", "end").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))


def private_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, base, spans`` for the texts in ``docs`` (from ``with_row_key``) that hold personal data.

    Both columns are sorted arrays of ``(rank, kind, start, end)``: by kind as in ``KINDS``, ``OTHER`` last, then start.  ``base``
    has what the patterns find, ``spans`` also what contexts and shapes add.  Offsets are code points, the end exclusive.
    """
    found = stored(matches(docs), "matches")
    base = found.where("kind <> 'identifier'").select("doc_id", "text_key", "kind", "start", "end", F.lit(True).alias("fixed"))
    free = stored(uncovered(found), "identifiers")
    learned = learned_spans(docs, free).unionByName(accompanied_spans(docs, free))
    learned = learned.groupBy("doc_id", "text_key", "start", "end").agg(F.min_by("kind", F.col("kind") == OTHER).alias("kind"))
    spans = base.unionByName(learned.withColumn("fixed", F.lit(False)))
    span = F.struct(F.array_position(F.lit([*KINDS, OTHER]), F.col("kind")).alias("rank"), "kind", "start", "end")
    return spans.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.when(F.col("fixed"), span))).alias("base"), F.sort_array(F.collect_list(span)).alias("spans"))


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``docs``; empty arrays for texts without personal data, empty and null ones.

    Repeated rows get equal results.
    """
    keyed = with_row_key(docs)
    spans = private_spans(keyed)
    none = F.array().cast(spans.schema["base"].dataType)
    return join_back(keyed.select("doc_id", "text_key"), spans).select("doc_id", F.coalesce("base", none).alias("base"), F.coalesce("spans", none).alias("spans"))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets; other columns stay.

    Overlapping spans are replaced as one, named after the first.
    """
    keyed = keyed_rows(docs)
    spans = private_spans(with_row_key(docs)).select("doc_id", "text_key", F.array_sort("spans", lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]).cast("int")).alias("_spans"))
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))

    def replace(done: Column, span: Column) -> Column:
        piece = F.concat(F.substring(F.col("row.text"), (done["end"] + 1).cast("int"), (span["start"] - done["end"]).cast("int")), F.lit("["), span["kind"], F.lit("]"))
        return F.struct(
            F.when(span["start"] < done["end"], done["text"]).otherwise(F.concat(done["text"], piece)).alias("text"), F.greatest(done["end"], span["end"]).alias("end")
        )

    clean = F.aggregate("_spans", start, replace, lambda a: F.concat(a["text"], F.substring(F.col("row.text"), (a["end"] + 1).cast("int"), F.lit(2**31 - 1))))
    joined = join_back(keyed, stored(spans, "private-spans"))
    text = F.when(F.col("_spans").isNull(), F.col("row.text")).otherwise(clean)
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")
