"""Document fingerprints from closed syncmers.

A closed syncmer is a run of ``K`` words whose smallest word, by hash, stands first or last in
the run. Whether a run is one depends on its own words alone, not on what surrounds it as with minimizers,
so two texts choose the same anchors wherever they share a passage. A fingerprint keeps all
anchors in the order of the text, about two for five words, so it grows with the text and shows where
passages match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 5
# Neighbours are found in buckets of consecutive keys. The buckets' first keys are put in order in one place.
BUCKET_DOCUMENTS, MOST_BUCKETS = 256, 100_000
# Sampled rows for each bucket, and how many characters of a text tell rows with equal keys apart.
SAMPLED, BEGINNING = 10, 32
# Blanks as they stand in SQL strings, which take one backslash of two.
BLANKS, BLANK_ENDS = r"[\\x20\\x09-\\x0D]+", r" \t\n\u000b\u000c\r"


def fingerprint(text: str) -> Column:
    """The fingerprint of a text column: all its anchors as 8 hexadecimal digits each, joined by blanks.

    An anchor that occurs again has other digits each time, so repeated passages weigh as often as they occur.
    A text without an anchor, such as one with fewer than ``K`` words, has one made from all of it. Equal
    texts have equal fingerprints.
    """
    # Arrays of one element name intermediate results, so that each is computed once.
    hashes = f"transform(split(btrim({text}, '{BLANK_ENDS}'), '{BLANKS}'), w -> xxhash64(w))"
    inner = "least(" + ", ".join(f"h[i + {j}]" for j in range(1, K - 1)) + ")"
    run = ", ".join(f"h[i + {j}]" for j in range(K))
    anchors = (
        f"filter(transform(slice(h, 1, size(h) - {K - 1}), (x, i) -> case when least(x, h[i + {K - 1}]) <= {inner} "
        f"then xxhash64({run}) & 4294967295L end), a -> a is not null)"
    )
    told_apart = f"transform(array({anchors}), a -> case when size(array_distinct(a)) = size(a) then a else {numbered('a')} end)"
    named = f"transform({told_apart}, a -> case when size(a) > 0 then array_join(transform(a, x -> lower(lpad(hex(x), 8, '0'))), ' ') end)[0]"
    short = f"lower(lpad(hex(xxhash64({text}) & 4294967295L), 8, '0'))"
    return F.expr(f"coalesce(transform(array({hashes}), h -> case when size(h) >= {K} then {named} end)[0], {short})")


def numbered(anchors: str) -> str:
    """SQL for an array of 32-bit numbers in which every further occurrence of a number is hashed with its count."""
    # Sorted by number and place, equal numbers stand together; each such group is counted from 0.
    together = f"sort_array(transform({anchors}, (x, i) -> shiftleft(x, 31) | i))"
    starts = "filter(sequence(0, size(s) - 1), k -> k = 0 or shiftright(s[k], 31) <> shiftright(get(s, k - 1), 31))"
    counts = f"transform(array({starts}), g -> flatten(transform(g, (k, m) -> sequence(0, coalesce(get(g, m + 1), size(s)) - k - 1))))[0]"
    again = "case when n = 0 then shiftright(v, 31) else xxhash64(shiftright(v, 31), n) & 4294967295L end"
    in_order = f"sort_array(zip_with(s, {counts}, (v, n) -> shiftleft(v & 2147483647L, 32) | {again}))"
    return f"transform(transform(array({together}), s -> {in_order})[0], x -> x & 4294967295L)"


def likeness(one: Column, other: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1.

    Anchors of both texts are matched by position: one counts if it follows the same shared anchor in both, or is the
    first shared one in both. The result is their share of all anchors of the two texts. So inserted or
    missing passages do not break the matches after them, and the same anchors in another order do not match.
    """
    named = lambda value, use: F.transform(F.array(value), use)[0]
    # An intersection keeps the order of its first array.
    steps = lambda shared: F.transform(shared, lambda x, i: F.concat(F.coalesce(F.get(shared, i - 1), F.lit("")), x))
    matched = lambda a, b: named(
        F.array_intersect(a, b),
        lambda c: named(F.array_intersect(b, a), lambda d: F.when(c == d, F.size(c)).otherwise(F.size(F.array_intersect(steps(c), steps(d))))),
    )
    return named(F.split(one, " "), lambda a: named(F.split(other, " "), lambda b: matched(a, b) / F.size(F.array_union(a, b))))


def in_ranges(docs: DataFrame) -> DataFrame:
    """Add ``bucket``, a number that rises with ``place`` and ``text`` and is shared by about ``BUCKET_DOCUMENTS`` rows.

    The buckets' bounds are quantiles of a sample, so they follow the places however these lie. Rows with equal places are
    divided by how their texts begin; those whose first ``BEGINNING`` characters are equal too stay together.
    """
    n = docs.count()
    buckets = min(max(n // BUCKET_DOCUMENTS, 1), MOST_BUCKETS)
    # Hexadecimal digits sort as the bytes do, and as the places do once the sign bit is turned.
    place = F.lpad(F.hex(F.col("place").bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    order = F.concat(place, F.hex(F.substring("text", 1, BEGINNING)))
    sample = docs.select(order.alias("at")).sample(min(SAMPLED * buckets / max(n, 1), 1.0), seed=1).toArrow().sort_by("at")["at"]
    bounds = ["", *(sample[k * len(sample) // buckets].as_py() for k in range(1, buckets) if len(sample))]
    lower = F.split(F.lit(",".join(bounds)), ",")
    # Binary search for the last bound that is not above the row.
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))))
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(lower, at + step - 1) <= order, at + step).otherwise(at))
    return docs.withColumn("bucket", found)


def with_next(docs: DataFrame) -> DataFrame:
    """Add ``next_text``, the text of the next row by ``place`` and ``text``; the first follows the last.

    ``docs`` has the columns ``place``, a long, and ``text``. Texts move once, to the bucket of their place; only each
    bucket's last row looks into another bucket.
    """
    ranged = in_ranges(docs)
    inside = ranged.withColumn("inner_text", F.lead("text").over(Window.partitionBy("bucket").orderBy("place", "text")))
    # At most MOST_BUCKETS first rows, one for each bucket.
    everything = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = ranged.groupBy("bucket").agg(F.min("place").alias("place")).select(
        "bucket", "place", F.coalesce(F.lag("bucket").over(Window.orderBy("bucket")), F.last("bucket").over(everything)).alias("before")
    )
    first = ranged.join(F.broadcast(heads), ["bucket", "place"]).groupBy("before").agg(F.min("text").alias("head_text"))
    return inside.join(first, inside.bucket == first.before, "left").select(
        *docs.columns, F.coalesce("inner_text", "head_text").alias("next_text")
    )


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every whole text and a copy whose second half comes from the next document by ``key``.

    The copy's last half, rounded down, is the first as many characters of the next document, or all it has. Columns:
    ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``, the
    likeness to the copy and to the next document.

    Null texts are empty. Keys are integers; null keys come first and rows with equal keys follow each other by their texts.
    Other columns are left out.
    """
    rows = docs.select(
        docs[key].alias("key"),
        F.coalesce(docs[key].cast("long"), F.lit(-(2**63))).alias("place"),
        F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"),
    )
    paired = with_next(rows).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = paired.withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    )
    # Fingerprints grow with the texts, so they are made where the texts are, not moved with them.
    prints = {"fingerprint": fingerprint("text"), "edited_fingerprint": fingerprint("edited"), "next_fingerprint": fingerprint("next_text")}
    return edited.withColumns(prints).select(
        F.col("key").alias(key), "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
