"""Benchmark decontamination with a positional inverted index of the training texts.

The index holds a posting (document, place) for each occurrence of a word that the benchmark uses. A
passage of a benchmark item is found from its rarest words: their postings, shifted by the words'
places in the item, must meet. Only where they do are the words of the item and of the document around that place compared.
Passages with a few words added, changed or left out are found alike, from postings that nearly meet.
Everything runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from contrail.llm.folders import written
from contrail.operators.joins import broadcast_if_small

#: Consecutive words of an item that count as a passage.
WINDOW = 13
#: Rarest words of each passage whose postings must meet before all words are compared.
RAREST = 2
#: A passage is near if at most one word in so many is missing, and the others are shifted against each other by no more words.
ONE_EDIT_IN = 6
#: Words by which the parts of a near passage may be shifted at most.
REACH = WINDOW // ONE_EDIT_IN
#: A document is contaminated if passages cover at least one word in so many.
ONE_WORD_IN = 20

#: Documents with a meeting that are broadcast to the texts; more are joined by shuffle.
BROADCAST_DOCUMENTS = 500_000

_END = ""  # stands at the end of each document, so that every document has a posting
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text: runs of ASCII letters and digits and of all characters beyond ASCII, A-Z as a-z."""
    plain = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_words(benchmark: DataFrame) -> DataFrame:
    """``item, item_id, length, place, word`` for each word of each distinct item; items without id or words are left out."""
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    return (items.select(F.xxhash64("item_id", "text").alias("item"), "item_id", words(F.col("text")).alias("words"))
            .select("item", "item_id", F.size("words").alias("length"), F.posexplode("words").alias("place", "word")))


def build_index(documents: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Store the postings ``word, doc_id, at`` of all words of the vocabulary.

    An empty word stands behind the last word of each document; its place is the document's number of words.
    """
    known = vocabulary.select("word").union(documents.sparkSession.createDataFrame([(_END,)], "word string")).distinct()
    text = F.array_append(words(F.coalesce("text", F.lit(""))), _END)
    return written(documents.select("doc_id", F.posexplode(text).alias("at", "word")).join(broadcast_if_small(known), "word"), "postings")


def allowed_edits(length: Column) -> Column:
    """How many words of a passage of an item with ``length`` words may be missing from a near passage."""
    return F.floor(F.least(F.lit(WINDOW), length) / ONE_EDIT_IN).cast("int")


def rare_places(items: DataFrame, postings: DataFrame, more: Column | int = 0) -> DataFrame:
    """The places of each item that hold one of the :data:`RAREST` words of some passage, or one of so many ``more``."""
    frequency = postings.groupBy("word").agg(F.count("*").alias("frequency"))
    passage = W.partitionBy("item").orderBy("place").rowsBetween(0, WINDOW - 1)
    order = F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "place", "word")
    rarest = F.slice(F.array_sort(F.collect_list(order).over(passage)), F.lit(1), F.lit(RAREST) + more)
    starts = F.col("place") <= F.greatest(F.col("length") - WINDOW, F.lit(0))
    return (items.join(frequency, "word", "left").select("item", "place", "length", rarest.alias("rarest")).where(starts)
            .select("item", "length", F.explode("rarest").alias("rare"))
            .select("item", "length", F.col("rare.place").alias("place"), F.col("rare.word").alias("word")).distinct())


def meeting_postings(postings: DataFrame, places: DataFrame) -> DataFrame:
    """Where the rarest words of an item meet: ``doc_id, item, length, shift`` (place in the document minus place in the item)."""
    shift = (F.col("at") - F.col("place")).alias("shift")
    return (postings.join(broadcast_if_small(places), "word").groupBy("doc_id", "item", "length", shift)
            .agg(F.count_distinct("place").alias("met")).where(F.col("met") >= F.least(F.lit(RAREST), F.col("length")))
            .select("doc_id", "item", "length", "shift"))


def nearly_meeting_postings(postings: DataFrame, places: DataFrame) -> DataFrame:
    """Where rare words of an item meet or nearly do: ``doc_id, item, length, shift``, the least shift of those that do."""
    close = W.partitionBy("doc_id", "item").orderBy("shift").rangeBetween(0, REACH)
    return (postings.join(broadcast_if_small(places), "word").select("doc_id", "item", "length", "place", (F.col("at") - F.col("place")).alias("shift"))
            .withColumn("met", F.size(F.collect_set("place").over(close))).where(F.col("met") >= F.least(F.lit(RAREST), F.col("length")))
            .select("doc_id", "item", "length", "shift").distinct())


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` reads it for each element of an array."""
    return F.transform(F.array(value), use)[0]


def words_around(documents: DataFrame, met: DataFrame) -> DataFrame:
    """The document's words at each meeting: ``doc_id, item, shift, around``, from :data:`REACH` words before the item's first place on."""
    meetings = met.groupBy("doc_id").agg(F.collect_list(F.struct("item", "length", "shift")).alias("meetings"))
    cut = lambda own: F.transform("meetings", lambda m: F.struct(m["item"].alias("item"), m["shift"].alias("shift"), F.transform(
        F.sequence(m["shift"] - REACH, m["shift"] + m["length"] + REACH), lambda at: F.get(own, at)).alias("around")))
    return (documents.select("doc_id", "text").join(broadcast_if_small(meetings, BROADCAST_DOCUMENTS), "doc_id")
            .select("doc_id", F.explode(_with(words(F.col("text")), cut)).alias("m")).select("doc_id", "m.*"))


def compare_passages(around: DataFrame, items: DataFrame, near: bool = True) -> DataFrame:
    """Compare items with the words around each meeting: ``doc_id, item_id, hits, near``.

    ``hits`` are the document's places inside passages of :data:`WINDOW` item words, or of a whole shorter item. ``near`` tells
    whether such a passage stands there with few changes, or none: :func:`allowed_edits` of its words may be missing, and the shifts
    of the others may differ by as much. It is null unless asked for.
    """
    whole = items.groupBy("item", "item_id", "length").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("own"))
    size, edits = F.least(F.lit(WINDOW), F.col("length")), allowed_edits(F.col("length"))
    starts = F.sequence(F.lit(0), F.col("length") - size)
    same = lambda x, shift: F.get("around", x["place"] + REACH + shift).eqNullSafe(x["word"])
    exact = F.transform("own", lambda x: same(x, 0))
    hits = _with(exact, lambda e: F.flatten(F.transform(F.filter(starts, lambda p: F.forall(F.sequence(p, p + size - 1), lambda q: F.get(e, q))),
                                                        lambda p: F.sequence(p, p + size - 1))))
    shifted = lambda least: F.transform("own", lambda x: F.exists(F.sequence(least, least + edits), lambda shift: same(x, shift)))
    enough = lambda kept: F.exists(starts, lambda p: F.size(F.filter(F.slice(kept, p + 1, size), lambda x: x)) >= size - edits)
    is_near = F.exists(F.sequence(-edits, F.lit(0)), lambda least: _with(shifted(least), enough)) if near else F.lit(None).cast("boolean")
    return around.join(broadcast_if_small(whole), "item").select(
        "doc_id", "item_id", F.transform(F.array_distinct(hits), lambda p: p + F.col("shift")).alias("hits"), is_near.alias("near"))


def measure_contamination(documents: DataFrame, benchmark: DataFrame, near: bool = True) -> DataFrame:
    """How much of each document repeats the benchmark, one row for each ``doc_id``.

    Returns ``doc_id, n_words, n_hit`` (words inside a passage of :data:`WINDOW` item words, or of a whole shorter item),
    ``item_ids`` of the items found, sorted as text, ``contaminated``, and, if ``near`` is asked for, ``near_item_ids``, likewise of the items
    found with few changes or none (:func:`compare_passages`), which do not count for the other columns. A null text has no words, and a
    document without words is clean. Rows with equal ``doc_id`` count as one document, and passages of any of them count. Other
    columns are not read.
    """
    items = written(benchmark_words(benchmark), "items")
    postings = build_index(documents, items)
    places = rare_places(items, postings, allowed_edits(F.col("length")) if near else 0)
    met = written((nearly_meeting_postings if near else meeting_postings)(postings, places), "meetings")
    found = written(compare_passages(words_around(documents, met), items, near), "passages")
    ids = lambda rows, name: rows.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias(name))
    exact, none = found.where(F.size("hits") > 0), F.array().cast("array<string>")
    hit = exact.select("doc_id", F.explode("hits").alias("at")).groupBy("doc_id").agg(F.count_distinct("at").alias("n_hit"))
    sizes = postings.where(F.col("word") == _END).groupBy("doc_id").agg(F.max("at").cast("long").alias("n_words"))
    joined, n_hit = sizes.join(hit, "doc_id", "left").join(ids(exact, "item_ids"), "doc_id", "left"), F.coalesce("n_hit", F.lit(0)).cast("long")
    columns = ["doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("item_ids", none).alias("item_ids"),
               ((n_hit > 0) & (ONE_WORD_IN * n_hit >= F.col("n_words"))).alias("contaminated")]
    if near:
        joined = joined.join(ids(found.where("near"), "near_item_ids"), "doc_id", "left")
        columns.append(F.coalesce("near_item_ids", none).alias("near_item_ids"))
    return joined.select(*columns)
