"""Near-duplicate documents: an exact Jaccard join over five-word shingles.

Two documents link if they share at least 80 of 100 shingles of their union. The join narrows the
corpus by conditions that every linked pair meets, then compares what is left:

1. Documents with the same shingles are one class from the start, however many copies there are.
2. A document with a partner has at most a fifth of its shingles to itself. Most documents have more
   already among a fixed part of all shingles, and need no comparison. Shingles are counted by short
   marks; where two shingles have the same mark, more documents are compared, never fewer.
3. The first fifth of the shingles of two linked documents, in any common order, overlap. Documents that
   such shingles connect form a group; frequent shingles come last, so groups stay small.
4. Each group is joined by signature trees. Groups too large for one task are cut into chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.folders import written
from contrail.llm.signature_tree import join_sets
from contrail.llm.textbytes import GRAPHIC, gram_hashes, mix, slices, word_hashes
from contrail.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
PERCENT = 80
#: Part of all shingle hashes in which shingles are counted.
COUNTED_PART = 3 / 8
#: A shingle in more than one of so many documents counts as frequent.
FREQUENT_ONE_IN = 2_000
#: A class with more than one in so many documents is joined to them by broadcast; there can't be more such classes than that.
HOT_ONE_IN = 1_000
#: Shingles that one task compares at a time.
CHUNK_SHINGLES = 2_000_000
#: Shingles of all documents for each range of marks that one task counts at a time.
RANGE_SHINGLES = 4_000_000
#: Leading bits of a shingle's hash that make its mark. The last 32 of them are sent, as the range gives the others.
MARK_BITS = 40

_COUNTED = np.uint64(int(COUNTED_PART * 2 ** 64))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted. Fewer than five words make one shingle, no word none."""
    words, begins = word_hashes(texts, GRAPHIC)
    grams = gram_hashes(words, SHINGLE_WORDS)
    sets = []
    for a, b in zip(begins.tolist(), begins[1:].tolist()):
        n = b - a
        sets.append(np.unique(grams[a:b - SHINGLE_WORDS + 1]) if n >= SHINGLE_WORDS else gram_hashes(words[a:b], n) if n else words[:0])
    return sets


def _lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64))


def _marks(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - MARK_BITS)


def _counted_marks(own: np.ndarray) -> np.ndarray:
    """The distinct marks of a set's shingles that lie in the counted part."""
    return np.unique(_marks(own[:np.searchsorted(own, _COUNTED)]))


def _digests(sets: list[np.ndarray]) -> list[pa.Array]:
    """Size, two independent 64-bit sums and the number of counted marks of each set."""
    return [pa.array([len(s) for s in sets], pa.int64()),
            pa.array(np.array([s.sum() for s in sets], np.uint64).view(np.int64)),
            pa.array(np.array([mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum() for s in sets], np.uint64).view(np.int64)),
            pa.array([len(_counted_marks(s)) for s in sets], pa.int64())]


def _digest_documents(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column(0), *_digests(shingle_sets(batch.column(1)))], ["doc_id", "n_shingles", "sum", "sum2", "counted"])

    return documents.mapInArrow(run, "doc_id long, n_shingles long, sum long, sum2 long, counted long")


def _packed_marks(documents: DataFrame, range_bits: int) -> DataFrame:
    """The counted marks of all documents, packed by range: ``range, marks, classes, starts``.

    ``marks`` has those of one class after another, ``starts`` a bit for each that is set where the next class begins, and
    ``classes`` the sums that stand for the classes. So a class costs its eight bytes once for each range, not for each shingle.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = {int(s.sum()): _counted_marks(s) for s in shingle_sets(batch.column(0))}
            classes, marks = np.array(list(sets), np.uint64), np.concatenate([np.zeros(0, np.uint64), *sets.values()])
            ranges = (marks >> np.uint64(MARK_BITS - range_bits)).astype(np.int32)
            order = np.argsort(ranges, kind="stable")
            ranges, marks, owners = ranges[order], marks[order].astype(np.uint32), np.repeat(np.arange(len(sets)), [len(m) for m in sets.values()])[order]
            edges = np.flatnonzero(np.diff(ranges, prepend=-1))
            starts = np.diff(owners, prepend=-1) != 0
            starts[edges] = True
            cuts = list(zip(edges.tolist(), [*edges[1:].tolist(), len(ranges)]))
            yield pa.RecordBatch.from_arrays([
                pa.array(ranges[edges]), pa.array([marks[a:b].tobytes() for a, b in cuts], pa.binary()),
                pa.array([classes[owners[a:b][starts[a:b]]].tobytes() for a, b in cuts], pa.binary()),
                pa.array([np.packbits(starts[a:b]).tobytes() for a, b in cuts], pa.binary())], ["range", "marks", "classes", "starts"])

    return documents.select("text").mapInArrow(run, "range int, marks binary, classes binary, starts binary")


def _count_shingles(documents: DataFrame, n_documents: int, n_shingles: int) -> DataFrame:
    """``key, frequent, n``: for each class the number of its counted marks that others have too, and the frequent marks.

    Classes that share nothing have no row.
    """
    range_bits = max(MARK_BITS - 32, (n_shingles // RANGE_SHINGLES).bit_length())
    often = max(2, n_documents // FREQUENT_ONE_IN)

    def run(table: pa.Table) -> pa.Table:
        packed = [np.frombuffer(x, np.uint32) for x in table["marks"].to_pylist()]
        starts = np.concatenate([np.unpackbits(np.frombuffer(x, np.uint8), count=len(m)) for x, m in zip(table["starts"].to_pylist(), packed)])
        classes = np.frombuffer(b"".join(table["classes"].to_pylist()), np.uint64)[np.cumsum(starts, dtype=np.int64) - 1]
        marks = np.concatenate(packed)
        order = np.argsort(marks)
        marks, classes = marks[order], classes[order]
        first = np.flatnonzero(np.concatenate([[True], marks[1:] != marks[:-1]]))
        times = np.diff(first, append=len(marks))
        shared = np.minimum.reduceat(classes, first) != np.maximum.reduceat(classes, first)
        met = np.repeat(shared, times)
        marks_met, classes_met = marks[met], classes[met]
        order = np.lexsort((marks_met, classes_met))
        marks_met, classes_met = marks_met[order], classes_met[order]
        other = np.diff(classes_met, prepend=np.uint64(0)) != 0
        other[:1] = True
        new = other | (np.diff(marks_met, prepend=np.uint32(0)) != 0)  # copies of a document have each mark again
        begins = np.flatnonzero(other)
        counts = np.add.reduceat(new.astype(np.int64), begins) if len(begins) else begins
        high = np.uint64(table["range"][0].as_py() >> (range_bits - MARK_BITS + 32) << 32)
        frequent = marks[first[shared & (times > often)]].astype(np.uint64) | high
        return pa.table({"key": np.concatenate([classes_met[begins], frequent]).view(np.int64),
                         "frequent": np.repeat([False, True], [len(begins), len(frequent)]),
                         "n": np.concatenate([counts, np.ones(len(frequent), np.int64)])})

    found = _packed_marks(documents, range_bits).groupBy("range").applyInArrow(run, "key long, frequent boolean, n long")
    return found.groupBy("key", "frequent").agg(F.sum("n").alias("n"))


def _candidate_sets(documents: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``node, shingles, first``: the whole set of each class, and its first fifth with shingles of frequent marks last.

    Takes ``node, text, sum``, and skips texts without that sum, which are not of the class but share the id of one that is.
    """
    sent = documents.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = shingle_sets(batch.column(1))
            of_class = [s.sum().view(np.int64) == wanted for s, wanted in zip(found, batch.column(2).to_numpy())]
            sets, firsts = [s for s, chosen in zip(found, of_class) if chosen], []
            for own in sets:
                late = np.isin(_marks(own), sent.value)
                firsts.append(np.concatenate([own[~late], own[late]])[:len(own) * (100 - PERCENT) // 100 + 1])
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(of_class, pa.bool_())), _lists(sets), _lists(firsts)], ["node", "shingles", "first"])

    return documents.mapInArrow(run, "node long, shingles array<long>, first array<long>")


def _groups(candidates: DataFrame) -> DataFrame:
    """Connect candidates that share one of their first shingles: ``node, component``."""
    postings = candidates.select("node", F.explode("first").alias("shingle"))
    hubs = postings.groupBy("shingle").agg(F.min("node").alias("hub"), F.max("node").alias("other")).where("hub < other")
    return connected_components(postings.join(hubs.select("shingle", "hub"), "shingle").select(F.col("node").alias("a"), F.col("hub").alias("b")))


def _join_groups(placed: DataFrame) -> DataFrame:
    """Links ``a, b`` within each group of each task's rows (``task, part, other, group, node, known, shingles``)."""
    def run(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table["group"])).combine_chunks()
        groups, nodes, known = (table[c].to_numpy() for c in ("group", "node", "known"))
        shingles = table["shingles"].combine_chunks()
        values, ends = shingles.values.to_numpy().view(np.uint64), shingles.offsets.to_numpy()
        found: list[tuple[int, int]] = []
        edges = np.flatnonzero(np.diff(groups)) + 1
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(groups)]):
            if b - a > 1:
                links = join_sets([values[ends[i]:ends[i + 1]] for i in range(a, b)], PERCENT, known[a:b])
                found += [(int(nodes[a + i]), int(nodes[a + j])) for i, j in links]
        return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([y for _, y in found], pa.int64())})

    return placed.groupBy("task", "part", "other").applyInArrow(run, "a long, b long")


def _with_known(rows: DataFrame, links: DataFrame | None) -> DataFrame:
    """Add ``known``, the component that the links so far give each node. The sets stay where they are while few are linked."""
    if links is None:
        return rows.withColumn("known", F.col("node"))
    return rows.join(broadcast_if_small(connected_components(links)), "node", "left").withColumn("known", F.coalesce("component", "node")).drop("component")


def _link_candidates(candidates: DataFrame, chunk_shingles: int) -> DataFrame:
    """Links ``a, b`` that connect all candidates which a chain of similar pairs connects."""
    size = F.size("shingles")
    rows = candidates.select("node", "shingles").join(broadcast_if_small(_groups(candidates)), "node", "left").withColumn("group", F.coalesce("component", "node"))
    sizes = rows.groupBy("group").agg(F.sum(size).alias("total"), F.count("*").alias("members")).where("members > 1")
    rows = written(rows.join(broadcast_if_small(sizes), "group").select("node", "shingles", "group", (F.col("total") / chunk_shingles).cast("long").alias("cuts"), "total"), "groups")
    small, large = rows.where("cuts = 0"), rows.where("cuts > 0")
    tasks = int((small.agg(F.sum(size)).first()[0] or 0) // chunk_shingles + 12)
    none = F.lit(0).cast("long")
    links = written(_join_groups(_with_known(small, None).withColumns({"task": F.pmod(F.xxhash64("group"), F.lit(tasks)), "part": none - 1, "other": none})), "links")
    if large.isEmpty():
        return links
    # first within chunks, then between one set of each part found there, and last between chunks of groups still in parts
    chunk = F.pmod(F.xxhash64("node"), F.col("cuts") + 1)
    within = written(_join_groups(_with_known(large, None).withColumns({"task": F.col("group"), "part": chunk, "other": chunk})), "links")
    heads = written(_with_known(large, within).where("known = node"), "heads")
    head_sizes = heads.groupBy("group").agg((F.sum(size) / chunk_shingles).cast("long").alias("head_cuts"))
    among = F.pmod(F.xxhash64("node"), F.col("head_cuts") + 1)
    between = written(within.union(_join_groups(heads.join(head_sizes, "group").withColumns({"task": F.col("group"), "part": among, "other": none}))), "links")
    parted = _with_known(large, between)
    open_groups = parted.groupBy("group").agg(F.min("known").alias("least"), F.max("known").alias("most")).where("least < most").select("group")
    other = F.explode(F.sequence(none, F.col("cuts")))
    pairs = (parted.join(open_groups, "group").withColumn("chunk", chunk).withColumn("with", other)
             .withColumns({"task": F.col("group"), "part": F.least("chunk", "with"), "other": F.greatest("chunk", "with")}))
    return links.union(between).union(_join_groups(pairs.drop("chunk", "with")))


def near_duplicates(documents: DataFrame, chunk_shingles: int = CHUNK_SHINGLES) -> DataFrame:
    """The group of near duplicates of each document: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches, the document's own included. Words are parted by
    ASCII white space, and A-Z count as a-z. A document with fewer than five words has all of them as one shingle; one without
    words, or with a null text, has none and links with nothing. Rows with equal ``doc_id`` keep a row each, and the text of each
    is compared; rows without ``doc_id`` are left out. Other columns are not read. Shingles are compared by 64-bit hashes.
    """
    documents = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    digests = written(_digest_documents(documents), "digests")
    same, (total, n_shingles) = ["n_shingles", "sum", "sum2"], digests.agg(F.count("*"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    classes = digests.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("least"), F.count("*").alias("members"), F.min("counted").alias("counted"))
    classes = written(classes.withColumn("node", F.monotonically_increasing_id()), "classes")
    counts = written(_count_shingles(documents, total, n_shingles), "shingle-counts")
    shared = counts.where("not frequent").select(F.col("key").alias("sum"), "n")
    kept = 100 * (F.col("counted") - F.coalesce("n", F.lit(0))) <= (100 - PERCENT) * F.col("n_shingles")
    nodes = written(classes.join(shared, "sum", "left").where(kept).select(F.col("least").alias("doc_id"), "node", "sum"), "nodes")
    # at most one in FREQUENT_ONE_IN of all counted shingles' places each, so no more than for that many documents
    frequent = np.sort(counts.where("frequent").select("key").toPandas()["key"].to_numpy(np.int64).view(np.uint64))
    chosen = documents.join(broadcast_if_small(nodes), "doc_id").withColumn("copy", F.xxhash64("text")).dropDuplicates(["node", "copy"])
    candidates = written(_candidate_sets(chosen.select("node", "text", "sum"), frequent), "candidates")
    linked = connected_components(_link_candidates(candidates, chunk_shingles))
    linked = linked.union(linked.select("component", "component")).distinct().join(classes.select("node", "least"), "node")
    smallest = linked.groupBy("component").agg(F.min("least").alias("smallest"))
    placed = classes.join(linked.join(smallest, "component").select("node", "smallest"), "node", "left")
    placed = written(placed.select(*same, "members", F.coalesce("smallest", "least").alias("component_id")), "placed")
    hot = F.broadcast(placed.where(F.col("members") * HOT_ONE_IN > total).drop("members"))
    others = digests.where("n_shingles > 0").join(hot, same, "left_anti").join(placed.drop("members"), same)
    alone = digests.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    columns = alone.columns
    return alone.union(digests.join(hot, same).select(*columns)).union(others.select(*columns))
