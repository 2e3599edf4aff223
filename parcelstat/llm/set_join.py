"""Near-copies by exact Jaccard similarity of word shingles, found through an inverted index that is mostly skipped.

Two texts link when they share ``percent`` % of the union of their shingles. The join is exact:

1. Texts with equal sets form one class; only classes are compared.
2. Shingles are ordered from rare to frequent. Linked sets must share one of their first shingles, so only these are
   indexed. The order comes from a table of counts over all texts, of fixed size.
3. An index list holds sets by size and position. A block of a list is skipped when sizes or positions alone rule out
   a link with another block; what remains is compared by parity sketches, which bound the difference of two sets from below. Survivors form groups of sets that may be linked.
4. In each group the overlaps of one set with all others are counted. Those of a very similar set are derived from
   them by the few shingles in which both differ, and sets that are already connected need no further look.

Lists and groups over a stated size are split into pairs of blocks, so that no task holds an unbounded one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelstat.llm.components import components
from parcelstat.llm.wordhash import shingle_sets, small_batches
from parcelstat.session import ensure_checkpoint_dir, table_path

#: Counters of the frequency table (4 MB) and their number in one row.
_COUNTERS, _PART = 1 << 20, 1 << 13
#: Sets of one index list, and shingles of one group, that a task compares at once.
LIST_BLOCK, GROUP_BLOCK = 8_000, 3_000_000


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def shingle_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all ``texts`` (text) fall on each of 2**20 counters."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.int64)
        for batch in small_batches(batches, "text"):
            if sets := shingle_sets(batch["text"], width):
                counts += np.bincount(_counter(np.concatenate(sets)), minlength=_COUNTERS)
        parts = [k for k in range(_COUNTERS // _PART) if counts[k * _PART : (k + 1) * _PART].any()]
        yield pa.RecordBatch.from_pydict({"part": pa.array(parts, pa.int32()), "counts": pa.array([counts[k * _PART : (k + 1) * _PART].tobytes() for k in parts], pa.binary())})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"], strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"part": pa.array(sums, pa.int32()), "counts": pa.array([x.tobytes() for x in sums.values()], pa.binary())})

    schema = "part int, counts binary"
    total = np.zeros(_COUNTERS, np.int64)
    # At most 128 rows of 64 kB, whatever the input.
    for part, counts in texts.select("text").mapInArrow(counted, schema).repartition("part").mapInArrow(added, schema).collect():
        total[part * _PART : (part + 1) * _PART] = np.frombuffer(counts, np.int64)
    return total


def _sketch(shingles: np.ndarray) -> bytes:
    """Bits that each are the parity of the shingles that fall on them, so two sets differ in at least as many shingles as
    their sketches in bits. There are at least 512, and about one for each shingle."""
    bits = max(512, 1 << (len(shingles) // 2).bit_length())
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1).tobytes()


def _folded(sketch: bytes, size: int) -> np.ndarray:
    """A sketch as it would be with ``size`` bytes; a shorter one is filled up and must not be used."""
    words = np.frombuffer(sketch, np.uint64)
    return np.bitwise_xor.reduce(words.reshape(-1, size // 8)) if len(sketch) >= size else np.zeros(size // 8, np.uint64)


def _class_of(shingles: np.ndarray) -> int:
    x = int((shingles * np.uint64(0xD6E8FEB86659FD93) ^ (shingles >> np.uint64(31))).sum(dtype=np.uint64)) ^ len(shingles)
    return int(np.uint64(x).astype(np.int64))


def described(texts: DataFrame, width: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """Per text (doc_id, text, row): doc_id, row, its class of equal sets, the set's size, its first shingles and its sketch."""
    shared = texts.sparkSession.sparkContext.broadcast(frequencies)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = shared.value
        for batch in small_batches(batches, "text"):
            sets = shingle_sets(batch["text"], width)
            firsts = []
            for x in sets:
                n = len(x)
                most = n - (percent * n + 99) // 100 + 1 if n else 0
                firsts.append(_signed(x[np.lexsort((x, counts[_counter(x)]))[:most]]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()), batch["row"], pa.array([_class_of(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64()),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, firsts)]).astype(np.int32), np.concatenate([*firsts, np.zeros(0, np.int64)])), pa.array([_sketch(x) for x in sets], pa.binary()),
                ],
                ["doc_id", "row", "class", "size", "firsts", "sketch"],
            )

    return texts.select("doc_id", "text", "row").mapInArrow(rows, "doc_id long, row long, class long, size long, firsts array<long>, sketch binary")


def _most_apart(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """In how many shingles linked sets of sizes a and b may differ: union - intersection."""
    return a + b - 2 * ((percent * (a + b) + percent + 99) // (100 + percent))


def _roots(parents: np.ndarray) -> np.ndarray:
    while (above := parents[parents]).tolist() != parents.tolist():
        parents = above
    return parents


def _joined(parents: np.ndarray, i: int, linked: np.ndarray) -> None:
    """Unites the component of i with those of all linked members; parents hold roots before and after."""
    roots = np.unique(parents[np.append(linked, i)])
    if len(roots) > 1:
        parents[np.isin(parents, roots)] = roots[0]


def _edges(classes: np.ndarray, parents: np.ndarray) -> pa.Table:
    own = np.flatnonzero(parents != np.arange(len(parents)))
    return pa.table({"a": classes[own], "b": classes[parents[own]]})


def _list_edges(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Of one index list or two of its blocks: enough edges to connect all sets that may be linked."""

    def compared(rows: pa.Table) -> pa.Table:
        order = np.lexsort((rows["position"].to_numpy(), rows["size"].to_numpy()))
        classes, size, position = (rows[c].to_numpy()[order] for c in ("class", "size", "position"))
        held = rows["sketch"].to_pylist()
        held = [held[k] for k in order.tolist()]
        # The sets after a set are no smaller, so their sketches can be folded to its size.
        sketches = {n: np.stack([_folded(x, n) for x in held]) for n in {len(x) for x in held}}
        parents = np.arange(len(size))
        for i in range(len(size) - 1):
            # Sorted by size: all sets from `end` on are too large for set i and are skipped as one block.
            end = int(np.searchsorted(size, size[i] * 100 // percent, "right"))
            k = np.arange(i + 1, end)
            k = k[parents[k] != parents[i]]
            before, after = np.abs(position[k] - position[i]), np.abs((size[k] - position[k]) - (size[i] - position[i]))
            most = _most_apart(size[k], size[i], percent)
            k, most = k[(near := before + after <= most)], most[near]
            sketch = sketches[len(held[i])]
            _joined(parents, i, k[np.bitwise_count(sketch[k] ^ sketch[i]).sum(axis=1) <= most])
        return _edges(classes, parents)

    return compared


def _overlaps(sets: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """(i, overlap of set i with every set), most of them derived from the overlaps of a similar set."""
    every, inverse = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum([len(x) for x in sets])
    coded = np.split(inverse, ends[:-1])
    owner = np.repeat(np.arange(len(sets)), np.diff(ends, prepend=0))
    order = np.argsort(inverse, kind="stable")
    owners, at = owner[order], np.searchsorted(inverse[order], np.arange(len(every) + 1))
    within = np.zeros(len(every), bool)

    def holders(shingles: np.ndarray) -> np.ndarray:
        """How many of these shingles each set has, read from their lists of sets."""
        runs = at[shingles + 1] - at[shingles]
        k = np.repeat(at[shingles] - np.cumsum(runs) + runs, runs) + np.arange(runs.sum())
        return np.bincount(owners[k], minlength=len(sets))

    base, known = None, None
    for i, own in enumerate(coded):
        if base is not None:
            within[base] = True
            more = own[~within[own]]
            within[base], within[own] = False, True
            less = base[~within[base]]
            within[own] = False
        if base is None or 2 * (len(more) + len(less)) > len(own):
            base, known = own, holders(own)
            yield i, known
        else:
            yield i, known + holders(more) - holders(less)


def _group_edges(width: int, percent: int) -> Callable[[pa.Table], pa.Table]:
    """Of one group or two of its blocks: enough links, each exact, to connect all linked sets."""

    def compared(rows: pa.Table) -> pa.Table:
        classes = rows["class"].to_numpy()
        sets = shingle_sets(rows["text"].combine_chunks(), width)
        size, parents = np.array([len(x) for x in sets]), np.arange(len(sets))
        for i, overlap in _overlaps(sets):
            _joined(parents, i, np.flatnonzero(100 * overlap >= percent * (size + size[i] - overlap)))
            if not parents.any():
                break  # all are connected
        return _edges(classes, parents)

    return compared


def looked_up(rows: DataFrame, keys: DataFrame, on: str, how: str = "inner", most: int = 2_000_000) -> DataFrame:
    """``rows`` joined with the small rows of ``keys``. Up to ``most`` of these are sent to all tasks, so that ``rows`` stay
    where they are; if there are more, both sides are shuffled."""
    keys = keys.checkpoint()
    return rows.join(F.broadcast(keys) if keys.count() <= most else keys, on, how)


def once(rows: DataFrame, key: str, repeated: DataFrame) -> DataFrame:
    """One row of each ``key``, given the keys that are ``repeated``. Copies are dropped by each task before they are shuffled."""
    if repeated.isEmpty():
        return rows
    return looked_up(rows, repeated, key, "left_anti").unionByName(looked_up(rows, repeated, key, "left_semi").dropDuplicates([key]))


def _in_blocks(rows: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Each row once for every pair of blocks of its key that holds the row's own block: column ``blocks`` names the pair."""
    own = F.pmod(F.xxhash64("class"), F.col("n_blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    split = rows.withColumn("n_blocks", F.greatest(F.lit(1), F.ceil(blocks)).cast("long")).withColumn("own", own).withColumn("other", other)
    return split.withColumn("blocks", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other"))).drop("n_blocks", "own", "other")


def with_list_sizes(index: DataFrame) -> DataFrame:
    """Adds to ``index`` (class, shingle and others) the length n of the shingle's list and members, a sum that is the same for
    lists of the same classes; lists of one entry are left out.

    Lists are measured in one task each, apart from very long ones. These are found in a hundredth of the classes, and
    measured by sums that every task begins by itself.
    """
    size = [F.count("*"), F.sum(F.xxhash64("class").cast("decimal(20,0)"))]
    often = index.where(F.pmod(F.xxhash64("class", F.lit(1)), F.lit(100)) == 0).groupBy("shingle").count().where(F.col("count") > LIST_BLOCK / 100)
    # At most a few for every block of the index.
    long = looked_up(index, often.select("shingle"), "shingle", "left_semi").groupBy("shingle").agg(*(x.alias(c) for x, c in zip(size, ("n", "members")))).checkpoint()
    alike = Window.partitionBy("shingle")
    short = looked_up(index, long.select("shingle"), "shingle", "left_anti").select("*", *(x.over(alike).alias(c) for x, c in zip(size, ("n", "members"))))
    return short.unionByName(looked_up(index, long, "shingle")).where("n > 1")


def near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for each row of ``documents`` (doc_id, text).

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a text's set holds its distinct
    shingles of ``width`` words, or its whole sequence if it has fewer words. component_id is the smallest doc_id that
    links reach. Texts without words (null included) link with nothing and get their own doc_id. Repeated rows stay;
    rows without doc_id take part, and get null if nothing linked with them has one. Further columns are ignored.
    Shingles and sets are told apart by 64-bit hashes.
    """
    out = near_copy_rows(documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")), width, percent)
    return out.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_copy_rows(texts: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, row, n_shingles, root and component_id for each row of ``texts`` (doc_id, text, row), where equal values of
    ``row``, a long, mean equal texts. Linked texts share their root; texts without words all have the same one and no component_id. See :func:`near_copies`."""
    ensure_checkpoint_dir(texts.sparkSession)
    docs = described(texts, width, percent, shingle_frequencies(texts, width)).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    # One text stands for each class. Only the numbers of the others travel.
    numbers = docs.where("size > 0").select("class", "number", "row")
    shared = numbers.groupBy("class").agg(F.min(F.struct("number", "row")).alias("first"), F.count("*").alias("n")).where("n > 1")
    others = looked_up(numbers, shared, "class").where("number <> first.number").checkpoint()
    classes = looked_up(docs.where("size > 0"), others.select("number"), "number", "left_anti")
    lists = with_list_sizes(classes.select("class", "size", F.posexplode("firsts").alias("position", "shingle")))
    # Lists of the same sets are compared once, by the positions of one of their shingles.
    lists = lists.groupBy("n", "members", "class", "size").agg(F.min_by("position", "shingle").alias("position")).withColumn("list", F.xxhash64("n", "members"))
    lists = lists.join(classes.select("class", "sketch"), "class")
    maybe = _in_blocks(lists, "list", F.col("n") / LIST_BLOCK).select("blocks", "class", "size", "position", "sketch").groupBy("blocks").applyInArrow(_list_edges(percent), "a long, b long")
    groups = components(maybe).checkpoint()
    groups = groups.selectExpr("node as class", "root as `group`").union(groups.selectExpr("root", "root").distinct())
    sizes = classes.select("class", "row", "size").join(groups, "class")
    total = sizes.groupBy("group").agg(F.sum("size").alias("total"))
    candidates = sizes.join(total, "group").select("row", "class", "group", "total")

    # Texts are smaller than their sets, so these are made where they are compared.
    repeated = others.where("row = first.row").select("row").distinct()
    members = once(looked_up(texts.select("row", "text"), candidates, "row"), "row", repeated)
    links = _in_blocks(members, "group", F.col("total") / GROUP_BLOCK).select("blocks", "class", "text").groupBy("blocks").applyInArrow(_group_edges(width, percent), "a long, b long")
    found = components(links)
    labelled = docs.select("doc_id", "row", "class", "size").join(found, F.col("class") == F.col("node"), "left").withColumn("root", F.coalesce("root", "class"))
    least = labelled.where("size > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    out = labelled.join(least, "root", "left")
    return out.select("doc_id", "row", F.col("size").alias("n_shingles"), "root", F.when(F.col("size") > 0, F.col("component_id")).alias("component_id"))


def near_copy_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents with the component of texts that share 90 % of their 3-word shingles, to keep one of each."""
    return near_copies(spark.read.parquet(table_path(sf_dir, "documents")), width=3, percent=90)
