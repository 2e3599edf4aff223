"""Benchmark items that occur in a corpus, verbatim or with a few words changed, missing or added.

Texts are compared as sequences of lower-case words without punctuation. Every window of a document that is as long as an item
is a candidate, unless it lacks too many of the items' words. Windows and items take random walks (the CGK embedding): a walk reads
a sequence word by word and, by a random bit for step and word, goes on or reads the word again. What sequences a few edits apart
read at a step is then mostly the same word, so edit distance becomes Hamming distance, and looking at a few sampled steps of each walk is a
hash that near sequences share. Walks are repeated until the stated share of the most edited items is found. Items that share
a hash with a window are aligned with the text around it, which gives their exact edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.llm.wordhash import PUNCTUATION, mixed, small_batches, word_hashes
from parcelstat.session import table_path

#: Words of texts that are compared with items at once.
_CELLS = 1 << 18
#: Steps of a walk that its hash looks at.
_STEPS = 2


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words begin and end."""
    hashes, _, offsets = word_hashes(pc.utf8_lower(column.cast(pa.large_string())), PUNCTUATION)
    return hashes, offsets


class Walks:
    """Random walks over sequences of ``size`` words, each with the steps that its hash looks at."""

    def __init__(self, size: int, count: int, seed: int = 0) -> None:
        random = np.random.default_rng([seed, size])
        self.size, self.count = size, count
        # A walk takes two steps for each word on average; hardly any has ended after one and a half.
        steps = int(1.5 * size) + 1
        self.salts = random.integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.turns = random.integers(0, 2**64, (steps, count), dtype=np.uint64)
        sampled = random.integers(0, steps, (count, _STEPS))
        self.seen = [np.flatnonzero((sampled == step).any(axis=1)) for step in range(sampled.max() + 1)]

    def hashes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """A hash for each walk over each window of ``words``."""
        out = np.repeat(self.salts[None], len(starts), 0)
        at = np.zeros(out.shape, np.int64)
        for turns, seen in zip(self.turns, self.seen, strict=False):
            read = np.where(at < self.size, words[np.minimum(starts[:, None] + at, len(words) - 1)], np.uint64(0))
            out[:, seen] = mixed(out[:, seen] * np.uint64(0x9E3779B97F4A7C15) + read[:, seen])
            at += ((read * self.salts + turns) >> np.uint64(63)).astype(np.int64)
        return out


@lru_cache(maxsize=None)
def repetitions(size: int, edits: int, recall: float) -> int:
    """How many walks find this share of items with ``edits`` edits, by the hashes that made-up items share with edited copies."""
    if not edits:
        return 1
    random, tried, copies = np.random.default_rng(size), 100, 100
    items = random.integers(1, 2**62, (copies, size)).tolist()
    changed = []
    for item in items:
        copy = list(item)
        for i in sorted(random.choice(size, edits, replace=False).tolist(), reverse=True):
            other = int(random.integers(1, 2**62))
            copy[i : i + 1] = [[other], [], [copy[i], other]][random.integers(3)]
        changed.append((copy + random.integers(1, 2**62, size).tolist())[:size])
    walks, starts = Walks(size, tried, seed=1), np.arange(copies) * size
    same = walks.hashes(np.array(items, np.uint64).ravel(), starts) == walks.hashes(np.array(changed, np.uint64).ravel(), starts)
    missed = 1 - (same.sum(axis=1) + 0.5) / (tried + 1)
    count = 1
    while (missed**count).mean() > 1 - recall:
        count += 1 + count // 16
    return count


def aligned(items: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(edits, start) of the part of each row of ``texts`` that is closest to the same row of ``items``, of equals the first.

    Rows of texts have 2 k more words than those of items. Only alignments that stay within k words of the middle count.
    """
    size, width = items.shape[1], texts.shape[1] - items.shape[1] + 1
    # Costs hold edits and start in one number, so that the least one has the first start. Column t is t words to the right.
    edit = width
    line = edit * np.arange(width)
    row = np.repeat(np.arange(width)[None], len(items), 0)
    for i in range(size):
        new = row + edit * (items[:, i, None] != texts[:, i : i + width])
        new[:, :-1] = np.minimum(new[:, :-1], row[:, 1:] + edit)
        row = np.minimum.accumulate(new - line, axis=1) + line
    return np.divmod(row.min(axis=1), edit)


def _among(words: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which words are in ``known``, a sorted array that isn't empty."""
    return known[np.minimum(np.searchsorted(known, words), len(known) - 1)] == words


def _distinct(windows: np.ndarray) -> np.ndarray:
    """How many different words each row has."""
    return 1 + (np.diff(np.sort(windows, axis=1), axis=1) != 0).sum(axis=1)


def _owned(words: np.ndarray, items: np.ndarray) -> np.ndarray:
    """A hash for each word together with its item."""
    return mixed(words + mixed(items.astype(np.uint64) + np.uint64(1)))


@dataclass(frozen=True)
class Items:
    """A block of benchmark items, ready to be looked up."""

    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    edits: np.ndarray  # how many each item may have
    owned: np.ndarray  # hashes of words with their items, sorted
    walks: dict[int, tuple[Walks, np.ndarray, np.ndarray, np.ndarray]]  # by size: walks, sorted hashes, their items, words of these items

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None], edits: float, least_words: int, recall: float) -> Items:
        words, offsets = words_of(pa.array(texts, pa.large_string()))
        sizes = np.diff(offsets)
        own = np.flatnonzero(sizes >= max(1, least_words))
        starts, sizes = offsets[:-1][own], sizes[own]
        most = np.minimum((edits * sizes).astype(np.int64), sizes - 1)
        walks = {}
        for size in np.unique(sizes).tolist():
            same = np.flatnonzero(sizes == size)
            # Rounded up to one of a few sizes, so that few have to be tried.
            tried = math.ceil(1.2 ** math.ceil(math.log(max(size, 2), 1.2)))
            walk = Walks(size, repetitions(tried, int(edits * tried), recall))
            hashes = walk.hashes(words, starts[same]).ravel()
            order = np.argsort(hashes, kind="stable")
            walks[size] = walk, hashes[order], np.repeat(same, walk.count)[order], np.unique(words[starts[same][:, None] + np.arange(size)])
        holder = np.repeat(np.arange(len(own)), sizes)
        within = np.arange(len(holder)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return cls(np.array(ids)[own], words, starts, sizes, most, np.unique(_owned(words[starts[holder] + within], holder)), walks)

    def found(self, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, edits) of the closest place, for each text and each item that occurs in it."""
        words, offsets = words_of(column)
        best: dict[tuple[int, int], tuple[int, int]] = {}
        # Words as small numbers, the last one for all that no item has.
        every = np.unique(self.words)
        code = np.minimum(np.searchsorted(every, words), max(0, len(every) - 1))
        code = np.where(every[code] == words, code, len(every)).astype(np.int32) if len(every) else code
        for size, (walks, hashes, items, own) in self.walks.items():
            for starts in self._windows(code, size, np.append(np.isin(every, own), False), max(1, _CELLS // walks.count)):
                if not len(starts):
                    continue
                keys = walks.hashes(words, starts).ravel()
                low, high = (np.searchsorted(hashes, keys, side) for side in ("left", "right"))
                many = high - low
                k = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
                start = np.repeat(np.repeat(starts, walks.count), many)
                # Several walks often meet in the same item.
                start, item = np.unique(np.stack([start, items[k]]), axis=1)
                for t, x, first, edits in self._close(words, offsets, np.searchsorted(offsets, start, "right") - 1, item, start):
                    best[t, x] = min(best.get((t, x), (edits, first)), (edits, first))
        for (t, item), (edits, start) in best.items():
            yield t, int(self.ids[item]), start, edits

    def _windows(self, code: np.ndarray, size: int, own: np.ndarray, step: int) -> Iterator[np.ndarray]:
        """Starts of the windows with enough words of the items of this size (``own``) and enough different words, ``step`` at a time: an
        edit takes away one word at most. Texts that are shorter than the items end in words of the next one, which the
        alignment leaves out."""
        most = int(self.edits[self.sizes == size][0])
        variety = _distinct(self.words[self.starts[self.sizes == size][:, None] + np.arange(size)]).min() - most
        known = np.empty(len(code) + size, np.int32)  # item words before each place
        known[0] = 0
        np.cumsum(own[code], dtype=np.int32, out=known[1 : len(code) + 1])
        known[len(code) + 1 :] = known[len(code)]
        near = np.flatnonzero(known[size:] - known[:-size] >= size - most)
        for i in range(0, len(near), step):
            part = near[i : i + step]
            yield part[_distinct(code[np.minimum(part[:, None] + np.arange(size), len(code) - 1)]) >= variety]

    def _close(self, words: np.ndarray, offsets: np.ndarray, text: np.ndarray, item: np.ndarray, start: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, edits) where an item that starts at about ``start`` is within its edits."""
        for size in np.unique(self.sizes[item]).tolist():
            same = np.flatnonzero(self.sizes[item] == size)
            most = int(self.edits[item[same[0]]])
            step = max(1, _CELLS // (size + 2 * most))
            for i in range(0, len(same), step):
                t, x, s = (column[same[i : i + step]] for column in (text, item, start))
                place = s[:, None] + np.arange(-most, size + most)
                inside = (place >= offsets[t][:, None]) & (place < offsets[t + 1][:, None])
                around = np.where(inside, words[np.clip(place, 0, len(words) - 1)], np.uint64(0))
                near = np.flatnonzero((inside & _among(_owned(around, x[:, None]), self.owned)).sum(axis=1) >= size - most)
                edits, skipped = aligned(self.words[self.starts[x[near]][:, None] + np.arange(size)], around[near])
                first = np.maximum(0, s[near] - most + skipped - offsets[t[near]])
                for j in np.flatnonzero(edits <= most).tolist():
                    yield int(t[near[j]]), int(x[near[j]]), int(first[j]), int(edits[j])


def item_blocks(benchmark: DataFrame, edits: float, least_words: int, recall: float, block_bytes: int) -> Iterator[Broadcast[Items]]:
    """The distinct items of ``benchmark`` (item_id, text) in blocks of about ``block_bytes``, each sent to the tasks."""
    items = benchmark.select("item_id", "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).orderBy("item_id", "text").collect()
        ids = [-1 if x.item_id is None else x.item_id for x in rows]
        yield benchmark.sparkSession.sparkContext.broadcast(Items.of(ids, [x.text for x in rows], edits, least_words, recall))


def leaks(documents: DataFrame, benchmark: DataFrame, edits: float = 0.15, least_words: int = 8, recall: float = 0.999, block_bytes: int = 8 << 20) -> DataFrame:
    """doc_id, item_id, first_word and edits for each item of ``benchmark`` (item_id, text) that occurs in a row of
    ``documents`` (doc_id, text) with at most ``edits`` changed, missing or further words per word of the item.

    Items of under ``least_words`` words, null ones included, say too little to be found; an item without id is -1. The
    documents are read once for each block of the benchmark. Null and empty texts have no leaks; of repeated rows each has its
    own. Further columns are ignored. Verbatim items are always found, and ``recall`` of those with the most edits, each at its
    closest place in the row.
    """
    texts = documents.select("doc_id", "text")
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, item_id long, first_word long, edits long"

    def search(block: Broadcast[Items]) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                if found := list(block.value.found(batch["text"])):
                    text, *rest = map(pa.array, zip(*found, strict=True))
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].take(text), *rest], ["doc_id", "item_id", "first_word", "edits"])

        return texts.mapInArrow(rows, schema)

    return reduce(DataFrame.union, map(search, item_blocks(benchmark, edits, least_words, recall, block_bytes)))


def without_leaks(documents: DataFrame, benchmark: DataFrame, edits: float = 0.15, least_words: int = 8, recall: float = 0.999, block_bytes: int = 8 << 20) -> DataFrame:
    """The rows of ``documents`` (text and any others) that hold no item of ``benchmark``, unchanged; see :func:`leaks`."""

    def filtered(rows: DataFrame, block: Broadcast[Items]) -> DataFrame:
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches, "text"):
                leaked = {text for text, *_ in block.value.found(batch["text"])}
                yield batch.filter(pa.array([i not in leaked for i in range(batch.num_rows)]))

        return rows.mapInArrow(clean, rows.schema)

    return reduce(filtered, item_blocks(benchmark, edits, least_words, recall, block_bytes), documents)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold benchmark items of at least eight words and would let a model learn the answers, one row for each item."""
    documents, benchmark = (spark.read.parquet(table_path(sf_dir, x)) for x in ("documents", "benchmark"))
    return leaks(documents, benchmark)
