"""How the tokens of two vocabularies lie over the same texts, to carry over what a model learned from one to the other.

Both encodings of a text end at certain bytes. Merging these two sorted lists of ends gives the overlaps of their tokens. The
merge is cut into pieces of equal work: a binary search on each diagonal of the grid of both lists finds how far either has got
after so many steps. The pieces are merged independently of each other. Where both encodings end at the same byte a group of tokens ends; a group
that is open at the end of a piece is finished by the next.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from parcelstat.llm.byte_bpe import ByteBpe, ranks_of_json
from parcelstat.llm.wordhash import small_batches
from parcelstat.session import ensure_checkpoint_dir, table_path

#: Ends that one piece of a merge takes from both lists together.
_PIECE_STEPS = 1 << 16


def merge_pieces(a: np.ndarray, b: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """How many ends of the sorted lists a and b come before each cut of their merge, with ``steps`` ends between cuts (one
    more where a cut would part two equal ends)."""
    done = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(0, done - len(b)), np.minimum(done, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        first = a[middle] <= b[done[open_] - middle - 1]
        low[open_[first]] = middle[first] + 1
        high[open_[~first]] = middle[~first]
    i, j = low, done - low
    parted = (i > 0) & (j < len(b))
    parted[parted] = a[i[parted] - 1] == b[j[parted]]
    return i, j + parted


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = _PIECE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token of a, token of b, whether both end together) for all pairs of tokens that share bytes, in order; a and b are where
    the tokens of each end, and both end at the same byte at last."""
    i, j = merge_pieces(a, b, steps)
    out = []
    for i0, i1, j0, j1 in zip(i[:-1], i[1:], j[:-1], j[1:], strict=True):
        ends = np.sort(np.concatenate([a[i0:i1], b[j0:j1]]), kind="stable")
        ends = ends[np.diff(ends, prepend=-1) > 0]
        x, y = i0 + np.searchsorted(a[i0:i1], ends), j0 + np.searchsorted(b[j0:j1], ends)
        # A token that reaches into the next piece ends later than any end of this one.
        out.append((x, y, (a[np.minimum(x, len(a) - 1)] == ends) & (b[np.minimum(y, len(b) - 1)] == ends)))
    return tuple(map(np.concatenate, zip(*out, strict=True))) if out else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool))


@dataclass(frozen=True)
class Aligned:
    """The tokens of a batch of texts by both vocabularies: ids in a row, where groups end in them, and how many groups, tokens
    of a and tokens of b each text has."""

    a: np.ndarray
    b: np.ndarray
    a_ends: np.ndarray
    b_ends: np.ndarray
    groups: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray


class Vocabularies:
    """A byte-level vocabulary a (tokenizer file in JSON) and a SentencePiece one b (model file)."""

    def __init__(self, a: bytes, b: bytes) -> None:
        ranks = ranks_of_json(a)
        self.a, self.b = ByteBpe(ranks), SentencePieceProcessor(model_proto=b)
        self.a_bytes = {i: x for x, i in ranks.items()}
        lib = self.b
        self.b_bytes = [bytes([int(lib.id_to_piece(i)[3:5], 16)]) if lib.is_byte(i) else lib.id_to_piece(i).replace("▁", " ").encode() for i in range(len(lib))]
        self.a_sizes = np.zeros(max(self.a_bytes) + 1, np.int64)
        self.a_sizes[list(self.a_bytes)] = [len(x) for x in self.a_bytes.values()]
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        #: All pairs of ids whose tokens can end together, as one number each: one token is the end of the other's bytes.
        self.pairs = self._pairs()
        self.texts = np.array([f"{i}{end}" for sizes, last in ((self.a_sizes, "|"), (self.b_sizes, ";")) for end in (",", last) for i in range(len(sizes))], object)

    def _pairs(self) -> np.ndarray:
        holders: dict[bytes, list[int]] = {}
        for i, x in enumerate(self.b_bytes):
            holders.setdefault(x, []).append(i)
        found = {(i, j) for i, x in self.a_bytes.items() for k in range(len(x)) for j in holders.get(x[k:], ())}
        found |= {(self.a.ranks[x[k:]], j) for x, ids in holders.items() for k in range(len(x)) if x[k:] in self.a.ranks for j in ids}
        return np.array(sorted(i * len(self.b_bytes) + j for i, j in found), np.int64)

    def aligned(self, texts: list[str | None]) -> Aligned:
        """Texts of which an encoding loses something, and null and empty ones, have no tokens."""
        a_ids, b_ids = [], []
        for text in texts:
            whole = f" {text}".encode() if text else b""
            a, b = (self.a.encode(f" {text}"), self.b.encode(text)) if text else ([], [])
            kept = b"".join(map(self.a_bytes.__getitem__, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b))
            a_ids.append(np.array(a if kept else [], np.int64))
            b_ids.append(np.array(b if kept else [], np.int64))
        a, b = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (a_ids, b_ids))
        n_a, n_b = (np.array([len(x) for x in ids]) for ids in (a_ids, b_ids))
        # Every text ends at the same byte in both, so all texts of the batch are merged as one.
        x, y, together = overlaps(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        a_ends, b_ends = x[together] + 1, y[together] + 1
        groups = np.diff(np.searchsorted(a_ends, np.cumsum(n_a), "right"), prepend=0)
        return Aligned(a, b, a_ends, b_ends, groups, n_a, n_b)

    def links(self, found: Aligned) -> np.ndarray:
        """The places in :attr:`pairs` of all pairs of tokens that end together."""
        return np.searchsorted(self.pairs, found.a[found.a_ends - 1] * len(self.b_bytes) + found.b[found.b_ends - 1])

    def listed(self, found: Aligned) -> list[str]:
        """For each text its groups as ``a1,a2|b1;a3|b2,b3``."""
        pieces = np.empty(len(found.a) + len(found.b), object)
        for ids, ends, others, start, size in (
            (found.a, found.a_ends, np.append(0, found.b_ends), 0, len(self.a_sizes)),
            (found.b, found.b_ends, found.a_ends, 2 * len(self.a_sizes), len(self.b_sizes)),
        ):
            group = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
            last = np.zeros(len(ids), np.int64)
            last[ends - 1] = size
            pieces[np.arange(len(ids)) + others[group]] = self.texts[start + ids + last]
        cuts = np.append(0, np.cumsum(found.n_a + found.n_b)).tolist()
        return ["".join(pieces[i:j].tolist())[:-1] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]


@lru_cache(maxsize=1)
def _vocabularies(a: bytes, b: bytes) -> Vocabularies:
    return Vocabularies(a, b)


def _lists(values: pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values)


def _mapped(documents: DataFrame, a: bytes, b: bytes, columns: str, result: Callable[[Vocabularies, Aligned], list]) -> DataFrame:
    files = documents.sparkSession.sparkContext.broadcast((a, b))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _vocabularies(*files.value)
        for batch in small_batches(batches, "text"):
            found = result(known, known.aligned(batch["text"].to_pylist()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *found], ["doc_id", *(x.split()[0] for x in columns.split(", "))])

    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {columns}")


def token_groups(documents: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """doc_id, a, b, and for each group of tokens that cover the same bytes how many of either it has (a_sizes, b_sizes), for each row of
    ``documents`` (doc_id, text).

    ``a`` is the content of a byte-level tokenizer file in JSON, which encodes the text after a space, ``b`` that of a
    SentencePiece model, which adds this space itself. Null and empty texts, and those that an encoding doesn't keep whole,
    have no tokens. Repeated rows stay; further columns are ignored.
    """

    def groups(_: Vocabularies, found: Aligned) -> list:
        sizes = [pa.array(np.diff(x, prepend=0), pa.int32()) for x in (found.a_ends, found.b_ends)]
        return [_lists(pa.array(found.a, pa.int32()), found.n_a), _lists(pa.array(found.b, pa.int32()), found.n_b), *(_lists(x, found.groups) for x in sizes)]

    return _mapped(documents, a, b, "a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>", groups)


def link_strengths(documents: DataFrame, a: bytes, b: bytes) -> DataFrame:
    """Per row of ``documents`` (doc_id, text) how well the corpus supports its alignment: doc_id, n_a, n_b, n_groups, n_links,
    n_best, count_sum and groups_sha256.

    Two tokens are linked where they end together. A pair of ids counts as often as it is linked in all documents;
    count_sum adds this up over the links of the row, and n_best counts those whose id of b is linked with no other id more
    often. groups_sha256 is a digest of the groups (see :meth:`Vocabularies.listed`), empty without tokens. Rows count as
    :func:`token_groups` says. Only pairs whose tokens end in the same bytes can be linked, so the table of counts is
    bounded by the vocabularies, whatever the corpus.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)

    def digests(known: Vocabularies, found: Aligned) -> list:
        shas = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in known.listed(found)]
        return [*(pa.array(x, pa.int64()) for x in (found.n_a, found.n_b, found.groups)), pa.array(shas, pa.string()), _lists(pa.array(known.links(found), pa.int32()), found.groups)]

    rows = _mapped(documents, a, b, "n_a long, n_b long, n_groups long, groups_sha256 string, links array<int>", digests).checkpoint()
    known = _vocabularies(a, b)
    size = len(known.pairs)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            counts += np.bincount(batch["links"].flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(np.flatnonzero(counts), pa.int32()), "n": pa.array(counts[counts > 0], pa.int64())})

    sums = rows.select("links").mapInArrow(counted, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts, best = np.zeros(size, np.int64), np.zeros(len(known.b_bytes), np.int64)
    counts[sums["pair"].to_numpy()] = sums["n"].to_numpy()
    of = known.pairs % len(known.b_bytes)
    np.maximum.at(best, of, counts)
    shared = spark.sparkContext.broadcast((counts, counts == best[of]))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, n = batch["links"].flatten().to_numpy(), batch["links"].value_lengths().to_numpy()
            totals = [np.append(0, np.cumsum(x[links]))[np.append(0, np.cumsum(n))] for x in shared.value]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names[:4]), pa.array(n, pa.int64()), *(pa.array(np.diff(x), pa.int64()) for x in reversed(totals)), batch["groups_sha256"]], names
            )

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(judged, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def document_alignment(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """How the tokens of byte_bpe_50k.json and piece_bpe_32k.model in ``folder`` (by default TOKENIZER_DIR) meet in each document."""
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    return link_strengths(spark.read.parquet(table_path(sf_dir, "documents")), *files)
