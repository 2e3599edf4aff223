"""Encoding and decoding with a SentencePiece BPE vocabulary, in time linear in the text.

Merging pairs by score gives every prefix of a text exactly one last token. So a table of these tokens is filled from left to
right: an automaton lists the pieces that end at a character, and the one that belongs there is compatible with the token in
the table at its start, which means that merging the characters of both gives just these two. The tokens of the whole text are then read backwards from its end.
Texts are cut where no piece can span the cut, and parts that were encoded before are looked up.
"""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from parcelstat.llm.wordhash import small_batches
from parcelstat.session import table_path

_SPACE = "▁"
#: Cuts a text into runs of letters and runs of other characters, each with the white space before it. Vocabularies whose
#: pieces it would cut do without.
_RUNS = rf"{_SPACE}*[^\W\d_¹²³]+|{_SPACE}*(?:[^\w{_SPACE}]+|[\d_¹²³]+)+|{_SPACE}+"
#: Longer parts of texts, and more of them, are not kept for later.
_KEPT_CHARS, _KEPT_PARTS = 40, 1_000_000


class PieceTable:
    """A vocabulary with what is needed to find the last token of every prefix."""

    def __init__(self, model: bytes) -> None:
        self.library = SentencePieceProcessor(model_proto=model)
        lib = self.library
        normal = [i for i in range(len(lib)) if not (lib.is_byte(i) or lib.is_control(i) or lib.is_unknown(i))]
        self.pieces = {i: lib.id_to_piece(i) for i in normal}
        self.ids = {x: i for i, x in self.pieces.items()}
        self.scores = {x: lib.get_score(i) for i, x in self.pieces.items()}
        self.sizes = {-1: 1} | {i: len(x) for i, x in self.pieces.items()}
        self.automaton = ahocorasick.Automaton()
        for i, x in self.pieces.items():
            self.automaton.add_word(x, (i, len(x)))
        self.automaton.make_automaton()
        self.histories: dict[int, tuple[list[float], list[str], list[str]]] = {}
        #: For each token which ones may follow it, as far as this was asked.
        self.followers: dict[int, dict[int, bool]] = {i: {} for i in (-1, *self.pieces)}
        self.parts: dict[str, tuple[int, ...]] = {}
        self.runs = re.compile(".+" if any(len(re.findall(_RUNS, x)) > 1 for x in self.ids) else _RUNS, re.DOTALL)

    def merges(self, text: str) -> tuple[list[float], list[str], list[str]]:
        """How a piece comes about: the scores of its merges in turn, then its first and its last part before, between and after
        them. The best-scored pair is merged first, of equals the leftmost."""
        parts, scores = list(text), []
        first, last = [parts[0]], [parts[-1]]
        while best := max(((self.scores[x], -k) for k in range(len(parts) - 1) if (x := parts[k] + parts[k + 1]) in self.scores), default=None):
            k = -best[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            scores.append(best[0])
            first.append(parts[0])
            last.append(parts[-1])
        return scores, first, last

    def compatible(self, before: int, token: int) -> bool:
        """Whether ``token`` may follow ``before``; -1 stands for the start of a text and for characters without a piece.

        Both are merged side by side, in the order of scores; they are compatible if no merge joins the one with the other.
        """
        for x in (before, token):
            if x not in self.histories:
                self.histories[x] = self.merges(self.pieces.get(x, "\0"))
        (a, _, last), (b, first, _) = self.histories[before], self.histories[token]
        i = j = 0
        fits = first[-1] == self.pieces[token]
        while fits:
            own, other = a[i] if i < len(a) else -math.inf, b[j] if j < len(b) else -math.inf
            joint = self.scores.get(last[i] + first[j], -math.inf)
            if joint > own and joint >= other:
                fits = False  # of equal scores the one further left goes first
            elif own == other == -math.inf:
                break
            elif own >= other:
                i += 1
            else:
                j += 1
        self.followers[before][token] = fits
        return fits

    def last_tokens(self, text: str) -> list[int]:
        """For each prefix of a text its last token, or -1 for a last character without a piece."""
        table, at = [-1] * (len(text) + 1), -1
        followers = self.followers
        after = [followers[-1]] * (len(text) + 1)  # what may follow each prefix
        for end, (token, length) in self.automaton.iter(text):
            if end == at:
                continue  # this prefix has its token
            start = end + 1 - length
            fits = after[start].get(token)
            if fits or fits is None and self.compatible(table[start - 1], token):
                table[end], after[end + 1] = token, followers[token]
                at = end
        return table[:-1]

    def run_ids(self, text: str) -> tuple[int, ...]:
        """The ids of a part of a text, recovered from its end."""
        table, out, at = self.last_tokens(text), [], len(text) - 1
        while at >= 0:
            token = table[at]
            out += [token] if token >= 0 else [self.library.piece_to_id(f"<0x{b:02X}>") for b in reversed(text[at].encode())]
            at -= self.sizes[token]
        return tuple(reversed(out))

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text."""
        out: list[int] = []
        known = self.parts
        for run in self.runs.findall(self.library.normalize(text)):
            ids = known.get(run)
            if ids is None:
                ids = self.run_ids(run)
                if len(run) <= _KEPT_CHARS:
                    if len(known) >= _KEPT_PARTS:
                        known.clear()
                    known[run] = ids
            out += ids
        return out


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    """The table of a model file's content; a worker builds it once."""
    return PieceTable(model)


def _mapped(documents: DataFrame, model: bytes, columns: str, result: Callable[[list[int], str], tuple]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(shared.value)
        for batch in small_batches(batches, "text"):
            out = []
            for text in batch["text"].to_pylist():
                ids = table.encode(text or "")
                out.append(result(ids, table.library.decode(ids) if ids else ""))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*out, strict=True))], ["doc_id", *(x.split()[0] for x in columns.split(", "))])

    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, {columns}")


def round_trips(documents: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids (without marks for begin and end) and decoded, the text of these ids, for each row of ``documents``
    (doc_id, text), with the content of a SentencePiece BPE model file.

    Null and empty texts have no ids and decode to an empty text. Repeated rows stay; further columns are ignored.
    """
    return _mapped(documents, model, "ids array<long>, decoded string", lambda ids, text: (ids, text))


def digests(documents: DataFrame, model: bytes) -> DataFrame:
    """As :func:`round_trips`, with n_tokens, ids_sha256 (of the decimal ids, joined by commas) and decoded_sha256 instead, so
    that corpora can be compared without keeping their ids."""

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    return _mapped(documents, model, "n_tokens long, ids_sha256 string, decoded_sha256 string", lambda ids, text: (len(ids), sha(",".join(map(str, ids))), sha(text)))


def document_pieces(spark: SparkSession, sf_dir: str, model_path: str | None = None) -> DataFrame:
    """Digests of every document's ids and of what they decode to. ``model_path``: by default piece_bpe_32k.model in the folder
    TOKENIZER_DIR."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return digests(spark.read.parquet(table_path(sf_dir, "documents")), file.read())
