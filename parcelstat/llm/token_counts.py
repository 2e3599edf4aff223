"""Token counts of texts and of their sections, from one encoding of the whole text."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parcelstat.llm.byte_bpe import ByteBpe, ranks_of_lines
from parcelstat.llm.wordhash import small_batches
from parcelstat.session import table_path


def _encoding(ranks: bytes) -> tuple[ByteBpe, np.ndarray]:
    """The encoding of a rank file, and how many bytes each token stands for."""
    pairs = ranks_of_lines(ranks)
    sizes = np.zeros(max(pairs.values()) + 1, np.int64)
    sizes[list(pairs.values())] = [len(x) for x in pairs]
    return ByteBpe(pairs), sizes


def section_tokens(text: bytes, sizes: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens of each line of a text, given the bytes of its tokens in turn, and how many tokens reach into a further line.

    A line includes its line break. A token counts for the line that holds its first byte.
    """
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    after = np.cumsum(sizes)
    line, last = np.searchsorted(ends, after - sizes, "right"), np.searchsorted(ends, after - 1, "right")
    lines = len(ends) + (not len(ends) or ends[-1] < len(text))
    return np.bincount(line, minlength=lines), int((last > line).sum())


def counted(documents: DataFrame, ranks: bytes) -> DataFrame:
    """doc_id, n_tokens, line_tokens and n_crossing for each row of ``documents`` (doc_id, text), with the byte-level
    vocabulary of the rank file ``ranks``. Null and empty texts have no tokens and one empty line. Repeated rows stay;
    further columns are ignored."""
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = _encoding(shared.value)
        for batch in small_batches(batches, "text"):
            out = []
            for text in batch["text"].to_pylist():
                tokens = np.array(encoding.encode(text or ""), np.int64)
                out.append((len(tokens), *section_tokens((text or "").encode(), sizes[tokens])))
            n, lines, crossing = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(lines, pa.list_(pa.int64())), pa.array(crossing, pa.int64())], ["doc_id", "n_tokens", "line_tokens", "n_crossing"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n_tokens long, line_tokens array<long>, n_crossing long")


def document_tokens(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """What each document and each of its lines costs in tokens. ``ranks_path``: a vocabulary as ranks, by default
    byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR."""
    with open(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return counted(spark.read.parquet(table_path(sf_dir, "documents")), ranks)
