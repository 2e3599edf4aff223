"""Encoding, decoding and alignment of tokens, compared with the vocabularies' own libraries and with plain loops."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from parcelstat.llm import alignment, piece_bpe, token_counts
from parcelstat.llm.byte_bpe import ByteBpe, ranks_of_json

BITS = ["a", "b", "the", " ", "  ", "\n", "\t", "é", "▁", "😀", "不", "<0x0A>", "<s>", "<|endoftext|>", "\x00", "er", "ing", "12", "².", "==", "́", " ", " " * 17, "Hello", "'s"]
ODD = [(900, None), (901, ""), (901, ""), (902, " "), (None, "one two"), (903, "▁"), (904, " \n" * 700_000 + "x"), (905, "ab1" * 50_000)]


@pytest.fixture(scope="module")
def files():
    out = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
            out.append(file.read())
    return out


def texts(seed, n=300):
    rng = random.Random(seed)
    return [(i, "".join(rng.choice(BITS) for _ in range(rng.randrange(30)))) for i in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, ids string")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pieces_equal_the_library(spark, files):
    library = SentencePieceProcessor(model_proto=files[1])
    rows = texts(1) + ODD
    want = [(d, library.encode(t or "")) for d, t in rows]
    out = piece_bpe.round_trips(table(spark, rows), files[1]).collect()
    assert [(r.doc_id, r.ids, r.decoded) for r in out] == [(d, x, library.decode(x) if x else "") for d, x in want]
    out = piece_bpe.digests(table(spark, rows), files[1]).collect()
    assert [tuple(r) for r in out] == [(d, len(x), sha(",".join(map(str, x))), sha(library.decode(x) if x else "")) for d, x in want]
    assert piece_bpe.round_trips(table(spark, []), files[1]).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
def test_pieces_of_any_text(text):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        known = piece_bpe.piece_table(file.read())
    assert known.encode(text) == known.library.encode(text)


def test_long_white_space_is_cut_where_the_pattern_cuts(files):
    whole, cut = ByteBpe(ranks_of_json(files[0])), ByteBpe(ranks_of_json(files[0]), long_gap=3)
    own = Tokenizer.from_str(files[0].decode())
    own.encode_special_tokens = True
    for _, text in texts(2, 1000):
        assert whole.encode(text) == cut.encode(text) == own.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("gap", [" ", "\n"])
def test_token_counts_of_a_million_blanks(spark, gap):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    out = token_counts.counted(table(spark, [(1, gap * 1_000_000 + "x"), (2, gap * 1_000_000)]), ranks).collect()
    assert all(sum(r.line_tokens) == r.n_tokens > 0 for r in out)


def plain_groups(a, b, a_bytes, b_bytes):
    """Groups by taking tokens one by one from whichever encoding is behind."""
    out, open_, at, i, j = [], ([], []), [0, 0], 0, 0
    while i < len(a) or j < len(b):
        if at[0] <= at[1]:
            open_[0].append(a[i])
            at[0], i = at[0] + len(a_bytes[a[i]]), i + 1
        else:
            open_[1].append(b[j])
            at[1], j = at[1] + len(b_bytes[b[j]]), j + 1
        if at[0] == at[1]:
            out.append(open_)
            open_ = ([], [])
    return out


def test_alignment_equals_plain_loops(spark, files):
    rows = texts(3) + ODD
    known = alignment.Vocabularies(*files)
    groups = []
    for _, text in rows:
        kept = text and "▁" not in text
        groups.append(plain_groups(known.a.encode(f" {text}"), known.b.encode(text), known.a_bytes, known.b_bytes) if kept else [])
    counts = Counter((x[-1], y[-1]) for g in groups for x, y in g)
    best = {}
    for (_, y), n in counts.items():
        best[y] = max(n, best.get(y, 0))
    want = []
    for (doc_id, _), g in zip(rows, groups, strict=True):
        links = [(x[-1], y[-1]) for x, y in g]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g)
        sizes = sum(len(x) for x, _ in g), sum(len(y) for _, y in g)
        want.append((doc_id, *sizes, len(g), len(g), sum(counts[k] == best[k[1]] for k in links), sum(counts[k] for k in links), sha(text) if g else ""))
    assert sorted(map(tuple, alignment.link_strengths(table(spark, rows), *files).collect()), key=str) == sorted(want, key=str)
    out = {r.doc_id: r for r in alignment.token_groups(table(spark, rows), *files).collect()}
    for (doc_id, _), g in zip(rows, groups, strict=True):
        assert (out[doc_id].a_sizes, out[doc_id].b_sizes) == ([len(x) for x, _ in g], [len(y) for _, y in g])
    assert alignment.link_strengths(table(spark, []), *files).collect() == []


@pytest.mark.parametrize("steps", [1, 2, 7, 1000])
def test_pieces_of_a_merge_are_even_and_complete(steps):
    rng = np.random.default_rng(4)
    for _ in range(50):
        last = int(rng.integers(1, 80))
        a, b = (np.append(np.unique(rng.integers(0, last, rng.integers(0, 60))), last) for _ in range(2))
        i, j = alignment.merge_pieces(a, b, steps)
        assert (np.diff(i) >= 0).all() and (np.diff(i + j) <= steps + 1).all()
        starts = [np.append(-1, x[:-1]) for x in (a, b)]
        want = [(x, y, a[x] == b[y]) for x in range(len(a)) for y in range(len(b)) if max(starts[0][x], starts[1][y]) < min(a[x], b[y])]
        assert list(zip(*(x.tolist() for x in alignment.overlaps(a, b, steps)), strict=True)) == want
