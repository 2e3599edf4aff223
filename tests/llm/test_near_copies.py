import random

import pytest

from parcelstat.llm import set_join


def words(text):
    return "".join(c.lower() if c < "\x80" else c for c in text or "").translate(dict.fromkeys(range(9, 14), " ")).split(" ")


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        w = [x for x in words(text) if x]
        sets.append({tuple(w[i : i + width]) for i in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} if w else set())
    parents = list(range(len(rows)))

    def root(i):
        while parents[i] != i:
            i = parents[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parents[root(i)] = root(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return sorted(((d, len(s), least.get(root(i)) if s else d) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def copies(seed):
    """Groups of texts made up by changing a few words of the same text."""
    rng = random.Random(seed)
    out = []
    for _ in range(12):
        text = [rng.choice("abcdefgh") + str(rng.randrange(60)) for _ in range(rng.choice((2, 3, 30, 120)))]
        for _ in range(rng.choice((1, 2, 9))):
            copy = list(text)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(999)}"
            out.append(" ".join(copy))
    rng.shuffle(out)
    return [(i, x) for i, x in enumerate(out)]


ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "One two"), (904, "one\vTWO"), (None, "one two"), (905, "É é"), (906, "é é"), (907, "a b c d e f " * 3), (907, "a b c d e f " * 3), (908, "x y z " * 4000)]


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
@pytest.mark.parametrize("blocks", [(8000, 3_000_000), (3, 150)])
def test_components_equal_brute_force(spark, monkeypatch, width, percent, blocks):
    monkeypatch.setattr(set_join, "LIST_BLOCK", blocks[0])
    monkeypatch.setattr(set_join, "GROUP_BLOCK", blocks[1])
    rows = copies(width) + ODD
    table = spark.createDataFrame([(d, t, "clash") for d, t in rows], "doc_id long, text string, class string")
    found = set_join.near_copies(table, width, percent).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(rows, width, percent)


def test_empty_table(spark):
    assert set_join.near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
