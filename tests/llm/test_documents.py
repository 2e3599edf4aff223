"""Mixing, quality rules, secrets, toxicity, benchmark leaks, token counts and licences on small texts."""

import base64
import json
import os
import random
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelstat.llm import decontaminate, license_scan, mixing, quality_rules, secret_scan, token_counts, toxicity

SCHEMA = "doc_id long, text string, source string, size string"


def table(spark, rows):
    return spark.createDataFrame([(d, t, s, "clash") for d, t, s in rows], SCHEMA)


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(60), rng.choice(["a", "a", "a", "b", "c", "É", None])) for i in range(400)] + [(None, None, "b"), (7, "w w", "a"), (7, "w w", "a")]
    out = mixing.fair_mix(table(spark, rows)).collect()
    assert sorted(map(tuple, out), key=str) == sorted(map(tuple, mixing.fair_mix(table(spark, rows)).collect()), key=str)
    total, sizes = sum(r["size"] for r in out), Counter()
    for r in out:
        sizes[r.source] += r["size"]
        assert 0 <= r.taken <= 2 * r["size"]
    weights = dict(zip(["a", "b", "c", "É", None], [5, 2, 1, 5, 2], strict=True))
    target = dict.fromkeys(weights, 0.0)
    left, open_ = 1.5 * total, set(weights)
    while open_:  # share what is left by weight; full sources drop out
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > 2 * sizes[s]}
        target |= {s: 2.0 * sizes[s] for s in full} if full else {s: weights[s] * level for s in open_}
        left -= sum(2 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    for s in weights:
        assert {round(r.target, 6) for r in out if r.source == s} == {round(target[s], 6)}
        assert abs(sum(r.taken for r in out if r.source == s) - target[s]) <= max((r["size"] for r in out if r.source == s), default=0)
    assert sum(r.taken for r in out) == round(sum(target.values()))
    assert mixing.fair_mix(table(spark, [])).collect() == []
    assert [r.taken for r in mixing.fair_mix(table(spark, [(1, None, None)])).collect()] == [0]


def test_mix_equals_one_queue_in_a_loop(spark):
    rng = random.Random(7)
    rows = [(i, "w " * rng.randrange(40), rng.choice("aaabc")) for i in range(300)] + [(1, None, "b"), (7, "w w", "a"), (7, "w w", "a")]
    out = mixing.fair_mix(table(spark, rows)).collect()
    queue = []
    for s in "abc":  # serve each source in the order of its finish times
        at = 0
        own = sorted((r for r in out if r.source == s and r["size"]), key=lambda r: r.finish)
        for turn in range(2):
            for r in own:
                at += r["size"]
                queue.append((at / r.target, r.doc_id, r["size"]))
                assert turn or r.finish == pytest.approx(at / r.target)
    left, taken = round(sum({r.source: r.target for r in out}.values())), Counter()
    for _, doc_id, size in sorted(queue, key=lambda x: x[0]):
        taken[doc_id] += min(size, left)
        left -= min(size, left)
    got = Counter()
    for r in out:
        got[r.doc_id] += r.taken
    assert +got == +taken


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_hosts(spark):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(["a ", "b ", "é\t", "#x ", "\n", "  ", "q|\n"]) for _ in range(rng.randrange(200))), "bad" if i % 2 else "good") for i in range(80)]
    rows += [(100 + i, " ".join(f"w{k}" for k in range(60)), "good") for i in range(200)] + [(None, None, None), (5, "", "good"), (5, "", "good"), (6, "\u00a0", "good"), (7, " ".join(f"w{k}" for k in range(60)), "bad")]
    out = quality_rules.judged_documents(table(spark, rows)).collect()
    assert sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in out), key=str) == sorted(((d, *counts(t)) for d, t, _ in rows), key=str)
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in out)
    assert all(r.kept for r in out if r.source == "good" and not r.base_failed)
    assert not any(r.kept for r in out if r.source == "bad")  # most texts of this source fail
    assert quality_rules.judged_documents(table(spark, [])).collect() == []


def test_millions_of_distinct_words_repeat_nothing(spark):
    text = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(3_000_000)), lambda i: F.hex(i)), " ")
    docs = spark.range(2).select(F.when(F.col("id") == 0, text).otherwise(F.concat(text, F.lit(" 1 2 3 4"))).alias("text"))
    assert sorted(r.n_repeat_words for r in quality_rules.text_counts(docs).select("n_repeat_words").collect()) == [0, 8]


def test_secrets(spark):
    # All secrets here are made up for the test.
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256', 'typ': 'JWT'})}.{part({'sub': 'test'})}.c2lnbmF0dXJl"
    number = lambda n: b"\x02\x08" + bytes([1] * n)
    body = b"\x02\x01\x00" + number(8) * 8
    key = base64.b64encode(bytes([0x30, len(body)]) + body).decode()
    noise = base64.b64encode(bytes(range(7, 67))).decode()
    rows = [
        (1, 'é PassWord = "abcdefghijkl" ' + "0" * 16, None), (2, "token: password: abcdefghijklmn", None), (3, f"see {token} now", None), (4, f"key {key} end", None), (5, f"{noise}", None),
        (6, "AKIA" + "A" * 14 + " AKIA" + "B" * 13, None), (7, None, None), (7, None, None), (None, "ſecret=abcdefghijklmnop", None), (8, "x" * 200_000 + " api_key=abcdefghijkl", None),
    ]
    out = {(r.doc_id, r.spans) for r in secret_scan.scanned(table(spark, rows)).collect()}
    assert out == {
        (1, "assign:2:26,hex:28:44"), (2, ""), (3, f"token:4:{4 + len(token)}"), (4, f"key:4:{4 + len(key)}"), (5, ""), (6, "access:0:18"), (7, ""), (None, ""), (8, "assign:200001:200021"),
    }
    docs = table(spark, rows).withColumn("n_chars", F.lit(0))
    kept = {r.doc_id: r.text for r in secret_scan.redacted(docs).collect()}
    assert kept[4] == "key [secret] end" and kept[7] is None and kept[5] == noise


def test_private_keys_in_strings_and_url_safe(spark):
    # All keys here are made up for the test.
    numbers = b"\x02\x01\x00" + b"".join(b"\x02\x09\x7b" + bytes([251, 239, 190, 255] * 2) for _ in range(8))
    data = bytes([0x30, len(numbers)]) + numbers
    plain, safe = base64.b64encode(data).decode(), base64.urlsafe_b64encode(data).decode()
    assert re.search("[+/]", plain) and re.search("[_-]", safe[40:])
    lines = ["-----BEGIN RSA PRIVATE KEY-----", *re.findall(".{1,64}", plain), "-----END RSA PRIVATE KEY-----"]
    forms = [
        "\n".join(lines), "\\n".join(lines), "\\r\\n".join(lines), "\\\\n".join(lines), "\\n".join(lines).replace("/", "\\/"),
        '\\n"\n    "'.join(lines), "\\n' +\n    '".join(lines), plain, safe, safe.rstrip("="),
    ]
    out = {r.doc_id: r.spans for r in secret_scan.scanned(table(spark, [(i, f'{{"k": "{x}"}}', None) for i, x in enumerate(forms)])).collect()}
    assert out == {i: f"key:7:{7 + len(x)}" for i, x in enumerate(forms)}


def test_toxicity_on_held_out_texts(spark):
    # Made-up insults: one word, and one stem with changing ends.
    rng = random.Random(3)
    plain = [f"{a}{b}" for a in "bdfgklm" for b in ("an", "el", "ir", "os", "ut", "ame", "ori")]
    rows, labels = [], []
    for i in range(1500):
        text = [rng.choice(plain) for _ in range(60)]
        if toxic := i % 6 == 0:
            text[10] = text[30] = "zorf" if i % 4 else f"grumbl{rng.choice(['an', 'os', 'ix', 'em', 'ur'])}"
        rows.append((i, " ".join(text) + ".", None))
        labels.append((i, int(toxic)))
    marks = spark.createDataFrame([*labels, (9999, None)], "doc_id long, toxic int")
    model = toxicity.trained(table(spark, rows), marks)
    out = toxicity.scored(table(spark, [*rows, (None, None, None), (5000, "", None)]), model).collect()
    held = [r for r in out if r.held_out and r.doc_id is not None and r.doc_id < 1500]
    assert len(held) > 200 and sum(r.predicted == dict(labels)[r.doc_id] for r in held) >= 0.98 * len(held)
    assert {r.predicted for r in out if r.doc_id in (None, 5000)} == {0}
    read = lambda x: toxicity.readings(x, toxicity.Lexicon(model.insults))
    score = lambda x: float(model.score(toxicity.np.array([read(x)]))[0])
    assert score("you are a zorf.") >= score("he said you are a zorf.") and score("you are a zorf.") >= score("you are not a zorf.")
    assert toxicity.without_toxic(table(spark, [(1, "zorf zorf", None), (2, None, None)]), model).count() == 1
    empty = toxicity.trained(table(spark, []), marks)
    assert toxicity.scored(table(spark, []), empty).collect() == []


def test_composed_grammar_equals_its_parts_one_by_one():
    rng = random.Random(5)
    for _ in range(300):
        clauses = [[(rng.choice([0, 2, 3, 4, 5, 6]), 0.5) for _ in range(rng.randrange(5))] for _ in range(3)]
        want = []
        for clause in clauses:
            seen = {x for x, _ in clause}
            way = 3 if 4 in seen else 2 if 3 in seen else 1 if 2 in seen else 0
            want.append((way, 0.5 * len(clause)))
            want += [(4, sum(x == 5 for x, _ in clause))] if way == 1 and 5 in seen else []
        assert list(toxicity.GRAMMAR.read([x for clause in clauses for x in [*clause, (1, 0.0)]])) == want


def test_leaks_within_edits(spark):
    rng = random.Random(4)
    word = lambda k: f"w{rng.randrange(k)}"
    items = [(i, " ".join(word(300) for _ in range(rng.randrange(15, 50)))) for i in range(40)] + [(90, None), (91, "too short"), (0, "Was ist Über das hier und dort nicht wahr")]
    rows, want = [], set()
    for i, (item, text) in enumerate(items[:40]):
        changed = text.split()
        for k in rng.sample(range(len(changed)), int(0.15 * len(changed)) if i % 2 else 0):
            changed[k] = "other"
        rows.append((i, " ".join(f"x{word(99)}" for _ in range(40)) + "\n" + ", ".join(changed).upper() + ". " + "y " * i, None))
        want.add((i, item))
    rows += [(100, None, None), (101, "", None), (102, " ".join(word(300) for _ in range(3000)), None), (None, "über DAS", None)]
    documents, benchmark = table(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    for size in (8 << 20, 2000):
        out = decontaminate.leaks(documents, benchmark, block_bytes=size).collect()
        assert {(r.doc_id, r.item_id) for r in out} == want and {r.first_word for r in out} == {40}
    assert {r.doc_id for r in decontaminate.without_leaks(documents, benchmark).collect()} == {100, 101, 102, None}
    assert decontaminate.leaks(documents, benchmark.limit(0)).collect() == []


def edited(rng, text, kinds):
    """The text with as many edits as an item may have, spread over it."""
    words = text.split()
    for k in sorted(rng.sample(range(len(words)), int(0.15 * len(words))), reverse=True):
        kind = rng.choice(kinds)
        words[k : k + 1] = {"missing": [], "added": [words[k], "other"], "changed": ["other"]}[kind]
    return " ".join(words)


@pytest.mark.parametrize("kinds", [["missing"], ["added"], ["missing", "added", "changed"]])
def test_leaks_with_missing_and_added_words(spark, kinds):
    rng = random.Random(6)
    items = [(i, " ".join(f"w{rng.randrange(300)}" for _ in range(8 + i))) for i in range(60)]
    around = [("", ""), ("x y z ", ""), ("", " x y z"), ("x " * 30, " y" * 30)]
    rows = [(i, a + edited(rng, text, kinds) + b, None) for i, text in items for a, b in [around[i % 4]]]
    out = decontaminate.leaks(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in out} == {(i, i) for i, _ in items}
    assert all(r.edits <= int(0.15 * (8 + r.item_id)) for r in out)


def test_leaks_of_long_items(spark):
    rng = random.Random(8)
    items = [(i, " ".join(f"w{rng.randrange(3000)}" for _ in range(rng.randrange(300, 600)))) for i in range(60)]
    rows = [(i, "x " * 20 + edited(rng, text, ["changed"]) + " y" * 20, None) for i, text in items]
    out = decontaminate.leaks(table(spark, rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in out} == {(i, i) for i, _ in items}


def test_tokens_are_attributed_once(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    rows = [(1, "One line\nand é another\n\n\nlast", None), (2, None, None), (None, "", None), (3, "\n", None)]
    out = {r.doc_id: r for r in token_counts.counted(table(spark, rows), ranks).collect()}
    assert all(sum(r.line_tokens) == r.n_tokens for r in out.values())
    assert [len(out[k].line_tokens) for k in (1, 2, None, 3)] == [5, 1, 1, 1] and out[2].n_tokens == 0
    encoding, sizes = token_counts._encoding(ranks)
    text = rows[0][1]
    assert sum(sizes[encoding.encode(text)]) == len(text.encode())


@pytest.mark.parametrize("gap", [" ", "  "])
def test_licences(spark, gap):
    rows = [(1, f"Text here.\nReleased under{gap}the MIT license", None), (2, "Released the hounds under the licence of the night.", None), (3, None, None), (None, "licensed under CC BY-NC 4.0!", None)]
    out = {(r.doc_id, r.line, r.licence) for r in license_scan.licences(table(spark, rows)).collect()}
    assert out == {(1, 1, "MIT"), (None, 0, "CC-BY-NC-4.0")}


def test_licence_notices_across_and_within_lines(spark):
    wrap = lambda text, width: "\n".join(" * " + x for x in textwrap.wrap(text, width))
    rows = [(i, f"Some words\nbefore it.\n{wrap(text, 60)}\nand some\nafter it.", None) for i, (_, text) in enumerate(license_scan.NOTICES)]
    rows += [(100 + i, f"Some words before it. {text} And some after it, in one line.", None) for i, (_, text) in enumerate(license_scan.NOTICES)]
    rows += [(200, "It was released under the MIT umbrella of projects.", None)]
    out = sorted((r.doc_id, r.line, r.licence) for r in license_scan.licences(table(spark, rows)).collect())
    names = [name for name, _ in license_scan.NOTICES]
    assert out == [(i, 2, x) for i, x in enumerate(names)] + [(100 + i, 0, x) for i, x in enumerate(names)]
