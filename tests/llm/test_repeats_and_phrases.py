"""Exact copies, telling phrases and periodic runs, each against a plain version. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperfeed.llm import exact_copies, queries
from paperfeed.llm.collocations import collocations
from paperfeed.llm.periodic_runs import periodic_runs

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_perfect_hash_numbers_digests_without_gaps():
    digests = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    levels = exact_copies.build_levels(digests)
    assert sorted(exact_copies.find_slots(digests, levels)) == list(range(5000))
    assert exact_copies.find_slots(digests[:0], []).size == 0


@pytest.mark.parametrize("history", ["doc_id <= 40", "true", "false", "doc_id % 2 = 0"])
def test_exact_copies_equal_brute_force(spark, documents, history):
    rnd = random.Random(2)
    texts = ["", None, "É a", "é a", "a  b", "A  B", "a b", "x" * 300_000, "İ"]
    rows = [(i, rnd.choice(texts)) for i in range(80)] + [(100, "alone"), (None, "a b"), (None, "no id"), (100, "alone")]
    norm = lambda t: (t or "").translate(LOWER)
    groups: dict[str, list] = {}
    for i, t in rows:
        groups.setdefault(norm(t), []).append(i)
    expected = []
    for i, t in rows:
        group = groups[norm(t)]
        keep = max((x for x in group if x is not None), default=None)
        expected.append((i, keep, len(group), i == keep, hashlib.sha256(norm(t).encode()).hexdigest()))
    got = exact_copies.exact_copies(documents(rows), F.expr(history)).withColumn("digest", F.lower(F.hex("digest")))
    assert Counter(map(tuple, got.collect())) == Counter(expected)


def test_exact_copies_of_an_empty_table(spark, documents):
    assert exact_copies.exact_copies(documents([(1, "a")]).limit(0), F.lit(True)).count() == 0


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def test_periodic_runs_equal_brute_force(spark, documents):
    rnd = random.Random(3)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "a b " * 5, "A a " * 9, "é è " * 4 + "é"]
    for _ in range(300):
        words = []
        while len(words) < rnd.choice([5, 60, 200]):
            loop = [rnd.choice("abcde") for _ in range(rnd.randint(1, 9))]
            words += (loop * rnd.randint(1, 7))[: rnd.randint(1, 60)]
            words += [f"w{rnd.randrange(10**6)}"] * rnd.randint(0, 1)
        texts.append(rnd.choice([" ", "\t ", "\r\n"]).join(words))
    got = periodic_runs(documents(list(enumerate(texts)) + [(None, "b " * 7), (1, "b")])).collect()
    assert len(got) == len(texts) + 2 and sum(len(r.runs) for r in got) > 200
    by_id = {r.doc_id: r for r in got if r.doc_id not in (None, 1)}
    for i, text in enumerate(texts):
        if i == 1:
            continue
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(r) for r in by_id[i].runs] == runs, text
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert by_id[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert by_id[i].n_words == len(words)
    assert periodic_runs(documents([(1, "a")]).limit(0)).count() == 0


def test_run_digests_name_the_most_repeated_run(spark, documents):
    rows = {r.doc_id: r for r in queries.run_digests(documents([(1, "x " + "a b " * 5 + "c " * 6), (2, None), (3, "a b " * 4 + "x " + "c d " * 4)])).collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 2, 11, 6, 1, 6000, digest("1,10,2\n11,6,1\n"), digest("x a b c"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, digest(""), digest(""))
    assert tuple(rows[3])[1:6] == (2, 0, 8, 2, 4000)


def test_long_texts_of_one_loop_take_little_time(spark, documents):
    words = [f"w{i}" for i in range(40_000)] * 5 + ["a", "b"] * 300_000
    assert [tuple(r) for r in periodic_runs(documents([(1, " ".join(words))])).first().runs] == [(0, 200_000, 40_000), (200_000, 600_000, 2)]


def plain_collocations(rows, min_count, top):
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    chosen = {p: a for p, a in f.items() if len(p) > 2 and a >= min_count}
    covered = {
        (p[0], *p[i:j])
        for p, a in chosen.items()
        for i in range(1, len(p))
        for j in range(i + 2, len(p) + 1)
        if j - i < len(p) - 1 and 100 * a >= 80 * f[(p[0], *p[i:j])]
    }
    best: dict[str, list] = {}
    for p, a in chosen.items():
        if p not in covered:
            cuts = [(2_000_000 * a // (f[p[:k]] + f[(p[0], *p[k:])]), k, f[p[:k]], f[(p[0], *p[k:])]) for k in range(2, len(p))]
            score, _, left, right = min(cuts)
            best.setdefault(p[0], []).append((-score, -a, " ".join(p[1:]).encode(), left, right))
    return {
        (lang, rank, p.decode(), -a, left, right, n[lang], -score)
        for lang, phrases in best.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(phrases)[:top], 1)
    }


def test_collocations_equal_brute_force(spark):
    rnd = random.Random(4)
    rows = [(None, None), ("en", ""), ("en", "a b " * 40), ("en", "x" * 300_000), (None, "a b. a b " * 3), ("", "é É " * 9)]
    phrases = ["New York", "at the end of", "end of", "the", "of", "a", "b c", "İ", "x\ty", "ﬁ", "as well as"]
    for _ in range(400):
        words = [rnd.choice(phrases) if rnd.random() < 0.6 else f"w{int(rnd.paretovariate(0.5)) % 5000}" for _ in range(30)]
        rows.append((rnd.choice(["en", "de", None]), "".join(w + rnd.choice([" ", " ", "  ", ", ", "\n"]) for w in words)))
    docs = spark.createDataFrame([(i % 350, t, lang, "x", 1) for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, phrase string, n int")
    for min_count, top in ((5, 30), (2, 2000)):
        got = {tuple(r) for r in collocations(docs, min_count=min_count, top=top).collect()}
        assert got == plain_collocations(rows, min_count, top)
    assert collocations(docs.limit(0)).count() == 0
