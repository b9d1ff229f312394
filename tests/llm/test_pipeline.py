"""All stages of the corpus pipeline in sequence, and near duplicates against all pairs. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import corpus_pipeline
from paperfeed.llm import bpe, near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


def prose(rnd, n):
    return " ".join("".join(rnd.choice("abdeilmnorst") for _ in range(5)) for _ in range(n))


def run(spark, folder, rows, labels):
    docs = [(i, t, "en", "s", len(t or "")) for i, t in rows]
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return corpus_pipeline.run(spark, folder)


def test_pipeline_keeps_one_clean_copy_of_everything(spark, scratch_dir):
    rnd = random.Random(1)
    clean = [prose(rnd, 60) for _ in range(150)]
    toxic = [f"{prose(rnd, 30)} vilewordone vilewordtwo {prose(rnd, 30)}" for _ in range(150)]
    near = clean[0].split()
    near[-1] = "changed"
    secret = "password = abcdefghijklmnop"  # invented
    extra = [f"{prose(rnd, 40)} {secret}", None, "", None, clean[1], clean[1], clean[2].upper(), " ".join(near), toxic[0]]
    rows = [*enumerate(clean), *((1000 + i, t) for i, t in enumerate(toxic))]
    rows += [(None, extra[0]), (None, None), (3000, ""), (3001, None), (None, clean[1]), (1, clean[1]), (1, clean[2].upper()), (3002, extra[7]), (None, toxic[0])]
    labels = [(i, 1, 0) for i in range(150)] + [(1000 + i, 1, 1) for i in range(150)] + [(None, 1, 1), (0, None, None)]
    out = run(spark, scratch_dir, rows, labels)
    texts = [bytes(r.decoded).decode() for r in bpe.decode_ids(out, bpe.read_ranks()).collect()]
    # One source is mixed to its own size, so documents come once on average and some not at all.
    kinds = Counter(t.lower() for t in texts)
    assert not any("vileword" in t or secret in t for t in texts)
    assert 90 < len(texts) < 220 and set(kinds) <= {c.lower() for c in [*clean, extra[7], "", extra[0].replace(secret, "[SECRET]")]}


def test_stages_leave_single_copies(spark, scratch_dir):
    rnd = random.Random(2)
    text = prose(rnd, 60)
    rows = [(None, text, "en", None, 1), (5, text, None, "s", None), (5, text, "en", "s", 1), (6, None, None, None, None), (None, "", "en", "s", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = corpus_pipeline.drop_near_duplicates(spark, corpus_pipeline.drop_toxic(spark, docs, scratch_dir), scratch_dir)
    assert sorted(r.text or "" for r in kept.collect()) == ["", text] and kept.columns == docs.columns


def test_pipeline_of_an_empty_table(spark, scratch_dir):
    assert run(spark, scratch_dir, [], []).count() == 0


def test_near_duplicates_equal_all_pairs(spark, documents):
    rnd = random.Random(3)
    rows = []
    for family in range(12):
        base = prose(rnd, 80).split()
        base = base[:40] * 2 if family % 3 == 0 else base  # some texts repeat themselves
        for _ in range(12):
            copy = list(base)
            for _ in range(rnd.choice([0, 1, 2, 6])):
                copy[rnd.randrange(len(copy))] = prose(rnd, 1)
            rows.append((len(rows), " ".join(copy)))

    def runs(text):
        words = re.findall(r"\w+", text.lower())
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    sets, group = [runs(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if (a & sets[j]).total() >= 0.8 * (a | sets[j]).total():
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(documents(rows)).collect()}
    assert got == dict(enumerate(group)) and 12 < len(set(group)) < 100
