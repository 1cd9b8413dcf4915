"""Operators on documents against plain versions of what they compute."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from emporium.llm import line_templates, mixing, pattern_packing, simhash, toxicity, \
    weighted_sampling


def _text(rnd, words=60, vocabulary=400):
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(words))


# Near duplicates

def _plain_simhash(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_match_all_pairs(docs_of):
    rnd = random.Random(3)
    texts = [None, "", "One", "ÀB c"]
    for _ in range(40):
        base = _text(rnd, 200).split()
        texts.append(" ".join(base))
        for _ in range(rnd.randrange(4)):
            base[rnd.randrange(len(base))] = "edited"
            texts.append(" ".join(base))
    texts += [texts[-1]] * 30
    prints = [_plain_simhash(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    rows = simhash.near_duplicate_groups(docs_of(texts)).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in rows} \
        == {i: (prints[i], find(i)) for i in range(len(texts))}
    kept = simhash.without_near_duplicates(docs_of(texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({find(i) for i in range(len(texts))})


# Mixing

def test_mix_meets_targets_and_takes_no_document_more_than_twice(docs_of):
    rnd = random.Random(5)
    docs = docs_of([(_text(rnd, rnd.randrange(1, 400)), rnd.choice(["a", "a", "a", "b", "c", None])) for _ in range(400)])
    rows = mixing.words_taken(*mixing.mix(docs)).join(docs.select("doc_id", "source"), "doc_id").collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        targets[r.source] = r.target
    # Water filling by hand: weights 3, 1, 2, 3 for a, b, c and NULL, at most twice each size.
    weights, open_sources, want = {"a": 3, "b": 1, "c": 2, None: 3}, set(sizes), {}
    left = 1.5 * sum(sizes.values())
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if level * weights[s] > 2 * sizes[s]}
        for s in full or open_sources:
            want[s] = 2 * sizes[s] if full else level * weights[s]
        left -= sum(want[s] for s in full)
        open_sources = open_sources - full if full else set()
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 64 for s in sizes)
    again = mixing.words_taken(*mixing.mix(docs.repartition(7))).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}


def test_mixed_documents_keep_whole_texts(docs_of):
    texts = ["first line\nsecond  line", "a b c", "d\te"]
    mixed = mixing.mixed_documents(docs_of(texts), total_share=2.0).collect()
    assert Counter(r.text for r in mixed) == Counter(texts * 2)
    assert all(r.n_chars == len(r.text) for r in mixed)


# Packing

def test_packing_is_exact_and_dense(docs_of, vocabulary):
    from tokenizers import Tokenizer
    rnd = random.Random(7)
    texts = [_text(rnd, rnd.randrange(0, 150)) for _ in range(300)] + [None, "the's “x” <|endoftext|>b\n c"]
    rows = pattern_packing.pack(docs_of(texts), vocabulary, length=128).collect()
    tokenizer, sequences, pieces = Tokenizer.from_file(vocabulary), {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append(r)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    total = 0
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        total += len(ids)
        found = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [(r.start, r.length) for r in found] \
            == [(s, min(128, len(ids) - s)) for s in range(0, len(ids), 128)]
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in found)
    assert len(sequences) <= 1.02 * total / 128 + 1


@pytest.mark.parametrize("seed", range(4))
def test_plans_use_every_length_exactly(seed):
    rnd = random.Random(seed)
    counts = Counter(rnd.choice([64, rnd.randrange(1, 65), 40]) for _ in range(500))
    used = Counter()
    for members, times in pattern_packing.plan_sequences(counts, 64):
        assert sum(members) <= 64 and times > 0
        for m in members:
            used[m] += times
    assert used == counts


# Toxicity

def test_lexicon_matches_words_within_one_edit():
    lexicon = toxicity.FuzzyLexicon(["abcd"], ["insult", "rot"])
    for word, kind in [("abcdef", 1), ("abxdef", 0), ("insult", 1), ("rot", 1), ("rat", 0), ("", 0),
                       ("insxlt", 2), ("insut", 2), ("innsult", 2), ("insults", 2), ("nsult", 2), ("isnult", 0)]:
        assert lexicon.match(word) == kind, word


def test_toxic_texts_are_told_apart_on_held_out_rows(spark, docs_of):
    rnd = random.Random(9)
    # Made-up words stand in for abuse.
    texts = [_text(rnd, 30) + (f" you {rnd.choice(['blarghead', 'snortface'])} " if i % 5 == 0 else " ") + _text(rnd, 30)
             for i in range(600)]
    docs = docs_of(texts + ["you blargheed w1", 'he said "blarghead" w2', None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)] + [(1, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(docs, toxicity.fit(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600))
    assert scores[600] >= 0.5 > scores[601]
    assert scores[602] == scores[603] < 0.5


# Line templates

def test_recurring_lines_go_and_copies_stay(docs_of):
    rnd = random.Random(11)
    passage = _text(rnd, 60)
    own = ["\n".join(_text(rnd, rnd.randrange(8, 30)) for _ in range(5)) for _ in range(12)]
    marked = [t.replace("\n", f"\n{passage}\nUpdated on {i} of May by the editor\n", 1) for i, t in enumerate(own)]
    copies = [_text(rnd, 20) + "\n" + _text(rnd, 25)] * 40
    rows = line_templates.without_boilerplate(docs_of([*marked, *copies, None])).collect()
    texts = {r.doc_id: r.text for r in rows}
    assert [texts[i] for i in range(12)] == own
    assert [texts[i] for i in range(12, 52)] == copies and texts[52] is None


def test_lines_that_only_begin_alike_stay(docs_of):
    rnd = random.Random(13)
    own = ["\n".join(_text(rnd, rnd.randrange(8, 30), 4000) for _ in range(4)) for _ in range(30)]
    opening = "According to a report that was published on Monday "
    readers = ["Ann", "Bob", "Eve", "Zoe", "Max"]
    letters = str.maketrans("0123456789", "abcdefghij")  # tokens with digits are variable fields
    lines = [opening + _text(rnd, 20, 4000).translate(letters) if i < 15 else
             f"Page {i} of the yearly report of the board for {readers[i % 5]}" for i in range(30)]
    texts = [t.replace("\n", f"\n{line}\n", 1) for t, line in zip(own, lines)]
    rows = {r.doc_id: r.text for r in line_templates.without_boilerplate(docs_of(texts)).collect()}
    assert [rows[i] for i in range(30)] == texts[:15] + own[15:]


def test_whole_blocks_go_wherever_they_stand(docs_of):
    rnd = random.Random(12)
    lines = lambda n: [_text(rnd, rnd.randrange(8, 30), 4000) for _ in range(n)]
    own = [lines(4) for _ in range(24)]
    top, middle, notice = lines(4), lines(5), lines(1)
    with_blocks = [[*top, *t] if i < 8 else [*t[:2], *middle, *t[2:]] if i < 16 else [*t[:2], "", *notice, "", *t[2:]]
                   for i, t in enumerate(own)]
    # Copies that each have some words more in another line.
    base = lines(8)
    edited = [[line + " more" * (i + 1) if i == j else line for j, line in enumerate(base)] for i in range(8)]
    rows = line_templates.without_boilerplate(docs_of(["\n".join(t) for t in with_blocks + edited])).collect()
    texts = {r.doc_id: [line for line in r.text.split("\n") if line] for r in rows}
    assert [texts[i] for i in range(24)] == own
    assert [texts[i] for i in range(24, 32)] == edited


def test_short_lines_go_at_any_corpus_size_and_beside_boilerplate(docs_of):
    rnd = random.Random(14)
    own = ["\n".join(_text(rnd, rnd.randrange(8, 40), 4000) for _ in range(4)) for _ in range(70)]
    passage = _text(rnd, 12) + "\nFin."
    extra = lambda i: "All rights reserved." if i < 60 else passage
    texts = [t.replace("\n", f"\n{extra(i)}\n", 1) for i, t in enumerate(own)]
    texts += [t.replace("\n", "\nFin.\n}\n", 1) for t in own[:6]]
    docs = docs_of(texts).unionByName(docs_of([]).sparkSession.range(1000, 71_000).selectExpr(
        "id doc_id", "concat('text ', uuid()) text", "'en' lang", "'s' source", "41L n_chars", "'x' pass",
        "cast(null as string) dropped_lines"))
    rows = {r.doc_id: r.text for r in line_templates.without_boilerplate(docs).where("doc_id < 1000").collect()}
    assert [rows[i] for i in range(70)] == own
    assert [rows[i] for i in range(70, 76)] == texts[70:]


# Fingerprints

def test_fingerprints_estimate_generalised_jaccard(docs_of):
    rnd = random.Random(13)
    texts = [_text(rnd, 400, 150) for _ in range(40)]
    compared = weighted_sampling.edited_and_next(docs_of(texts + [texts[0], None]))
    near = weighted_sampling.likeness(F.col("fingerprint"), F.col("next_fingerprint"))
    rows = {r.doc_id: r for r in compared.withColumn("near", near).collect()}
    errors = []
    for i in range(1, 40):
        a, b = Counter(texts[i].split()), Counter(texts[i - 1].split())
        errors.append(rows[i].near - sum((a & b).values()) / sum((a | b).values()))
    assert abs(np.mean(errors)) < 0.05 and np.std(errors) < 0.12
    assert rows[0].fingerprint == rows[40].fingerprint and rows[41].fingerprint == []


def test_frequent_words_count_by_their_weight(docs_of):
    texts = []
    for i in range(30):
        # Each pair shares one frequent word and nothing else.
        for side in "ab":
            texts.append(f"often{i} " * 300 + " ".join(f"{side}{i}x{j}" for j in range(100)))
    compared = weighted_sampling.edited_and_next(docs_of(texts))
    near = weighted_sampling.likeness(F.col("fingerprint"), F.col("next_fingerprint"))
    found = [r.near for r in compared.withColumn("near", near).where("doc_id % 2 = 1").collect()]
    assert abs(np.mean(found) - 300 / 500) < 0.05 and np.std(found) < 0.12


# Personal data

def _plain_spans(text):
    digits = lambda t: [int(c) for c in t if c.isdigit()]
    luhn = lambda d: sum(x if i % 2 == 0 else sum(divmod(2 * x, 10)) for i, x in enumerate(reversed(d))) % 10 == 0
    checks = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
              ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
              ("card", r"[0-9]([\x20-]?[0-9])+", lambda t: 16 <= len(digits(t)) <= 19 and luhn(digits(t))),
              ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(digits(t)) <= 15)]
    return [(k, m.start(), m.end()) for k, p, ok in checks for m in re.finditer(p, text or "", re.ASCII) if ok(m[0])]


# Odd rows and empty tables
ROW_FOR_ROW = {"near_duplicates", "mix", "boilerplate", "fingerprints", "personal_data", "toxicity"}
