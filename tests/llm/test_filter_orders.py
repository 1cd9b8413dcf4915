"""Filter figures against a plain run of every filter order."""

import random
import re
from itertools import permutations

from emporium.llm import filter_orders

LOSSES = ["good_lost", "toxic_lost"]


def plain_failures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search("[#$%&*|]", text))}


def plain_figures(docs, labels):
    """docs: (doc_id, text, lang); labels: doc_id to (quality, toxic)."""
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    fails = {d: {f for f, bad in plain_failures(t or "").items() if bad} | ({"E"} if first[t or ""] < d else set())
             for d, t, _ in docs}
    rows = {}
    for part in {lang or "" for _, _, lang in docs}:
        inside = [d for d, _, lang in docs if (lang or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = set(inside)
            for step, f in enumerate(order, 1):
                failing = {d for d in inside if f in fails[d]}
                gone = failing & left
                left -= gone
                removed_by[f] += len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), len(failing - gone), sum(fails[d] == {f} for d in inside),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone), sum(labels.get(d, (0, 0))[1] == 1 for d in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def figures(spark, docs, labels):
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, lang string, good string")
    known = spark.createDataFrame([(d, *v) for d, v in labels.items()], "doc_id long, quality int, toxic int")
    found = filter_orders.filter_interactions(filter_orders.failure_counts(frame, known), "ABCDE", LOSSES)
    return {tuple(r)[:3]: tuple(r)[3:] for r in found.collect()}


def made_up_docs(seed, size):
    rng = random.Random(seed)
    texts = [None, "", " \t\n", "ÀÉ ABC", "one * two"]
    for _ in range(40):
        vocabulary = rng.choice([30, 5000])
        words = [f"w{rng.randrange(vocabulary)}" for _ in range(rng.choice([3, 99, 100, 130]))]
        words += rng.choice([[], ["A" * 80], ["x|y"]])
        texts.append(rng.choice([" ", "\n", " \x0b "]).join(words))
    docs = [(i * 3, rng.choice(texts), rng.choice(["en", "fr", None, ""])) for i in range(size)]
    return docs, {d: (rng.choice([0, 1]), rng.choice([0, 1, None])) for d, _, _ in docs if d % 2}


def test_equals_a_plain_run_of_every_order(spark):
    docs, labels = made_up_docs(1, 400)
    assert figures(spark, docs, labels) == plain_figures(docs, labels)


def test_hot_text_counts_as_copies(spark):
    docs = [(i, "same words here", "en") for i in range(500)] + [(900, "A" * 50_000, "en")]
    assert figures(spark, docs, {}) == plain_figures(docs, {})


def test_rows_without_an_id_and_repeated_rows_are_copies_of_the_first(spark):
    rows = figures(spark, [(None, "a", "en"), (7, "a", "en"), (7, "a", "en")], {7: (1, 0)})
    assert rows["en", "EABCD", 1][:2] == (1, 2)
    assert rows["en", "EABCD", 1][4] == 1  # one of the two rows with a good label stays


def test_an_empty_table_has_no_figures(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    counts = filter_orders.failure_counts(docs, labels)
    assert filter_orders.filter_interactions(counts, "ABCDE", LOSSES).count() == 0


def test_order_ranks_are_lexicographic():
    ranks = [filter_orders.order_rank(order, 4) for order in permutations(range(4))]
    assert ranks == list(range(24))
