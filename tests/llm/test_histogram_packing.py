"""Packed sequences: every id once, no gaps, hardly any padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from emporium.llm import histogram_packing


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def whole_text_ids():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, histogram_packing.END_ID]


def sequences_of(rows):
    found = defaultdict(list)
    for r in rows:
        found[r.sequence_id].append(r)
    return [sorted(s, key=lambda r: r.offset) for s in found.values()]


def padding(rows, length):
    sizes = [sum(r.length for r in s) for s in sequences_of(rows)]
    return sum(length - size for size in sizes if size & (size - 1))


def check(rows, ids_by_doc, length):
    """Every id of every document lies in one piece, and sequences have no gaps."""
    for members in sequences_of(rows):
        ends = np.cumsum([0, *[r.length for r in members]])
        assert [r.offset for r in members] == ends[:-1].tolist() and ends[-1] <= length
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    assert pieces.keys() == ids_by_doc.keys()
    for doc_id, ids in ids_by_doc.items():
        own = sorted(pieces[doc_id], key=lambda r: r.start)
        joined = b"".join(bytes(r.ids) for r in own)
        assert joined == np.array(ids, "<u4").tobytes()
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert all(zlib.crc32(r.ids) == r.ids_crc32 and r.doc_tokens == len(ids) for r in own)
        assert len(ids) > length or len(own) == 1


def test_ids_return_whole_and_almost_nothing_is_padded(spark, docs_of, rank_file, whole_text_ids):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["alpha", "Bêta", "don't", "12345", "漢字", "\n\n", "  x"])
                      for _ in range(int(rng.paretovariate(0.9) * 8) % 900)) for _ in range(400)]
    rows = histogram_packing.pack(docs_of(texts).repartition(5), rank_file, 128, with_ids=True).collect()
    check(rows, {i: whole_text_ids(t) for i, t in enumerate(texts)}, 128)
    assert padding(rows, 128) == 0


def test_odd_rows(spark, docs_of, rank_file, whole_text_ids):
    texts = [None, "", " \n\t ", "x" * 50_000, " " * 30_000, "word " * 20_000, "é 😀 <|endoftext|"]
    rows = histogram_packing.pack(docs_of(texts), rank_file, with_ids=True).collect()
    check(rows, {i: whole_text_ids(t) for i, t in enumerate(texts)}, 1024)


def test_repeated_rows_and_missing_ids_are_packed_each(spark, docs_of, rank_file):
    rows = histogram_packing.pack(docs_of(["a b", "a b", "c"], [3, 3, None]), rank_file).collect()
    assert sorted(r.doc_id is None for r in rows) == [False, False, True]
    assert len({(r.sequence_id, r.offset) for r in rows}) == 3


def test_an_empty_table_has_no_pieces(docs_of, rank_file):
    assert histogram_packing.pack(docs_of(["a"]).limit(0), rank_file).count() == 0


@pytest.mark.parametrize("counts", [{100: 1000}, {1024: 3}, {600: 10, 400: 9, 24: 30}, {1: 5}])
def test_plans_use_up_all_lengths(counts):
    packs = histogram_packing.pack_counts(counts, 1024)
    used = defaultdict(int)
    for room, found in packs.items():
        for members, times in found:
            assert sum(members) + room == 1024 and room >= 0 and times > 0
            for size in members:
                used[size] += times
    assert used == counts


def test_short_lengths_share_packs():
    packs = histogram_packing.pack_counts({100: 1000}, 1024)
    assert sum(times for found in packs.values() for _, times in found) == 100
