"""Best-fit packing of tokenized documents into fixed-length sequences.

Documents are tokenized where they lie; only lengths are counted centrally. The
histogram of lengths, at most one count per length, is all the plan needs:

1. Patterns of up to three coarse lengths that fill a sequence are enumerated.
2. Non-negative least squares fits how often to repeat each pattern so that the
   patterns together use up the histogram; the counts are rounded down.
3. Each repeated pattern takes exact lengths, the last one by best fit.
4. What remains is packed by best fit, longest first, into the gaps and then
   into new sequences.

The plan says, per length, which run of equally long pieces goes where. Numbering
the pieces of each length then places every piece without a further shuffle.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain, filterfalse

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import shared_dir

END_ID = 1
COARSE = 128            # coarse length classes of a sequence
KNOWN_WORDS = 1_200_000  # words whose ids a worker process remembers
LONG_WORD = 64          # characters from which a word is not remembered
TEXTS_AT_ONCE = 50      # texts whose new words are encoded together
WORD_END = "</w>"       # how the vocabulary writes the end of a word
SENTENCE_SIGNS = ".,;:!?"
NUMBERING_PARTS = 256   # parts of one length that are numbered independently


class WordTokenizer(dict):
    """Token ids of texts, as little-endian 32-bit bytes, by way of their words.

    White space always ends a token of the vocabularies meant here (their
    pre-tokenizer drops it), so a text's ids are those of its words in order,
    and most words have been seen before. Words are remembered until there are
    ``KNOWN_WORDS``, and then learned anew.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(1 + max(vocabulary.values()), bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(SENTENCE_SIGNS)
        if stem != word and stem.isalpha():  # letters and signs never share a token
            ids = self[stem] + self[word[len(stem):]]
        else:
            ids = self._ids(word).tobytes()
        if len(word) < LONG_WORD:
            self[word] = ids
        return ids

    def _learn(self, words: list[str]) -> None:
        """Encode words of letters together, and cut their ids where words end."""
        for group in batched(words, 1000):
            ids = self._ids(" ".join(group))
            ends = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
            # A word has one end or more, so equal numbers mean one each. Otherwise
            # each word is encoded when it is looked up.
            if len(ends) == len(group):
                raw = ids.tobytes()
                self.update(zip(group, [raw[start:end] for start, end in zip([0, *ends], ends)]))

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        if len(self) > KNOWN_WORDS:
            self.clear()
            self[""] = b""
        texts = [text.replace("\n", " ").split(" ") for text in texts]
        new = {word.rstrip(SENTENCE_SIGNS) for word in filterfalse(self.__contains__, chain.from_iterable(texts))}
        self._learn([word for word in new if word.isalpha() and len(word) < LONG_WORD and word not in self])
        return [b"".join(map(self.__getitem__, words)) for words in texts]


@lru_cache(maxsize=1)
def tokenizer_of(path: str) -> WordTokenizer:
    """The tokenizer of a worker process, which keeps its words from task to task."""
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 4096,
                 with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) and, if wanted, the ids themselves.

    A document's ids end with ``END_ID``. Only documents longer than ``length``
    are cut. A NULL text counts as empty and so is one id long.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if with_ids:
        schema, columns = schema + ", ids binary", [*columns, "ids"]
    end = np.asarray([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_of(tokenizer_file)
        for batch in batches:
            rows = []
            encoded = (ids for texts in batched(batch["text"], TEXTS_AT_ONCE)
                       for ids in tokenizer.encode(text or "" for text in texts))
            for doc_id, ids in zip(batch["doc_id"], encoded):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at:at + 4 * length]
                    row = (doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, part) if with_ids else row)
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema)


def _nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    active: list[int] = []
    tolerance = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[active] = 0
        best = int(gradient.argmax())
        if gradient[best] <= tolerance:
            break
        active.append(best)
        while active:
            solution = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if solution.min() > 0:
                x[:] = 0
                x[active] = solution
                break
            # Go towards the solution until a count reaches zero, and drop it.
            now = x[active]
            falling = solution <= 0
            step = float((now[falling] / np.maximum(now[falling] - solution[falling], 1e-300)).min())
            now = now + step * (solution - now)
            x[:] = 0
            kept = [i for i, v in enumerate(now) if v > tolerance and not (falling[i] and v <= tolerance)]
            x[[active[i] for i in kept]] = now[kept]
            active = [active[i] for i in kept]
    return x


def _coarse_patterns(classes: int) -> list[tuple[int, ...]]:
    """Up to three class numbers, largest first, that add up to ``classes``."""
    found = [(classes,)]
    for a in range(classes - 1, 0, -1):
        if a >= classes - a:
            found.append((a, classes - a))
        found += [(a, b, classes - a - b) for b in range(min(a, classes - a - 1), 0, -1)
                  if 0 < classes - a - b <= b]
    return found


class _Lengths:
    """Counts per length from which the longest fitting length can be taken."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {k: int(v) for k, v in counts.items() if v > 0}
        self.present = sorted(self.counts)

    def longest(self, most: int, least: int = 1) -> int | None:
        at = bisect_left(self.present, most + 1) - 1
        return self.present[at] if at >= 0 and self.present[at] >= least else None

    def take(self, length: int, count: int) -> None:
        self.counts[length] -= count
        if not self.counts[length]:
            del self.counts[length], self.present[bisect_left(self.present, length)]


def plan_sequences(counts: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths in one sequence, number of such sequences), using up ``counts`` exactly."""
    left = _Lengths(counts)
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by gap
    gaps: list[int] = []

    def add(members: tuple[int, ...], times: int) -> None:
        gap = length - sum(members)
        if gap not in groups:
            groups[gap] = []
            insort(gaps, gap)
        groups[gap].append((members, times))

    unit = -(-length // COARSE)
    classes = -(-length // unit)
    histogram = np.zeros(classes)
    for size, count in left.counts.items():
        histogram[-(-size // unit) - 1] += count
    patterns = _coarse_patterns(classes)
    uses = np.zeros((classes, len(patterns)))
    for i, pattern in enumerate(patterns):
        for part in pattern:
            uses[part - 1, i] += 1
    for pattern, repeats in zip(patterns, _nonnegative_least_squares(uses, histogram).astype(int)):
        while repeats > 0:
            members: list[int] = []
            for i, part in enumerate(pattern):
                last = i == len(pattern) - 1
                room = length - sum(members)
                # The last length fills the gap as well as any that is left.
                size = left.longest(room if last else min(part * unit, room),
                                    1 if last else (part - 1) * unit + 1)
                if size is None or left.counts[size] <= members.count(size):
                    break
                members.append(size)
            if len(members) < len(pattern):
                break
            times = min(repeats, *(left.counts[m] // members.count(m) for m in members))
            for m in members:
                left.take(m, times)
            add(tuple(members), times)
            repeats -= times

    while left.present:
        size = left.present[-1]
        count = left.counts[size]
        at = bisect_left(gaps, size)
        if at == len(gaps):
            each = min(length // size, count)
            add((size,) * each, count // each)
            left.take(size, count // each * each)
            continue
        gap = gaps[at]
        members, times = groups[gap].pop()
        if not groups[gap]:
            del groups[gap], gaps[at]
        placed = min(times, count)
        add((*members, size), placed)
        if times > placed:
            add(members, times - placed)
        left.take(size, placed)
    return [group for same in groups.values() for group in same]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, ...]]:
    """Per length: first number of each run of pieces, its first sequence and its offset."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for members, times in plan:
        offset = 0
        for size in members:
            runs.setdefault(size, []).append((used.get(size, 0), sequence, offset))
            used[size] = used.get(size, 0) + times
            offset += size
        sequence += times
    return {size: tuple(np.array(column, np.int64) for column in zip(*found))
            for size, found in runs.items()}


def _numbered(pieces: DataFrame) -> DataFrame:
    """Add ``number``, counting the pieces of each length from 0."""
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(NUMBERING_PARTS)).cast("int")
    parts = pieces.withColumn("part", part)
    totals = parts.groupBy("length", "part").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")
    starts = totals.select("length", "part", before.alias("before"))
    within = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    return parts.withColumn("within", within).join(starts, ["length", "part"]) \
        .withColumn("number", F.col("before") + F.col("within")).drop("part", "before", "within")


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096,
         with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    The pieces of a sequence follow each other without gaps from offset 0. Rows
    with the same doc_id are packed as documents of their own. NULL and empty
    texts take one token, the end mark. An empty table gives an empty result.
    With ``with_ids`` each row also carries its ids as 32-bit integers.
    """
    shared_dir(docs.sparkSession)
    pieces = token_pieces(docs, tokenizer_file, length, with_ids).checkpoint()
    # One count per length up to the sequence length, whatever the corpus size.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, length))
    numbered = _numbered(pieces)
    names = [*pieces.columns, "sequence_id", "offset"]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sequences = np.zeros(len(batch), np.int64)
            offsets = np.zeros(len(batch), np.int64)
            numbers = batch["number"].to_numpy()
            for size, rows in batch.groupby("length").indices.items():
                first, sequence, offset = places[size]
                run = np.searchsorted(first, numbers[rows], "right") - 1
                sequences[rows] = sequence[run] + numbers[rows] - first[run]
                offsets[rows] = offset[run]
            yield batch.assign(sequence_id=sequences, offset=offsets)[names]

    schema = pieces.schema.simpleString()[7:-1].replace(":", " ").replace(",", ", ")
    return numbered.mapInPandas(place, f"{schema}, sequence_id long, offset long")
