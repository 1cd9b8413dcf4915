"""Shortest-pack-first packing, planned on the histogram of token counts.

Documents are tokenized where they lie and cut into full sequences and a rest.
Only the number of pieces of each length, at most one count per length, is
needed to plan all sequences:

1. Lengths are placed longest first, each into the packs with the most room, by
   updating how often each packing pattern occurs.
2. Documents longer than a sequence are cut anyway, so some of their rests are
   held back and cut again to fill the room that the patterns leave.
3. Every piece has a rank among the pieces of its length, which leads it to its
   place in a pattern.

Documents that fit into a sequence are never cut.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import shared_dir

END_ID = 0
# How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "is_rest boolean, task int, rank long, ids binary")
PLACED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, " \
         "sequence_id long, offset long"


@lru_cache(maxsize=1)
def tokenizer_of(path: str):
    """The byte-level tokenizer of a rank file, kept by each worker process."""
    import tiktoken
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(docs: DataFrame, rank_file: str, length: int, with_ids: bool) -> DataFrame:
    """Full sequences and rests of all documents, each with its rank in its task.

    Ids travel along only where they are wanted or may still be cut.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tokenizer_of(rank_file).encode_ordinary
        task = TaskContext.get().partitionId()
        ranks: dict[tuple[int, bool], int] = {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array([*encode(text or ""), END_ID], "<u4").tobytes()
                tokens = len(ids) // 4
                for at in range(0, tokens, length):
                    part = ids[4 * at:4 * (at + length)]
                    size = len(part) // 4
                    is_rest = at > 0 and size < length
                    rank = ranks.get((size, is_rest), 0)
                    ranks[size, is_rest] = rank + 1
                    rows.append((doc_id, at, size, zlib.crc32(part), tokens, is_rest, task, rank,
                                 part if with_ids or is_rest else None))
            columns = [c.split()[0] for c in PIECES.split(", ")]
            yield pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, PIECES)


def pack_counts(counts: dict[int, int], length: int) -> dict[int, list[tuple[tuple[int, ...], int]]]:
    """(lengths in a pack, number of such packs) by the room left in them."""
    packs: dict[int, list[tuple[tuple[int, ...], int]]] = {}

    def add(members: tuple[int, ...], times: int) -> None:
        packs.setdefault(length - sum(members), []).append((members, times))

    for size in sorted(counts, reverse=True):
        left = counts[size]
        while left:
            room = max(packs, default=-1)
            if room < size:
                each = min(length // size, left)
                add((size,) * each, left // each)
                left %= each
                continue
            members, times = packs[room].pop()
            if not packs[room]:
                del packs[room]
            placed = min(times, left)
            add((*members, size), placed)
            if times > placed:
                add(members, times - placed)
            left -= placed
    return packs


@dataclass(frozen=True)
class Plan:
    """Where the pieces of each length go.

    ``runs`` has, per length, the first piece number of each run, its first
    sequence and its offset. The rests from number ``kept`` of their length on
    follow each other from position ``fill_start`` of the fill, whose positions
    ``slots`` (first position, room, first sequence, offset) maps to sequences.
    """
    whole: dict[int, int]
    kept: dict[int, int]
    fill_start: dict[int, int]
    runs: dict[int, np.ndarray]
    slots: np.ndarray

    def whole_places(self, size: int, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, sequence, offset = self.runs[size]
        run = np.searchsorted(first, numbers, "right") - 1
        return sequence[run] + numbers - first[run], offset[run]

    def fill_places(self, size: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """(start in the piece, length, sequence, offset) of each part of a rest that is cut."""
        first, room, sequence, offset = self.slots
        at = self.fill_start[size] + (rank - self.kept[size]) * size
        done = 0
        while done < size:
            slot = int(np.searchsorted(first, at, "right")) - 1
            times, into = divmod(at - int(first[slot]), int(room[slot]))
            part = min(size - done, int(room[slot]) - into)
            yield done, part, int(sequence[slot]) + times, int(offset[slot]) + into
            done, at = done + part, at + part


def _hold_back(rests: dict[int, int], tokens: int) -> dict[int, int]:
    """How many rests of each length to cut, longest first, so that they have ``tokens`` or more."""
    held = {}
    for size in sorted(rests, reverse=True):
        held[size] = min(rests[size], -(-max(tokens, 0) // size))
        tokens -= held[size] * size
    return held


def plan_sequences(whole: dict[int, int], rests: dict[int, int], length: int) -> Plan:
    """Plan for ``whole`` pieces, which stay as they are, and ``rests``, which may be cut."""
    held, fill = dict.fromkeys(rests, 0), 0
    while True:
        counts = {size: whole.get(size, 0) + rests.get(size, 0) - held.get(size, 0)
                  for size in {*whole, *rests}}
        packs = pack_counts({size: n for size, n in counts.items() if n}, length)
        room = sum(gap * times for gap, found in packs.items() for _, times in found)
        if room <= fill or held == rests:
            break
        held = _hold_back(rests, max(room, 2 * fill))
        fill = sum(size * n for size, n in held.items())

    runs: dict[int, list[tuple[int, int, int]]] = {}
    used: dict[int, int] = {}
    slots, sequence = [], 0
    for gap in sorted(packs, reverse=True):
        for members, times in packs[gap]:
            offset = 0
            for size in members:
                runs.setdefault(size, []).append((used.get(size, 0), sequence, offset))
                used[size] = used.get(size, 0) + times
                offset += size
            if gap:
                slots.append((gap, times, sequence, offset))
            sequence += times
    # What the gaps do not take fills sequences of its own; the last tokens make
    # sequences whose lengths are powers of two, which need no padding.
    left = fill - room
    if left > 0:
        slots.append((length, left // length, sequence, 0))
        sequence += left // length
        for bit in reversed(range(length.bit_length())):
            if left % length >> bit & 1:
                slots.append((1 << bit, 1, sequence, 0))
                sequence += 1
    slots = [slot for slot in slots if slot[1]]
    first = [0, *accumulate(gap * times for gap, times, _, _ in slots)][:len(slots)]
    starts = dict(zip(held, accumulate((size * n for size, n in held.items()), initial=0)))
    return Plan(whole, {size: rests[size] - held[size] for size in rests}, starts,
                {size: np.array(found, np.int64).T for size, found in runs.items()},
                np.array([(at, gap, seq, offset) for at, (gap, _, seq, offset) in zip(first, slots)],
                         np.int64).reshape(-1, 4).T)


def _with_starts(pieces: DataFrame) -> DataFrame:
    """Add ``before``: how many pieces of the same kind and length earlier tasks made."""
    key = ["is_rest", "length", "task"]
    made = pieces.groupBy(*key).count()
    earlier = F.sum("count").over(Window.partitionBy("is_rest", "length").orderBy("task")) - F.col("count")
    return pieces.join(made.select(*key, earlier.alias("before")), key)


def pack(docs: DataFrame, rank_file: str, length: int = 1024, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    ``rank_file`` is a byte-level vocabulary readable by every worker. A
    document's ids end with ``END_ID``, so NULL and empty texts take one token.
    The pieces of a sequence follow each other without gaps from offset 0.
    Repeated rows are packed as documents of their own; a NULL doc_id stays
    NULL, other columns are ignored, and an empty table gives an empty result.
    With ``with_ids`` each row also carries its ids as little-endian 32-bit
    integers.
    """
    shared_dir(docs.sparkSession)
    pieces = token_pieces(docs, rank_file, length, with_ids).checkpoint()
    # At most two counts per length up to the sequence length, whatever the corpus size.
    counts = {(r["is_rest"], r["length"]): r["count"]
              for r in pieces.groupBy("is_rest", "length").count().collect()}
    plan = plan_sequences({size: n for (is_rest, size), n in counts.items() if not is_rest},
                          {size: n for (is_rest, size), n in counts.items() if is_rest}, length)
    schema = PLACED + (", ids binary" if with_ids else "")
    names = [c.split()[0] for c in schema.split(", ")]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, rest = batch["length"].to_numpy(), batch["is_rest"].to_numpy(bool)
            ranks = (batch["before"] + batch["rank"]).to_numpy()
            kept = np.array([plan.kept.get(size, 0) for size in sizes])
            filling = rest & (ranks >= kept)
            sequences, offsets = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            numbers = ranks + np.where(rest, [plan.whole.get(size, 0) for size in sizes], 0)
            for size in np.unique(sizes[~filling]):
                rows = np.flatnonzero((sizes == size) & ~filling)
                sequences[rows], offsets[rows] = plan.whole_places(size, numbers[rows])
            yield batch.assign(sequence_id=sequences, offset=offsets)[names][~filling]
            parts = []
            for row, rank in zip(batch[filling].itertuples(), ranks[filling]):
                for at, size, sequence, offset in plan.fill_places(row.length, int(rank)):
                    ids = row.ids[4 * at:4 * (at + size)]
                    parts.append((row.doc_id, row.start + at, size, zlib.crc32(ids), row.doc_tokens,
                                  sequence, offset, ids)[:len(names)])
            if parts:
                yield pd.DataFrame(parts, columns=names).astype({"doc_id": "Int64"})

    return _with_starts(pieces).mapInPandas(place, schema)
