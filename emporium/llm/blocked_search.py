"""Ranked lexical search over posting lists that are cut into blocks of similar documents.

Documents are reduced to their numbers of query terms. Each task then indexes
its own documents, a segment at a time. A term's posting list is clustered by
document similarity, and each block keeps a summary: the largest value of every
term among its documents. A query's score of a summary is at least that of any
document in the block, so a block is skipped only if this bound is below the
score that the query's results already reach, and results are exact.

Lists are visited from the rarest term to the most frequent one. A document
that holds a rarer term of the query was dealt with in that term's list, so a
summary needs only its own term and more frequent ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import shared_dir

BLOCK = 64               # documents of a block, on average
CELLS = 16_000_000       # document and term pairs of a segment
DIRECTIONS = 16          # dimensions in which documents are compared for clustering
ITEMS_AT_ONCE = 1_000    # items that one pass over the documents searches for
LENGTH_SHARE = 25        # percent of a term's damping that follows the document's length

# Letters and digits, in lower case for A to Z, and all bytes of other characters.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters, digits and characters beyond ASCII."""
    return (text or "").encode().translate(_TERM_BYTES).split()


def term_counts(docs: DataFrame, terms: Sequence[bytes]) -> DataFrame:
    """(doc_id, words, terms, counts) per document; terms are numbers in ``terms``, as packed ints."""
    numbers = {term: i for i, term in enumerate(terms)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = terms_of(text)
                found = Counter(map(numbers.get, words))
                found.pop(None, None)
                rows.append((len(words), np.fromiter(found, np.int32, len(found)).tobytes(),
                             np.fromiter(found.values(), np.int32, len(found)).tobytes()))
            counted = pd.DataFrame(rows, columns=["words", "terms", "counts"])
            yield pd.concat([batch[["doc_id"]].astype("Int64").reset_index(drop=True), counted], axis=1)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        count, "doc_id long, words long, terms binary, counts binary")


def documents_with(counted: DataFrame, terms: int) -> np.ndarray:
    """How many documents hold each term."""
    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32), minlength=terms)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"term": held, "documents": total[held]})

    found = np.zeros(terms, np.int64)
    # One row per query term.
    for row in counted.select("terms").mapInPandas(add, "term int, documents long") \
            .groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        found[row.term] = row.documents
    return found


class Queries:
    """Term weights of all items, and what each has found so far."""

    def __init__(self, items: Sequence[dict[int, int]], weights: np.ndarray, most: int):
        self.most = most
        self.terms = [np.array(sorted(t for t in item if weights[t] > 0), np.int64) for item in items]
        self.weights = [np.array([item[t] * weights[t] for t in terms], np.int64)
                        for item, terms in zip(items, self.terms)]
        self.holding: dict[int, list[int]] = {}  # queries by term
        for query, terms in enumerate(self.terms):
            for term in terms.tolist():
                self.holding.setdefault(term, []).append(query)
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items]
        self.enough = np.ones(len(items), np.int64)  # the score from which a document can still count

    def add(self, query: int, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        good = scores >= self.enough[query]
        if not good.any():
            return
        scores = np.concatenate([self.found[query][0], scores[good]])
        doc_ids = np.concatenate([self.found[query][1], doc_ids[good]])
        best = np.lexsort((doc_ids, -scores))[:self.most]
        self.found[query] = scores[best], doc_ids[best]
        if len(best) == self.most:
            self.enough[query] = scores[best[-1]]


def similar_blocks(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the documents at ``places`` that puts similar ones together, and where blocks start."""
    centres = places[::BLOCK]
    if len(centres) == 1:
        return np.arange(len(places)), np.zeros(1, np.int64)
    nearest = (places @ centres.T).argmax(1)
    order = nearest.argsort(kind="stable")
    return order, np.flatnonzero(np.diff(nearest[order], prepend=-1))


def search_segment(doc_ids: np.ndarray, values: np.ndarray, weights: np.ndarray, queries: Queries) -> None:
    """Add a segment's best documents to the queries. ``values`` has a row per document, a column per term."""
    directions = np.random.default_rng(0).standard_normal((values.shape[1], DIRECTIONS)).astype(np.float32)
    places = values.astype(np.float32) @ (directions * weights[:, None].astype(np.float32))
    places /= np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-30)
    seen = np.zeros((len(queries.terms), len(doc_ids)), bool)
    for term in sorted(queries.holding):
        posting = np.flatnonzero(values[:, term])
        if not len(posting):
            continue
        order, starts = similar_blocks(places[posting])
        posting = posting[order]
        asking = queries.holding[term]
        later = [queries.terms[q] >= term for q in asking]
        columns = np.unique(np.concatenate([queries.terms[q][own] for q, own in zip(asking, later)]))
        summaries = np.maximum.reduceat(values[np.ix_(posting, columns)], starts, axis=0).astype(np.float64)
        factors = np.zeros((len(columns), len(asking)))
        for i, (query, own) in enumerate(zip(asking, later)):
            factors[np.searchsorted(columns, queries.terms[query][own]), i] = queries.weights[query][own]
        # Rounded sums of doubles may fall short by far less than this share.
        bounds = summaries @ factors * (1 + 1e-9)
        sizes = np.diff(starts, append=len(posting))
        for i, query in enumerate(asking):
            opened = bounds[:, i] >= queries.enough[query]
            if not opened.any():
                continue
            rows = posting[np.repeat(opened, sizes)]
            rows = rows[~seen[query, rows]]
            seen[query, rows] = True
            scores = values[np.ix_(rows, queries.terms[query])].astype(np.int64) @ queries.weights[query]
            queries.add(query, doc_ids[rows], scores)


def _search(docs: DataFrame, items: Sequence, most: int) -> DataFrame:
    """Results of some items, found in one pass over the documents."""
    words = [Counter(terms_of(item.text)) for item in items]
    terms = sorted(set().union(*words))
    counted = term_counts(docs, terms).checkpoint()
    documents, total = counted.agg(F.count_if(F.col("words") > 0), F.coalesce(F.sum("words"), F.lit(0))).first()
    held = documents_with(counted, len(terms))
    by_rarity = np.argsort(held, kind="stable")
    number = np.empty(len(terms), np.int64)
    number[by_rarity] = np.arange(len(terms))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1)))
                        for n in held[by_rarity]], np.int64)
    place = dict(zip(terms, number.tolist()))
    asked = [{place[term]: n for term, n in item.items()} for item in words]
    item_ids = [item.item_id for item in items]
    segment = max(1, CELLS // max(1, len(terms)))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queries = Queries(asked, weights, most)
        for batch in batches:
            for at in range(0, len(batch), segment):
                part = batch.iloc[at:at + segment]
                row = np.repeat(np.arange(len(part)), part["terms"].str.len() // 4)
                count = np.frombuffer(b"".join(part["counts"]), np.int32).astype(np.int64)
                length = part["words"].to_numpy()
                damping = 100 - LENGTH_SHARE + LENGTH_SHARE * length * documents // total
                values = np.zeros((len(part), len(terms)), np.int32)
                values[row, number[np.frombuffer(b"".join(part["terms"]), np.int32)]] = \
                    1_000_000_000 * count // (1000 * count + 12 * damping[row])
                search_segment(part["doc_id"].to_numpy(np.int64), values, weights, queries)
        for query, (scores, doc_ids) in enumerate(queries.found):
            if len(scores):
                yield pd.DataFrame({"query": query, "item_id": pd.array([item_ids[query]] * len(scores), "Int64"),
                                    "doc_id": doc_ids, "score": scores})

    found = counted.where("doc_id IS NOT NULL AND length(terms) > 0") \
        .mapInPandas(find, "query int, item_id long, doc_id long, score long")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most) \
        .select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score): each item's ``most`` best documents, best first.

    A term counts more the fewer documents hold it, and less with each repeat and
    in longer documents. Equal scores rank by doc_id. Documents without a common
    term of any weight are not listed, so an item without terms, or an empty table,
    gives no row. NULL texts have no terms. Documents without a doc_id count
    towards how rare terms are but are not listed. Repeated rows are documents, or
    items, of their own. Other columns are ignored. Items are taken in groups of
    bounded number, each with a pass over the documents.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    asked = items.select(F.col("item_id").cast("long"), "text")
    for group in batched(asked.toLocalIterator(), ITEMS_AT_ONCE):
        results = results.unionByName(_search(docs, group, most).checkpoint())
    return results
