"""Finds benchmark passages in training documents with a positional inverted index.

The index is split by document: each segment keeps, for every term of the test set, the sorted places at which its
documents hold it.  A phrase is found by intersecting the lists of its terms, each moved back by the term's place in
the phrase, from the rarest term on.  Passages with words inserted or in another order are found by their rarest terms
lying close together.  Segments are searched where they lie, so no text or posting is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.batches import (LOWER, byte_class, flat_bytes, per_value, pieces, read_table, runs, segment_sums,
                                    settled, text_slices)

WINDOW = 10
#: Words between the rarest terms of a reworded passage at most: a window may hold as many inserted words as its own.
SPAN = 2 * WINDOW
#: Test items searched in one pass, which bounds what is sent to the executors; larger test sets take more passes.
ITEMS_PER_PASS = 5_000
#: Digits, lower-case letters and everything beyond ASCII form words.
WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
SEGMENT = "first_words binary, doc_ids binary, terms binary, borders binary, places binary"


def split_words(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words of all texts in order, and the border of each text in them."""
    data, bounds = flat_bytes(column)
    data = LOWER[data]
    solid = WORD[data]
    starts, ends = runs(solid, bounds)
    return pieces(data, starts, ends, solid), per_value(starts, bounds)


class TestSet:
    """Items as term numbers, with each window's terms."""

    __test__ = False

    def __init__(self, ids: list[str], texts: pa.Array, vocabulary: pa.Array, window: int = WINDOW):
        words, border = split_words(texts)
        terms = pc.index_in(words, value_set=vocabulary).to_numpy()
        self.ids, self.terms = ids, len(vocabulary)
        item, rows, length = [], [], []
        for i, (a, b) in enumerate(zip(border.tolist(), border[1:].tolist())):
            size = min(window, b - a)
            for k in range(a, b - size + 1 if size else a):
                item.append(i)
                length.append(size)
                rows.append(np.pad(terms[k:k + size], (0, window - size), constant_values=-1))
        self.item, self.length = np.array(item, np.int64), np.array(length, np.int64)
        self.windows = np.array(rows, np.int32).reshape(-1, window)

    def choose_rarest(self, total: np.ndarray, rarest: int) -> None:
        """Note the ``rarest`` different terms of each window, rarest first; ``total`` counts each term in all documents."""
        order = np.argsort(total, kind="stable")
        rank = np.append(np.argsort(order), self.terms)  # the last is for padding
        ranks = np.sort(rank[self.windows], axis=1)
        ranks[:, 1:][ranks[:, 1:] == ranks[:, :-1]] = self.terms
        found = np.unique(np.column_stack((self.item, np.sort(ranks, axis=1)[:, :rarest])), axis=0)
        self.rare_item, self.rare_terms = found[:, 0], np.append(order, -1)[found[:, 1:]]


def build_segments(docs: DataFrame, vocabulary: pa.Array, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of the terms in ``vocabulary``: one row for each slice of documents.

    ``places`` count words over the whole segment; ``first_words`` has where each document begins.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, border = split_words(part.column("text"))
            term = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy()
            place = np.flatnonzero(term >= 0)
            order = np.argsort(term[place], kind="stable")
            place = place[order].astype(np.int32)
            terms, first = np.unique(term[place], return_index=True)
            row = [border, part.column("id").to_numpy(), terms.astype(np.int32), np.append(first, len(place)), place]
            yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in row],
                                             names=[x.split()[0] for x in SEGMENT.split(", ")])

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(build, SEGMENT)


class Segment:
    """One row of the index, opened for search."""

    def __init__(self, row: dict, terms: int):
        self.first, self.doc_ids = np.frombuffer(row["first_words"], np.int64), np.frombuffer(row["doc_ids"], np.int64)
        self.places = np.frombuffer(row["places"], np.int32)
        known, borders = np.frombuffer(row["terms"], np.int32), np.frombuffer(row["borders"], np.int64)
        self.start, self.count = np.zeros(terms + 1, np.int64), np.zeros(terms + 1, np.int64)  # the last is for padding
        self.start[known], self.count[known] = borders[:-1], np.diff(borders)

    def list(self, term: int) -> np.ndarray:
        return self.places[self.start[term]:self.start[term] + self.count[term]]

    def document(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, place, side="right") - 1

    def phrases(self, tests: TestSet) -> Iterator[tuple[int, np.ndarray]]:
        """Number of each window that occurs, with the places where it begins."""
        count = np.where(tests.windows >= 0, self.count[tests.windows], np.iinfo(np.int64).max)
        for w in np.flatnonzero(count.min(axis=1, initial=np.iinfo(np.int64).max) > 0):
            size = tests.length[w]
            order = np.argsort(count[w, :size], kind="stable")
            found = self.list(tests.windows[w, order[0]]) - order[0]
            for k in order[1:]:
                if not len(found):
                    break
                other = self.list(tests.windows[w, k])
                at = np.searchsorted(other, found + k)
                found = found[(at < len(other)) & (other[np.minimum(at, len(other) - 1)] == found + k)]
            found = found[found >= 0]
            if len(found):
                found = found[self.document(found) == self.document(found + size - 1)]
            if len(found):
                yield int(w), found

    def near(self, tests: TestSet, span: int) -> Iterator[tuple[int, np.ndarray]]:
        """Number of each item with a window whose rarest terms lie within ``span`` words of the first, in any order."""
        for w in np.flatnonzero(((self.count[tests.rare_terms] > 0) | (tests.rare_terms < 0)).all(axis=1)):
            first, *others = (t for t in tests.rare_terms[w].tolist() if t >= 0)
            found = self.list(first)
            for term in others:
                other = self.list(term)
                at = np.searchsorted(other, found)
                close = np.zeros(len(found), bool)
                for side in (np.maximum(at - 1, 0), np.minimum(at, len(other) - 1)):
                    close |= (np.abs(other[side] - found) <= span) & (self.document(other[side]) == self.document(found))
                found = found[close]
                if not len(found):
                    break
            if len(found):
                yield int(tests.rare_item[w]), found


def term_counts(index: DataFrame, terms: int) -> np.ndarray:
    """How often each term occurs in all segments of the index."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            for known, borders in zip(*(x.to_pylist() for x in batch.columns)):
                total[np.frombuffer(known, np.int32)] += np.diff(np.frombuffer(borders, np.int64))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    rows = index.select("terms", "borders").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).toArrow()
    total = np.zeros(terms, np.int64)
    total[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return total


def _blocks(items: DataFrame) -> Iterator[tuple[list[str], pa.Array]]:
    """Read the test items (item, text) in blocks of bounded size."""
    blocks = -(-items.count() // ITEMS_PER_PASS)
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).toArrow()
        yield part.column(0).to_pylist(), part.column(1).combine_chunks()


def _search(row: dict, blocks: list[TestSet], span: int | None) -> pa.RecordBatch:
    """What all test items find in one segment, as a row for each document."""
    n = len(row["doc_ids"]) // 8
    exact: list[set[str]] = [set() for _ in range(n)]
    near: list[set[str]] = [set() for _ in range(n)]
    segment = Segment(row, blocks[0].terms if blocks else 0)
    cover = np.zeros(int(segment.first[-1]) + 1, np.int64)
    for tests in blocks:
        for w, places in segment.phrases(tests):
            np.add.at(cover, places, 1)
            np.add.at(cover, places + tests.length[w], -1)
            for d in np.unique(segment.document(places)).tolist():
                exact[d].add(tests.ids[tests.item[w]])
        for i, places in segment.near(tests, span) if span is not None else ():
            for d in np.unique(segment.document(places)).tolist():
                near[d].add(tests.ids[i])
    lists = pa.list_(pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.array(segment.doc_ids), pa.array(np.diff(segment.first)), pa.array(segment_sums(np.cumsum(cover[:-1]) > 0, segment.first)),
         pa.array([sorted(x) for x in exact], lists), pa.array([sorted(x) for x in near], lists) if span is not None else pa.nulls(n, lists)],
        names=["id", "n_words", "n_hit", "items", "near_items"])


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, span: int | None = None, rarest: int = 3,
                  key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents with the test items found in them: (key, n_words, n_hit, items, near_items), a row per document.

    An item is found where any ``window`` consecutive words of it (all, if it has fewer) follow each other in the
    document; ``n_hit`` counts the document's words inside such places and ``items`` lists the item keys.  With
    ``span``, ``near_items`` lists items of which the ``rarest`` different terms of a window, by their number in all
    documents, lie within that many words of the rarest one; it is null otherwise.  Null or empty texts have no words and match nothing; repeated document keys keep
    a row each, and items without a key are left out.
    """
    named = items.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).alias("text")).where("item is not null")
    words: dict = {}
    for _, texts in _blocks(named):
        words |= dict.fromkeys(split_words(texts)[0].unique().to_pylist())
    vocabulary = pa.array(sorted(words), pa.large_binary())  # equally rare terms keep one order
    index = settled(build_segments(docs, vocabulary, key, text), "postings")
    blocks = [TestSet(ids, texts, vocabulary, window) for ids, texts in _blocks(named)]
    if span is not None:
        total = term_counts(index, len(vocabulary))
        for tests in blocks:
            tests.choose_rarest(total, rarest)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield _search(batch.slice(k, 1).to_pylist()[0], blocks, span)

    rows = index.mapInArrow(search, "id long, n_words long, n_hit long, items array<string>, near_items array<string>")
    return rows.withColumnRenamed("id", key)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word, and which ones.

    ``near_items`` also lists items that a document may hold with words inserted or in another order; they don't count
    as contamination.
    """
    found = find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), span=SPAN)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "near_items")
