"""Ranked lexical search: the best documents for each query, found without scoring most of the corpus.

The index keeps, for each slice of documents, the postings of all its terms.  For the terms of a block of queries it is
turned into impacts, with the largest impact of each term and, for frequent terms that queries use together, the list of
documents that hold both with the largest joint impact.  A document that holds only one of a pair can't exceed the larger
of the two, so with the joint maximum the bounds are tighter than the sum of both, and more postings are skipped once
enough good documents are known.  Scores are whole numbers, so that results don't depend on the order of addition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.batches import item_blocks, per_value, read_table, segment_sums, settled, text_slices
from sparkfolio.llm.decontaminate import split_words

INDEX = "doc_ids binary, lengths binary, terms array<binary>, borders binary, docs binary, counts binary, documents long, words long"
IMPACTS = "doc_ids binary, borders binary, docs binary, impacts binary, pair_borders binary, pair_docs binary, joint binary"
#: Terms that this share of the documents hold have lists worth pairing.
FREQUENT = 0.02
#: One slice in so many is searched first; its results give every query a score to beat in the others.
FIRST = 16


def _row(values: list, schema: str) -> pa.RecordBatch:
    """One row; arrays of numbers are kept as bytes."""
    return pa.RecordBatch.from_arrays([pa.array([x.tobytes() if isinstance(x, np.ndarray) else x]) for x in values],
                                      names=[c.split()[0] for c in schema.split(", ")])


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings of every term, one row for each slice of documents."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, border = split_words(part.column("text"))
            coded = words.dictionary_encode()
            length = np.diff(border)
            posting = coded.indices.to_numpy().astype(np.int64) * len(length) + np.repeat(np.arange(len(length)), length)
            posting, count = np.unique(posting, return_counts=True)
            term, doc = np.divmod(posting, max(len(length), 1))
            cut = per_value(term, np.arange(len(coded.dictionary) + 1))
            yield _row([part.column("id").to_numpy(), length.astype(np.int32), coded.dictionary.to_pylist(), cut.astype(np.int32),
                        doc.astype(np.int32), count.astype(np.int32), int((length > 0).sum()), int(length.sum())], INDEX)

    return docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).mapInArrow(build, INDEX)


def _ints(raw: bytes, kind: type = np.int32) -> np.ndarray:
    return np.frombuffer(raw, kind)


class Queries:
    """A block of queries over a common vocabulary; ``terms`` has the term numbers of each, once."""

    def __init__(self, block: pa.Table):
        self.ids = block.column(0).to_pylist()
        words, border = split_words(block.column(1).combine_chunks())
        coded = words.dictionary_encode()
        self.vocabulary = coded.dictionary
        numbers = coded.indices.to_numpy()
        self.terms = [np.unique(numbers[a:b]) for a, b in zip(border, border[1:])]

    def weigh(self, held: np.ndarray, documents: int, words: int) -> None:
        """Note the weights from the number of documents that hold each term, and pair off frequent terms."""
        self.documents, self.words = documents, words
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
        pairs: dict[tuple[int, int], int] = {}
        self.pairs_of, self.single = [], []
        for terms in self.terms:
            common = terms[held[terms] > FREQUENT * documents]
            common = common[np.argsort(-held[common], kind="stable")][:len(common) // 2 * 2]
            self.pairs_of.append(np.array([pairs.setdefault(tuple(sorted(p)), len(pairs)) for p in common.reshape(-1, 2).tolist()], np.int64))
            self.single.append(np.setdiff1d(terms, common))
        self.pairs = np.array(list(pairs), np.int64).reshape(-1, 2)


def document_counts(index: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """In how many documents of the index each term of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for k in range(batch.num_rows):
                at = pc.index_in(vocabulary, value_set=pc.cast(batch.column("terms")[k].values, vocabulary.type))
                found = np.flatnonzero(at.is_valid())
                total[found] += np.diff(_ints(batch.column("borders")[k].as_py()))[at.drop_null().to_numpy()]
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["term", "n"])

    rows = index.select("terms", "borders").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).toArrow()
    total = np.zeros(len(vocabulary), np.int64)
    total[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return total


def impact_index(index: DataFrame, queries: Queries) -> DataFrame:
    """Impacts of the queries' terms in every slice, and the documents and largest joint impact of their pairs."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                at = pc.index_in(queries.vocabulary, value_set=pc.cast(row["terms"].values, queries.vocabulary.type))
                at, known = pc.fill_null(at, 0).to_numpy(), at.is_valid().to_numpy(zero_copy_only=False)
                border = _ints(row["borders"].as_py()).astype(np.int64)
                n = np.diff(border)[at] * known if len(border) > 1 else np.zeros(len(at), np.int64)
                cut = np.concatenate(([0], np.cumsum(n)))
                take = np.arange(cut[-1]) + np.repeat(border[at] - cut[:-1], n)
                doc, count = _ints(row["docs"].as_py())[take], _ints(row["counts"].as_py())[take].astype(np.int64)
                size = 50 + 50 * _ints(row["lengths"].as_py()).astype(np.int64) * queries.documents // max(queries.words, 1)
                impact = np.repeat(queries.weight, n) * (1_000_000_000 * count // (1000 * count + 20 * size[doc]))
                both, joint, ends = [], [], [0]
                for a, b in queries.pairs.tolist():
                    one, other = doc[cut[a]:cut[a + 1]], doc[cut[b]:cut[b + 1]]
                    common, i, j = np.intersect1d(one, other, assume_unique=True, return_indices=True)
                    both.append(common)
                    ends.append(ends[-1] + len(common))
                    joint.append(int((impact[cut[a] + i] + impact[cut[b] + j]).max(initial=0)))
                yield _row([row["doc_ids"].as_py(), cut, doc, impact, np.array(ends), np.concatenate([np.zeros(0, np.int32), *both]),
                            np.array(joint, np.int64)], IMPACTS)

    return index.mapInArrow(weigh, IMPACTS)


class ImpactSlice:
    """One slice of the impact index, opened for search."""

    def __init__(self, row: dict, queries: Queries):
        self.queries, self.ids = queries, _ints(row["doc_ids"], np.int64)
        self.cut, self.doc, self.impact = _ints(row["borders"], np.int64), _ints(row["docs"]), _ints(row["impacts"], np.int64)
        self.pair_cut, self.pair_doc, self.joint = _ints(row["pair_borders"], np.int64), _ints(row["pair_docs"]), _ints(row["joint"], np.int64)
        held = np.diff(self.cut) > 0
        self.best = np.zeros(len(held), np.int64)
        if held.any():
            self.best[held] = np.maximum.reduceat(self.impact, self.cut[:-1][held])
        self.alone = self.best[queries.pairs].max(axis=1, initial=0)
        self.bound = np.maximum(self.alone, self.joint)
        order = np.argsort(self.doc, kind="stable")  # the same impacts by document
        self.term_by, self.impact_by = np.repeat(np.arange(len(held)), np.diff(self.cut))[order], self.impact[order]
        self.doc_cut = np.searchsorted(self.doc[order], np.arange(len(self.ids) + 1))
        self.asked = np.zeros(len(held), bool)

    def search(self, q: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``least`` or more for a query, maybe among others, with their whole scores."""
        single, pair = self.queries.single[q], self.queries.pairs_of[q]
        bounds = np.concatenate((self.best[single], self.bound[pair]))
        order = np.argsort(bounds, kind="stable")
        skipped = np.cumsum(bounds[order])
        if not len(order) or skipped[-1] < max(least, 1):
            return (np.zeros(0, np.int64),) * 2
        read = order[np.searchsorted(skipped, least):] if least else order  # the others together stay below
        spare = least - 1 - (skipped[len(order) - len(read) - 1] if len(read) < len(order) else 0)
        seen = np.zeros(len(self.ids), bool)
        for g in read.tolist():
            if g < len(single):
                seen[self.doc[self.cut[single[g]]:self.cut[single[g] + 1]]] = True
                continue
            p = pair[g - len(single)]
            if self.alone[p] <= spare:  # only documents with both terms can matter
                spare -= self.alone[p]
                seen[self.pair_doc[self.pair_cut[p]:self.pair_cut[p + 1]]] = True
                continue
            for t in self.queries.pairs[p]:
                seen[self.doc[self.cut[t]:self.cut[t + 1]]] = True
        found = np.flatnonzero(seen)
        n = self.doc_cut[found + 1] - self.doc_cut[found]
        cut = np.concatenate(([0], np.cumsum(n)))
        take = np.arange(cut[-1]) + np.repeat(self.doc_cut[found] - cut[:-1], n)
        self.asked[self.queries.terms[q]] = True
        score = segment_sums(self.impact_by[take] * self.asked[self.term_by[take]], cut)
        self.asked[self.queries.terms[q]] = False
        good = score >= max(least, 1)
        return self.ids[found[good]], score[good]


def _best(ids: np.ndarray, score: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -score))[:top]
    return ids[order], score[order]


def _search(impacts: DataFrame, queries: Queries, top: int, least: np.ndarray) -> DataFrame:
    """The best documents of each task: (query, id, score)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        beat = least.copy()
        for batch in batches:
            for k in range(batch.num_rows):
                part = ImpactSlice(batch.slice(k, 1).to_pylist()[0], queries)
                for q in range(len(queries.ids)):
                    ids, score = part.search(q, int(beat[q]))
                    if len(ids):
                        if q in known:
                            ids, score = np.concatenate((known[q][0], ids)), np.concatenate((known[q][1], score))
                        known[q] = _best(ids, score, top)
                        if len(ids) >= top:
                            beat[q] = max(beat[q], known[q][1][-1])
        for q, (ids, score) in known.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), q)), pa.array(ids), pa.array(score)], names=["query", "id", "score"])

    return impacts.mapInArrow(run, "query long, id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, top: int = 50, key: str = "doc_id", text: str = "text",
                     item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``top`` documents for each item: (item key, rank, key, score), best first, equal scores by ascending key.

    A document scores by the item's terms that it holds, each by its rarity and its frequency in the document against the
    document's length.  Documents that hold none, null and empty texts among them, are not listed.  Equal items (key and
    text) count once; repeated document keys keep a row each.
    """
    spark = docs.sparkSession
    index = settled(build_index(docs, key, text), "index")
    documents, words = index.agg(F.sum("documents"), F.sum("words")).first()
    kind = dict(items.dtypes)[item_key]
    found = spark.createDataFrame([], f"`{item_key}` {kind}, rank int, `{key}` long, score long")
    named = items.select(F.col(item_key).cast("string").alias("item"), F.col(item_text).cast("string").alias("text")).distinct()
    for block in item_blocks(named):
        queries = Queries(block)
        if not documents or not len(queries.vocabulary):
            continue
        queries.weigh(document_counts(index, queries.vocabulary), documents, words)
        impacts = settled(impact_index(index, queries), "impacts")
        first = F.pmod(F.crc32("doc_ids"), F.lit(FIRST)) == 0
        least = np.zeros(len(queries.ids), np.int64)
        early = settled(_search(impacts.where(first), queries, top, least), "early")
        order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        place = F.row_number().over(order).alias("rank")
        for r in early.select("query", "score", place).where(F.col("rank") == top).collect():  # a row for each query of the block
            least[r["query"]] = r["score"]
        rows = early.union(_search(impacts.where(~first), queries, top, least))
        names = spark.createDataFrame(list(enumerate(queries.ids)), "query long, item string")
        rows = settled(rows.select("query", "id", "score", place).where(F.col("rank") <= top).join(names, "query"), "ranked")
        found = found.union(rows.select(F.col("item").cast(kind), "rank", "id", "score"))
    return found


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fifty documents closest to each benchmark item."""
    return search_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
