"""Quality rules as a short-circuit cascade: cheap, strict rules run first and spare the later ones work."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfolio.llm.batches import (SPACE, byte_class, flat_bytes, per_value, pieces, read_table, runs, segment_sums,
                                    text_slices)

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER, LETTER = byte_class((65, 90)), byte_class((65, 90), (97, 122), (0x80, 0xFF))
WINDOW = 5


class Texts:
    """A slice of texts as flat arrays.

    What has been measured is kept for other rules and for ``some`` of the texts.  ``work`` counts the array entries gone
    through so far, each as often as a measure passes over it.
    """

    def __init__(self, column: pa.Array):
        self.column, self.known, self.work = column, {}, 0

    def __getattr__(self, name: str) -> np.ndarray:
        """The flat arrays are made when the first measure needs them."""
        if name not in ("data", "bounds", "solid", "starts", "ends", "borders"):
            raise AttributeError(name)
        self.data, self.bounds = flat_bytes(self.column)
        self.solid = ~SPACE[self.data]
        self.starts, self.ends = runs(self.solid, self.bounds)
        self.borders = per_value(self.starts, self.bounds)
        return getattr(self, name)

    def _measure(self, name: str, passes: int, entries: str, make: Callable[[], np.ndarray]) -> np.ndarray:
        if name not in self.known:
            self.known[name] = make()
            self.work += passes * len(getattr(self, entries))
        return self.known[name]

    @property
    def n_words(self) -> np.ndarray:
        return self._measure("n_words", 6, "data", lambda: np.diff(self.borders))

    def some(self, chosen: np.ndarray) -> Texts:
        """The chosen texts alone, with all that is known of them."""
        if len(chosen) == len(self.column):
            return self
        part = Texts(self.column.take(pa.array(chosen)))
        part.known = {name: values[chosen] for name, values in self.known.items()}
        return part

    def symbols(self) -> np.ndarray:
        return self._measure("symbols", 2, "data", lambda: self._count(SYMBOLS))

    def capitals(self) -> np.ndarray:
        return self._measure("capitals", 2, "data", lambda: self._count(UPPER))

    def letters(self) -> np.ndarray:
        return self._measure("letters", 2, "data", lambda: self._count(LETTER))

    def lines(self) -> np.ndarray:
        return self._measure("lines", 2, "data", lambda: self._count(byte_class((10, 10))) + 1)

    def word_chars(self) -> np.ndarray:
        return self._measure("word_chars", 4, "data", lambda: segment_sums(self.solid & ((self.data & 0xC0) != 0x80), self.bounds))

    def repeated_lines(self) -> np.ndarray:
        return self._measure("repeated_lines", 8, "data", self._repeated_lines)

    def repeated_words(self) -> np.ndarray:
        return self._measure("repeated_words", 60, "starts", self._repeated_words)

    def _count(self, table: np.ndarray) -> np.ndarray:
        return segment_sums(table[self.data], self.bounds)

    def _repeated_lines(self) -> np.ndarray:
        """Lines with a word that equal an earlier line of the same text."""
        starts, ends = runs(self.data != 10, self.bounds)
        codes = pieces(self.data, starts, ends, self.data != 10).dictionary_encode().indices.to_numpy()
        worded = np.searchsorted(self.starts, ends) > np.searchsorted(self.starts, starts)
        text = np.searchsorted(self.bounds, starts, side="right") - 1
        key = (text.astype(np.int64) << 32 | codes)[worded]
        _, first = np.unique(key, return_index=True)
        again = np.ones(len(key), np.int64)
        again[first] = 0
        return np.bincount(text[worded], again, len(self.n_words)).astype(np.int64)

    def _repeated_words(self) -> np.ndarray:
        """Words inside five-word windows that the same text holds twice or more."""
        n = len(self.starts)
        covered = np.zeros(n + 1, np.int64)
        if n >= WINDOW:
            codes = pieces(self.data, self.starts, self.ends, self.solid).dictionary_encode().indices.to_numpy()
            text = np.repeat(np.arange(len(self.n_words)), self.n_words)
            key = text[:n - WINDOW + 1].astype(np.uint64)
            for k in range(WINDOW):  # 64-bit mix of the text's number and the five word codes
                key = (key ^ (key >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + codes[k:n - WINDOW + 1 + k].astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
            key = (key ^ (key >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
            inside = np.flatnonzero(text[:n - WINDOW + 1] == text[WINDOW - 1:])
            order = inside[np.argsort(key[inside], kind="stable")]
            same = key[order[1:]] == key[order[:-1]]
            hit = order[np.concatenate((same, [False])) | np.concatenate(([False], same))] if len(order) else order
            covered[hit] += 1
            np.subtract.at(covered, hit + WINDOW, 1)
        return segment_sums(np.cumsum(covered[:n]) > 0, self.borders)


@dataclass(frozen=True)
class Rule:
    """``fails`` flags the texts that break the rule."""

    name: str
    fails: Callable[[Texts], np.ndarray]


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


#: Thresholds follow common web-corpus filters: symbols per word, share of capitals, mean word length, repeated lines.
RULES = (
    Rule("few_words", lambda t: t.n_words < 10),
    Rule("symbols", lambda t: _share(t.symbols(), t.n_words) > 0.1),
    Rule("capitals", lambda t: _share(t.capitals(), t.letters()) > 0.3),
    Rule("word_length", lambda t: (_share(t.word_chars(), t.n_words) < 2) | (_share(t.word_chars(), t.n_words) > 15)),
    Rule("repeated_lines", lambda t: _share(t.repeated_lines(), t.lines()) > 0.3),
    Rule("repeated_words", lambda t: 100 * t.repeated_words() > 20 * t.n_words),
)


#: Characters of a text that count when rules are ordered.
SAMPLE_CHARS = 100_000
#: Measures that are reported for every text, which rules then use for free.
BASE = ("word_chars", "symbols", "repeated_lines", "repeated_words")


def order_rules(sample: pa.Array, rules: tuple[Rule, ...] = RULES, known: tuple[str, ...] = ()) -> list[dict]:
    """Measure each rule on the sample and order the rules by rejections per cost, best first.

    The order is greedy: after each choice, cost and selectivity are measured on what the chosen rules leave, where measures
    that these have made are free.  The cost counts array entries gone through, not seconds, so that equal samples give equal
    orders.  ``known`` names measures that are made for every text anyway.  Which texts pass doesn't depend on the order,
    only the work and the rule named for a text do.  With an empty sample the given order stays.
    """
    left, rest, chosen = Texts(sample), list(rules), []
    for name in known if len(sample) else ():
        getattr(left, name)()
    while rest:
        if len(left.column):
            found = []
            for rule in rest:
                kept, before = left.known, left.work
                left.known = dict(kept)
                fails = rule.fails(left)
                cost = (left.work - before) / len(left.column) + 1  # comparing costs something too
                made, left.known = left.known, kept
                found.append((fails.mean() / cost, -cost, rule, fails, cost, made))
            _, _, rule, fails, cost, made = max(found, key=lambda x: x[:2])
            chosen.append({"rule": rule, "cost": cost, "rejects": float(fails.mean())})
            left.known = made
            left = left.some(np.flatnonzero(~fails))
        else:
            rule = rest[0]
            chosen.append({"rule": rule, "cost": None, "rejects": None})
        rest.remove(rule)
    return chosen


def run_cascade(texts: Texts, rules: list[Rule]) -> np.ndarray:
    """Name of the first rule that each text breaks, or an empty string; a rule sees only what passed so far."""
    verdict = np.full(len(texts.column), "", object)
    alive = np.arange(len(verdict))
    for rule in rules:
        if not len(alive):
            break
        fails = rule.fails(texts)
        verdict[alive[fails]] = rule.name
        alive = alive[~fails]
        if fails.any() and len(alive):
            texts = texts.some(np.flatnonzero(~fails))
    return verdict


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = 512,
                text: str = "text") -> DataFrame:
    """Add ``rejected_by`` (null if kept) and the base counts of every whole text.

    ``sample_rows`` texts at most, and ``SAMPLE_CHARS`` characters of each, serve to order the rules; no threshold is
    learned from them.  Null and empty texts have no words and fail ``few_words``.  Added columns replace any of the same
    name.
    """
    spare = docs.select(F.substring(F.col(text).cast("string"), 1, SAMPLE_CHARS).alias("text"))
    share = min(1.0, 4 * sample_rows / max(docs.count(), 1))
    rows = spare.sample(share, seed=7).limit(sample_rows).toArrow()
    ordered = [x["rule"] for x in order_rules(rows.column(0).combine_chunks(), rules, BASE)]
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    kept = docs.drop(*added, "rejected_by")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), *(f"{c} long" for c in added),
                        "rejected_by string"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, text):
            column = pc.fill_null(part.column(text), "")
            t = Texts(column)
            counts = [t.n_words, *(getattr(t, name)() for name in BASE)]
            first = run_cascade(t, ordered)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, *(pa.array(x, pa.int64()) for x in counts), pa.array([x or None for x in first], pa.string())],
                names=[*part.schema.names, *added, "rejected_by"])

    return kept.mapInArrow(measure, schema)


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Base counts of every document and whether it passes all rules."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (apply_rules(docs).drop("text").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull()))
