"""Language identification by compression: the language whose text helps most to compress a document wins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkfolio.llm.batches import read_table, text_slices

#: The fit's bounds: texts sampled for each language, characters taken from the middle of each, bytes of a dictionary.
SAMPLE_TEXTS, SAMPLE_CHARS, DICTIONARY_BYTES = 400, 1500, 110 << 10
#: A prediction is accepted if the runner-up needs this many bytes and this share more.
MARGIN_BYTES, MARGIN_SHARE = 2, 0.01
#: One compression level for texts of any length.
LEVEL = 6


def letters(text: Column) -> Column:
    """Lower-case letters of a text with one space in place of anything else."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}]+", " "))


def fit_dictionaries(docs: DataFrame, lang: str = "lang", text: str = "text") -> dict[str, bytes]:
    """Raw-content dictionaries by language, most frequent language first.

    Rows without language or text are left out.  ``SAMPLE_TEXTS`` different texts at most are taken for each language, those
    with the lowest hashes; copies count once.
    """
    known = docs.select(F.col(lang).alias("lang"), letters(F.col(text)).alias("text")).where("lang is not null and text <> ''")
    order = F.xxhash64("text")
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"), F.approx_count_distinct(order).alias("texts")).collect()  # a row for each language
    if not sizes:
        return {}
    counts = {r["lang"]: r["n"] for r in sizes}
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, 3 * SAMPLE_TEXTS / r["texts"]))))
    middle = F.substr("text", F.greatest(F.lit(1), ((F.length("text") - SAMPLE_CHARS) / 2).cast("int")), F.lit(SAMPLE_CHARS))
    drawn = known.where(F.pmod(order, F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    drawn = drawn.groupBy("lang", order.alias("hash")).agg(F.min(middle).alias("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash")).alias("n")
    rows = drawn.select("lang", "text", place).where(F.col("n") <= SAMPLE_TEXTS).orderBy("lang", "n").select("lang", "text").toArrow()
    by: dict[str, list[bytes]] = {}
    for name, body in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
        by.setdefault(name, []).append(body.encode())
    return {k: b" ".join(by[k])[-DICTIONARY_BYTES:] for k in sorted(by, key=lambda k: (-counts[k], k))}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to every document.

    ``score`` is the share of the winner when each byte saved doubles a language's weight.  ``accepted`` is false
    where the margin to the runner-up is narrow.  Texts that are null or have no letter get ``und`` and score 0; so do
    all texts if there are no dictionaries.  Equal sizes go to the language with more training texts.
    """
    added = ["lang_pred", "score", "accepted"]
    kept = docs.drop(*added).withColumn("_plain", letters(F.coalesce(text, F.lit(""))))
    fields = [f for f in kept.schema if f.name != "_plain"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in fields), "lang_pred string, score double, accepted boolean"])
    names = list(dictionaries)

    def presses() -> list[zstandard.ZstdCompressor]:
        raw = zstandard.DICT_TYPE_RAWCONTENT
        return [zstandard.ZstdCompressor(level=LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False,
                                         dict_data=zstandard.ZstdCompressionDict(dictionaries[k], dict_type=raw)) for k in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = presses()
        for part in text_slices(batches, "_plain"):
            best, score, sure = [], [], []
            for body in map(str.encode, part.column("_plain").to_pylist()):
                if not body or not names:
                    best.append("und")
                    score.append(0.0)
                    sure.append(False)
                    continue
                size = np.array([len(z.compress(body)) for z in ready])
                ranked = np.sort(size)
                best.append(names[int(size.argmin())])
                score.append(float(1 / np.exp2(np.maximum(ranked[0] - size, -60.0)).sum()))
                sure.append(len(size) == 1 or bool(ranked[1] - ranked[0] >= max(MARGIN_BYTES, MARGIN_SHARE * ranked[0])))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(f.name) for f in fields), pa.array(best, pa.string()), pa.array(score, pa.float64()), pa.array(sure, pa.bool_())],
                names=[*(f.name for f in fields), *added])

    return kept.mapInArrow(run, schema)


def id_bucket(key: str, parts: int) -> Column:
    """Stable bucket of a row for hold-out splits: CRC-32 of the key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def held_out_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held = id_bucket("doc_id", 3) == 1
    found = identify(docs.select("doc_id", "text"), fit_dictionaries(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "accepted")
