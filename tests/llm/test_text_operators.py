"""Text operators against brute-force versions, round trips and small hand-made cases."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from sparkfolio.llm import (decontaminate, language, manifest, packing, pseudonyms, quality, ranked_search, repeats, rules, similar_sets,
                            simhash, tokens, warc)

random.seed(5)
VOCABULARY = ["".join(random.choices("abcdefgh", k=random.randint(2, 7))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(random.choices(VOCABULARY, k=n))


LONG = prose(9000)
SHARED = prose(60)
TEXTS = [None, "", " \n\t", "one", "Éa ñ, “q” x.", LONG, LONG, prose(50), SHARED + " " + prose(30), prose(40) + " " + SHARED,
         prose(20) + "\n" + SHARED + "\n" + prose(9), "of of of of " * 60, "a b c\n" * 9, "###$$ " * 12, *(prose(80) for _ in range(12))]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows made up for these tests, with extra columns whose names clash with results."""
    rows = [(i, t, "x", 1.5) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, score double").repartition(3).persist()


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("doc_id < 0")


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_rule_counts_match_plain_python(docs, none):
    got = by_id(rules.apply_rules(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen, lines = set(), 0
        for line in (text or "").split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                lines += line in seen
                seen.add(line)
        windows = collections.Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        inside = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert got[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(inside))
    assert rules.apply_rules(none).count() == 0


def test_rule_order_changes_no_verdict():
    column = pa.array([t or "" for t in TEXTS])
    ordered = rules.order_rules(column)
    assert {x["rule"].name for x in ordered} == {r.name for r in rules.RULES}
    kept = [bool(x) for x in rules.run_cascade(rules.Texts(column), [x["rule"] for x in ordered])]
    assert kept == [bool(x) for x in rules.run_cascade(rules.Texts(column), list(rules.RULES))]
    again = rules.order_rules(column)
    assert [x["rule"].name for x in again] == [x["rule"].name for x in ordered]


def test_own_rules_replace_the_usual_ones(docs):
    own = rules.Rule("one_word", lambda t: t.n_words == 1)
    got = by_id(rules.apply_rules(docs, (own,)), "n_words", "rejected_by")
    assert all(name == ("one_word" if n == 1 else None) for n, name in got.values()) and got[3] == (1, "one_word")


def plain_simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(docs, none):
    got = by_id(simhash.near_copies(docs), "fingerprint", "component_id")
    prints = {i: plain_simhash(t) for i, t in enumerate(TEXTS)}
    assert {i: int(x[0], 16) for i, x in got.items()} == prints
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: x[1] for i, x in got.items()} == root
    assert simhash.near_copies(none).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 3, 5])
def test_linked_fingerprints_share_an_anchor(bits):
    rng = np.random.default_rng(bits)
    one = rng.integers(0, 1 << 63, 500, np.uint64)
    other = one.copy()
    for k in range(500):
        for b in rng.choice(64, bits, replace=False):
            other[k] ^= np.uint64(1 << int(b))
    anchors = simhash.HammingAnchors(bits)
    met = [set(zip(*(x.tolist() for x in anchors.of(p)))) for p in (one, other)]
    assert {i for i, _ in met[0] & met[1]} == set(range(500))


def test_clusters_of_a_large_group_are_chains():
    prints = np.array([(1 << k) - 1 for k in range(60)], np.uint64)  # each one bit from the next
    a, b = simhash.cluster_links(prints, 1)
    assert len(a) == 59 and set(b.tolist()) | {0} == set(range(60))


def test_benchmark_phrases(spark, docs, none):
    words = SHARED.split()
    items = spark.createDataFrame([("b", " ".join(words[5:25])), ("a", "A, B c"), ("n", None), ("e", "!!"), (None, "x"), ("z", "qqq")],
                                  "item_id string, text string")
    got = by_id(decontaminate.find_passages(docs, items, span=15), "n_words", "n_hit", "items", "near_items")
    for i, text in enumerate(TEXTS):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hit, named = set(), set()
        for name, item in (("b", words[5:25]), ("a", ["a", "b", "c"])):
            size = min(10, len(item))
            for k in range(len(item) - size + 1):
                for at in range(len(found) - size + 1):
                    if found[at:at + size] == item[k:k + size]:
                        hit |= set(range(at, at + size))
                        named.add(name)
        assert got[i][:3] == (len(found), len(hit), sorted(named))
        assert set(got[i][2]) <= set(got[i][3])
    assert decontaminate.find_passages(none, items).count() == 0
    assert by_id(decontaminate.find_passages(docs, items.limit(0)), "n_hit", "items")[8] == (0, [])


def test_reworded_benchmark_passages(spark, tmp_path):
    """Passages made up for this test, with a word inserted or two swapped in every window of ten."""
    item = [f"w{k}" for k in range(30)]
    inserted = " ".join(x + " and" * (k % 5 == 4) for k, x in enumerate(item))
    swapped = " ".join(x for k in range(0, 30, 2) for x in (item[k + 1], item[k]))
    apart = (" " + "and " * 40).join(item)
    texts = [inserted, swapped, apart, "and so on", " ".join(item)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("a", " ".join(item))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = by_id(decontaminate.contaminated_documents(spark, str(tmp_path)), "contaminated", "near_items")
    assert got == {0: (False, ["a"]), 1: (False, ["a"]), 2: (False, []), 3: (False, []), 4: (True, ["a"])}


def test_near_passages_do_not_depend_on_slices(spark):
    """``x`` and ``y`` are rarest in the second document alone, ``p`` and ``q`` in both together."""
    items = spark.createDataFrame([("a", "x y p q")], "item_id string, text string")
    rows = [(0, "x y " * 9 + "p " + "z " * 30 + "q"), (1, "p q " * 5 + "x " + "z " * 30 + "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for n in (1, 2):
        found = decontaminate.find_passages(docs.repartitionByRange(n, "doc_id"), items, span=5, rarest=2)
        assert by_id(found, "near_items") == {0: ([],), 1: (["a"],)}


def test_token_files(spark, docs, none, tmp_path):
    from tokenizers import Tokenizer

    path = tokens.default_tokenizer()
    plain = Tokenizer.from_file(path)
    folder = f"file://{tmp_path}/shards"
    dictionary = tokens.train_dictionary(docs, path)
    got = by_id(tokens.read_shards(tokens.write_shards(docs, path, folder, dictionary, 3), folder, dictionary), "start", "n_tokens", "ids_crc32")
    start = 0
    for i, text in enumerate(TEXTS):
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert got[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    name = next(x for x in os.listdir(f"{tmp_path}/shards") if x.endswith(".tokens"))
    shard = tokens.Shard(pa.fs.LocalFileSystem(), f"{tmp_path}/shards/{name}", dictionary)
    key = int(shard.keys[-1])
    assert len(shard.read(shard.find(key)[0])) == got[key][1]
    with pytest.raises(ValueError):
        tokens.Shard(pa.fs.LocalFileSystem(), f"{tmp_path}/shards/{name}", dictionary + b"x")
    assert tokens.read_shards(tokens.write_shards(none, path, f"{folder}-none", b"", 3), f"{folder}-none", b"").count() == 0


@pytest.mark.parametrize("text", ["a<|endoftext|>, B <|ENDOFTEXT|>.", "don't I'LL 'S x's, 's!", "ab12,3. Å ſ K. İ", "日本語。テスト a!b, a,b c?!x.."])
def test_word_encoder_equals_the_tokenizer(text):
    found = tokens.encoder(tokens.default_tokenizer())
    ids, border = found.encode(pa.array([text, None]))
    assert ids[:border[1]].tolist() == found.tokenizer.encode(text, add_special_tokens=False).ids + [1]


def test_packing_is_whole_and_gapless(docs, none):
    rows = packing.pack_documents(docs).collect()
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert len(sequences) <= -(-sum(r.length for r in rows) // packing.CAPACITY) + 1
    assert packing.pack_documents(none).count() == 0


def test_crossover_keeps_every_item_once():
    rng = np.random.default_rng(3)
    lengths = rng.integers(1, 700, 500)
    a, b = (packing.evolve(lengths, [], 1000, seed) for seed in (1, 2))
    for _ in range(20):
        a = packing.crossover(lengths, a, b, 1000, rng)
        assert len(a) == 500 and np.bincount(a, lengths).max() <= 1000 and np.bincount(a).min() > 0


def test_generations_need_fewer_sequences_than_longest_first():
    lengths = np.random.default_rng(5).integers(1269, 2048, 300)  # a third to a half of a sequence
    plain = np.zeros(300, np.int64)
    packing.best_fit(lengths, np.argsort(-lengths, kind="stable"), plain, np.zeros(0, np.int64), 4096)
    bins = packing.evolve(lengths, [], 4096, 5)
    assert np.bincount(bins, lengths).max() <= 4096 and bins.max() < plain.max()


def test_languages_are_told_apart(spark, none):
    sounds = {"aa": "bado kira nesu", "bb": "thrish glonk vext"}  # two languages made up for this test
    rows = [(i, " ".join(random.choices(sounds[k].split(), k=30)), k) for i, k in enumerate(["aa", "bb"] * 40)]
    known = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    fit = language.fit_dictionaries(known)
    asked = spark.createDataFrame([(0, "Kira bado bado!"), (1, "GLONK thrish"), (2, None), (3, "12 !? “…”")], "doc_id long, text string")
    got = by_id(language.identify(asked, fit), "lang_pred", "score")
    assert [got[i][0] for i in range(4)] == ["aa", "bb", "und", "und"] and all(0 <= x[1] <= 1 for x in got.values())
    assert language.fit_dictionaries(known.limit(0)) == {} and language.identify(none, fit).count() == 0


def test_marginals_equal_enumeration():
    unary, border, switch = np.array([0.3, -1.0, 2.0, 0.5]), np.array([0, 3, 3, 4]), 0.7
    good, change, log_z = quality.marginals(unary, border, switch)
    weights = {}
    for y in range(8):
        labels = [y >> k & 1 for k in range(3)]
        weights[tuple(labels)] = np.exp(sum(u for u, l in zip(unary, labels) if l) - switch * sum(a != b for a, b in zip(labels, labels[1:])))
    total = sum(weights.values())
    assert np.isclose(log_z[0], np.log(total))
    for k in range(3):
        assert np.isclose(good[k], sum(w for y, w in weights.items() if y[k]) / total)
    assert np.isclose(change[2], sum(w for y, w in weights.items() if y[1] != y[2]) / total)


def test_quality_learns_from_labels(spark, docs, none):
    rows = [(i, "\n".join(prose(12) + "." if i % 2 else "$$$ ### " * 9 for _ in range(3))) for i in range(120)]
    made = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(90, None)], "doc_id long, quality int")
    model = quality.fit_quality(made, labels)
    got = by_id(quality.score_quality(made, model), "quality_score")
    assert all((got[i][0] > 0.5) == bool(i % 2) for i in range(80, 120))
    assert all(0 <= x[0] <= 1 for x in by_id(quality.score_quality(docs, model), "quality_score").values())
    assert quality.score_quality(none, quality.fit_quality(none, labels)).count() == 0


#: Personal values made up for this test.
PRIVATE = ["und.34@mail7.example.com", "+1 (017) 555-7713", "9807915762804495", "4111 1111 1111 1111", "97.51.17.173", "123-45-6789",
           "GB82 WEST 1234 5698 7654 32", "2020-02-29", "29/02/2020", "12/31/1999"]


def test_pseudonyms_keep_format_and_can_be_undone():
    text = "Call " + ", ".join(PRIVATE) + '. token = "b44e15e09fd311c3cf3163b66d5a9875b883d8ce" in version 2.0. Again ' + PRIVATE[2]
    new, n = pseudonyms.pseudonymize(text, b"key")
    assert n == len(PRIVATE) + 2 and not any(x in new for x in PRIVATE) and "version 2.0." in new
    assert new.count(pseudonyms.account(PRIVATE[2], b"key")) == 2
    assert pseudonyms.pseudonymize(new, b"key", undo=True) == (text, n)
    assert pseudonyms.pseudonymize(text, b"other")[0] != new
    card = re.sub(" ", "", pseudonyms.account(PRIVATE[3], b"key"))
    assert pseudonyms.luhn_digit(card[:-1]) == card[-1]


#: Dates and phone numbers made up for this test, as English, French, German and Spanish texts write them.
WRITTEN = ["12/03/85", "12.03.85", "12/31/99", "12 March 1985", "March 3rd, 1985", "05 MAY 2001", "7-Mar-1999", "1er mars 1985", "12 août 1985",
           "12. März 1985", "3. April 1985", "12 de marzo de 1985", "06 12 34 56 78", "0612345678", "030 12345678", "0171/1234567",
           "(089) 123456", "020 7946 0958", "07123 456789", "612 345 678", "612 34 56 78", "91 123 45 67"]


@pytest.mark.parametrize("value", WRITTEN)
def test_written_dates_and_national_phones_are_hidden(value):
    for key in (b"%d" % k for k in range(40)):
        new, n = pseudonyms.pseudonymize(f"On {value}, so.", key)
        assert n == 1 and value not in new and re.sub(r"\w", "", new) == re.sub(r"\w", "", f"On {value}, so.")
        assert pseudonyms.pseudonymize(new, key, undo=True) == (f"On {value}, so.", 1)


@pytest.mark.parametrize("text", ["31/02/85", "31 April 1985", "12th 1985", "version 1.2.3", "0123 456", "page 12 of 1985", "10 12 14 16 18"])
def test_other_numbers_stay(text):
    assert pseudonyms.pseudonymize(text, b"key") == (text, 0)


#: Numbers made up for this test that only look like personal ones.
@pytest.mark.parametrize("text", ["order 9807915762804490", "Section 4.1.2.3", "version 10.0.0.1", "at 1712345678901 ms"])
def test_unchecked_numbers_stay_without_a_telling_word(text):
    assert pseudonyms.pseudonymize(text, b"key") == (text, 0)
    told = "account 9807915762804490"
    new, n = pseudonyms.pseudonymize(told, b"key")
    assert n == 1 and new != told and pseudonyms.pseudonymize(new, b"key", undo=True) == (told, 1)


@pytest.mark.parametrize("length", [63, 64, 65, 214, 10_000, 300_001])
def test_long_secrets_are_hidden(length):
    """Secrets made up for this test."""
    text = "token=" + ("aB3x" * length)[:length] + " end"
    new, n = pseudonyms.pseudonymize(text, b"key")
    assert n == 1 and len(new) == len(text) and ("aB3x" * 9) not in new
    assert pseudonyms.pseudonymize(new, b"key", undo=True) == (text, 1)


def test_permutation_is_one_to_one():
    assert sorted(pseudonyms.permute(x, 1000, b"k", "t") for x in range(1000)) == list(range(1000))


def test_pseudonyms_leave_plain_texts_alone(docs, none):
    got = by_id(pseudonyms.pseudonymize_documents(docs, b"key"), "text", "n_replaced")
    assert got == {i: (t, 0) for i, t in enumerate(TEXTS)}
    assert pseudonyms.pseudonymize_documents(none, b"key").count() == 0


def repeated(texts: list[str | None]) -> list[tuple[int, int, int, bytes]]:
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(x[k:k + 200] for x in raw for k in range(len(x) - 199))
    out = []
    for x in raw:
        gone = [False] * len(x)
        for k in range(len(x) - 199):
            if seen[x[k:k + 200]] > 1:
                gone[k:k + 200] = [True] * 200
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(x), sum(gone), spans, bytes(b for b, g in zip(x, gone) if not g)))
    return out


def test_repeated_strings_match_brute_force(docs, none):
    texts = [t if t is not LONG else None for t in TEXTS]
    few = docs.where("length(text) < 20000 or text is null")
    want = repeated(texts)
    got = by_id(repeats.remove_repeats(few), "n_bytes", "n_removed", "n_spans", "kept")
    assert {i: (*x[:3], bytes(x[3])) for i, x in got.items()} == {i: want[i] for i in got}
    assert repeats.remove_repeats(none).count() == 0


def test_suffix_levels_merge_and_find_the_same(docs):
    levels = repeats.SuffixLevels()
    for k in range(3):
        levels.add(repeats.identified(docs.where(f"doc_id % 3 = {k}"), "doc_id", "text"))
    assert [rank for rank, _ in levels.levels] == [1, 0]
    one, other = (by_id(repeats.remove_repeats(docs, x), "n_removed", "n_spans") for x in (None, levels.table()))
    assert one == other and one[5] == (len(LONG), 1)


def test_archives(spark, tmp_path):
    big = "<p>é</p>" * 200
    rows = [(1, "http://www.a.example/x", big), (2, "https://b.a.example/y?q=1", big), (3, None, "tiny"), (4, "not a url [", "tiny"), (5, "http://a.example/x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    folder = f"file://{tmp_path}"
    directory = warc.write_index(warc.write_archives(pages, f"{folder}/warc"), f"{folder}/index", 2)
    got = {r.page_id: r for r in warc.read_archives(directory, folder, 2).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for k, _, html in rows:
        assert (got[k].payload_bytes, got[k].payload_digest) == (len((html or "").encode()), hashlib.sha1((html or "").encode()).hexdigest())
    index = warc.CaptureIndex(directory, folder)
    assert {x["page_id"] for x in index.captures("http://a.example/x")} == {1, 5}
    assert index.record(index.captures("https://b.a.example/y?q=1")[0])[1] == big.encode()
    assert index.captures("http://missing.example/") == []
    assert warc.write_index(warc.write_archives(pages.limit(0), f"{folder}/none"), f"{folder}/none", 2).count() == 0


def tree_of(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """Root of runs of three, and the siblings left and right of every leaf on each level."""
    paths, under = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        for k in range(len(leaves)):
            run = k // 3 * 3
            for leaf in under[k]:
                paths[leaf].append((leaves[run:k], leaves[k + 1:run + 3]))
        under = [sum(under[k:k + 3], []) for k in range(0, len(leaves), 3)]
        leaves = [hashlib.sha256("".join(leaves[k:k + 3]).encode()).hexdigest() for k in range(0, len(leaves), 3)]
    return leaves[0], paths


@pytest.mark.parametrize("levels", [1, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    """One level a pass makes blocks of three rows, so that passes meet; groups of 1, 2, 3, 10 and 28 rows, one named by null."""
    monkeypatch.setattr(manifest, "LEVELS", levels)
    groups = {None: 3, "": 1, "a": 28, "b": 10, "é": 2}
    rows = [(len(g or "") + 100 * k, g, f"{k:04d}{g}") for k, (g, n) in enumerate((g, k) for g, n in groups.items() for k in range(n))]
    table = spark.createDataFrame(rows, "doc_id long, source string, leaf string").repartition(4)
    got = {(r.source, r.leaf): r for r in manifest.build_manifest(table).withColumn(
        "folded", manifest.folded(manifest.F.col("leaf"), manifest.F.col("path"))).collect()}
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree_of([r[2] for r in sorted(x for x in rows if x[1] == g)]) for g in groups}
    root, above = tree_of([trees[g][0] for g in order])
    for g, way in zip(order, above):
        for leaf, own in zip([r[2] for r in sorted(x for x in rows if x[1] == g)], trees[g][1]):
            r = got[g, leaf]
            assert (r.subroot, r.root, r.folded) == (trees[g][0], root, root)
            assert [(x.left, x.right) for x in r.path] == [("".join(a), "".join(b)) for a, b in own + way]
    assert manifest.build_manifest(table.limit(0)).count() == 0


def plain_groups(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_similar_sets_match_brute_force(spark, docs, none, monkeypatch):
    """Near copies, a common passage in short texts and small sets; a small ``BLOCK`` splits the comparison of what is left."""
    monkeypatch.setattr(similar_sets, "BLOCK", 4000)
    rng = random.Random(7)
    base, passage = prose(150).split(), prose(50)

    def edited(words: list[str], n: int) -> str:
        words = list(words)
        for _ in range(n):
            words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
        return " ".join(words)

    texts = [edited(base, rng.randint(0, 8)) for _ in range(60)] + [passage + " " + prose(rng.randint(0, 25)) for _ in range(60)]
    for n in (3, 5, 6, 9, 14, 30, 700):
        one = prose(n).split()
        texts += [edited(one, k // 2 * max(1, n // 60)) for k in range(6)]
    made = dict(enumerate(texts)) | {1000 + i: t for i, t in enumerate(TEXTS)}
    table = spark.createDataFrame(list(made.items()), "doc_id long, text string").repartition(3)
    assert by_id(similar_sets.similar_documents(table), "n_shingles", "component_id") == plain_groups(made)
    assert similar_sets.similar_documents(none).count() == 0


def test_ranked_search_equals_scoring_everything(spark, docs, none, monkeypatch):
    monkeypatch.setattr(ranked_search, "FREQUENT", 0.1)
    items = {"a": SHARED, "b": " ".join(VOCABULARY[:30]), "c": "Of $$$ of", "n": None, "e": "?"}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    bags = {i: collections.Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
            for i, t in enumerate(TEXTS)}
    n, total = sum(map(bool, bags.values())), sum(sum(b.values()) for b in bags.values())
    want = []
    for name, text in items.items():
        terms = set(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
        scores = []
        for i, bag in bags.items():
            size = 50 + 50 * sum(bag.values()) * n // total
            score = sum(int(np.floor(1000 * np.log((2 * n + 2) / (2 * sum(t in b for b in bags.values()) + 1))))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 20 * size)) for t in terms if bag[t])
            if score > 0:
                scores.append((-score, i))
        want += [(name, k, i, -s) for k, (s, i) in enumerate(sorted(scores)[:4], 1)]
    found = ranked_search.search_documents(docs.repartition(6), table, top=4)
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()) == sorted(want)
    assert ranked_search.search_documents(none, table).count() == 0 == ranked_search.search_documents(docs, table.limit(0)).count()
