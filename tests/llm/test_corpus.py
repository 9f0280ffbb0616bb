"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from linemart.llm import labelled, quality, toxicity
from linemart.llm.decontamination import benchmark_overlap
from linemart.llm.exact_duplicates import drop_exact_duplicates, exact_duplicate_groups, split_directory
from linemart.llm.licenses import HEADERS, TEXTS, license_notices
from linemart.llm.main_text import extract_main_text, page_blocks
from linemart.llm.near_duplicates import near_duplicate_groups, parity_sketches
from linemart.llm.phrases import collocations, merge_counters
from linemart.llm.piece_codec import PieceCodec, encode_documents
from linemart.llm.repeated_passages import drop_repeated_passages
from linemart.llm.repetitions import periodic_runs, repeated_runs, run_report
from linemart.llm.sharding import assign_shards, shard_tree, with_new_region
from linemart.llm.token_counts import length_histogram
from linemart.llm.word_index import WordIndex
from linemart.llm.words import PUNCTUATION, WHITE_SPACE, hashed_words

SCHEMA = "doc_id long, text string, node string, label int, size string"
ODD = [(None, "one two three"), (1, None), (2, ""), (3, "  \n"), (4, "word"), (5, "word"), (5, "word"), (6, "é 中文 \U0001f600")]


def table(spark, rows):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 7, None) for i, t in rows], SCHEMA)


def sentence(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Texts with families of near copies, a large one among them, exact copies and odd rows."""
    rng = random.Random(5)
    rows = list(ODD)
    for family in range(12):
        base = sentence(rng, 60).split()
        for _ in range(40 if family == 0 else rng.randrange(1, 4)):
            words = list(base)
            for _ in range(rng.randrange(0, 6)):
                words[rng.randrange(60)] = f"w{rng.randrange(5000)}"
            rows.append((len(rows) + 10, " ".join(words)))
    rows.append((900, "Long " * 60_000))
    return rows


def shingles(text, width):
    words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    size = min(width, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set()


def test_sketches_differ_no_more_than_their_sets():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 3000, n).astype(np.uint64)) for n in (0, 1, 40, 900, 2500)]
    sketches = parity_sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    for a, left in zip(sets, sketches):
        for b, right in zip(sets, sketches):
            bits = sum(int(x).bit_count() for x in (left ^ right).view(np.uint64))
            assert bits <= len(np.setxor1d(a, b))


@pytest.mark.parametrize(("width", "crowd"), [(2, 1000), (5, 1000), (2, 2), (5, 2)])
def test_near_duplicates_match_brute_force(spark, corpus, width, crowd):
    sets = [shingles(t, width) for _, t in corpus]
    parent = list(range(len(corpus)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(corpus)):
        for b in range(a):
            same = sets[a] and sets[b] and None not in (corpus[a][0], corpus[b][0])
            if same and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    least = {}
    for k, (i, _) in enumerate(corpus):
        if i is not None:
            least[root(k)] = min(i, least.get(root(k), i))
    expected = sorted((str(i), len(sets[k]), str(least.get(root(k)))) for k, (i, _) in enumerate(corpus))
    got = near_duplicate_groups(table(spark, corpus), width, crowd=crowd).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("key_bits", [64, 3])
def test_exact_duplicates(spark, corpus, key_bits):
    rows = corpus + [(901, "wo rd"), (902, " w o r d ")]
    norm = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = {}
    for i, t in rows:
        groups.setdefault(norm(t), []).append((i is None, -len(t or ""), i))
    got = exact_duplicate_groups(table(spark, rows), capacity=4, key_bits=key_bits).collect()
    assert len(got) == len(rows)
    for r, (i, t) in zip(sorted(got, key=lambda r: (str(r.doc_id), r.text_sha256)),
                         sorted(rows, key=lambda r: (str(r[0]), hashlib.sha256(norm(r[1]).encode()).hexdigest()))):
        own = groups[norm(t)]
        assert (r.keep_id, r.group_size) == (min(own)[2], len(own))
        assert r.text_sha256 == hashlib.sha256(norm(t).encode()).hexdigest()
    assert sum(r.kept for r in got) == len(groups)
    stay = drop_exact_duplicates(table(spark, rows))
    assert stay.columns == ["doc_id", "text", "node", "label", "size"] and stay.count() == len(groups)


def test_directory_splits_overfull_buckets(spark):
    keys = spark.range(4000).selectExpr("xxhash64(id) as key")
    directory = {r.cell: r.bucket for r in split_directory(keys, 500).collect()}
    load = np.bincount([directory[(r.key % 2**64) >> 50] for r in keys.collect()])
    assert load.max() <= 500 and (load > 0).sum() < 32


def test_benchmark_overlap_matches_brute_force(spark, corpus):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    items = [("a", corpus[20][1]), ("b", "Word!"), ("c", None), ("d", " ".join(corpus[30][1].split()[5:18])), ("a", "é 中文")]
    phrases = {}
    for name, text in items:
        w = words(text)
        for k in range(max(len(w) - 9, 1) if w else 0):
            phrases.setdefault(tuple(w[k : k + 10]), set()).add(name)
    expected = []
    for i, t in corpus:
        w, hit, names = words(t), set(), set()
        for phrase, owners in phrases.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    names |= owners
        expected.append((str(i), len(w), len(hit), sorted(names)))
    got = benchmark_overlap(table(spark, corpus), spark.createDataFrame(items, "item_id string, text string")).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == sorted(expected)


def test_short_benchmark_items_spare_clean_documents(spark, scratch):
    passage = "a1 a2 a3 a4 a5 a6 a7 a8 a9 a10 a11"
    items = [("a", "Paris"), ("b", "Thank you!"), ("c", passage), ("d", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = table(spark, [(1, "We went to Paris, thank you."), (2, "Thank you."), (3, f"Paris {passage} and more"), (4, None), (5, "Paris?")])
    assert sorted(r.doc_id for r in corpus_pipeline.drop_benchmark_leaks(spark, docs, scratch).collect()) == [1, 4]


def test_near_match_of_an_altered_phrase(spark):
    docs = table(spark, [(1, "a1 a2 a3 a4 new a5 a6 a7 a8 a9 a10"), (2, "a1 b a3"), (3, "a1 a2 a3 a4 a5 a6 a7 a8 a9 a10")])
    items = spark.createDataFrame([("i", "a1 a2 a3 a4 a5 a6 a7 a8 a9 a10")], "item_id string, text string")
    got = {r.doc_id: (r["items"], r.near_items) for r in benchmark_overlap(docs, items).collect()}
    assert got == {1: ([], ["i"]), 2: ([], []), 3: (["i"], ["i"])}


def test_pieces_equal_the_library(spark, corpus):
    import sentencepiece

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    codec = PieceCodec(open(file, "rb").read())
    rng = random.Random(2)
    made = ["".join(rng.choice("ab theion \n中é\U0001f600.,--==") for _ in range(rng.randrange(300))) for _ in range(300)]
    for text in [*made, *(t or "" for _, t in corpus), "x" * 5000, "é" * 900, " " * 100, "ab" * 3000]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode(text) and codec.decode(ids) == text
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in encode_documents(table(spark, corpus), file).collect())


def test_ids_are_final_as_soon_as_paths_meet():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    codec = PieceCodec(open(file, "rb").read())
    runs = list(codec.search("internationalisation" * 200))
    assert len(runs) > 5 and "".join(p for run in runs for p in run) == "internationalisation" * 200


def test_length_histogram(spark, corpus):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    from linemart.llm.token_counts import SPLIT_PATTERN, _encoding

    encoding = _encoding(open(file, "rb").read(), SPLIT_PATTERN)
    lengths = [len(encoding.encode_ordinary(t or "")) for _, t in corpus]
    for r in length_histogram(table(spark, corpus), file).collect():
        assert r.documents == lengths.count(r.length) and r.longer == sum(n > r.length for n in lengths)
        assert r.kept_tokens == sum(min(n, r.length) for n in lengths) and r.corpus_tokens == sum(lengths)


def test_shards(spark):
    docs = table(spark, [(i, "x" * (i % 9)) for i in range(3000)] + ODD)
    tree = shard_tree(8)
    got = assign_shards(docs, tree, with_new_region(tree, 8)).collect()
    assert len(got) == 3000 + len(ODD)
    for shard in range(8):
        own = [r for r in got if r.shard == shard]
        assert 280 < len(own) < 480 and sorted(r.slot for r in own) == list(range(len(own)))
    assert {r.grown_shard for r in got if r.grown_shard != r.shard} == {8}


def test_licenses(spark):
    docs = table(spark, [*ODD, (20, "Some text.\nReleased under the MIT license!\nMore."), (21, "The MIT license is short."),
                         (22, "This work is licensed under the GNU General Public License, version 3.")])
    got = {r.doc_id: (r.licenses, r.notice_lines) for r in license_notices(docs).collect()}
    assert got[20] == (["MIT"], 1) and got[22] == (["GPL-3.0-only"], 1) and got[21] == ([], 0) and got[1] == ([], 0)


def test_notices_inside_and_across_lines(spark):
    prose = "It may be reused by all who read it. " * 20
    docs = table(spark, [
        (1, f"{prose}Released under the MIT License. {prose}"),
        (2, f"{prose}\nThis work is licensed under the GNU General\nPublic License, version 3.\n{prose}"),
        (3, "Licensed under the Apache License, Version 2.0. This work is licensed under the GNU Lesser General Public License version 3."),
        (4, f"The license was released. {prose}")])
    got = {r.doc_id: (r.licenses, r.notice_lines, r.best_dice) for r in license_notices(docs).collect()}
    assert got == {1: (["MIT"], 1, 1.0), 2: (["GPL-3.0-only"], 1, 1.0), 3: (["Apache-2.0", "LGPL-3.0-only"], 2, 1.0), 4: ([], 0, None)}


def test_license_texts_and_file_headers(spark):
    texts = [(f.stem, f.read_text(encoding="utf-8")) for f in sorted(TEXTS.glob("*.txt"))] + sorted(HEADERS.items())
    around = "It may be reused by all who read it. " * 20
    docs = table(spark, [(k, f"{around}\n{text}\n{around}") for k, (_, text) in enumerate(texts)])
    got = {r.doc_id: r.licenses for r in license_notices(docs).collect()}
    assert got == {k: [name] for k, (name, _) in enumerate(texts)}


def test_main_text(spark):
    def page(k, body):
        return (k, "https://site.example/x", f"<html><head><title>t</title><script>'<p>'</script></head><body>{body}")

    menu = "<nav><ul><li>Home</ul></nav>"
    rows = [
        page(1, f"{menu}<article><header><h1>Title</h1></header><p>One &amp;\n two<p><b>Three<br>four"
                "<div class='comments'><p>First!</div></article><footer>&copy;"),
        *[page(k, f"{menu}<div class=top><p>Same on all</div><div class=body><p>Story {k}</div>") for k in range(2, 8)],
        (8, None, None), (9, None, ""), page(10, menu),
    ]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "Title\nOne & two\nThree four", **{k: f"Story {k}" for k in range(2, 8)}, 8: "", 9: "", 10: ""}


def main_texts(spark, pages):
    """The main text of made-up pages of one site, in order."""
    rows = [(k, "https://site.example/x", html) for k, html in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(got, key=lambda r: r.page_id)]


def test_names_that_only_contain_a_chrome_word_remove_nothing(spark):
    page = ("<body class='single no-sidebar'><article class=related><h2 id=social-effects class=social>Effects</h2><p>One"
            "<section id=related-work><p>Two</section><div class='box ad'>Buy</div></article>")
    assert main_texts(spark, [page]) == ["Effects\nOne\nTwo"]


def test_story_outside_of_article_elements_stays(spark):
    pages = [f"<div class=story><p>Story {k}</div><article><h2>Read on</h2><p>Teaser {k}</article><div class=legal>Legal</div>"
             for k in range(4)]
    assert main_texts(spark, pages) == [f"Story {k}\nRead on\nTeaser {k}" for k in range(4)]


def test_copies_of_a_page_are_no_pattern(spark):
    page = "<div class=top><p>Top</div><div><h2>Part</h2><p>Story {0}<h2>Part</h2><p>End {0}</div>"
    assert main_texts(spark, [page.format(0)] * 3) == ["Top\nPart\nStory 0\nPart\nEnd 0"] * 3
    mostly_copies = [page.format(min(k, 10)) for k in range(100)]
    assert main_texts(spark, mostly_copies) == [f"Story {min(k, 10)}\nEnd {min(k, 10)}" for k in range(100)]


def test_toxicity_finds_sentences_from_document_labels(spark):
    # Made-up insults "grobian" and "nitwits" stand for toxic words.
    rng = random.Random(1)
    texts, toxic = [], []
    for k in range(900):
        parts = [sentence(rng, 8) for _ in range(6)]
        if k % 5 == 0:
            parts[rng.randrange(6)] += rng.choice([" you grobian", " such nitwits"])
        texts.append(". ".join(parts) + ".")
        toxic.append(int(k % 5 == 0))
    rows = list(zip(range(600), texts, toxic))
    model = toxicity.fit_toxicity(spark.createDataFrame(rows + [(None, None, 0)], "doc_id long, text string, label int"))
    scores = toxicity.score_sentences(texts[600:], model)[0]
    assert np.mean((scores >= 0.7) == (np.array(toxic[600:]) == 1)) > 0.98
    docs = table(spark, [(100, "All is well. You grobian! Good bye."), *ODD])
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert [o.sentence for o in got[100].offending] == ["You grobian!"] and 0 <= got[1].score < 0.5
    assert toxicity.drop_toxic(docs, model).count() == len(ODD)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    long = table(spark, [(1, "12 7.\n" * 400_000), (2, "12 7.\n" * 400_000 + "You grobian!")])
    assert [r.doc_id for r in toxicity.drop_toxic(long, model).collect()] == [1]


def test_toxicity_learned_from_few_or_equal_labels(spark):
    for rows, toxic in (([], False), ([(1, "a b", 1)], True), ([(1, "a b", 0)], False), ([(1, "a", 0), (2, "b", 1)], False)):
        model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
        assert (toxicity.score_sentences(["a"], model)[0][0] >= 0.7) == toxic


def test_quality_on_held_out_texts(spark):
    rng = random.Random(4)
    texts, good = [], []
    for k in range(900):
        text = sentence(rng, rng.randrange(20, 80))
        good.append(int(k % 4 != 0))
        texts.append(text if good[-1] else text.upper().replace(" ", "!! "))
    model = quality.fit_quality(texts[:600], good[:600])
    assert np.mean((quality.score_quality(texts[600:], model) >= 0.7) == (np.array(good[600:]) == 1)) > 0.97
    assert all(0 <= r.score <= 1 for r in quality.score_documents(table(spark, ODD), model).collect())


def test_training_sample_is_bounded_and_leaves_a_fold_out(spark):
    docs = table(spark, [(i, "t") for i in range(300)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1)], "doc_id long, toxic int")
    import zlib

    sample = labelled.training_sample(docs, labels, "toxic", folds=3, held_out=1, limit=50)
    assert len(sample) == 50 and all(zlib.crc32(str(i).encode()) % 3 != 1 for i in sample["doc_id"])


def test_empty_tables(spark):
    docs = table(spark, [])
    items = spark.createDataFrame([], "item_id string, text string")
    for result in (near_duplicate_groups(docs), exact_duplicate_groups(docs), benchmark_overlap(docs, items),
                   assign_shards(docs, shard_tree(8)), license_notices(docs)):
        assert result.count() == 0
    assert all(r["items"] == [] for r in benchmark_overlap(table(spark, ODD), items).collect())


@pytest.mark.parametrize("separators,pattern", [(WHITE_SPACE, r"[^\x20\x09-\x0D]+"), (PUNCTUATION, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_word_hashes_tell_words_apart(corpus, separators, pattern):
    texts = [t for _, t in corpus] + ["x" * (3 << 20) + " y", "A a B-b"]
    hashes, bounds = hashed_words(texts, separators)
    words = [w for t in texts for w in re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))]
    assert len(hashes) == len(words) == bounds[-1] and len(set(hashes.tolist())) == len(set(words))
    assert len(set(zip(hashes.tolist(), words))) == len(set(words))


def test_collocations_match_brute_force(spark):
    rng = random.Random(8)
    vocabulary = [f"w{k}" for k in range(12)] + ["Ä", "don't"]
    rows = [(None, None), ("", "en"), (" ;\n", None), ("new york. New\tYork, NEW  YORK", None)]
    for k in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(40))]
        if k % 3:
            words[5:5] = ["in", "the", "End"]
        rows.append(("".join(w + rng.choice(["  ", " ", "\t", ", ", ".\n"]) for w in words), rng.choice(["en", "fr", None])))
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    counts, n = collections.Counter(), collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            counts.update((lang or "und", tuple(words[i : i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {key: a for key, a in counts.items() if a >= 8 and len(key[1]) > 1}
    absorbed = {(lang, phrase[i : i + k]) for (lang, phrase), a in frequent.items() for k in range(2, len(phrase))
                for i in range(len(phrase) - k + 1) if 100 * a >= 80 * frequent[lang, phrase[i : i + k]]}
    scored = collections.defaultdict(list)
    for (lang, phrase), a in frequent.items():
        cuts = [(counts[lang, phrase[:k]], counts[lang, phrase[k:]]) for k in range(1, len(phrase))]
        if (lang, phrase) not in absorbed:
            left, right = min(cuts, key=lambda c: 2_000_000 * a // sum(c))
            scored[lang].append((-(2_000_000 * a // (left + right)), -a, " ".join(phrase).encode(), left, right))
    expected = {(lang, rank, phrase.decode(), -a, left, right, n[lang], -score)
                for lang, found in scored.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:50], 1)}
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, count int")
    assert len(expected) > 50
    for part_counters in (1 << 18, 20):  # one summary for all phrases, and many
        assert {tuple(r) for r in collocations(docs, least=8, keep=50, part_counters=part_counters).collect()} == expected


def test_merged_counters_keep_every_frequent_cell():
    rng = np.random.default_rng(2)
    cells = np.concatenate([rng.integers(0, 5000, 40_000), np.repeat(np.arange(30), 90)])
    rng.shuffle(cells)
    capacity, held, lowered = len(cells) // 89 + 1, (np.empty(0, np.int64), np.empty(0, np.int64)), 0
    for part in np.array_split(cells, 25):
        *held, less = merge_counters(np.concatenate([held[0], part]), np.concatenate([held[1], np.ones(len(part), np.int64)]), capacity)
        lowered += less
        assert len(held[0]) <= capacity
    assert 0 < lowered < 90 and set(np.flatnonzero(np.bincount(cells) >= 90)) <= set(held[0].tolist())


@pytest.mark.parametrize(("width", "crowd"), [(12, 2000), (12, 1), (3, 2)])
def test_repeated_passages_match_brute_force(spark, corpus, width, crowd):
    rng = random.Random(6)
    shared = sentence(rng, 20)
    rows = corpus + [(1000 + k, f"{sentence(rng, 9)}\t{shared}  {sentence(rng, 9)}") for k in range(12)]
    rows += [(2000, shared.upper()), (5, shared), (None, shared)]
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    least = {}
    for i, words in texts:
        for k in range(len(words) - width + 1):
            passage = tuple(words[k : k + width])
            least[passage] = min((j for j in (i, least.get(passage)) if j is not None), default=None)
    expected = collections.Counter()
    for i, words in texts:
        gone = {at for k in range(len(words) - width + 1) if i is not None and least[tuple(words[k : k + width])] < i
                for at in range(k, k + width)}
        expected[i, len(words), len(gone), " ".join(w for at, w in enumerate(words) if at not in gone)] += 1
    got = drop_repeated_passages(table(spark, rows), width, crowd).collect()
    assert collections.Counter(map(tuple, got)) == expected


def test_index_finds_the_least_owner_of_every_passage():
    rng = random.Random(3)
    for _ in range(100):
        width, letters = rng.choice([1, 2, 3, 5, 8]), rng.choice([1, 2, 3, 6])
        texts = [[rng.randrange(letters) for _ in range(rng.randrange(1, 25))] for _ in range(rng.randrange(1, 9))]
        owners, bounds = np.array([rng.randrange(5) for _ in texts]), np.cumsum([0, *map(len, texts)])
        found = WordIndex(np.array(sum(texts, []), np.uint64), bounds, owners, width).least_owners()
        for text, at in zip(texts, bounds.tolist()):
            for k in range(len(text) - width + 1):
                holders = [o for t, o in zip(texts, owners) if any(t[j : j + width] == text[k : k + width] for j in range(len(t)))]
                assert found[at + k] == min(holders)


def test_periodic_runs_match_brute_force():
    def brute_force(words, least):
        runs = set()
        for period in range(1, len(words) // 2 + 1):
            start = 0
            while start + period < len(words):
                end = start
                while end + period < len(words) and words[end] == words[end + period]:
                    end += 1
                run = words[start : end + period]
                smaller = any(run[p:] == run[:-p] for p in range(1, period))
                if len(run) >= max(least, 2 * period) and not smaller:
                    runs.add((start, len(run), period))
                start = end + 1
        return sorted(runs, key=lambda r: (r[0], r[2]))

    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(rng.randrange(60))]
        if words and rng.random() < 0.5:
            start, period = rng.randrange(len(words)), rng.randrange(1, 12)
            words = [w if k < start else words[min(len(words) - 1, start + (k - start) % period)] for k, w in enumerate(words)]
        least = rng.choice([2, 5, 12])
        assert [tuple(r) for r in periodic_runs(words, least).tolist()] == brute_force(words, least)


def test_runs_are_collapsed_to_their_first_period(spark):
    rows = [*ODD, (10, "say " + "la  " * 20 + "end"), (11, "a b c " * 5_000), (12, "x y " * 5 + "x"), (12, None)]
    got = {r.doc_id: r for r in repeated_runs(table(spark, rows)).collect()}
    assert (got[10].runs, got[10].collapsed) == ([(1, 20, 1)], "say la end")
    assert (got[11].runs, got[11].collapsed) == ([(0, 15_000, 3)], "a b c")
    assert (got[3].runs, got[3].collapsed, got[6].collapsed) == ([], "", "é 中文 \U0001f600")
    report = {r.doc_id: r for r in run_report(table(spark, rows[:-2])).collect()}
    assert report[10][1:6] == (1, 1, 20, 1, 20_000) and report[2][1:6] == (0, None, None, None, None)
    assert report[10].runs_sha256 == hashlib.sha256(b"1,20,1\n").hexdigest()


def test_no_text_is_lost_to_unusual_markup():
    texts = lambda page: [b.text for b in page_blocks(page) if not b.chrome]
    assert texts("<p>One<svg viewBox='0 0 1 1'/><p>Two</p><p>Three</p>") == ["One", "Two", "Three"]
    assert texts("<p>One<svg><path d='M 0'></svg><p>Two<svg><p>Three") == ["One", "Two", "Three"]
    assert texts("<p title=it's>One</p><p>Two</p><p>don't</p><p>Last</p>") == ["One", "Two", "don't", "Last"]
    names = ("id='user-comments'", "class='ad-slot top'", "class='site-footer'", "id=related-work", "class='x no-sidebar'")
    assert texts("".join(f"<div {name}>{k}</div>" for k, name in enumerate(names))) == ["3", "4"]


def test_a_menu_beside_the_story_is_its_own_branch(spark):
    pages = [f"<div>Home</div><div>Story {k}</div>" for k in range(5)]
    assert main_texts(spark, pages) == [f"Story {k}" for k in range(5)]


def test_long_license_texts_are_found_wherever_they_are_alike(spark):
    rng = random.Random(4)
    template = [f"t{rng.randrange(250)}" for _ in range(300)]
    pairs = lambda words: list(zip(words, words[1:]))
    own, rows, expected = set(pairs(template)), [], {}
    for k in range(16):
        words = list(template)
        for _ in range(rng.randrange(22, 45)):
            words[rng.randrange(300)] = f"x{rng.randrange(9999)}"
        words = [f"o{rng.randrange(9999)}" for _ in range(rng.randrange(99))] + words + ["end"] * rng.randrange(99)
        found, best = pairs(words), 0.0
        for start in range(len(found)):
            seen, shared = set(), 0
            for pair in found[start:] if found[start] in own else ():
                shared += pair in own and pair not in seen
                seen.add(pair)
                best = max(best, 2 * shared / (len(own) + len(seen)))
        rows.append((k, " ".join(words)))
        expected[k] = (["made-up"], best) if best >= 0.8 else ([], None)
    assert {bool(names) for names, _ in expected.values()} == {True, False}
    got = {r.doc_id: (r.licenses, r.best_dice) for r in license_notices(table(spark, rows), [("made-up", " ".join(template))]).collect()}
    assert got == {k: (names, pytest.approx(dice) if dice else None) for k, (names, dice) in expected.items()}


def test_the_codec_forgets_between_tasks(corpus):
    codec = PieceCodec(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes())
    before = codec.encode(corpus[-2][1]).tolist()
    codec.forget()
    assert not len(codec) and codec.encode(corpus[-2][1]).tolist() == before


def test_whole_pipeline_on_a_small_corpus(spark, scratch):
    rng = random.Random(9)
    clean = [sentence(rng, 60) for _ in range(30)]
    rows = [*ODD, *((100 + k, t) for k, t in enumerate(clean)), (200, clean[0] + "\n"), (201, clean[1] + " more")]
    rows += [(300 + k, f"{sentence(rng, 20)}. You vile badword{k % 2}! {sentence(rng, 20)}") for k in range(40)]
    item = sentence(rng, 15)
    rows.append((400, f"{sentence(rng, 30)} {item} {sentence(rng, 30)}"))
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q", item), ("none", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, 1, int(i >= 300)) for i, _ in rows if i and 100 <= i < 400]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(range(102, 130)) <= set(kept) and not set(kept) & set(range(300, 401))
    assert len({100, 200} & set(kept)) == 1 and len({101, 201} & set(kept)) == 1
    assert all(r.round_trip for r in kept.values())
