"""Spelling variants, phrases and word BPE against plain Python versions.  All texts are made
up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from saldo.llm import phrases, spelling, word_bpe

_random = random.Random(11)


def documents(spark, texts, langs=("en",)):
    rows = [(i, t, langs[i % len(langs)], 1.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n double, word string")


def nearest_by_all_pairs(counts):
    """For each word with others one edit away: how many, the most frequent, and its count."""
    letters, out = sorted(set("".join(w for w in counts if len(w) < 100))), {}
    for word in counts:
        near = set()
        for i in range(len(word) + 1):
            near |= {word[:i] + c + word[i:] for c in letters} | {word[:i] + c + word[i + 1 :] for c in letters} | {word[:i] + word[i + 1 :]}
        near = (near & set(counts)) - {word}
        if near:
            best = min(near, key=lambda w: (-counts[w], w))
            out[word] = (len(near), best, counts[best])
    return out


@pytest.mark.parametrize("block_words", [spelling.BLOCK_WORDS, 40])
def test_words_one_edit_away_match_all_pairs(spark, monkeypatch, block_words):
    """With small blocks most halves are spread over several of them."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    counts = {"".join(_random.choice("abé") for _ in range(_random.randint(1, 10))): _random.choice([2, 3, 30, 300]) for _ in range(1500)}
    counts |= {"a" * 400: 5, "a" * 401: 9, "ab" * 200: 4}
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = {r.word: (r.n_near, r.form, r.form_n) for r in spelling.near_words(words).collect()}
    assert found == nearest_by_all_pairs(counts)


def test_forms_lead_to_a_root(spark):
    rows = [("abcdefgh", 1000), ("abcdefg", 100), ("abcdef", 9), ("bcdefgh", 101), ("zzz", 1)]
    words = spark.createDataFrame(rows, "word string, n long")
    roots = {r.word: (r.form, r.root, r.form_n) for r in spelling.group_variants(words).collect()}
    assert roots["abcdef"] == ("abcdefg", "abcdefgh", 100) and roots["zzz"] == (None, "zzz", None)
    assert roots["bcdefgh"] == (None, "bcdefgh", None)
    assert spelling.group_variants(words.limit(0)).count() == 0


def count_phrases(texts, langs):
    counts = {}
    for i, text in enumerate(texts):
        own = counts.setdefault(langs[i % len(langs)] or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            own[""] += len(words)
            own.update(" ".join(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    return {(lang, phrase): n for lang, own in counts.items() for phrase, n in own.items() if n >= 30 or not phrase}


def weakest_cuts(counts):
    out = {}
    for (lang, phrase), a in counts.items():
        words = phrase.split(" ")
        longer = [n for (other, p), n in counts.items() if other == lang and len(p) > len(phrase) and f" {phrase} " in f" {p} "]
        if len(words) > 1 and not any(100 * n >= 80 * a for n in longer):
            parts = [(counts[lang, " ".join(words[:k])], counts[lang, " ".join(words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((2000000 * a // sum(p), k, p) for k, p in enumerate(parts))
            out[lang, phrase] = (a, left, right, counts[lang, ""], score)
    return out


@pytest.mark.parametrize("sampled", [phrases.SAMPLED, 100_000])
def test_phrases_match_a_full_count(spark, monkeypatch, sampled):
    """A sample of nearly nothing proposes no phrases; then all come from the border."""
    monkeypatch.setattr(phrases, "SAMPLED", sampled)
    words, gaps, langs = ["Ab", "c", "dé", "e\xa0f", "g", "h", "i", "j"], [" ", " ", " ", "  ", "\t", ", ", "\n", ". "], ["en", "es", None]
    texts = ["".join(_random.choice(words) + _random.choice(gaps) for _ in range(_random.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "x " * 3000, " "]
    expected = count_phrases(texts, langs)
    found = phrases.frequent_phrases(documents(spark, texts, langs))
    rows = found.collect()
    assert {(r.lang, r.phrase): r.n for r in rows} == expected and len(rows) == len(expected)
    scored = {(r.lang, r.phrase): (r.a, r.l, r.r, r.n, r.score) for r in phrases.collocations(found).collect()}
    assert scored == weakest_cuts(expected) and len(scored) > 20


def test_phrases_of_no_texts_and_huge_counts(spark):
    assert phrases.frequent_phrases(documents(spark, ["a"]).limit(0)).count() == 0
    big = 10**16
    found = spark.createDataFrame([("en", 0, "", 5 * big), ("en", 1, "a", big), ("en", 1, "b", big + 7), ("en", 2, "a b", big - 1)], "lang string, words int, phrase string, n long")
    assert phrases.collocations(found).first().score == 2000000 * (big - 1) // (2 * big + 7)


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "word_bpe_49k.json")
    return word_bpe.read_vocabulary(path), pytest.importorskip("tokenizers").Tokenizer.from_file(path)


@pytest.mark.parametrize("size", [word_bpe.LEXICON_WORDS, 5])
def test_word_bpe_gives_the_library_ids(spark, vocabulary, size):
    words, library = vocabulary
    pieces = ["'", "s", "'ll", " ", "\n", "é", "é", "12", "!", "日本", "😀", "the", "THE", "aaaa", "Σ", "İ", "\x1c", "​", "<|startoftext|>", "<|endoftext|>", "½", "\x00", "tion"]
    texts = [None, "", " ", "a" * 3000, "".join(_random.choice("abcdefgh") for _ in range(9000))]
    texts += ["".join(_random.choice(pieces) for _ in range(_random.randint(0, 25))) for _ in range(3000)]
    docs = documents(spark, texts)
    encoded = word_bpe.encode(docs, word_bpe.fit(docs, words, size=size), decoded=True)
    rows = {r.doc_id: r for r in word_bpe.decode(encoded, words, to="again").collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].tokens, "<u4").tolist() == ids and rows[i].n_tokens == len(ids), text
        assert rows[i].decoded == rows[i].again == library.decode(ids, skip_special_tokens=False)


def test_transducer_shares_endings_and_finds_each_word():
    words = sorted({"".join(_random.choice("abc") for _ in range(_random.randint(1, 7))).encode() for _ in range(900)})
    lexicon = word_bpe.compile_transducer(words)
    asked = [*words, b"", b"d", b"abcabcabc"]
    sizes = np.array([len(w) for w in asked])
    places = word_bpe.look_up(lexicon, np.frombuffer(b"".join(asked), np.uint8), np.cumsum(sizes) - sizes, sizes)
    assert places.tolist() == [*range(len(words)), -1, -1, -1]
    assert len(lexicon["final"]) < len({w[:i] for w in words for i in range(len(w))}) / 2


def test_word_bpe_of_no_texts(spark, vocabulary):
    nothing = documents(spark, ["a"]).limit(0)
    assert word_bpe.encode(nothing, word_bpe.fit(nothing, vocabulary[0])).count() == 0
