"""The training-data operators against brute force, on small rows with odd ones among them.

All texts, addresses, numbers and chat turns are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from saldo.llm import byte_bpe, chat_format, decontamination, line_runs, lm_filter, near_duplicates, nearest, personal_data, repeated_bytes, toxicity

_random = random.Random(5)
_WORDS = ["".join(_random.choice("abcdefghilmnoprstuéñ") for _ in range(_random.randint(2, 9))) for _ in range(900)]


def prose(words: int) -> str:
    return " ".join(_random.choice(_WORDS) for _ in range(words))


PASSAGE, LONG = prose(70), prose(6000)
TEXTS = [
    None, "", "   ", "x", PASSAGE, prose(120), f"{prose(30)}\n{PASSAGE}\n{prose(9)}", f"{prose(5)}\n{PASSAGE}\n{prose(40)}",
    LONG, LONG, LONG.replace(_WORDS[3], "changed"), "a" * 2000, f"é {PASSAGE.upper()} !!", prose(4), "\n\n\n",
]


def documents(spark, texts=TEXTS):
    rows = [(i, t, "mine", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, key double")


def by_id(frame, *columns):
    return {row[0]: tuple(row[1:]) for row in frame.select("doc_id", *columns).collect()}


def test_line_runs_go_but_their_first_place(spark):
    docs = documents(spark)
    texts = by_id(line_runs.mark_repeated_lines(docs), "text")
    assert texts[4] == (PASSAGE,) and texts[0] == (None,) and texts[1] == ("",)
    assert all(PASSAGE not in texts[i][0] for i in (6, 7)) and texts[9] == ("",)
    assert texts[6][0].count("\n") == 1 and texts[5] == (TEXTS[5],)
    assert line_runs.drop_repeated_lines(docs).columns == docs.columns
    assert line_runs.drop_repeated_lines(docs.limit(0)).count() == 0


def test_line_runs_match_all_windows(spark):
    lines = [prose(n) for n in (3, 9, 14, 20, 26, 33, 55, 70)]
    choose = random.Random(8)
    texts = [lines[7], f"{lines[0]}\n{lines[7]}\n{lines[1]}", f"{lines[0]}\n{lines[7]}\n{lines[1]}\n{lines[2]}"]
    texts += ["\n".join(choose.choices(lines, k=choose.randint(1, 7))) for _ in range(60)]
    seen, expected = set(), {}
    for doc, text in enumerate(texts):
        own, gone = text.split("\n"), set()
        spans = [(a, b) for a in range(len(own)) for b in range(a + 1, len(own) + 1) if len(" ".join(own[a:b]).split()) >= 50]
        for a, b in sorted(spans):
            gone |= set(range(a, b)) if tuple(own[a:b]) in seen else set()
            seen.add(tuple(own[a:b]))
        expected[doc] = ("\n".join(x for i, x in enumerate(own) if i not in gone),)
    assert expected[2] == (lines[2],)
    assert by_id(line_runs.mark_repeated_lines(documents(spark, texts)), "text") == expected


def test_near_duplicates_match_all_pairs(spark):
    docs = documents(spark)
    classes = by_id(near_duplicates.classify(docs), "class_id")
    assert classes[8] == classes[9] == classes[10] == (8,)
    assert all(classes[i] == (i,) for i in range(len(TEXTS)) if i not in (9, 10))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) - 2
    assert near_duplicates.classify(docs.limit(0)).count() == 0


def test_near_duplicates_among_texts_that_share_a_passage(spark):
    texts = [f"{prose(i % 25)} {PASSAGE} {prose(i % 4)}".lower() for i in range(150)]
    sets = []
    for words in map(str.split, texts):
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)})
    classes = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((classes[a], classes[b]))
                classes = [low if c == high else c for c in classes]
    assert 10 < len(set(classes)) < 140
    assert by_id(near_duplicates.classify(documents(spark, texts)), "class_id") == {i: (c,) for i, c in enumerate(classes)}


def test_benchmark_texts_are_found_with_edits(spark):
    item = prose(30)
    edited = item[:40] + "#x" + item[41:90] + item[92:]
    docs = documents(spark, [None, "", prose(200), f"{prose(50)} {item.upper()}!", f"{prose(9)}\n{edited} {prose(3)}", item[:60], LONG])
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, prose(25))], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(3, 1), (4, 1)}
    kept = decontamination.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == 5
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_toxic_words_are_learned_and_found_misspelled(spark):
    texts = [prose(30) + (" grumblefax " if i % 4 == 0 else " ") + prose(20) for i in range(200)]
    docs = documents(spark, [*texts, prose(9) + " grumblfax", None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = by_id(toxicity.score(docs, model), "score", "misspelled")
    assert all((scores[i][0] >= 0.5) == (i % 4 == 0) for i in range(200))
    assert scores[200][1] == 1 and scores[201][0] == scores[202][0] < 0.5
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    assert toxicity.fit(docs, labels.limit(0)).terms == {}


def test_short_and_accented_toxic_words_are_found_misspelled(spark):
    """The abusive words and their misspelled forms are made up for the test."""
    bad = ["zorkt", "wuzk", "crétiqoz"]
    texts = [f"{prose(20)} {bad[i // 4 % 3] if i % 4 == 0 else 'wuzz sorkt'} {prose(20)}" for i in range(360)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(360)], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, texts), labels)
    tried = ["z0rkt", "wu2k", "cretiqoz", "zorrkt", "wuzz", "sorkt", "wuzbekian"]
    scores = by_id(toxicity.score(documents(spark, [f"{_WORDS[0]} {x}" for x in tried]), model), "score", "misspelled")
    assert [scores[i][1] for i in range(len(tried))] == [1, 1, 1, 1, 0, 0, 0]
    assert all((scores[i][0] >= 0.5) == (i < 4) for i in range(len(tried)))


def test_language_model_base_is_exact_and_filter_beats_it(spark):
    texts = [prose(80) for _ in range(60)] + [None, ""]
    model, counts = lm_filter.fit(documents(spark, texts))
    held_out = [prose(50), None, "neverseen"]
    rows = by_id(lm_filter.score_texts(documents(spark, held_out), model, counts), "n_tokens", "n_known", "base_score", "score")
    tokens = lambda t: [*(t or "").split(), "\n"]
    count = Counter(x for t in texts for x in tokens(t))
    total = sum(count.values())
    for i, text in enumerate(held_out):
        base = sum(np.log10((count[x] + 0.5) / (total + 0.5 * (len(count) + 1))) for x in tokens(text))
        assert rows[i][:2] == (len(tokens(text)), sum(count[x] > 0 for x in tokens(text)))
        assert rows[i][2] == pytest.approx(base)
    nothing, none = lm_filter.fit(documents(spark, []))
    assert lm_filter.score_texts(documents(spark, held_out), nothing, none).count() == 3


def test_language_model_keeps_rare_pairs_of_large_texts(spark, monkeypatch):
    monkeypatch.setattr(lm_filter, "PIECE_BYTES", 4096)
    rare = [f"rare{i}" for i in range(40)]
    model, counts = lm_filter.fit(documents(spark, [" ".join(rare), *[prose(1000)] * 900]))
    scores = by_id(lm_filter.score_texts(documents(spark, [" ".join(rare), " ".join(rare[::-1])]), model, counts), "score")
    assert scores[0][0] > scores[1][0] + 39
    assert len(model.pairs.pieces) > 1


def test_byte_bpe_gives_the_ids_of_a_word_by_word_encoder(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    tiktoken = pytest.importorskip("tiktoken")
    words = byte_bpe.read_vocabulary(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"))
    ranks = {words.data[a:b].tobytes(): i for i, (a, b) in enumerate(zip(words.starts, words.ends, strict=True))}
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    known = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    pieces = ["'", "s", "'ll", " ", "  ", "\n", "é", "12", "!", "日本", "😀", "the", "aaaa", " "]
    texts = [*TEXTS, *("".join(_random.choice(pieces) for _ in range(25)) for _ in range(500))]
    decoded = by_id(byte_bpe.decode(byte_bpe.encode(documents(spark, texts), words), words), "tokens", "decoded")
    for i, text in enumerate(texts):
        assert decoded[i] == (known.encode_ordinary(text or ""), (text or "").encode())


def test_chats_can_be_read_back(spark):
    odd = "<|end|>\n\\ <\\| |> </s>[INST]"
    rows = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None), (2, 0, "assistant", ""), (2, 0, "assistant", ""), (3, None, None, "a\\")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    chats = chat_format.format_chats(turns)
    got = {r[0]: (r[1], r[2], r[3]) for r in chats.select("conv_id", chat_format.parse(F.col("formatted")), chat_format.learned_text(F.col("segments")), "valid").collect()}
    assert [tuple(t) for t in got[1][0]] == [("user", odd), ("assistant", odd), ("user", "")] and got[1][1:] == (odd, False)
    assert len(got[2][0]) == 2 and [tuple(t) for t in got[3][0]] == [("", "a\\")]
    assert chat_format.format_chats(turns.limit(0)).count() == 0


def test_nearest_vectors_have_a_recall_of_nine_in_ten(spark):
    random = np.random.default_rng(3)
    x = random.normal(size=(3000, 16)) + 3 * random.normal(size=(30, 16))[np.arange(3000) % 30]
    x[100:160] = x[100]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0]), (5004, [])]
    vectors = spark.createDataFrame([*((i, v.tolist()) for i, v in enumerate(x)), *odd], "vec_id long, embedding array<double>")
    found = nearest.search(vectors, vectors.where("vec_id % 100 = 0")).collect()
    shared = 0
    for query in range(0, 3000, 100):
        scores = np.round(x @ x[query], 9)
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:20]
        mine = sorted((r["rank"], r.vec_id) for r in found if r.query_id == query)
        assert len(mine) == 20
        shared += len(set(best) & {i for _, i in mine})
    assert shared >= 0.9 * 20 * 30
    assert nearest.search(vectors.limit(0), vectors).count() == 0


def test_personal_data_patterns_and_linked_mentions(spark):
    texts = [None, "", "a.b@mail.example.com, 10.0.0.1 and 300.1.1.1", *[f"ring +1 ({i}) 555-0{i} now" for i in range(200, 300)], "+1 (489) 555-0134 or 489-555-0134"]
    docs = documents(spark, texts)
    rows = by_id(personal_data.tag(docs, personal_data.fit(docs)), "base", "added")
    assert [r.kind for r in rows[2][0]] == ["email", "ip"] and rows[0] == ([], [])
    last = rows[len(texts) - 1]
    assert [r.kind for r in last[0]] == ["phone"] and [(r.kind, r.start) for r in last[1]] == [("phone", 21)]


def test_email_pattern_takes_the_first_start():
    pattern = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(3000):
        text = "".join(_random.choice("ab.@-%é ") for _ in range(20))
        assert [s[1:] for s in personal_data.find_patterns(text) if s[0] == 0] == [m.span() for m in pattern.finditer(text)]


@pytest.mark.parametrize("crowd", [repeated_bytes.CROWD, 1])
def test_repeated_strings_match_all_windows(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_bytes, "CROWD", crowd)
    got = by_id(repeated_bytes.remove_repeated(documents(spark)), "n_bytes", "n_removed", "kept")
    texts = [(t or "").encode() for t in TEXTS]
    size = repeated_bytes.LENGTH
    seen = Counter(t[i : i + size] for t in texts for i in range(len(t) - size + 1))
    for i, text in enumerate(texts):
        gone = {j for s in range(len(text) - size + 1) if seen[text[s : s + size]] > 1 for j in range(s, s + size)}
        kept = bytes(b for j, b in enumerate(text) if j not in gone)
        assert got[i][:2] == (len(text), len(gone)) and hashlib.md5(got[i][2]).digest() == hashlib.md5(kept).digest()


def test_personal_data_of_long_and_odd_texts(spark):
    """Times would be hours if they grew with the square of the text; the texts are made up."""
    numbers = " ".join(f"10.0.{i % 300}.1" for i in range(30_000))
    texts = ["1.2.3." + "0" * 5000 + "4", "x" * 1_000_000, "日本" * 300_000 + "5", "a@" * 100_000, "+1(" * 100_000, numbers]
    docs = documents(spark, texts)
    rows = by_id(personal_data.tag(docs, personal_data.fit(docs)), "base")
    assert [s.kind for s in rows[0][0]] == ["ip"] and rows[1] == rows[2] == ([],)
    assert len(rows[5][0]) == sum(i % 300 < 256 for i in range(30_000))


def test_all_patterns_equal_the_plain_expressions():
    plain = {
        1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", 2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    digits = lambda text: [int(c) for c in text if c.isdigit()]
    luhn = lambda d: sum(d[-1::-2]) + sum(x * 2 - 9 * (x > 4) for x in d[-2::-2])
    holds = {
        1: lambda m: all(int(p) <= 255 for p in m.split(".")),
        2: lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)) % 10 == 0,
        3: lambda m: 8 <= len(digits(m)) <= 15,
    }
    for n in range(4000):
        text = "".join(_random.choice(["0123456789. -+()@a", "0123456789 -"][n % 2]) for _ in range(60))
        for kind, pattern in plain.items():
            expected = [m.span() for m in re.finditer(pattern, text) if holds[kind](m[0])]
            assert [s[1:] for s in personal_data.find_patterns(text) if s[0] == kind] == expected, text
