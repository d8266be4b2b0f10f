"""The training-data queries against plain Python on the small sample."""

import hashlib
import os
import re
import struct
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from saldo.llm import queries, repeated_bytes

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    return {r.doc_id: r.text or "" for r in queries.table(spark, small_dir, "documents").collect()}


def digest(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_token_digests_are_those_of_the_libraries(spark, small_dir, texts):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    rows = queries.word_bpe_round_trip(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for doc, *rest in rows:
        ids = library.encode(texts[doc], add_special_tokens=False).ids
        assert rest == [len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(library.decode(ids, skip_special_tokens=False))]
    words = queries.vocabulary()
    ranks = {words.data[a:b].tobytes(): i for i, (a, b) in enumerate(zip(words.starts, words.ends, strict=True))}
    library = pytest.importorskip("tiktoken").Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for doc, *rest in queries.bpe_round_trip(spark, small_dir).collect():
        ids = library.encode_ordinary(texts[doc])
        assert rest == [len(ids), digest(",".join(map(str, ids))), digest(texts[doc])]


def test_spelling_words_are_counted_with_their_lost_letters(spark, small_dir, texts):
    counts = Counter()
    for doc, text in texts.items():
        for word in re.findall("[A-Za-zÀ-ÿ]+", text):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), word)
            damage = crc32(f"{doc}:{word}".encode())
            at = damage % len(word)
            counts[word if damage % 31 else word[:at] + word[at + 1 :]] += 1
    rows = queries.spelling_variants(spark, small_dir).collect()
    assert {r.word: r.n for r in rows} == {w: n for w, n in counts.items() if len(w) >= 7 and n > 1}
    forms = {r.word: r.form for r in rows}
    for r in rows:
        assert r.form is None or counts[r.form] == r.form_n >= 10 * r.n
        assert forms[r.root] is None and (r.form or r.root == r.word)


def test_phrases_are_ranked_in_each_language(spark, small_dir):
    rows = sorted(queries.phrase_collocations(spark, small_dir).collect())
    assert rows and all(len(r.phrase.split(" ")) in (2, 3, 4) and r.a >= 30 for r in rows)
    for a, b in zip(rows, rows[1:]):
        if a.lang == b.lang:
            assert b.rank == a.rank + 1 and (-a.score, -a.a, a.phrase) < (-b.score, -b.a, b.phrase)


def test_repeated_passages_equal_a_count_of_all_strings(spark, small_dir, texts):
    size = repeated_bytes.LENGTH
    data = {doc: text.encode() for doc, text in texts.items()}
    strings = Counter(hash(b[i : i + size]) for b in data.values() for i in range(len(b) - size + 1))
    expected = {}
    for doc, b in data.items():
        gone = bytearray(len(b))
        for i in range(len(b) - size + 1):
            if strings[hash(b[i : i + size])] > 1:
                gone[i : i + size] = b"\x01" * size
        kept = bytes(x for x, out in zip(b, gone, strict=True) if not out)
        spans = len([run for run in bytes(gone).split(b"\x00") if run])
        expected[doc] = (len(b), sum(gone), spans, digest(kept))
    found = queries.repeated_passages(spark, small_dir).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found} == expected


def test_nearest_vectors_are_those_of_all_pairs(spark, small_dir):
    rows = {r.vec_id: np.array(r.embedding, float) for r in queries.table(spark, small_dir, "embeddings").collect()}
    ids = np.array(sorted(rows))
    scores = np.stack([rows[i] for i in ids])
    scores = scores @ scores.T
    found = queries.nearest_vectors(spark, small_dir).collect()
    by_query = {q: {r.vec_id: r.score for r in found if r.query_id == q} for q in ids[ids % 20 == 0].tolist()}
    hits = 0
    for at in np.flatnonzero(ids % 20 == 0):
        order = [i for i in np.lexsort((ids, -scores[at])) if i != at][:20]
        got = by_query[int(ids[at])]
        hits += len(got.keys() & set(ids[order].tolist())) / len(order)
        assert all(abs(score - rows[int(ids[at])] @ rows[i]) < 1e-9 for i, score in got.items())
    assert hits / len(by_query) >= 0.9
