"""Toxicity scores from a lexicon matched with Levenshtein automata.

The lexicon is learned: words, and beginnings of words, that labelled toxic texts hold far
more often than others.  It forms a trie.  Levenshtein automata of all the words in a
slice of texts walk down the trie together, and a word leaves as soon as it can't come
within its term's allowance of edits, so misspelled terms are found without comparing each
word with each term.  Edits are counted in characters.  A word that clean labelled texts
hold is itself, not a misspelled term.

Each find is scored by its context window: a term inside quotation marks or after a word of
reporting counts as quoted, not as abuse.  A text's score is a logistic function of its
exact and misspelled finds, abusive and quoted.  Its weights are fitted to labelled texts
and stay near sensible priors where those have no such case.

Words are runs of letters and digits in lower case.  Null and empty texts have no finds;
their score is that of a text without finds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saldo.llm import arrays
from saldo.workspace import materialize

#: The lexicon and the weights are learned from about so many labelled texts at most,
#: chosen by a hash of their ids.
MAX_LABELLED = 30_000
#: A term is in one toxic text out of so many at least, so the lexicon has a greatest size.
MIN_SHARE = 1 / 300
#: One lexicon in so many has a term by chance.
MISTAKEN = 20
#: Terms of at least so many characters may have one edit; shorter ones none.
EDITED_FROM = 4
#: Beginnings of fewer characters have their edit only as whole words: with any ending,
#: they would be found in a large part of all words.
LOOSE_END_FROM = 6
#: Characters before a find, and after it, in which quotation is looked for.
WINDOW = 48
_STEM = range(4, 9)
_PRIOR = np.array([-3.0, 6.0, 6.0, 1.0, 0.5])  # no find; exact, misspelled; the same quoted
_QUOTES = b"\"'\xc2\xab\xbb\xe2\x80\x9c\x9d\x9e"
_REPORTING = (b"said", b"says", b"wrote", b"quote", b"called me", b"the word", b"dijo", b"sagte", b"schrieb", b"a dit")

_IS_WORD = np.zeros(256, bool)
_IS_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


@dataclass
class Model:
    """``terms``: text to whether it stands for all words that begin so.  ``clean_words``:
    sorted hashes of words that are one edit from a term and stand in clean texts."""

    terms: dict[str, bool]
    weights: np.ndarray
    clean_words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of UTF-8 bytes, and how many start before each byte
    (one more entry than bytes)."""
    more = np.append(data & 0xC0 == 0x80, [False] * 3)
    starts = np.flatnonzero(~more[: len(data)])
    padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint32)
    numbers, inside = padded[starts], np.ones(len(starts), bool)
    for i in range(1, 4):
        inside &= more[starts + i]
        numbers |= np.where(inside, padded[starts + i] << np.uint32(8 * i), np.uint32(0))
    return numbers, np.append(0, np.cumsum(~more[: len(data)]))


def _trie(terms: dict[str, bool]) -> dict:
    """Nested dicts by character; the key -1 has (edits allowed, whether any ending may follow)."""
    root: dict = {}
    for term, stem in terms.items():
        node = root
        for character in _characters(np.frombuffer(term.encode(), np.uint8))[0].tolist():
            node = node.setdefault(character, {})
        node[-1] = (int(len(term) >= EDITED_FROM), stem)
    return root


def match_words(letters: np.ndarray, sizes: np.ndarray, trie: dict) -> np.ndarray:
    """For each word (a row of its first characters, and its length) the fewest edits to a
    term that matches it, or 2.

    A word's automaton state after d characters of a term is the edits to reach the word's
    first d - 1, d and d + 1 characters."""
    best = np.full(len(sizes), 2, np.int8)
    width = letters.shape[1]

    def walk(node: dict, depth: int, words: np.ndarray, state: np.ndarray) -> None:
        if -1 in node:
            allowed, stem = node[-1]
            offset = sizes[words] - depth
            at_end = np.where(np.abs(offset) <= 1, np.take_along_axis(state, np.clip(offset + 1, 0, 2)[:, None], 1)[:, 0], 2)
            begins = np.where(offset >= 0, state[:, 1], 2)
            if depth < LOOSE_END_FROM:
                begins[begins > 0] = 2
            edits = np.minimum(at_end, begins) if stem else at_end
            found = edits <= allowed
            best[words[found]] = np.minimum(best[words[found]], edits[found])
        for character, child in node.items():
            if character == -1:
                continue
            new = np.full_like(state, 3)
            for i in range(3):  # the word's first depth + i characters, with one more of the term
                at = depth + i - 1
                if 0 <= at < width:
                    new[:, i] = np.where(at < sizes[words], state[:, i] + (letters[words, at] != character), 3)
                if i < 2:
                    new[:, i] = np.minimum(new[:, i], state[:, i + 1] + 1)
                if i > 0:
                    new[:, i] = np.minimum(new[:, i], np.where(at < sizes[words], new[:, i - 1] + 1, 3))
            alive = new.min(1) <= 1
            if alive.any():
                walk(child, depth + 1, words[alive], np.minimum(new[alive], 3))

    start = np.tile(np.array([3, 0, 1], np.int8), (len(sizes), 1))
    start[sizes < 1, 2] = 3
    walk(trie, 0, np.arange(len(sizes)), start)
    return best


def _find(data: np.ndarray, offsets: np.ndarray, trie: dict) -> tuple[np.ndarray, ...]:
    """Starts and ends of the texts' words, their hashes, and their edits as of :func:`match_words`."""
    starts, ends = arrays.find_tokens(data, offsets, _IS_WORD)
    hashes, first, inverse = np.unique(arrays.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    characters, before = _characters(data)
    at = before[starts[first]]
    letters = np.append(characters, np.zeros(32, np.uint32))[at[:, None] + np.arange(32)]
    return starts, ends, hashes[inverse], match_words(letters, before[ends[first]] - at, trie)[inverse]


def _features(data: np.ndarray, offsets: np.ndarray, trie: dict, clean_words: np.ndarray) -> np.ndarray:
    """For each text how many exact and misspelled finds it has, then the quoted ones."""
    starts, ends, hashes, edits = _find(data, offsets, trie)
    edits[(edits == 1) & np.isin(hashes, clean_words)] = 2
    found = np.flatnonzero(edits < 2)
    rows = np.searchsorted(offsets, starts[found], "right") - 1
    kind = edits[found].astype(int)
    for i, (row, start, end) in enumerate(zip(rows, starts[found], ends[found], strict=True)):
        before = data[max(offsets[row], start - WINDOW) : start].tobytes()
        after = data[end : min(offsets[row + 1], end + WINDOW)].tobytes()
        marked = any(q in _QUOTES for q in before[-3:].strip()[-1:]) and any(q in _QUOTES for q in after[:3].strip(b" .,!?")[:1])
        if marked or any(word in before for word in _REPORTING):
            kind[i] += 2
    return np.bincount(rows * 4 + kind, minlength=4 * (len(offsets) - 1)).reshape(-1, 4)


def _scores(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(weights[0] + np.log2(1 + features) @ weights[1:])))


def _fit(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression whose weights are drawn to the priors (Newton's method).  That of
    misspelled finds is drawn to that of exact ones, as few labelled texts have any."""
    x = np.column_stack([np.ones(len(labels)), np.log2(1 + features)])
    x[:, 1] += x[:, 2]
    prior = _PRIOR - np.array([0, 0, _PRIOR[1], 0, 0])
    weights, pull = prior.copy(), np.full(5, 1.0)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (labels - p) - pull * (weights - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        weights = weights + np.clip(step, -2, 2)
    weights[2] += weights[1]
    return weights


def _terms_of(text: Column) -> Column:
    """The text's distinct words, each with a dot after it, and their beginnings."""
    words = F.filter(F.array_distinct(F.split(F.lower(text), "[^\\p{L}\\p{N}]+")), lambda w: F.length(w).between(3, 24))
    stems = F.transform(words, lambda w: F.transform(F.filter(F.array(*map(F.lit, _STEM)), lambda n: n <= F.length(w)), lambda n: F.substring(w, F.lit(1), n)))
    return F.array_distinct(F.concat(F.transform(words, lambda w: F.concat(w, F.lit("."))), F.flatten(stems)))


def _learn_terms(texts: DataFrame) -> dict[str, bool]:
    """Words, and beginnings of words (True), that tell toxic texts from clean ones."""
    toxic, clean = texts.agg(F.count_if(F.expr("toxic = 1")), F.count_if(F.expr("toxic = 0"))).first()
    if not toxic or not clean:
        return {}
    counts = (
        texts.select("toxic", F.explode(_terms_of(F.col("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count_if(F.expr("toxic = 1")).alias("toxic"), F.count_if(F.expr("toxic = 0")).alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= 4)
    )
    counts = materialize(counts, "term-counts")
    # How unlikely a term's share of toxic texts is by chance, given how many terms are tried.
    share, n, base = F.col("toxic") / (F.col("toxic") + F.col("clean")), F.col("toxic") + F.col("clean"), toxic / (toxic + clean)
    other = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - base))).otherwise(0)
    surprise = n * (share * F.log(share / base) + other)
    counts = counts.where(
        (F.col("toxic") >= toxic * MIN_SHARE) & (share > 0.5) & (share > 2 * base) & (surprise > math.log(MISTAKEN * max(1, counts.count())))
    )
    return _shortest({term: n for term, n in counts.select("term", "toxic").collect()})  # bounded by MIN_SHARE


def _shortest(found: dict[str, int]) -> dict[str, bool]:
    """The terms without those that another one makes needless: of beginnings that are in
    nearly the same texts the longest stays, and no word that a beginning covers."""
    terms = {}
    for term, n in found.items():
        longer = (t for t in found if len(t) > len(term) and t.startswith(term) and found[t] >= 0.9 * n)
        if term.endswith(".") or not any(longer):
            terms[term.rstrip(".")] = terms.get(term.rstrip("."), False) or not term.endswith(".")
    stems = [t for t, stem in terms.items() if stem]
    return {t: stem for t, stem in terms.items() if not any(t != s and t.startswith(s) for s in stems)}


def _sketch(text: Column, seed: int) -> Column:
    """The smallest hash of the text's groups of five words."""

    def smallest(words: Column) -> Column:
        groups = F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
        return F.array_min(F.transform(groups, lambda i: F.xxhash64(F.lit(seed), F.slice(words, i, F.lit(5)))))

    # As an array's only element the words are split once, not once for each group.
    return F.element_at(F.transform(F.array(F.split(text, "\\s+")), smallest), 1)


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Learns the lexicon and the weights from the documents that have a label (``toxic``,
    0 or 1).  Without labels of both kinds the lexicon is empty."""
    labelled = labels.select(F.col(id_column).alias("id"), F.col("toxic")).where("toxic in (0, 1)")
    share = MAX_LABELLED / max(1, labelled.count())
    labelled = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")).join(labelled, "id")
    # Near copies of a text would make all its words tell.  Those that share the smallest hash
    # of all groups of five words count once; two kinds of hash find more of them.
    for seed in range(2):
        texts = texts.withColumn("sketch", _sketch(F.col("text"), seed)).dropDuplicates(["sketch", "toxic"]).drop("sketch")
    texts = materialize(texts.select("text", "toxic"), "labelled-texts")
    terms = _learn_terms(texts)
    trie = _trie(terms)

    def near_terms(batches):
        for _, data, offsets in arrays.text_slices(batches, "text"):
            _, _, hashes, edits = _find(data, offsets, trie)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(hashes[edits == 1]).view(np.int64))], names=["word"])

    lower = texts.select(F.lower("text").alias("text"), "toxic")
    near = lower.where("toxic = 0").select("text").mapInArrow(near_terms, "word long").distinct().toArrow()  # of a bounded sample
    clean_words = np.sort(near.column("word").to_numpy().view(np.uint64))

    def describe(batches):
        for batch, data, offsets in arrays.text_slices(batches, "text"):
            features = _features(data, offsets, trie, clean_words)
            yield pa.RecordBatch.from_arrays([batch.column("toxic").cast(pa.int32()), *(pa.array(features[:, i].astype(np.int32)) for i in range(4))], names=list("tabcd"))

    rows = lower.mapInArrow(describe, "t int, a int, b int, c int, d int")
    rows = rows.groupBy(*"tabcd").count().toPandas()  # few distinct rows, of a bounded sample
    each = np.repeat(rows[list("tabcd")].to_numpy(np.float64).reshape(-1, 5), rows["count"], axis=0)
    return Model(terms, _fit(each[:, 1:], each[:, 0]) if len(each) else _PRIOR, clean_words)


def score(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``score`` from 0 to 1, and how many finds of each kind led to it
    (``exact``, ``misspelled``, ``quoted``), a row for each row of ``docs``."""
    trie, weights, clean_words = _trie(model.terms), model.weights, model.clean_words
    docs = docs.select(F.col(id_column).alias("id"), F.lower(F.col(text_column).cast("string")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()

    def run(batches):
        for batch, data, offsets in arrays.text_slices(batches, "text"):
            features = _features(data, offsets, trie, clean_words)
            numbers = [features[:, 0], features[:, 1], features[:, 2:].sum(1)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_scores(features, weights)), *(pa.array(x.astype(np.int64)) for x in numbers)], names=["id", "score", "exact", "misspelled", "quoted"])

    return docs.mapInArrow(run, f"id {kind}, score double, exact long, misspelled long, quoted long").withColumnRenamed("id", id_column)


def drop_toxic(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """The documents that score below 0.5, columns as they are.  Rows are dropped by the pass
    that scores them."""
    trie, weights, clean_words = _trie(model.terms), model.weights, model.clean_words

    def run(batches):
        for batch in batches:
            lower = pc.utf8_lower(batch.column(text_column).cast(pa.large_string()))
            parts = arrays.text_slices([pa.RecordBatch.from_arrays([lower], names=["text"])], "text")
            scores = [_scores(_features(data, offsets, trie, clean_words), weights) for _, data, offsets in parts]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < 0.5))

    return docs.mapInArrow(run, docs.schema)
