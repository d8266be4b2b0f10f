"""BPE with word ends, by a lexicon of frequent words and exact merges for all others.

The vocabulary file is one of the ``tokenizers`` library whose texts are normalised (NFC,
lower case), split into contractions, runs of letters, single digits and runs of other signs,
and merged byte by byte with ``</w>`` at each word's end.  White space is dropped.

:func:`fit` counts the words of all texts and compiles the most frequent ones, with their ids,
into a minimal acyclic transducer: words share beginnings and endings, and the numbers on a
word's path add up to the place of its ids.  The transducer is one file, which Spark hands to
each executor once and which its workers map into memory together.  Words that it doesn't hold
are merged exactly, so the ids never depend on what the lexicon has.

Null texts are empty, and empty texts have no tokens.  The file's special tokens are recognised
inside texts.  Decoding gives the tokens' own strings with a space between, as a vocabulary
file without a decoder asks for.
"""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.llm import arrays

#: The lexicon holds at most so many words, the most frequent ones.
LEXICON_WORDS = 100_000
#: Longer words are merged each time; this bounds the lexicon's size.
LEXICON_WORD_BYTES = 64
#: Texts are handled in slices of about this many bytes.
SLICE_BYTES = 4 << 20
WORD_END = "</w>"
_NONE = np.int64(1) << 40
_BLANK, _LETTER, _DIGIT, _SIGN = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Stand for the special tokens while a text is split; no valid text holds a lone surrogate.
_FIRST_STAND_IN = 0xD800
_kinds: list[np.ndarray] = []
_mapped: dict[str, dict[str, np.ndarray]] = {}


@dataclass
class Vocabulary:
    """Token strings end to end, each with a space behind it, and what merges into what."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray  #: the space counts
    inner: np.ndarray  #: token of each byte inside a word, -1 without one
    last: np.ndarray  #: token of each byte at a word's end
    pairs: np.ndarray  #: left << 32 | right, sorted
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself if
    it is printable Latin-1, else the next one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_vocabulary(path: str) -> Vocabulary:
    """Reads a ``.json`` file of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    ids, special = whole["model"]["vocab"], {t["content"]: t["id"] for t in whole["added_tokens"]}
    strings = [b" "] * (max([*ids.values(), *special.values()]) + 1)
    for token, i in (ids | special).items():
        strings[i] = token.encode() + b" "
    pairs = {}
    for rank, pair in enumerate(whole["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        pairs.setdefault(ids[left] << 32 | ids[right], (rank, ids[left + right]))
    keys = np.array(sorted(pairs), np.int64)
    made = np.array([pairs[k] for k in keys.tolist()], np.int64).reshape(-1, 2)
    sizes = np.array([len(s) for s in strings])
    inner, last = (np.array([ids.get(c + end, -1) for c in byte_characters()], np.int64) for end in ("", WORD_END))
    return Vocabulary(np.frombuffer(b"".join(strings), np.uint8), np.cumsum(sizes) - sizes, sizes, inner, last, keys, made[:, 0], made[:, 1], special)


def _normal(text: str | None, special: dict[str, int]) -> str:
    text = text or ""
    for i, token in enumerate(special):
        if token in text:
            text = text.replace(token, chr(_FIRST_STAND_IN + i))
    # Each character's own lower case; lower() alone would end words in another sigma.
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def split_words(texts: list[str | None], special: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The normalised texts' bytes, where each word starts and ends, and how many words each
    text has."""
    if not _kinds:
        first = {"L": _LETTER, "N": _DIGIT}
        table = np.array([first.get(unicodedata.category(chr(i))[0], _SIGN) for i in range(0x110000)], np.uint8)
        table[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _BLANK
        table[_FIRST_STAND_IN:0xE000] = _DIGIT  # each one is a word
        _kinds.append(table)
    normal = [_normal(t, special) for t in texts]
    joined = "\n".join([*normal, ""])
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _kinds[0][points]
    start = np.ones(len(points), bool)
    start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
    at = np.flatnonzero(start & (points == ord("'")))
    padded = np.append(points, [0, 0, 0])
    for suffix in _CONTRACTIONS:
        found = at[np.all([padded[at + i] == ord(c) for i, c in enumerate(suffix, 1)], axis=0)]
        start[found + 1] = False
        start[found + 1 + len(suffix)] = True  # texts end in a line break, so there is a next character
    data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
    lead = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    begins = np.flatnonzero(start)
    ends = np.append(begins[1:], len(points))
    word = kind[begins] != _BLANK
    begins, ends = begins[word], ends[word]
    breaks = np.cumsum([0, *(len(t) + 1 for t in normal)])
    return data, lead[begins], lead[ends], np.diff(np.searchsorted(begins, breaks))


def merge_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, words: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of the given words, merged one rank at a time in all words together, and how
    many each word has."""
    n = len(starts)
    word = np.repeat(np.arange(n), sizes)
    letters = arrays.gather(data, starts, sizes)
    token = words.inner[letters]
    ends = np.cumsum(sizes) - 1
    token[ends] = words.last[letters[ends]]
    word, token = word[token >= 0], token[token >= 0]

    def pair(at: np.ndarray) -> np.ndarray:
        """The place of the merge of each token with the next one, as far as there is one."""
        following = np.minimum(at + 1, len(token) - 1)
        key = token[at] << 32 | token[following]
        place = np.minimum(np.searchsorted(words.pairs, key), len(words.pairs) - 1)
        return np.where((at < len(token) - 1) & (words.pairs[place] == key) & (word[at] == word[following]), place, -1)

    place = pair(np.arange(len(token)))
    rank = np.where(place >= 0, words.ranks[place], _NONE)
    done_words, done_tokens = [], []
    while len(token):
        first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        length = np.diff(np.append(first, len(token)))
        least = np.repeat(np.minimum.reduceat(rank, first), length)
        if (whole := least == _NONE).any():
            done_words.append(word[whole]), done_tokens.append(token[whole])
            word, token, rank, place, least = (x[~whole] for x in (word, token, rank, place, least))
        at = np.flatnonzero(rank == least)
        if not len(at):
            break
        # Of pairs that overlap, as in a run of one letter, the first, third, ... merge.
        opens = np.append(True, at[1:] != at[:-1] + 1)
        run = np.flatnonzero(opens)[np.cumsum(opens) - 1]
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        token[at] = words.merged[place[at]]
        stay = np.ones(len(token), bool)
        stay[at + 1] = False
        moved = at - np.arange(len(at))
        word, token, rank, place = word[stay], token[stay], rank[stay], place[stay]
        near = np.unique(np.concatenate([moved, moved[moved > 0] - 1]))
        place[near] = new = pair(near)
        rank[near] = np.where(new >= 0, words.ranks[new], _NONE)
    if not done_words:
        return np.zeros(0, np.int64), np.zeros(n, np.int64)
    word, token = np.concatenate(done_words), np.concatenate(done_tokens)
    return token[np.argsort(word, kind="stable")], np.bincount(word, minlength=n)


def compile_transducer(words: list[bytes]) -> dict[str, np.ndarray]:
    """The minimal acyclic automaton of some words in sorted order, each once.  ``keys`` are
    state << 8 | byte, sorted; ``to`` is the state that each leads to, and the ``steps`` on a
    word's path, and one for each word that ends before, add up to the word's place."""
    known: dict[tuple, int] = {}
    final, counts, edges = [], [], []

    def settle(node: list) -> int:
        """The state that equals the node, which gets no more edges; a new one if none does."""
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(final)
            final.append(node[0])
            counts.append(node[0] + sum(counts[to] for _, to in node[1]))
            edges.append(node[1])
        return known[key]

    path, previous = [[False, []]], b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            node = path.pop()
            path[-1][1].append((previous[len(path) - 1], settle(node)))

    for word in words:
        shared = len(os.path.commonprefix([previous, word]))
        close(shared)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        previous = word
    close(0)
    root = settle(path[0])
    rows = []
    for state, own in enumerate(edges):
        step = int(final[state])
        for byte, to in own:
            rows.append((state << 8 | byte, to, step))
            step += counts[to]
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    return {"keys": table[:, 0], "to": table[:, 1], "steps": table[:, 2], "final": np.array(final, bool), "root": np.array([root])}


def look_up(lexicon: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The place of each of the given words in the transducer, -1 for words that it lacks."""
    keys, to, steps = lexicon["keys"], lexicon["to"], lexicon["steps"]
    place = np.full(len(starts), -1, np.int64)
    at = np.arange(len(starts)) if len(keys) else np.zeros(0, np.int64)
    state, total, depth = np.full(len(at), lexicon["root"][0]), np.zeros(len(at), np.int64), 0
    while len(at):
        ended = sizes[at] == depth
        found = ended & lexicon["final"][state]
        place[at[found]] = total[found]
        at, state, total = at[~ended], state[~ended], total[~ended]
        key = state << 8 | data[starts[at] + depth]
        edge = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        alive = keys[edge] == key
        at, edge, total = at[alive], edge[alive], total[alive]
        state, total, depth = to[edge], total + steps[edge], depth + 1
    return place


def _slices(batches: Iterator[pa.RecordBatch], special: dict[str, int]):
    """Slices of rows with their words, and the distinct ones among these."""
    for batch, _, _ in arrays.text_slices(batches, "text", SLICE_BYTES):
        data, starts, ends, per_text = split_words(batch.column("text").to_pylist(), special)
        _, first, which, times = np.unique(arrays.span_hashes(data, starts, ends), return_index=True, return_inverse=True, return_counts=True)
        yield batch, data, starts[first], (ends - starts)[first], which, times, per_text


@dataclass
class Lexicon:
    """A vocabulary and the name of the transducer's file on the executors."""

    words: Vocabulary
    file: str

    def mapped(self) -> dict[str, np.ndarray]:
        """The transducer's arrays, mapped into memory; the workers of a machine share them."""
        if self.file not in _mapped:
            whole = np.load(SparkFiles.get(self.file), mmap_mode="r")
            head, at = whole[:7], 7
            parts = {}
            for name, size in zip(("keys", "to", "steps", "final", "root", "begins", "ids"), head.tolist(), strict=True):
                parts[name] = whole[at : at + size]
                at += size
            parts["final"] = np.asarray(parts["final"], bool)
            _mapped[self.file] = parts
        return _mapped[self.file]


def fit(docs: DataFrame, words: Vocabulary, text_column: str = "text", size: int = LEXICON_WORDS) -> Lexicon:
    """Counts the words of all texts and compiles the ``size`` most frequent ones."""
    spark, special = docs.sparkSession, words.special

    def count(batches):
        for _, data, starts, sizes, _, times, _ in _slices(batches, special):
            short = sizes <= LEXICON_WORD_BYTES
            ends = np.append(0, np.cumsum(sizes[short])).astype(np.int32)
            held = pa.Array.from_buffers(pa.binary(), int(short.sum()), [None, pa.py_buffer(ends), pa.py_buffer(arrays.gather(data, starts[short], sizes[short]))])
            yield pa.RecordBatch.from_arrays([held, pa.array(times[short])], names=["word", "n"])

    counted = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(size).select("word").toArrow()  # ``size`` short words at most
    stand_ins = [chr(_FIRST_STAND_IN + i).encode("utf-8", "surrogatepass") for i in range(len(special))]
    frequent = sorted({*top.column("word").to_pylist(), *stand_ins})
    data, sizes = np.frombuffer(b"".join(frequent), np.uint8), np.array([len(w) for w in frequent], np.int64)
    tokens, counts = merge_words(data, np.cumsum(sizes) - sizes, sizes, words)
    lists = dict(zip(frequent, np.split(tokens, np.cumsum(counts)[:-1]), strict=False)) | {w: np.array([i]) for w, i in zip(stand_ins, special.values(), strict=True)}
    parts = compile_transducer(frequent)
    parts["begins"] = np.cumsum([0, *(len(lists[w]) for w in frequent)])
    parts["ids"] = np.concatenate([*(lists[w] for w in frequent), np.zeros(0, np.int64)])
    parts = {k: v.astype(np.int64) for k, v in parts.items()}
    # Spark sends the driver's file to the executors.
    name = f"lexicon-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="saldo-lexicon-"), name)
    np.save(path, np.concatenate([np.array([len(v) for v in parts.values()]), *parts.values()]))
    spark.sparkContext.addFile(path)
    return Lexicon(words, name)


def _token_strings(ids: np.ndarray, per_text: np.ndarray, words: Vocabulary) -> pa.Array:
    """Each text's token strings with a space between."""
    sizes = words.sizes[ids]
    ends = np.cumsum(per_text)
    sizes[ends[per_text > 0] - 1] -= 1
    offsets = np.append(0, np.cumsum(sizes))[np.append(0, ends)]
    return pa.Array.from_buffers(pa.large_string(), len(per_text), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(arrays.gather(words.data, words.starts[ids], sizes))])


def encode(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text", decoded: bool = False) -> DataFrame:
    """``id_column``, ``n_tokens`` and ``tokens``, the ids as little-endian unsigned 32-bit
    integers end to end, a row for each row of ``docs``; with ``decoded`` also the text that
    the ids give back, made in the same pass."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches):
        words, held = shared.value.words, shared.value.mapped()
        for batch, data, starts, sizes, which, _, per_text in _slices(batches, words.special):
            place = look_up(held, data, starts, sizes)
            known = place >= 0
            tokens, new = merge_words(data, starts[~known], sizes[~known], words)
            begins, counts = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
            begins[known] = held["begins"][place[known]]
            counts[known] = held["begins"][place[known] + 1] - begins[known]
            begins[~known], counts[~known] = len(held["ids"]) + np.cumsum(new) - new, new
            ids = arrays.gather(np.concatenate([held["ids"], tokens]), begins[which], counts[which])
            totals = np.append(0, np.cumsum(counts[which]))[np.append(0, np.cumsum(per_text))]
            packed = pa.Array.from_buffers(pa.large_binary(), batch.num_rows, [None, pa.py_buffer(4 * totals), pa.py_buffer(ids.astype("<u4"))])
            out = [batch.column("id"), pa.array(np.diff(totals)), packed.cast(pa.binary())]
            if decoded:
                out.append(_token_strings(ids, np.diff(totals), words).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(out, names=["id", "n_tokens", "tokens", "decoded"][: len(out)])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_tokens long, tokens binary" + ", decoded string" * decoded).withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, words: Vocabulary, tokens_column: str = "tokens", to: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each row's tokens in the column ``to``; null gives an empty
    text, and ids outside the vocabulary an empty string."""
    shared = encoded.sparkSession.sparkContext.broadcast(words)
    encoded = encoded.drop(to)

    def run(batches):
        words = shared.value
        for batch, data, offsets in arrays.text_slices(batches, tokens_column, SLICE_BYTES):
            ids = np.frombuffer(data.tobytes(), "<u4").astype(np.int64)
            blank = int(np.argmin(words.sizes))
            text = _token_strings(np.where(ids < len(words.sizes), ids, blank), np.diff(offsets) // 4, words)
            yield pa.RecordBatch.from_arrays([*batch.columns, text.cast(pa.string())], names=[*batch.schema.names, to])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(run, f"{schema}, `{to}` string")
