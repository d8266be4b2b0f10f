"""Finds personal data: patterns, and a skip-chain conditional random field for the rest.

Four patterns find e-mail addresses, IP addresses, payment cards and phone numbers; what
they find is always kept.  Mentions that no pattern accepts, such as a number without its
country code, are labelled by the field.  Its nodes are a text's mentions: runs of digits
with signs between them, and words with an @.  Each has a potential for its form, learned
from what the patterns say about mentions of that form.  Neighbouring mentions are linked,
and so are distant ones with the same digits or letters, which makes their labels agree.
Loopy message passing settles the labels of a text together, and a mention gets a kind if
its probability is ``SURE`` at least.

Links join each mention with the one before it that has the same key, so a text where one
number stands a thousand times has a thousand links, not a million.  Null texts are empty
and have no spans.  Places are counted in code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.workspace import materialize

KINDS = ("email", "ip", "card", "phone")
SURE = 0.9
#: The field knows forms that make up one in so many mentions at least, so their number is bounded.
KNOWN_FORMS = 200_000
ROUNDS = 8
_NOTHING = len(KINDS)

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MENTION = re.compile(r"(?<![^\s@])[^\s@]*+@[^\s@]++|@[^\s@]++|[+(]?[0-9](?:[ ().-]{0,3}[0-9])++")
_ANY = re.compile(r"[0-9@]")


def _luhn(digits: str) -> bool:
    odd, even = digits[::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _emails(text: str):
    """Matches of a local part, @ and a domain with a dot, found from each @ backwards, so
    that long texts without one take no time."""
    done, at = 0, text.find("@")
    while at >= 0:
        if domain := _DOMAIN.match(text, at):
            before = _LOCAL.match(text[done:at][::-1]).end()
            if before:
                yield at - before, domain.end()
                done = domain.end()
        done = max(done, at + 1)
        at = text.find("@", done)


def find_patterns(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) by kind, then start: what the patterns find."""
    if not _ANY.search(text):
        return []
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((3, *m.span()))
    return found


def _mentions(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, form, key) of each mention.  Its form is its digits' number and the
    signs between them; its key the last digits, or its letters."""
    out = []
    for m in _MENTION.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if "@" in m[0]:
            form, key = "@" + str(m[0].partition("@")[2].count(".")), m[0].lower()
        elif len(digits) < 7:
            continue
        else:
            groups = re.sub("[0-9]+", lambda g: str(len(g[0])), m[0].lstrip("+"))
            form, key = groups[:40], digits[-9:]
        out.append((*m.span(), form, key))
    return out


@dataclass
class Field:
    """Logarithms of potentials: by form, between neighbours, and between mentions of one key."""

    forms: dict[str, np.ndarray]
    unseen: np.ndarray
    near: np.ndarray
    same: np.ndarray

    def own(self, form: str, key: str) -> np.ndarray:
        """The potential of a form.  One that the patterns haven't met may be the end of one
        that they have: a number without its country code."""
        if form in self.forms:
            return self.forms[form]
        whole = [known for known in self.forms if known.endswith(form)] if len(key) >= 9 else []
        return np.log(0.95 * np.exp(self.forms[min(whole)]) + 0.05 / len(self.unseen)) if whole else self.unseen


def _labels(mentions: list[tuple[int, int, str, str]], spans: list[tuple[int, int, int]]) -> np.ndarray:
    """For each mention the first kind with a span that overlaps it."""
    out = np.full(len(mentions), _NOTHING)
    starts, ends = np.array([m[:2] for m in mentions], np.int64).reshape(-1, 2).T
    kinds, first, last = np.array([*spans, (_NOTHING, 0, 0)]).T
    for kind in reversed(range(_NOTHING)):
        a, b = first[kinds == kind], last[kinds == kind]  # in order, without overlaps
        if len(a):
            at = np.searchsorted(b, starts, "right")
            out[(at < len(a)) & (a[np.minimum(at, len(a) - 1)] < ends)] = kind
    return out


def _observe(batches):
    """Counts of (form, kind), and of the kinds of neighbouring mentions, in some texts."""
    counts: Counter = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            spans, before = find_patterns(text), None
            mentions = _mentions(text) if _ANY.search(text) else []
            for (_, _, form, _), kind in zip(mentions, _labels(mentions, spans).tolist(), strict=True):
                counts["form", form, kind] += 1
                if before is not None:
                    counts["near", str(before), kind] += 1
                before = kind
    rows = list(counts.items())
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[0][0] for r in rows], pa.string()), pa.array([r[0][1] for r in rows], pa.string()), pa.array([r[0][2] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int64())],
        names=["what", "name", "kind", "n"],
    )


def fit(docs: DataFrame, text_column: str = "text") -> Field:
    """Learns the potentials.  A form that the patterns never accept has that of nothing; one
    that is rare stays undecided, so that links decide."""
    texts = docs.select(F.col(text_column).cast("string").alias("text")).where("text is not null")
    counts = texts.mapInArrow(_observe, "what string, name string, kind int, n long").groupBy("what", "name", "kind").agg(F.sum("n").alias("n"))
    seen = materialize(counts, "mention-counts")
    mentions = seen.where("what = 'form'").agg(F.sum("n")).first()[0] or 0
    common = seen.groupBy("what", "name").agg(F.sum("n").alias("total")).where((F.col("what") == "near") | (F.col("total") > max(3, mentions / KNOWN_FORMS)))
    seen = seen.join(common.drop("total"), ["what", "name"], "left_semi")
    size = len(KINDS) + 1
    forms: dict[str, np.ndarray] = defaultdict(lambda: np.full(size, 0.5))
    near = np.full((size, size), 5.0)
    for what, name, kind, n in seen.collect():  # KNOWN_FORMS of each kind at most
        if what == "form":
            forms[name][kind] += n
        else:
            near[int(name), kind] += n
    near = near * near.sum() / np.outer(near.sum(1), near.sum(0))
    same = np.full((size, size), 0.005) + np.eye(size) * 0.98
    return Field({k: np.log(v / v.sum()) for k, v in forms.items()}, np.full(size, -np.log(size)), np.log(near) / 4, np.log(same))


def _label(field: Field, mentions: list[tuple[int, int, str, str]], spans: list[tuple[int, int, int]]) -> np.ndarray:
    """Each mention's probabilities of the kinds and of nothing, by loopy message passing."""
    own = np.array([field.own(form, key) for _, _, form, key in mentions])
    given = _labels(mentions, spans)
    own[given != _NOTHING] = np.where(np.arange(_NOTHING + 1) == given[given != _NOTHING, None], 0, -30)
    last: dict[str, int] = {}
    links = [(i, i + 1, 0) for i in range(len(mentions) - 1)]
    for i, mention in enumerate(mentions):
        if mention[3] in last:
            links.append((last[mention[3]], i, 1))
        last[mention[3]] = i
    if links:
        a, b, which = np.array(links).T
        tables = np.stack([field.near, field.same])[which]
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(source)), len(a))
        sent = np.zeros((len(source), _NOTHING + 1))
        for _ in range(ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, sent)
            out = np.logaddexp.reduce((belief[source] - sent[back])[:, :, None] + tables, axis=1)
            sent = (sent + out - np.logaddexp.reduce(out, axis=1, keepdims=True)) / 2
        own = own.copy()
        np.add.at(own, target, sent)
    return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))


def find(text: str, field: Field) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """What the patterns find, and what the field adds, as (kind, start, end)."""
    spans = find_patterns(text)
    mentions = _mentions(text) if _ANY.search(text) else []
    if not mentions:
        return spans, []
    p = _label(field, mentions, spans)
    kinds = p.argmax(1)
    new = np.flatnonzero((kinds != _NOTHING) & (p.max(1) >= SURE) & (_labels(mentions, spans) == _NOTHING))
    return spans, [(int(kinds[i]), *mentions[i][:2]) for i in new]


def tag(docs: DataFrame, field: Field, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, ``base`` (spans of the patterns) and ``added`` (of the field), arrays of
    (kind, start, end) by kind, then place; a row for each row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(field)
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        field = shared.value
        rows = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]
        for batch in batches:
            found = [find(text, field) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([rows(f[0]) for f in found], span), pa.array([rows(f[1]) for f in found], span)], names=["id", "base", "added"])

    spans = "array<struct<kind: string, start: int, end: int>>"
    return docs.mapInArrow(run, f"id {kind}, base {spans}, added {spans}").withColumnRenamed("id", id_column)
