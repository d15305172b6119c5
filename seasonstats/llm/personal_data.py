"""Personal data in texts: exact patterns, and a trained tagger for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
their usual form. People write them in other ways too: ``anna at example dot org``,
a phone number without its country code, a newer IP address. A linear-chain
conditional random field finds these by the shapes of words and their neighbours.
It is trained when the job starts, from a small table of labelled sentences.

The tagger reads the surroundings of words with a digit, an ``@``, ``(at)`` or the
word ``dot``; without one there is nothing to find. What it finds is kept only if it is
possible: a card number must pass its checksum, an address must be complete.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.llm.documents import read_table
from seasonstats.llm.personal_data_examples import labelled_sentences
from seasonstats.llm.tokens import slices

KINDS = ("email", "ip", "card", "phone")
#: Labelled rows used at most; they are trained on in one process.
LABELLED_ROWS = 5_000
#: Words read on either side of a word that may belong to personal data.
CONTEXT = 4
#: Words decoded in one chain. Longer stretches are cut, and the pieces overlap.
CHAIN, OVERLAP = 256, 32

SPANS = "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
# A number starts at its first digit, so a long one is read once.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+").finditer
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+").finditer
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]").finditer
_DIGIT = re.compile("[0-9]").search
_WORDS = re.compile(r"[^ \t-\r]+").finditer
_HINT = re.compile(r"[0-9@]|(?<![A-Za-z])[Dd][Oo][Tt](?![A-Za-z])|[(\[][Aa][Tt][)\]]").search


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_card(text: str) -> bool:
    """Whether the digits are as many as a card number's and pass its checksum."""
    digits = _digits(text)
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return 13 <= len(digits) <= 19 and (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or 0) < 256


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def by_pattern(text: str) -> list[Span]:
    """The spans that the patterns find, kind after kind. Matches that fail their check are passed over."""
    found = [("email", a, b) for a, b in _emails(text)]
    if _DIGIT(text):
        found += [("ip", *m.span()) for m in _IP(text) if all(map(_is_byte, m[0].split(".")))]
        found += [("card", *m.span()) for m in _CARD(text) if m.end() - m.start() < 40 and is_card(m[0])]
        found += [("phone", *m.span()) for m in _PHONE(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def features(word: str) -> list[str]:
    """What the tagger sees of a word: its shape in detail and in outline, its digits, and short words themselves."""
    word = word[:80]
    shape = re.sub(r"[^\W\d_]+", "x", re.sub("[0-9]", "9", word))
    plain = word.strip("()[]{}<>,;:.!?\"'").lower()
    return [f"shape {re.sub('9{5,}', '9+', shape)}", f"outline {re.sub('9+', '9', shape)}",
            f"digits {min(shape.count('9'), 20)}", f"word {plain}" if plain.isalpha() and len(plain) < 10 else "long"]


class Tagger:
    """A linear-chain conditional random field over labels ``O``, and first and later word of each kind."""

    def __init__(self, sentences: list[tuple[str, list[Span]]], steps: int = 250):
        n = 1 + 2 * len(KINDS)
        chains = [[(m[0], *m.span()) for m in _WORDS(text)] for text, _ in sentences]
        tags = [[self._tag(a, b, spans) for _, a, b in chain] for chain, (_, spans) in zip(chains, sentences, strict=True)]
        names = sorted({f for chain in chains for w, *_ in chain for f in features(w)})
        self.known = {f: i for i, f in enumerate(names)}
        self.rows: dict[str, int] = {}
        # Weights of a word's features for its own label, the next word's and the last word's.
        self.weights = np.zeros((3, len(names) + 1, n))
        self.moves = np.zeros((n, n))
        for kind in range(len(KINDS)):  # a later word follows a first or later one of its kind
            later = 2 * kind + 2
            self.moves[[i for i in range(n) if i not in (later - 1, later)], later] = -1e4
        self.first = np.where(np.arange(n) % 2 == 0, -1e4, 0.0)
        self.first[0] = 0
        self._train([[w for w, *_ in chain] for chain in chains if chain], [t for t in tags if t], steps)
        self._forget()

    @staticmethod
    def _tag(start: int, end: int, spans: list[Span]) -> int:
        for kind, a, b in spans:
            if start < b and a < end:
                return 2 * KINDS.index(kind) + (1 if start <= a else 2)
        return 0

    def _ids(self, word: str) -> list[int]:
        return [self.known.get(f, len(self.known)) for f in features(word)]

    def _train(self, chains: list[list[str]], tags: list[list[int]], steps: int) -> None:
        """Raise the likelihood of the labelled chains, with a small cost on large weights (Adam)."""
        if not chains:
            return
        none, n = len(self.known), len(self.moves)
        long = max(map(len, chains))
        ids = np.full((len(chains), long + 2, 4), none)
        given = np.zeros((len(chains), long), dtype=int)
        inside = np.zeros((len(chains), long), dtype=bool)
        for i, (chain, own) in enumerate(zip(chains, tags, strict=True)):
            ids[i, 1:len(chain) + 1] = [self._ids(w) for w in chain]
            given[i, :len(own)], inside[i, :len(own)] = own, True
        truth = np.eye(n)[given] * inside[..., None]
        true_moves = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])
        state = [(np.zeros_like(w), np.zeros_like(w)) for w in (self.weights, self.moves)]
        for step in range(1, steps + 1):
            scores = sum(self.weights[k][ids[:, s:s + long]].sum(2) for k, s in enumerate((1, 0, 2)))
            ahead, back = np.zeros_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0] + self.first
            for t in range(1, long):
                move = _log_sum(ahead[:, t - 1, :, None] + self.moves, 1) + scores[:, t]
                ahead[:, t] = np.where(inside[:, t, None], move, ahead[:, t - 1])
            for t in range(long - 2, -1, -1):
                move = _log_sum(self.moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where(inside[:, t + 1, None], move, 0)
            total = _log_sum(ahead[:, -1], 1)[:, None, None]
            likely = np.exp(ahead + back - total) * inside[..., None]
            pairs = np.exp(ahead[:, :-1, :, None] + self.moves + (scores + back)[:, 1:, None, :] - total[..., None]) \
                * inside[:, 1:, None, None]
            wrong = likely - truth
            slopes = np.zeros_like(self.weights)
            for k, s in enumerate((1, 0, 2)):
                for f in range(4):
                    np.add.at(slopes[k], ids[:, s:s + long, f], wrong)
            for weights, slope, (mean, square) in zip(
                    (self.weights, self.moves), (slopes, pairs.sum((0, 1)) - true_moves), state, strict=True):
                slope = slope + 0.02 * np.where(weights > -1e3, weights, 0)
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope ** 2 - square)
                weights -= 0.1 * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            self.weights[:, none] = 0

    def _forget(self) -> None:
        """Start the table of words seen anew; row 0 stands beyond a chain's ends."""
        self.rows = {"": 0}
        self.scores = np.zeros((1024, 3, len(self.moves)))

    def _row(self, word: str) -> int:
        row = self.rows.get(word)
        if row is None:
            row = self.rows[word] = len(self.rows)
            if row == len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.scores[row] = self.weights[:, self._ids(word)].sum(1)
        return row

    def decode(self, chains: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of every chain (Viterbi), many chains at a time."""
        if len(self.rows) > 200_000:
            self._forget()
        pieces = [(i, a) for i, chain in enumerate(chains)
                  for a in range(0, max(1, len(chain) - 2 * OVERLAP), CHAIN - 2 * OVERLAP)]
        pieces.sort(key=lambda p: p[1] - len(chains[p[0]]))
        rows = [np.array([0, *map(self._row, chain), 0]) for chain in chains]
        labels = [np.zeros(len(chain), dtype=np.int8) for chain in chains]
        for at in range(0, len(pieces), 2048):
            group = sorted(pieces[at:at + 2048], key=lambda p: -min(CHAIN, len(chains[p[0]]) - p[1]))
            sizes = np.array([min(CHAIN, len(chains[i]) - a) for i, a in group])
            words = np.zeros((len(group), sizes[0] + 2), dtype=np.int64)
            for own, (i, a), size in zip(words, group, sizes, strict=True):
                own[:size + 2] = rows[i][a:a + size + 2]
            for (i, a), size, found in zip(group, sizes, self._viterbi(words, sizes), strict=True):
                skip = OVERLAP if a else 0  # the last piece has decided on these words
                labels[i][a + skip:a + size] = found[skip:size]
        return labels

    def _viterbi(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Labels of padded chains, longest first."""
        long = sizes[0]
        own = self.scores[words[:, 1:-1], 0] + self.scores[words[:, :-2], 1] + self.scores[words[:, 2:], 2]
        best = own[:, 0] + self.first
        came = np.zeros((long, len(words), len(self.moves)), dtype=np.int8)
        for t in range(1, long):
            going = np.searchsorted(-sizes, -t)  # chains with more than t words
            ways = best[:going, :, None] + self.moves
            came[t, :going] = ways.argmax(1)
            best[:going] = ways.max(1) + own[:going, t]
        labels = np.zeros((len(words), long), dtype=np.int8)
        last = best.argmax(1)
        for t in range(long - 1, -1, -1):
            going = np.searchsorted(-sizes, -t)
            labels[:going, t] = last[:going]
            last[:going] = came[t, np.arange(going), last[:going]]
        return labels


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def surroundings(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of the text that the tagger reads: some words before and after each hint."""
    flat = text
    for space in "\t\n\x0b\f\r":
        flat = flat.replace(space, " ")
    hint = _HINT(flat)
    begin = end = 0
    while hint:
        start, stop = hint.start(), hint.end() - 1
        for _ in range(CONTEXT):
            start = flat.rfind(" ", end, max(start, end))
        for _ in range(CONTEXT):
            stop = flat.find(" ", stop + 1) if stop >= 0 else stop
        if start < 0 and end:  # it touches the stretch before
            start = begin
        elif end:
            yield begin, end
        begin, end = max(start, 0), stop if stop >= 0 else len(flat)
        hint = _HINT(flat, end)
    if end:
        yield begin, end


def _possible(kind: str, text: str) -> bool:
    """Whether a text that the tagger found can be what it takes it for."""
    if kind == "card":
        return is_card(text)
    if kind == "phone":
        return 7 <= len(_digits(text)) <= 15 and not re.search(r"[^\W\d_]", text)
    if kind == "ip":
        try:
            return bool(ipaddress.ip_address(re.sub(r"[\[(]\.[\])]", ".", text)))
        except ValueError:
            return False
    joined = re.sub(r"(?i)[\s\[({]+at[\s\])}]+", "@", text)
    joined = re.sub(r"(?i)[\s\[({]+dot[\s\])}]+", ".", joined)
    return re.fullmatch(r"[^\s@]+@[^\s@.]+(\.[^\s@.]+)+", joined) is not None


def _trimmed(text: str, start: int, end: int) -> tuple[int, int]:
    """The span without the punctuation around it."""
    while start < end and not (text[start].isalnum() or text[start] in "+(:"):
        start += 1
    while start < end and not (text[end - 1].isalnum() or text[end - 1] == ":"):
        end -= 1
    return (start + 1, end) if text[start:start + 1] == "(" and ")" not in text[start:end] else (start, end)


def tagged(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """The spans that the tagger finds in each text."""
    where, chains = [], []
    for i, text in enumerate(texts):
        for start, end in surroundings(text):
            words = [*_WORDS(text, start, end)]
            where.append((i, words))
            chains.append([m[0] for m in words])
    found: list[list[Span]] = [[] for _ in texts]
    for (i, words), labels in zip(where, tagger.decode(chains), strict=True):
        for first in np.flatnonzero(labels % 2 == 1):
            last = first
            while last + 1 < len(labels) and labels[last + 1] == labels[first] + 1:
                last += 1
            kind = KINDS[labels[first] // 2]
            start, end = _trimmed(texts[i], words[first].start(), words[last].end())
            if _possible(kind, texts[i][start:end]):
                found[i].append((kind, start, end))
    return found


def train(labelled: DataFrame) -> Tagger:
    """A tagger from ``text, spans`` rows, where a span has ``kind, start, end``; at most ``LABELLED_ROWS`` are used."""
    rows = labelled.where(F.col("text").isNotNull()).limit(LABELLED_ROWS).collect()
    return Tagger(sorted((r["text"], [(s["kind"], s["start"], s["end"]) for s in r["spans"] or []]) for r in rows))


def find_personal_data(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and its ``spans`` by kind, then start.

    Positions count code points; ``end`` is exclusive. All spans that the patterns
    find stay. Others are added where the tagger finds some that touch none of
    these. A null or empty text has none. ``labelled`` replaces the sentences that
    the tagger learns from; with an empty table it adds nothing.
    """
    tagger = train(labelled) if labelled is not None else Tagger(labelled_sentences())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                own = texts[a:b]
                out = []
                for text, more in zip(own, tagged(own, tagger), strict=True):
                    base = by_pattern(text)
                    spans = [(*s, True) for s in base] + [
                        (k, i, j, False) for k, i, j in more if not any(i < y and x < j for _, x, y in base)]
                    out.append([dict(zip(("kind", "start", "end", "by_pattern"), s, strict=True)) for s in
                                sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].tolist(), "spans": out}).astype({"doc_id": "Int64"})

    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")) \
        .mapInPandas(run, f"doc_id long, spans {SPANS}")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of spans of each kind that the patterns find, their digest, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["by_pattern"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
