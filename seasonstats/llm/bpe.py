"""BPE encoding in which words share the work for their common prefixes.

The BPE encoding of a text's prefix is settled by its last token: take the
token away, and what is left is the encoding of a shorter prefix. So one state
per prefix, its last token, describes the encodings of all prefixes of a word.
Words that start alike have the same states up to where they part.

Distinct words are visited in sorted order, which is the depth-first order of
their trie; the states of the current path are kept, and only those below the
branching point are computed anew. The last symbol of a word carries the
vocabulary's end mark and is a branch of its own.

Which token comes last? The only one that ends there and stands next to the
last token before it without BPE merging across their border.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seasonstats.llm.documents import read_table
from seasonstats.llm.tokens import TABLE_SIZE, slices, tokenizer_file

_NEVER = 1 << 60
#: Characters beyond Latin, Greek, Cyrillic and general punctuation.
_RARE = re.compile("[^\x00-\u024f\u0370-\u0373\u0376-\u0377\u037b-\u03ff\u0400-\u0481\u2010-\u2027\u20ac]").search

#: Latin letters, then ASCII punctuation: at most one word and one run of signs.
_SIMPLE = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@[-`{-~]*)").fullmatch


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordBpe:
    """Encoder for a tokenizers file with an end-of-word mark, lower-cased words and no decoder."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.vocab: dict[str, int] = model["vocab"]
        self.end: str = model["end_of_word_suffix"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.token_of = {str(i): token for token, i in (self.vocab | self.special).items()}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")").split
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pattern.replace(r"\s", r"\p{White_Space}")).findall
        # Which signs are letters depends on the edition of Unicode, so the library itself splits rare ones.
        self.library = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.longest = max(map(len, self.vocab))
        self.rank = {(a, b): i for i, (a, b) in enumerate(model["merges"])}
        self.parts = {a + b: (a, b) for a, b in reversed(self.rank)}
        self.edges: tuple[dict, dict] = ({}, {})
        self.apart: dict[tuple[str, str], bool] = {}
        self.table: dict[bytes, str] = {}
        self.words: dict[str, str] = {}
        self.texts: dict[str, str] = {}

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The symbols that stood at one end of ``token`` while it was merged, each with the
        rank of the merge that took it in; ``side`` 0 is the left end, 1 the right."""
        found = self.edges[side].get(token)
        if found is None:
            found, symbol, until = [], token, _NEVER
            while True:
                found.append((symbol, until))
                if symbol not in self.parts:
                    break
                pair = self.parts[symbol]
                symbol, until = pair[side], self.rank[pair]
            self.edges[side][token] = found
        return found

    def stays_apart(self, left: str, right: str) -> bool:
        """Whether BPE keeps the border between two neighbouring tokens.

        It breaks if symbols at the border merge before either is taken in by
        its own token. Of equal merges the leftmost goes first.
        """
        found = self.apart.get((left, right))
        if found is None:
            found = not any(
                (r := self.rank.get((x, y), _NEVER)) < until_x and r <= until_y and r < _NEVER
                for x, until_x in self._edge(left, 1) for y, until_y in self._edge(right, 0))
            self.apart[left, right] = found
        return found

    def _last_token(self, word: str, stop: int, states: list[str], mark: str) -> str:
        for start in range(max(0, stop - self.longest), stop):
            token = word[start:stop] + mark
            if token in self.vocab and (self.stays_apart(states[start], token) if start
                                        else self._whole(token)):
                return token
        raise ValueError(f"no token ends {word[:stop]!r}")

    def _whole(self, token: str) -> bool:
        """Whether BPE joins the token's own symbols to this one token."""
        return token not in self.parts or self.stays_whole(token)

    def stays_whole(self, token: str) -> bool:
        a, b = self.parts[token]
        return self._whole(a) and self._whole(b)

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct word (in byte letters) with its tokens, in sorted order."""
        states: list[str] = [""]
        before = ""
        for word in sorted(set(words)):
            shared, most = 0, min(len(before), len(word), len(states) - 1)
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del states[shared + 1:]
            for stop in range(len(states), len(word)):
                states.append(self._last_token(word, stop, states, ""))
            tokens = [self._last_token(word, len(word), states, self.end)]
            at = len(word) - len(tokens[0]) + len(self.end)
            while at:
                tokens.append(states[at])
                at -= len(states[at])
            yield word, tokens[::-1]
            before = word

    def _split(self, chunk: str) -> list[tuple[str, bool]]:
        """The words (in byte letters) and special tokens of a chunk without white space."""
        simple = _SIMPLE(chunk)
        if simple and chunk not in self.special:
            return [(self._in_letters(piece), False) for piece in (simple[1].lower(), simple[2]) if piece]
        out = []
        for part in self.cut_special(chunk):
            if part in self.special:
                out.append((part, True))
            elif part and _RARE(part):
                text = self.library.normalizer.normalize_str(part)
                out += [(piece, False) for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]
            elif part:
                text = "".join(map(str.lower, unicodedata.normalize("NFC", part)))
                out += [(self._in_letters(piece), False) for piece in self.pieces(text)]
        return out

    def _in_letters(self, text: str) -> str:
        # Printable ASCII stands for itself.
        return text if text.isascii() and text.isprintable() else "".join([self.letters[b] for b in text.encode()])

    def _learn(self, chunks: set[bytes]) -> None:
        split = {c: self._split(c.decode()) for c in chunks}
        new = {w for words in split.values() for w, special in words if not special}.difference(self.words)
        for word, tokens in self.encode_words(new):
            self.words[word] = " ".join([str(self.vocab[t]) for t in tokens])
        for chunk, words in split.items():
            ids = " ".join([str(self.special[w]) if special else self.words[w] for w, special in words])
            self.table[chunk] = ids
            if ids not in self.texts:
                self.texts[ids] = self.decode(ids)

    def decode(self, ids: str) -> str:
        """The tokens that ids (decimal numbers joined by spaces) stand for, joined by spaces."""
        return " ".join(map(self.token_of.__getitem__, ids.split()))

    def decode_parts(self, parts: list[str]) -> str:
        """As ``decode`` of all parts in a row, for parts that ``encode`` gave; each distinct one was decoded once."""
        return " ".join(map(self.texts.__getitem__, parts))

    def encode(self, texts: list[str | None]) -> list[list[str]]:
        """For each text the ids of its chunks in order, as decimal numbers joined by spaces."""
        if len(self.table) > TABLE_SIZE // 2:
            self.table.clear()
            self.apart.clear()
            self.words.clear()
            self.texts.clear()
        chunks = [(text or "").encode().split() for text in texts]
        new = set().union(*chunks).difference(self.table)
        if new:
            self._learn(new)
        return [[*filter(None, map(self.table.__getitem__, own))] for own in chunks]


_encoders: dict[str, WordBpe] = {}


def _encoder(tokenizer: str) -> WordBpe:
    if tokenizer not in _encoders:
        _encoders[tokenizer] = WordBpe(tokenizer)
    return _encoders[tokenizer]


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Turn stored ``doc_id, ids`` back into text: ``doc_id, decoded``, one row per row.

    An id that the vocabulary does not have is an error. Null counts as no ids.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = _encoder(tokenizer).decode
        for batch in batches:
            ids = batch["ids"].tolist()
            for a, b in slices(ids):
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].astype("Int64").array,
                                    "decoded": [decode(x) for x in ids[a:b]]})

    return encoded.select(F.col("doc_id").cast("long"), F.coalesce("ids", F.lit("")).alias("ids")).mapInPandas(
        run, "doc_id long, decoded string")


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text: ``doc_id, ids, decoded``, one row per row of ``docs``.

    ``ids`` is text: decimal numbers joined by one space. ``decoded`` is what
    the ids stand for, looked up by id; the vocabulary file names no decoder, so that is its
    tokens joined by one space. Null text counts as empty and gives empty text
    for both.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            texts = batch["text"].tolist()
            for a, b in slices(texts):
                parts = encoder.encode(texts[a:b])
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].astype("Int64").array,
                                    "ids": [" ".join(x) for x in parts], "decoded": [encoder.decode_parts(x) for x in parts]})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, ids string, decoded string")


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of what they decode to.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """
    done = encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    spaces = F.length("ids") - F.length(F.replace("ids", F.lit(" "), F.lit("")))
    return done.select("doc_id", F.when(F.col("ids") == "", F.lit(0)).otherwise(spaces + 1).cast("long")
                       .alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
