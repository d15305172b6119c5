"""Token ids of whole texts, with every distinct chunk of many texts encoded once.

The tokenizers used here never let a token cross from a word into the white
space after it, so a text's ids are those of its chunks, one after the other.
Arrow numbers the distinct chunks of some megabytes of text. Those that are a
single word, maybe with punctuation after it, are encoded together in a few
calls. The others are encoded one by one and kept in a table for later texts.
The table lives in the Python worker, serves all of its tasks, and is emptied
when it reaches ``CHUNKS`` entries; this changes the time, never the ids.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Entries at which a table of words is emptied.
TABLE_SIZE = 1_500_000
#: Chunks other than words in an encoder's table.
CHUNKS = 200_000
#: Words given to the tokenizer at once.
WORDS = 50_000
#: Characters of text worked on at once, unless one text is longer.
SLICE = 2_000_000
#: The same for an encoder, which works the faster the more often words repeat.
ENCODED_AT_ONCE = 16_000_000

_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
#: Latin letters alone, after one space if that matters, are a single word to any of the tokenizers.
#: Punctuation after it never shares a token with it.
_WORD = "^(?P<word>{}[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<end>[!-/:-@\\[-`{{-~]*)$"
#: White space other than U+0009 to U+000D and space can join the run before or after its chunk.
_OTHER_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -​    　]")

_encoders: dict[tuple[str, bool], "Encoder"] = {}


class Encoder:
    """Encodes texts to little-endian unsigned 16-bit ids, exactly as ``Tokenizer.encode`` would.

    ``spaces_matter`` says whether white space belongs to the tokens (byte-level
    vocabularies, whose words start with a marked space) or is dropped (word
    vocabularies, whose words end with a marked token).
    """

    def __init__(self, path: str, spaces_matter: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        size = self.tokenizer.get_vocab_size()
        if size > 1 << 16:
            raise ValueError("ids of this vocabulary do not fit 16 bits")
        self.spaces_matter = spaces_matter
        names = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.border = np.array([x.startswith("Ġ") if spaces_matter else x.endswith("</w>") for x in names])
        self.word = _WORD.format(" " if spaces_matter else "")
        self.table: dict[str, bytes | bool] = {}

    def _whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, dtype="<u2").tobytes()

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many single words and how many each has; marked tokens show where a word begins or ends."""
        found, sizes = [np.zeros(0, dtype="<u2")], [np.zeros(0, dtype=np.int64)]
        for k in range(0, len(words), WORDS):
            text = ("" if self.spaces_matter else " ").join(words[k:k + WORDS])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u2")
            at = np.flatnonzero(self.border[ids])
            found.append(ids)
            sizes.append(np.diff(at, append=len(ids)) if self.spaces_matter else np.diff(at + 1, prepend=0))
        return np.concatenate(found), np.concatenate(sizes)

    def _others(self, chunks: list[str]) -> list[bytes | bool]:
        """Ids of any chunks, or False for one that can't be told from the chunks around it."""
        if len(self.table) > CHUNKS:
            self.table.clear()
        new = [chunk for chunk in chunks if chunk not in self.table]
        for chunk, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            apart = self.spaces_matter and _OTHER_SPACE.search(chunk)
            self.table[chunk] = False if apart else np.array(found.ids, dtype="<u2").tobytes()
        return [self.table[chunk] for chunk in chunks]

    def _chunks(self, texts: list[bytes]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        """The number of each chunk in order, the distinct chunks, and where each text's chunks end.

        A chunk is a word, with the white space before it if that matters; then
        white space at the end of a text is one too.
        """
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        ends = np.cumsum([len(x) for x in texts], dtype=np.int64)
        space = _SPACE[data]
        last = np.zeros(len(data), dtype=bool)
        last[:-1] = space[1:]
        last &= ~space
        closing = ends[ends > 0] - 1
        last[closing] = True if self.spaces_matter else ~space[closing]
        at = np.flatnonzero(last)
        offsets = np.zeros(len(at) + 1, dtype=np.int64)
        if self.spaces_matter:
            offsets[1:] = at + 1
        else:
            offsets[1:] = np.cumsum(~space)[at]
            data = data[~space]
        chunks = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        numbered = chunks.dictionary_encode()
        return numbered.indices.to_numpy(), numbered.dictionary, np.searchsorted(at, ends)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        numbers, distinct, ends = self._chunks([(text or "").encode() for text in texts])
        parts = pc.extract_regex(distinct, self.word)
        single = parts.is_valid().to_numpy(zero_copy_only=False)
        words, marks = (pc.struct_field(parts, name).drop_null().dictionary_encode() for name in ("word", "end"))
        others = self._others(distinct.filter(parts.is_null()).to_pylist())
        rest = self._others(marks.dictionary.to_pylist()) + others
        ids, sizes = self._words(words.dictionary.to_pylist())
        ids = np.concatenate([ids, np.frombuffer(b"".join([x or b"" for x in rest]), dtype="<u2")])
        sizes = np.concatenate([sizes, np.array([len(x or b"") // 2 for x in rest], dtype=np.int64)])
        # A chunk has two pieces: a word and what follows it, or another chunk and nothing.
        pieces = np.full((len(distinct), 2), len(sizes), dtype=np.int64)
        pieces[single, 0] = words.indices
        pieces[single, 1] = len(words.dictionary) + marks.indices.to_numpy()
        pieces[~single, 0] = np.arange(len(sizes) - len(others), len(sizes))
        ids, stops = _copied(ids, np.concatenate([[0], np.cumsum(sizes)]), np.append(sizes, 0), pieces.ravel())
        stops = stops[::2]
        apart = np.zeros(len(distinct), dtype=bool)
        apart[~single] = [x is False for x in others]

        out, first, a = [], 0, 0
        for _, b in slices(texts):
            own = numbers[first:ends[b - 1]]
            data, at = _copied(ids, stops, np.diff(stops), own)
            data, cuts = data.tobytes(), [0, *(2 * at[ends[a:b] - first]).tolist()]
            out += [data[i:j] for i, j in zip(cuts, cuts[1:], strict=False)]
            first, a = ends[b - 1], b
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(apart[numbers]), side="right")).tolist():
            out[i] = self._whole(texts[i])
        return out


def _copied(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the ``wanted`` pieces, one after the other, and where each begins and the last one ends."""
    size = sizes[wanted]
    stops = np.concatenate([[0], np.cumsum(size)])
    return ids[np.repeat(starts[wanted] - stops[:-1], size) + np.arange(stops[-1])], stops


def encoder(path: str, spaces_matter: bool) -> Encoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    key = (path, spaces_matter)
    if key not in _encoders:
        _encoders[key] = Encoder(path, spaces_matter)
    return _encoders[key]


def slices(texts: list[str | None], size: int = SLICE):
    """Cut a batch into ``(start, stop)`` ranges of about ``size`` characters, so that a
    batch of long texts needs no more memory than one of short texts."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def tokenizer_file(name: str) -> str:
    """The file ``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
