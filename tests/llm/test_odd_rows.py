"""Stages that pass documents on keep every column and every different text. All texts are made up."""

import random

import pytest
from tokenizers import Tokenizer

from seasonstats.llm import bpe, copies, quality, repeats, similar, tokens

WORDS = [f"{a}{b}" for a in "bcdfgklmnprst" for b in ("al", "en", "ir", "op", "um")]
CLASHING = ["cutoff", "_text", "_version", "_id", "_row", "_first", "component_id", "n", "starts"]


def prose(seed, n=90):
    rnd = random.Random(seed)
    return " ".join(rnd.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def clashing(spark):
    rows = [(i, prose(i), "en", len(prose(i)), *(f"{c}{i}" for c in CLASHING)) for i in range(4)]
    rows.append((9, None, None, None, *("x" for _ in CLASHING)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long, "
                                 + ", ".join(f"`{c}` string" for c in CLASHING))


@pytest.mark.parametrize("stage", [
    lambda docs: quality.keep_good(docs, docs.selectExpr("doc_id", "1 as quality")),
    copies.drop_copies, similar.drop_near_duplicates, repeats.without_repeats], ids=["quality", "copies", "similar", "repeats"])
def test_columns_with_any_name_pass_through(clashing, stage):
    expected = {tuple(r) for r in clashing.collect() if r.text is not None}
    out = stage(clashing)
    assert out.columns == clashing.columns
    assert {tuple(r) for r in out.collect() if r.text is not None} == expected


def test_texts_that_share_an_id_are_documents_of_their_own(documents):
    first = prose(1)
    near = first.rsplit(" ", 1)[0] + " other"
    rows = [(1, first), (2, near), (2, prose(2)), (2, prose(3)), (2, prose(3) + " more"), (None, first), (3, None), (3, "")]
    kept = sorted((r.doc_id or 0, r.text or "") for r in similar.drop_near_duplicates(documents(rows)).collect())
    one_of = [t for i, t in kept if i == 2 and t.startswith(prose(3))]
    assert len(one_of) == 1 and kept == sorted([(0, first), (1, first), (2, prose(2)), (2, one_of[0]), (3, ""), (3, "")])


def test_bpe_splits_letters_of_all_scripts_as_the_library_does():
    path = tokens.tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()
    rnd = random.Random(7)
    some = [*range(33, 0x250), *range(0x370, 0x600), 0x1C89, 0xA7CB, 0x10570, 0x1E4D0, 0x16D40, *range(0x2000, 0x2070)] + [32] * 200
    texts = ["".join(map(chr, rnd.choices(some, k=40))) for _ in range(2000)] + ["don't DON'T. x's <|endoftext|>, word<|", "a,b ..", "ÀÉ!"]
    found = bpe.WordBpe(path).encode(texts)
    assert [" ".join(x) for x in found] == [" ".join(map(str, library.encode(t, add_special_tokens=False).ids)) for t in texts]
