"""Personal data by patterns and by the tagger. All names and numbers here are made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from seasonstats.llm import personal_data
from seasonstats.llm.personal_data import (
    KINDS, Tagger, by_pattern, find_personal_data, run_personal_data, surroundings, tagged,
)
from seasonstats.llm.personal_data_examples import labelled_sentences

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if k % 2 == 0 else (2 * int(d)) % 10 + int(d) // 5 for k, d in enumerate(digits[::-1])) % 10 == 0


def plain(text):
    """The patterns as they stand, applied with nothing else."""
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if fits[kind]:
                found.append((kind, *m.span()))
    return found


def test_patterns_find_what_they_say():
    rnd = random.Random(2)
    parts = ["4111111111111111", "4111 1111-1111 1111", "+", "1.2.3.4", "256", ".", "@", "a", "b.c", "-", " ", "(", ")", "\n", "07", "é", "%", "٣"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 25))) for _ in range(3000)]
    texts += ["1" * 6000 + ".0.0.0", "0" * 5000 + ".1.2.3", "a" * 50_000, "+1" + " " * 9000, "a@b.c@d.e@f.g"]
    assert [by_pattern(t) for t in texts[:-5]] == [plain(t) for t in texts[:-5]]
    assert by_pattern(texts[-4]) == [("ip", 0, 5006)] and by_pattern(texts[-1]) == plain(texts[-1])


@pytest.fixture(scope="module")
def tagger():
    return Tagger(labelled_sentences())


def test_tagger_finds_unseen_forms(tagger):
    cases = {
        "bitte an paul at firma dot example schreiben": "paul at firma dot example",
        "or sue(at)club.example then": "sue(at)club.example",
        "reach me under (089) 555-0170 tonight": "(089) 555-0170",
        "ping 2001:db8:7::99 now": "2001:db8:7::99",
        "card 5105.1051.0510.5100, please": "5105.1051.0510.5100",
        "card 5105.1051.0510.5101, please": None, "in 1999 came 3000 people": None, "": None,
    }
    for text, found in zip(cases, tagged([*cases], tagger), strict=True):
        assert [text[a:b] for _, a, b in found] == ([cases[text]] if cases[text] else []), text


def test_decoding_equals_trying_all_labels(tagger):
    words = ["call", "(030)", "555", "at", "x@y", "dot"]
    rnd = random.Random(4)
    chains = [rnd.choices(words, k=n) for n in (1, 2, 3, 4, 4)]
    for chain, found in zip(chains, tagger.decode(chains), strict=True):
        rows = [0, *map(tagger._row, chain), 0]
        own = [sum(tagger.scores[rows[t + s], k] for k, s in enumerate((1, 0, 2))) for t in range(len(chain))]

        def score(labels):
            return tagger.first[labels[0]] + sum(own[t][x] for t, x in enumerate(labels)) + sum(
                tagger.moves[a, b] for a, b in zip(labels, labels[1:]))
        best = max(itertools.product(range(1 + 2 * len(KINDS)), repeat=len(chain)), key=score)
        assert score(found.tolist()) == pytest.approx(score(best))


def test_long_chains_are_decoded_in_overlapping_pieces(tagger, monkeypatch):
    chain = ("call (030) 555 0199 at noon or pay 20 euros " * 60).split()
    whole = personal_data.CHAIN
    monkeypatch.setattr(personal_data, "CHAIN", 10_000)
    expected = tagger.decode([chain])[0]
    monkeypatch.setattr(personal_data, "CHAIN", whole)
    assert np.array_equal(tagger.decode([chain])[0], expected) and (expected > 0).sum() >= 180


def test_surroundings_cover_every_hint_once():
    text = "a b c d e f 1 g h i j k l\tm n o p 2 3 q\nr s t u v w x y z a b c dot"
    stretches = [*surroundings(text)]
    assert all(b <= c for (_, b), (c, _) in zip(stretches, stretches[1:]))
    assert all(any(a <= m.start() < b for a, b in stretches) for m in re.finditer("[0-9]|dot", text))
    assert [*surroundings("no hint at all")] == []


def test_find_over_odd_rows(spark, documents):
    rows = [(1, None), (2, ""), (None, "a@b.example"), (3, "a@b.example"), (3, "a@b.example"),
            (4, "x " * 300_000 + "mail tom at example dot org or a@b.example"), (5, "call +1 (030) 555-0199 now")]
    found = sorted(((r.doc_id or 0), [(s.kind, s.end - s.start, s.by_pattern) for s in r.spans])
                   for r in find_personal_data(documents(rows)).collect())
    mail = ("email", 11, True)
    assert found == [(0, [mail]), (1, []), (2, []), (3, [mail]), (3, [mail]),
                     (4, [("email", 22, False), ("email", 11, True)]), (5, [("phone", 17, True)])]
    assert find_personal_data(documents([])).collect() == []
    unlabelled = spark.createDataFrame([], "text string, spans array<struct<kind: string, start: long, end: long>>")
    assert [r.spans for r in find_personal_data(documents([(1, "tom at example dot org")]), unlabelled).collect()] == [[]]


def test_query_over_the_tables(spark, small):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = run_personal_data(spark, small).collect()
    assert len(rows) == len(texts)
    for row in rows:
        base = plain(texts[row.doc_id])
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, *_ in base) for kind in KINDS]
        listed = [":".join(map(str, s)) for s in base]
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(",")) | {""}
