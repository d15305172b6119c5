"""Each operator against a brute-force version, on made-up texts with odd rows among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seasonstats.llm import (
    bpe, chat, copies, line_chunks, packing, quality, repeats, similar, token_files, tokens, toxicity,
)

SPACE = r"[\x20\x09-\x0D]"


def words(text):
    return [w for w in re.split(SPACE + "+", text or "") if w]


def made_up_texts():
    rnd = random.Random(5)
    vocabulary = ["".join(rnd.choice("abcdeiorstlmn") for _ in range(rnd.randint(2, 8))) for _ in range(400)]

    def prose(n):
        return " ".join(rnd.choice(vocabulary) for _ in range(n))
    passage, base = prose(60), prose(200)
    texts = [None, "", " \n\t", "one", "one two three", "one  two\tthree", "ONE two three", "a b c d e f g h", "a b c d e f g i",
             "naïve ΑΣ  x <|endoftext|>y 3.5%", "x" * 300, prose(6000), prose(40) + " " + passage, passage + "\n" + prose(70),
             prose(30) + "\n" + passage + " " + prose(9), base, base, base.replace(" ", "\n"), "again and again " * 80]
    for _ in range(12):  # near copies: a few words replaced
        own = base.split()
        for _ in range(rnd.randint(1, 6)):
            own[rnd.randrange(len(own))] = rnd.choice(vocabulary)
        texts.append(" ".join(own))
    short = prose(9).split()
    texts += [" ".join(short[:k]) for k in range(4, 10)] + [" ".join(short[1:])]
    return [(i * 3 + 1, t) for i, t in enumerate(texts)]


TEXTS = made_up_texts()


@pytest.fixture(scope="module")
def docs(documents):
    return documents(TEXTS)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents([])


def test_copies(docs, nothing):
    groups = defaultdict(list)
    for i, t in TEXTS:
        groups[re.sub(SPACE, "", t or "")].append((-len(t or ""), i))
    expected = {(i, min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest())
                for k, g in groups.items() for _, i in g}
    assert {tuple(r) for r in copies.find_copies(docs).collect()} == expected
    kept = copies.drop_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {e[1] for e in expected}
    assert copies.find_copies(nothing).collect() == []


def test_copies_of_rows_without_an_id(documents):
    rows = documents([(None, "a b"), (None, "ab"), (4, "ab "), (4, "ab ")])
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in copies.find_copies(rows).collect())
    assert found == {(None, 4, 4, False): 2, (4, 4, 4, True): 2}
    assert copies.drop_copies(rows).count() == 1


def shingle_set(text):
    own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))) if own else frozenset()


def test_near_duplicates(docs, nothing):
    sets = {i: shingle_set(t) for i, t in TEXTS}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.find_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 12
    assert {r.doc_id for r in similar.drop_near_duplicates(docs).collect()} == set(group.values())
    assert similar.find_groups(nothing).collect() == []


def test_small_sets_meet_by_subsets():
    assert similar.needed(7, 7) == 6 and list(similar.partners(8)) == [6, 7, 8, 9, 10]
    assert 3 <= similar.boundary(1.0) <= 12 and similar.boundary(50.0) > similar.boundary(1.0)


@pytest.mark.parametrize("subtree", [repeats.SUBTREE, 40, 0])
def test_subtrees_of_any_size_find_the_same_repeats(docs, subtree):
    own = {i: words(t) for i, t in TEXTS}
    first = {}
    for i in sorted(own):
        for k in range(len(own[i]) - 49):
            first.setdefault(tuple(own[i][k:k + 50]), i)
    expected = {i: {k for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i} for i, w in own.items()}
    found = {r.doc_id: set(r.starts) for r in repeats.find_repeats(docs, subtree=subtree).collect()}
    assert found == {i: starts for i, starts in expected.items() if starts}


def test_nodes_are_told_apart_by_their_words():
    pieces = [b"a b c d", b"b c d e f", b"a b c", b"c d e"]
    found = repeats.first_holders(pieces, np.array([4, 3, 2, 9]), 3)
    assert [x.tolist() for x in found] == [[2, 3], [3, 3, 3], [2], [3]]


def test_passages_shorter_than_a_window_are_no_repeats(documents):
    # Made-up words: the documents share runs of 30 words, never 50.
    shared = " ".join(f"s{i}" for i in range(30))
    df = documents([(d, " ".join([*(f"a{d}x{i}" for i in range(15)), shared, *(f"b{d}x{i}" for i in range(15))]))
                    for d in range(6)])
    assert repeats.find_repeats(df).collect() == []


def test_repeated_passages(docs, nothing):
    first, own = {}, {i: words(t) for i, t in TEXTS}
    for i in sorted(own):
        for k in range(len(own[i]) - 49):
            first.setdefault(tuple(own[i][k:k + 50]), i)
    expected = {}
    for i, w in own.items():
        gone = {k + j for k in range(len(w) - 49) if first[tuple(w[k:k + 50])] < i for j in range(50)}
        expected[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.drop_repeats(docs, repeats.find_repeats(docs)).collect()}
    assert found == expected and sum(e[1] > 0 for e in expected.values()) > 3
    cleaned = repeats.without_repeats(docs)
    assert cleaned.columns == docs.columns
    assert {r.doc_id: words(r.text) for r in cleaned.collect()} == {i: words(e[2]) for i, e in expected.items()}
    assert repeats.without_repeats(nothing).collect() == []


def test_texts_that_share_an_id_lose_only_their_own_passages(documents):
    passage, long = (" ".join(f"{k}{i}" for i in range(60)) for k in "pq")
    rows = [(1, passage), (2, long + " " + passage), (2, "a short text"), (2, long), (3, "end")]
    df = documents(rows)
    found = Counter((r.doc_id, r.n_removed, r.text) for r in repeats.drop_repeats(df, repeats.find_repeats(df)).collect())
    assert found == Counter([(1, 0, passage), (2, 60, long), (2, 0, "a short text"), (2, 0, long), (3, 0, "end")])
    cleaned = Counter((r.doc_id, r.text.strip()) for r in repeats.without_repeats(df).collect())
    assert cleaned == Counter([(1, passage), (2, long), (2, "a short text"), (2, long), (3, "end")])


def test_line_chunks_give_the_text_back_and_repeats_go(documents, nothing):
    menu = "\n".join(f"menu entry {k}" for k in range(30))
    rows = [(1, "start\n" + menu + "\nend"), (2, "other start\nmore\n" + menu), (3, None), (4, "a\r\n\nb"), (None, menu)]
    df = documents(rows)
    again = df.select(F.array_join(line_chunks.line_chunks(F.coalesce("text", F.lit(""))), "\n").alias("text"))
    assert [r.text for r in again.collect()] == [t or "" for _, t in rows]
    found = {r.doc_id: r for r in line_chunks.drop_repeated_lines(df).collect()}
    assert found[1].text == rows[0][1] and found[None].text == menu and found[4].text == "a\r\n\nb"
    assert found[2].n_lines == 32 and found[2].n_removed >= 20 and found[2].text.startswith("other start")
    assert line_chunks.drop_repeated_lines(nothing).collect() == []


def test_every_repeated_run_of_lines_goes(documents):
    def runs(rows):
        """What stays, by comparing all stretches from one line with text to the next."""
        seen, first, kept = {}, {}, {}
        for i, t in rows:
            lines = (t or "").split("\n")
            full = [k for k, x in enumerate(lines) if words(x)]
            seen[i] = lines, [(a, b, k, tuple(lines[a:b + 1])) for k, (a, b) in enumerate(zip(full, full[1:]))]
            for _, _, k, stretch in seen[i][1]:
                first.setdefault(stretch, (i, k))
        for i, (lines, stretches) in seen.items():
            gone = {x for a, b, k, stretch in stretches if first[stretch] not in ((i, k), (i, k - 1)) for x in range(a, b + 1)}
            kept[i] = len(lines), len(gone), "\n".join(x for k, x in enumerate(lines) if k not in gone)
        return kept
    rnd = random.Random(3)
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\nb\nc\ny"), (3, "b\nz\nc"), (4, "\n\nq\n\nr\n \n\ns"), (5, "q\n\nr\n\nt\n\n\n"),
            (6, "q\nr"), (7, "same\nsame\nsame"), (8, "two\ntwo\ntwo\ntwo"), (9, "a\nb"), (10, None), (11, "\n\n")]
    rows += [(i, "\n".join(rnd.choice(["", " ", *"abcdefghijklmnopqrstuvwxyz"]) for _ in range(rnd.randrange(25)))) for i in range(12, 90)]
    found = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in line_chunks.drop_repeated_lines(documents(rows)).collect()}
    assert found == runs(rows)
    assert found[2][2] == "x\ny" and found[5][2] == "\nt\n\n\n" and found[7][1] == 0 and found[8][2] == "two\ntwo"


def test_rows_that_share_an_id_lose_only_their_own_lines(documents):
    rows = [(1, "a\nb"), (2, "a\nb\nc"), (2, "k\nl\nm"), (2, "k\nl\nm")]
    found = Counter((r.doc_id, r.text) for r in line_chunks.drop_repeated_lines(documents(rows)).collect())
    assert found == {(1, "a\nb"): 1, (2, "c"): 1, (2, "k\nl\nm"): 2}


def test_quality_measures(docs):
    found = {r.doc_id: r._measures for r in quality.measure(docs).select("doc_id", "_measures").collect()}
    for i, t in TEXTS:
        w = words(t)
        seen = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        covered = {k + j for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (t or "").split("\n") if words(x)]
        assert found[i][:5] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")),
                                len(lines) - len(set(lines)), len(covered)), t


def test_binomial_bound_is_exact(spark):
    from math import comb

    cases = [(0, 40), (3, 40), (2, 500), (9, 1000), (0, 1)]
    df = spark.createDataFrame(cases, "k long, n long")
    for r in df.select("k", "n", quality.binomial_at_most(F.col("k"), F.col("n"), 0.01).alias("p")).collect():
        exact = sum(comb(r.n, j) * 0.01 ** j * 0.99 ** (r.n - j) for j in range(r.k + 1))
        assert r.p == pytest.approx(exact, rel=1e-9)


def test_cutoffs_reject_few_good_documents(spark, documents):
    clean = "all of these words are quite ordinary and do not repeat at any place here number {}"
    rows = [(i, clean.format(i)) for i in range(900)] + [(1000 + i, clean.format(i).replace(" ", " ## ")) for i in range(50)]
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in rows] + [(5000, 1), (None, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.keep_good(documents(rows), labels).collect()}
    assert kept == set(range(900))
    few = quality.keep_good(documents(rows), labels.where("doc_id < 100"))  # too few labels for any cutoff
    assert few.count() == len(rows)


@pytest.fixture(scope="module")
def ids():
    def encode(name):
        tokenizer = Tokenizer.from_file(tokens.tokenizer_file(name))
        return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS}, tokenizer
    return encode


def test_bpe_equals_the_library(docs, ids):
    expected, tokenizer = ids("word_bpe_49k.json")
    for r in bpe.encode_documents(docs, tokens.tokenizer_file("word_bpe_49k.json")).collect():
        assert r.ids == " ".join(map(str, expected[r.doc_id]))
        assert r.decoded == tokenizer.decode(expected[r.doc_id], skip_special_tokens=False)


def test_stored_ids_turn_back_into_text(spark, ids):
    expected, tokenizer = ids("word_bpe_49k.json")
    stored = spark.createDataFrame([(i, " ".join(map(str, x))) for i, x in expected.items()] + [(None, None)], "doc_id long, ids string")
    found = {r.doc_id: r.decoded for r in bpe.decode_documents(stored, tokens.tokenizer_file("word_bpe_49k.json")).collect()}
    assert found == {i: tokenizer.decode(x, skip_special_tokens=False) for i, x in expected.items()} | {None: ""}


@pytest.mark.parametrize("name, spaces_matter", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_encoder_equals_the_library_on_odd_white_space(name, spaces_matter):
    encoder = tokens.encoder(tokens.tokenizer_file(name), spaces_matter)
    rnd = random.Random(3)
    texts = ["".join(rnd.choice(["word", "It's", " ", " ", "\n", "\t", " ", " ", ",", "12", "é", "<|endoftext|>"])
                     for _ in range(rnd.randint(0, 40))) for _ in range(300)]
    for text, data in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(data, "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_token_files_read_back(docs, nothing, ids, tmp_path):
    expected, _ = ids("word_bpe_49k.json")
    path = tokens.tokenizer_file("word_bpe_49k.json")
    catalog = token_files.write_token_files(docs, path, str(tmp_path / "tokens"))
    at = 0
    for r in token_files.read_token_files(catalog).orderBy("doc_id").collect():
        own = expected[r.doc_id] + [1]
        assert (r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (at, len(own), own)
        at += len(own)
    assert token_files.write_token_files(nothing, path, str(tmp_path / "none")).collect() == []
    name = next(f for f in os.listdir(tmp_path / "tokens"))
    damaged = bytearray((tmp_path / "tokens" / name).read_bytes())
    damaged[-13] ^= 1  # in the last frame's checksum
    (tmp_path / "bad").write_bytes(damaged)
    with pytest.raises(ValueError):
        [*token_files.read_frames(str(tmp_path / "bad"), [0])]


def test_packing(docs, nothing, ids):
    expected, _ = ids("byte_bpe_50k.json")
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack_documents(docs.coalesce(1), path).collect()
    seen, filled = defaultdict(list), defaultdict(list)
    for p in pieces:
        own = (expected[p.doc_id] + [1])[p.start:p.start + p.length]
        assert np.frombuffer(p.ids, "<u4").tolist() == own and p.ids_crc32 == zlib.crc32(p.ids)
        seen[p.doc_id].append((p.start, p.length))
        filled[p.sequence_id].append((p.offset, p.length))
    for parts, size in [(x, len(expected[i]) + 1) for i, x in seen.items()] + [(x, None) for x in filled.values()]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at == size if size else at <= packing.LENGTH
    assert len(filled) == -(-sum(len(x) + 1 for x in expected.values()) // packing.LENGTH)
    assert packing.pack_documents(nothing, path).collect() == []


def test_speaker_rotation(spark):
    # A made-up dialogue of three people, one of whom writes a marker.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, None, "Me too"), (2, 0, "system", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = {r.speaker: r for r in chat.join_turns(chat.rotate_speakers(df)).collect()}
    assert set(done) == {"ann", "bob", "unknown"}
    assert done["bob"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n<|im_start|>user name=unknown\nMe too<|im_end|>\n")
    assert [done["bob"].text[s.start:s.end] for s in done["bob"].trained] == ["<|im_end|>\n"]


def test_renderings_equal_plain_ones(spark):
    # Made-up dialogues, one without turns by anyone but the system.
    rnd = random.Random(3)
    rows = [(c, i, rnd.choice(["system", "ann", "bob", "cy"]), rnd.choice(["", "Yes.", "A\nB", "über"]))
            for c in range(8) for i in range(c)] + [(9, 0, "system", "x")]
    expected = {}
    for c, speaker in {(c, role) for c, _, role, _ in rows if role != "system"}:
        text, own = "", []
        for _, _, role, said in sorted(r for r in rows if r[0] == c):
            text += "<|im_start|>" + {"system": "system", speaker: "assistant"}.get(role, f"user name={role}") + "\n"
            start = len(text)
            text += said + "<|im_end|>\n"
            own += [(start, len(text))] * (role == speaker)
        expected[c, speaker] = text, own
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.speaker): (r.text, [tuple(s) for s in r.trained])
             for r in chat.join_turns(chat.rotate_speakers(df)).collect()}
    assert found == expected
    assert chat.join_turns(chat.rotate_speakers(df.limit(0))).collect() == []


def test_speakers_with_similar_names_stay_apart(spark):
    # A made-up dialogue; the last two names differ in a vowel mark alone.
    names = ["Ann B", "Ann_B", "\U0001f600", "\U0001f680", "कि", "की"]
    df = spark.createDataFrame([(1, i, x, "Hi") for i, x in enumerate(names)], "conv_id long, turn long, role string, text string")
    done = chat.rotate_speakers(df).collect()
    assert {(r.speaker, r.turn) for r in done if r.trained} == {(x, i) for i, x in enumerate(names)}
    heads = {r.turn: r.segment.split("\n")[0] for r in done if not r.trained}
    assert len(set(heads.values())) == len(names) and heads[5] == "<|im_start|>user name=की"
    assert all(re.fullmatch(r"<\|im_start\|>user name=[^\s<|>]+", x) for x in heads.values())


def test_toxic_words_are_found_beside_typeset_signs_and_when_short(spark, documents):
    # Made-up texts; "grobble" and "zug" stand for insults.
    found = toxicity.Lexicon({"grobble": 5.0, "zug": 5.0}).automaton()
    for text in ["“grobble”", "«Grobble»", "so—grobble", "¿grobble?", "a zug", "‘zug’", "\u00a0zug…"]:
        assert toxicity.density(toxicity.fold(text), found) == 50, text
    assert toxicity.density(toxicity.fold("zug grobble zug, zug"), found) == 200
    assert toxicity.density(toxicity.fold("zugzwang e\u0301grobble"), found) == 0
    rows = [(i, f"river {'zug' if i % 2 else 'sea'} stone") for i in range(100)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    assert toxicity.learn_lexicon(documents(rows), labels).weights["zug"] > 0


def test_toxicity_on_held_out_documents(spark, documents, nothing):
    # Made-up texts; "grobble" stands for an insult, "grobble pie" for a harmless dish.
    rnd = random.Random(2)
    plain = ["river", "stone", "walks", "under", "green", "early", "music", "paper"]

    def text(i):
        own = [rnd.choice(plain) for _ in range(40)]
        if i % 4 == 0:
            own[5] = rnd.choice(["grobble", "GR0BBLE", "grоbbles"])
        elif i % 4 == 1:
            own[5:7] = ["grobble", "pie"]
        return " ".join(own)
    rows = [(i, text(i)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (7, None)], "doc_id long, toxic int")
    lexicon = toxicity.Lexicon({"grobble": 5.0, "grobble pie": 0.0}, 10.0)
    scores = {r.doc_id: r.score for r in toxicity.score_documents(documents(rows + [(900, None)]), lexicon).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400)) and scores[900] == 0
    only = [(i, t) for i, t in rows if i % 4 != 1]
    learned = toxicity.learn_lexicon(documents(only), labels)
    assert any(x.startswith("grob") for x in learned.weights)
    held_out = {r.doc_id: r.score for r in toxicity.score_documents(documents(only), learned).collect() if r.doc_id >= 200}
    assert all((s >= 0.5) == (i % 4 == 0) for i, s in held_out.items())
    assert toxicity.learn_lexicon(nothing, labels).weights == {}


def test_documents_that_share_a_passage_are_not_compared(spark, monkeypatch):
    # Made-up texts: all have one passage of 40 words, and two are near copies.
    passage = " ".join(f"p{k}" for k in range(40))
    texts = [" ".join(f"w{i}x{k}" for k in range(400)) + " " + passage for i in range(12)]
    texts.append(texts[3].replace("w3x200 ", "other "))
    compared, similar_pairs = [], similar._similar
    monkeypatch.setattr(similar, "_similar", lambda t, pairs: (
        compared.extend({tuple(sorted(r)) for r in pairs.collect()}), similar_pairs(t, pairs))[1])
    likely, save = [], similar.save_step
    monkeypatch.setattr(similar, "save_step", lambda df, name: (
        found := save(df, name), name == "placed_entries" and likely.extend({r.doc_id for r in found.collect()}))[0])
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar.find_groups(docs).collect()} == {**{i: i for i in range(12)}, 12: 3}
    assert compared == [(3, 12)] and sorted(likely) == [3, 12]


def test_near_copies_are_compared_once_and_only_common_lists_are_kept(spark, monkeypatch):
    # Made-up texts: of ten, the last is a near copy of the first and has an exact copy.
    texts = [" ".join(f"w{i}x{k}" for k in range(400)) for i in range(9)]
    texts += [texts[0].replace("w0x200 ", "other ")] * 2
    saved, save = {}, similar.save_step
    monkeypatch.setattr(similar, "save_step", lambda df, name: (
        found := save(df, name), saved.setdefault(name, found.collect()))[0])
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    groups = {r.doc_id: r.component_id for r in similar.find_groups(docs.coalesce(1)).collect()}
    assert groups == {**{i: i for i in range(9)}, 9: 0, 10: 0}
    assert [tuple(r) for r in saved["similar_candidates"]] == [(0, 9)]
    assert {r.doc_id for r in saved["common_lists"]} == {0, 9} and set(saved["common_lists"][0].asDict()) == {"doc_id", "key"}


def test_whole_sets_are_compared_without_being_written(spark, monkeypatch):
    # Made-up texts: the last is a near copy of the first.
    texts = [" ".join(f"w{i}x{k}" for k in range(400)) for i in range(4)]
    texts.append(texts[0].replace("w0x200 ", "other "))
    longest, save = {}, similar.save_step
    monkeypatch.setattr(similar, "save_step", lambda df, name: (found := save(df, name), longest.setdefault(
        name, max((len(v) for r in found.collect() for v in r if isinstance(v, list)), default=0)))[0])
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in similar.find_groups(docs).collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 0}
    assert 0 < longest.pop("shingle_lists") < 200 and max(longest.values()) == similar.OUTLINE


def test_texts_that_nobody_asks_for_are_dropped_before_the_join(spark):
    docs = spark.range(2000).selectExpr("id AS doc_id", "string(id) AS text")
    found = {r.doc_id for r in similar._perhaps_in(docs, docs.where("doc_id % 100 = 0").select("doc_id")).collect()}
    assert found >= {*range(0, 2000, 100)} and len(found) < 40


def test_long_texts_are_encoded_word_by_distinct_word():
    # Made-up texts: few words, each many times.
    path = tokens.tokenizer_file("byte_bpe_50k.json")
    encoder, given = tokens.Encoder(path, spaces_matter=True), []
    texts = [" ".join(f"{a}{b}" for a in "kmnprst" for b in ("ator", "ilo,", "ulem.")) + " ," for _ in range(50)]
    expected = [encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    words = encoder._words
    encoder._words = lambda found: given.extend(found) or words(found)
    assert [np.frombuffer(x, "<u2").tolist() for x in encoder.encode(texts)] == expected
    assert len(given) == len(set(given)) == 20 and not any(x.endswith((",", ".")) for x in given)
