"""The ranked search against scoring every document, on made-up texts with odd rows among them."""

import math
import random
import re
from collections import Counter

import pytest

from seasonstats.llm import ranked_search
from seasonstats.llm.ranked_search import run_ranked_search, search


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def by_brute_force(docs, queries, k):
    own = {i: Counter(terms(t)) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in own.items()}
    n_docs, n_terms = sum(n > 0 for n in sizes.values()), sum(sizes.values())
    holders = Counter(t for c in own.values() for t in c)
    rows = set()
    for item, text in queries:
        scores = {}
        for i, counts in own.items():
            m = 75 + 25 * sizes[i] * n_docs // max(n_terms, 1)
            scores[i] = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                            * (1_000_000_000 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text) if t in counts)
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows |= {(item, r, i, -s) for r, (s, i) in enumerate(best, 1)}
    return rows


def made_up(n_docs, n_queries):
    rnd = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]

    def prose(n):
        return " ".join(rnd.choices(vocabulary, weights, k=n))
    docs = [(i, prose(rnd.randint(1, 60))) for i in range(10, n_docs)]
    docs += [(1, None), (2, ""), (3, " \n-"), (4, "Émile ÉMILE émile_x<|y|>"), (5, "w3," * 90_000), (6, docs[0][1]), (7, docs[0][1])]
    queries = [(i, prose(rnd.randint(1, 25))) for i in range(n_queries)]
    return docs, queries + [(901, None), (902, "unheard"), (903, "W3-w3 w3"), (904, "émile X y y"), (905, docs[0][1])]


@pytest.fixture(scope="module")
def tables(spark, documents):
    docs, queries = made_up(400, 40)
    return docs, queries, documents(docs), spark.createDataFrame(queries, "item_id long, text string")


@pytest.mark.parametrize("entries, k", [(3_000_000, 20), (700, 5)])
def test_search_equals_scoring_everything(tables, monkeypatch, entries, k):
    docs, queries, docs_df, queries_df = tables
    monkeypatch.setattr(ranked_search, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 30)
    monkeypatch.setattr(ranked_search, "SLICE", 1000)
    found = search(docs_df, queries_df, k).collect()
    assert {tuple(r) for r in found} == by_brute_force(docs, queries, k)
    assert len(found) == len(set(found))


def test_nothing_to_search(tables, documents):
    _, _, docs_df, queries_df = tables
    assert search(documents([]), queries_df).collect() == []
    assert search(docs_df, queries_df.limit(0)).collect() == []


def test_rows_without_an_id_and_repeated_rows(spark, documents):
    docs = documents([(None, "a b"), (1, "a b"), (1, "a b"), (2, "c")])
    queries = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (1, "c")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in search(docs, queries).orderBy("item_id", "rank").collect()] == [
        (1, 1, 2), (1, 2, 1), (1, 3, 1)]


def test_a_pair_is_bounded_by_its_documents(spark):
    import numpy as np
    block = ranked_search.Block(np.array([7, 8, 9]), np.array([0, 0, 1, 1]), np.array([0, 1, 1, 2]),
                                np.array([10, 2, 3, 9]), 2, {(0, 1)})
    assert block.bound((0, 1), {0: 1, 1: 1}) == 10  # alone the two terms reach 10 and 9
    assert block.bound((0, 1), {0: 3, 1: 1}) == 30


def test_query_over_the_tables(spark, small):
    from seasonstats.llm.documents import read_table
    docs, queries = (read_table(spark, small, t).select(i, "text").collect()
                     for t, i in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in run_ranked_search(spark, small).collect()} == by_brute_force(docs, queries, 20)
