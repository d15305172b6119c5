"""Toxicity scores from a learned, weighted lexicon.

Text is folded first: lower case, letters of other scripts that look Latin, and
digits and signs that stand for letters, so that disguised spellings meet their
plain ones. Everything else that is no letter or combining mark separates words.

The lexicon holds beginnings of words, and whole words of two or three letters, that are much more frequent in toxic than
in clean documents, weighted by the logarithm of that ratio, and phrases around
such a word that only clean documents have; these weigh nothing. An
Aho-Corasick automaton finds all of them in one pass and the longest match
counts, so an exception phrase outdoes the word in it.

A document's density is the summed weight per thousand characters. Its score,
density / (density + cutoff), reaches one half at the cutoff that separated the
training documents best.

The model is learned from at most ``SAMPLE`` labelled documents, drawn by hash.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.llm.documents import read_table
from seasonstats.session import materialize

SAMPLE = 20_000
LEXICON = 5_000
MIN_DOCS = 5
MIN_WEIGHT = 3.0
STEMS = range(4, 13)
#: Lengths of words that count only whole: as beginnings they would meet unrelated words.
SHORT = range(2, STEMS.start)
FOLDS = 5

#: Cyrillic and Greek letters that look like Latin ones, and signs used as letters.
_LOOKALIKES = dict(zip("абвгеіјкмнорстухѕԁԛԝαβεικνορτυχ013457@$", "abbreijkmhopctyxsdqwabeiknoptuxoieastas"))


class _Folding(dict):
    """What each character becomes, looked up once."""

    def __missing__(self, code: int) -> str:
        self[code] = chr(code) if unicodedata.category(chr(code))[0] in "LM" else " "
        return self[code]


_FOLD = _Folding(str.maketrans(_LOOKALIKES))


def fold(text: str | None) -> str:
    return (text or "").lower().translate(_FOLD)


def _spaced(folded: str) -> str:
    """The words with a space before each and one after each but the last, so that matches share none."""
    return " " + "  ".join(folded.split())


def _ends_whole(term: str) -> bool:
    """Whether the term's last word is too short to be the beginning of another."""
    return len(term.split()[-1]) < STEMS.start


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings and exception phrases (weight 0), and the density at which a score is one half."""

    weights: dict[str, float]
    cutoff: float = 1.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(_spaced(term) + " " * _ends_whole(term), weight)
        found.make_automaton()
        return found


def density(folded: str, automaton: ahocorasick.Automaton) -> float:
    """Summed weights of the longest matches per thousand characters; short texts count as 100."""
    if not len(automaton):
        return 0.0
    return 1000 * sum(weight for _, weight in automaton.iter_long(_spaced(folded) + " ")) / max(len(folded), 100)


def _count_terms(sample: DataFrame, terms_of) -> DataFrame:
    """``term, toxic, clean``: in how many sampled documents of each label a term occurs."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(), Counter()
            for text, toxic in zip(batch["folded"], batch["toxic"]):
                counts[toxic].update(terms_of(text))
            for label, own in enumerate(counts):
                if own:
                    yield pd.DataFrame({"term": list(own), "toxic": [n * label for n in own.values()],
                                        "clean": [n * (1 - label) for n in own.values()]})
    return sample.mapInPandas(run, "term string, toxic long, clean long").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _stems(text: str) -> set[str]:
    found = set(text.split())
    return {word[:n] for word in found for n in STEMS if n <= len(word)} | {word for word in found if len(word) in SHORT}


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from documents (``doc_id, text``) and labels (``doc_id, toxic`` 0 or 1).

    Labels that are null or name no document are ignored. Without toxic or
    without clean documents the lexicon is empty and all scores are 0.
    """
    chosen = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def folded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "folded": batch["text"].map(fold)})
    # At most SAMPLE rows of two numbers, so they can be sent to every executor.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "toxic", F.coalesce("text", F.lit("")).alias("text"))
    sample = materialize(texts.mapInPandas(folded, "toxic int, folded string"), "toxicity_sample")
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return Lexicon({})
    ratio = (F.ln((F.col("toxic") + 0.5) / (sizes[1] + 1)) - F.ln((F.col("clean") + 0.5) / (sizes[0] + 1)))
    rows = _count_terms(sample, _stems).where(F.col("toxic") >= MIN_DOCS).withColumn("weight", ratio) \
        .where(F.col("weight") >= MIN_WEIGHT).orderBy(F.desc(F.col("weight") * F.col("toxic")), "term") \
        .limit(LEXICON).collect()
    weights = {r["term"]: r["weight"] for r in rows}
    if not weights:
        return Lexicon({})
    terms = "|".join(re.escape(x) + (r"(?!\S)" if _ends_whole(x) else "") for x in sorted(weights))
    matches = re.compile(r"(?<!\S)(?:(\S+) )?((?:" + terms + r")\S*)(?: (\S+))?").finditer

    def phrases(text: str) -> set[str]:
        found = [m.groups() for m in matches(" ".join(text.split()))]
        return {f"{a} {b}" for a, b, _ in found if a} | {f"{b} {c}" for _, b, c in found if c}
    harmless = _count_terms(sample, phrases).where((F.col("toxic") == 0) & (F.col("clean") >= MIN_DOCS)) \
        .orderBy(F.desc("clean"), "term").limit(LEXICON).collect()
    weights |= {r["term"]: 0.0 for r in harmless}
    return Lexicon(weights, _best_cutoff(sample, Lexicon(weights)))


def _best_cutoff(sample: DataFrame, lexicon: Lexicon) -> float:
    """The density with the best F1 on the sample, midway to the next lower one."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "density": [density(x, automaton) for x in batch["folded"]]})
    scored = sample.mapInPandas(run, "toxic int, density double").toPandas().sort_values("density", ascending=False)
    values, hits = scored["density"].to_numpy(), np.cumsum(scored["toxic"].to_numpy())
    f1 = 2 * hits / (np.arange(1, len(values) + 1) + hits[-1])
    last = np.append(values[:-1] > values[1:], True) & (values > 0)  # never cut between equal values
    if not last.any():
        return 1.0
    at = int(np.argmax(np.where(last, f1, -1)))
    return float((values[at] + (values[at + 1] if at + 1 < len(values) else 0)) / 2)


def score_documents(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, score`` of every row; a null or empty text scores 0."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([density(fold(x), automaton) for x in batch["text"]], dtype=float)
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "score": found / (found + lexicon.cutoff)})
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, "doc_id long, score double")


def held_out(doc_id: Column) -> Column:
    """Every fifth document by checksum of its id: never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % FOLDS == 0


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = score_documents(docs, learn_lexicon(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
