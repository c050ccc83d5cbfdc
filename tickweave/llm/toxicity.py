"""A toxicity score learned from many weak voters.

Voters look for words of a lexicon or for a pattern and vote "toxic" or stay silent.
Short fixed lexicons cover common insults; further lexicons are mined from labelled
documents: word stems that toxic documents hold far more often than chance allows. A
generative label model then estimates, from how often votes coincide over all training
documents, how often each voter fires on toxic and on other documents. Voters that
repeat each other beyond that count for less. A logistic regression trained on the
model's posterior labels gives the score.

A document is reduced to the bit mask of its votes, so both models need only the number
of documents per mask: at most 2**16 rows, whatever the size of the corpus.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

#: Common insults by language, as stems.
INSULTS = {
    "en": "idiot moron stupi scum loser trash worth pathe disgu clown dumb jerk crap bastar retar",
    "fr": "abrut cretin crétin débil imbéc connar salop ordur racai minab bouff",
    "de": "dummk trott arsch abscha idiot volli versag drecks schwac wider",
    "es": "estup imbéc idiot basura escori inútil asque payaso pendej canall",
}
#: Other signs: masked swear words, an insult right after a pronoun, rows of exclamation marks.
PATTERNS = [
    re.compile(r"\b[a-z]\*{2,}[a-z]*\b"),
    re.compile(r"\b(?:you|tu|du|eres|vous|sie)\s+(?:\w+\s+)?(?:idiot|moron|loser|stupid|scum|clown)"),
    re.compile(r"!{3,}"),
    re.compile(r"\b(?:hate|kill|haine|hass|odio)\b"),
]
WORD = re.compile(r"[^\W\d_]+")
SHORTEST, LONGEST = 3, 8  # characters of a stem
MINED = 8
N_VOTERS = MINED + len(INSULTS) + len(PATTERNS)


@F.arrow_udf(ArrayType(StringType()))
def stems(texts: pa.Array) -> pa.Array:
    """The different beginnings of each text's words, in lower case."""
    def each(part: pa.Array) -> Iterator[set[str]]:
        for text in part:
            words = set(WORD.findall((text.as_py() or "").lower()))
            yield {w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)}
    kind = pa.list_(pa.string())
    parts = [pa.array(map(list, each(texts[i: i + 100])), kind) for i in range(0, len(texts), 100)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def mine_stems(labelled: DataFrame, limit: int = 4000, error: float = 0.05) -> list[str]:
    """Stems that mark toxic documents, from ``text`` and the boolean ``toxic``.

    A stem in n documents, k of them toxic, counts if chance alone would hardly give
    any stem such a share (Chernoff bound, corrected for a hundred thousand stems) and four in
    five of its documents are toxic. At most ``limit`` stems, the most frequent first;
    of stems that start alike and stand in the same documents, the longest stays.
    """
    counts = (labelled.select("toxic", F.explode(stems("text")).alias("stem"))
              .groupBy("stem").agg(F.count("*").alias("n"), F.count_if("toxic").alias("k"))
              .where("k > 2 AND k > 0.8 * n"))
    share = labelled.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    k, n = F.col("k"), F.col("n")
    surprise = k * F.log(k / n / share) + F.when(
        k < n, (n - k) * F.log((1 - k / n) / (1 - share))).otherwise(0.0)
    found = {r["stem"]: r["k"] for r in counts.where(surprise > math.log(1e5 / error))
             .orderBy(F.desc("k"), "stem").limit(limit).collect()}
    covered = {s[:-1] for s, k in found.items() if k > 0.95 * found.get(s[:-1], math.inf)}
    return [s for s in found if s not in covered]


def votes(text: str, mined: list[str]) -> Column:
    """A bit mask of the voters that call the text toxic; 0 for a NULL or empty text."""
    voter = {s: zlib.crc32(s.encode()) % MINED for s in mined}
    lists = {s: 1 << i for s, i in voter.items()}
    for i, words in enumerate(INSULTS.values(), MINED):
        for word in words.split():
            lists[word] = lists.get(word, 0) | 1 << i
    heads = frozenset(s[:SHORTEST] for s in lists)

    @F.arrow_udf(LongType())
    def masks(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts:
            text, mask = (text.as_py() or "").lower(), 0
            for word in set(WORD.findall(text)):
                if word[:SHORTEST] in heads:
                    for n in range(SHORTEST, min(LONGEST, len(word)) + 1):
                        mask |= lists.get(word[:n], 0)
            found.append(mask + sum(1 << i for i, p in enumerate(PATTERNS, MINED + len(INSULTS))
                                    if p.search(text)))
        return pa.array(found, pa.int64())
    return masks(text)


def label_model(fired: np.ndarray, n: np.ndarray, toxic: np.ndarray, seen: np.ndarray,
                steps: int = 30) -> np.ndarray:
    """Posterior chance of being toxic for every vote pattern.

    ``fired`` holds one row of 0/1 votes per pattern and ``n`` its documents; of them,
    ``seen`` are labelled and ``toxic`` are labelled toxic. Labels start the estimate;
    expectation maximisation goes on with the documents that have none. A voter's weight
    falls with its correlation to others among toxic documents.
    """
    rate = (toxic.sum() + 1) / (seen.sum() + 2)
    fires = np.stack([  # how often each voter fires on other and on toxic documents
        ((seen - toxic) @ fired + 0.01) / ((seen - toxic).sum() + 1),
        (toxic @ fired + 0.1) / (toxic.sum() + 1)]).clip(1e-6, 1 - 1e-6)
    weight = np.ones(fired.shape[1])
    for _ in range(steps):
        evidence = (fired * np.log(fires[1] / fires[0])
                    + (1 - fired) * np.log((1 - fires[1]) / (1 - fires[0]))) @ weight
        posterior = 1 / (1 + np.exp(-np.clip(evidence + math.log(rate / (1 - rate)), -30, 30)))
        of_class = [(n - seen) * (1 - posterior) + seen - toxic, (n - seen) * posterior + toxic]
        for c, by_pattern in enumerate(of_class):
            fires[c] = ((by_pattern @ fired + 0.01) / (by_pattern.sum() + 1)).clip(1e-6, 1 - 1e-6)
        apart, spread = fired - fires[1], np.sqrt(fires[1] * (1 - fires[1]))
        shared = ((apart * of_class[1][:, None]).T @ apart / (of_class[1].sum() + 1)
                  / np.outer(spread, spread))
        np.fill_diagonal(shared, 0)
        weight = 1 / (1 + np.where(shared > 0.2, shared, 0).sum(axis=1))
        rate = float(np.clip(of_class[1].sum() / n.sum(), 1e-6, 1 - 1e-6))
    return posterior


def logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights (the constant last) of a logistic regression on soft labels ``y``."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-6])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (n * (y - p)) - penalty @ w
        curve = (x * (n * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + penalty
        step = np.linalg.solve(curve, slope)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass
class Model:
    """Mined stems and the weight of each voter, the constant last."""

    mined: list[str]
    weights: list[float]

    def score(self, mask: Column) -> Column:
        """Chance from 0 to 1 that a document with these votes is toxic."""
        total = F.lit(self.weights[-1])
        for i, weight in enumerate(self.weights[:-1]):
            total = total + F.getbit(mask, F.lit(i)) * F.lit(weight)
        return 1 / (1 + F.exp(-total))


def fit(docs: DataFrame, labels: DataFrame, mined_from: int = 20_000) -> Model:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    Stems are mined from at most ``mined_from`` labelled documents, chosen by a hash of
    their id; everything else counts all documents. Texts without a label take part in the label model. Without labels of both classes
    nothing is mined and the fixed lexicons decide.
    """
    marks = (labels.where("toxic IS NOT NULL").groupBy("doc_id")
             .agg((F.max("toxic") == 1).alias("toxic")))
    sample = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(mined_from)
    mined = mine_stems(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    counted = (docs.select("doc_id", votes("text", mined).alias("mask")).join(marks, "doc_id", "left")
               .groupBy("mask").agg(F.count("*"), F.count("toxic"), F.count_if("toxic")).collect())
    if not counted:
        return Model(mined, [1.0] * N_VOTERS + [-3.0])
    masks, n, seen, toxic = np.array(counted, np.int64).T
    fired = (masks[:, None] >> np.arange(N_VOTERS) & 1).astype(float)
    posterior = label_model(fired, n, toxic, seen)
    return Model(mined, logistic(fired, posterior, n.astype(float)).tolist())
