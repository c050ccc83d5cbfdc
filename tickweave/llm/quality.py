"""Quality rules whose cutoffs carry a guarantee on wrongly rejected documents.

Every rule gives a document a badness score from 0 to 1 and rejects it above a
cutoff. Labelled documents choose the cutoffs: per stratum (a language, say) and
rule, cutoffs are tried from the loosest to the tightest, and a cutoff counts as
safe while an exact binomial test shows, at the corrected confidence, that at
most its share of good documents would be rejected. The allowed error is divided
by the number of rules and strata; trying cutoffs in a fixed order and stopping
at the first failure needs no further correction. A stratum with too few
labelled good documents for any proof keeps its documents.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickweave.llm import textscan

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def _repeats(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flags of the hashes that occur twice or more within their group."""
    keys = textscan.mixed(groups.astype(np.uint64)) ^ hashes
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    flags = np.zeros(len(keys), bool)
    flags[order[1:][same]] = True
    flags[order[:-1][same]] = True
    return flags


def _block_counts(block: textscan.Block) -> np.ndarray:
    starts, ends, bounds = block.words()
    n_words = np.diff(bounds)
    characters = (block.data & 0xC0) != 0x80
    spaces = textscan.SPACE[block.data]
    hashes, first = textscan.windows(block.hashes(starts, ends), bounds, 3)
    text_of_word = np.repeat(np.arange(len(block)), n_words)
    repeated = np.zeros(len(starts) + 2, bool)
    at = first[_repeats(text_of_word[first], hashes)]
    for i in range(3):
        repeated[at + i] = True
    in_text = np.zeros(len(repeated) + 1, np.int64)
    np.cumsum(repeated, out=in_text[1:])

    # Lines end at a newline or at the end of their text.
    breaks = np.flatnonzero(block.data == 0x0A)
    line_start = np.sort(np.concatenate([block.bounds[:-1], breaks + 1]), kind="stable")
    line_end = np.sort(np.concatenate([block.bounds[1:], breaks]), kind="stable")
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[filled], line_end[filled]
    text_of_line = np.searchsorted(block.bounds, line_start, "right") - 1
    keys = (textscan.mixed(text_of_line.astype(np.uint64))
            ^ block.hashes(line_start, line_end))
    distinct = np.unique(keys, return_index=True)[1]
    n_lines = np.bincount(text_of_line, minlength=len(block))
    n_distinct = np.bincount(text_of_line[distinct], minlength=len(block))
    return np.stack([
        n_words, block.per_text(characters & ~spaces), block.per_text(SYMBOLS[block.data]),
        n_lines - n_distinct, np.diff(in_text[bounds]), n_lines])


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def _counts(texts: pa.Array) -> pa.Array:
    parts = [_block_counts(b) for b in textscan.blocks(texts)]
    table = np.concatenate(parts, axis=1) if parts else np.zeros((len(COUNTS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(r, pa.int64()) for r in table], names=COUNTS)


def text_counts(text: str | Column) -> Column:
    """Counts of words, characters in words, symbols, repeated lines and repeated words.

    Words are runs of anything but ASCII white space. A repeated line equals an
    earlier line of its text and has a word. A repeated word lies in a window of
    three words found at least twice in the text. NULL counts as the empty text.
    """
    return _counts(text)


def rule_scores(counts: str) -> dict[str, Column]:
    """Badness from 0 to 1 by rule name, from the struct column ``counts``."""
    def share(part: str, whole: str) -> Column:
        return F.least(F.lit(1.0), F.coalesce(
            F.try_divide(F.col(f"{counts}.{part}"), F.col(f"{counts}.{whole}")), F.lit(0.0)))
    return {
        "symbols": share("n_symbols", "word_chars"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "repeated_words": share("n_repeat_words", "n_words"),
    }


def fails_base(counts: str, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """True for texts that are too short or repeat more than half of their words."""
    words = F.col(f"{counts}.n_words")
    return (words < min_words) | (
        100 * F.col(f"{counts}.n_repeat_words") > max_repeat_percent * words)


def at_most_probability(k: int, n: int, p: float) -> float:
    """Exact probability of at most ``k`` successes in ``n`` trials of chance ``p``."""
    def log_term(i: int) -> float:
        return (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                + i * math.log(p) + (n - i) * math.log1p(-p))
    if k >= n:
        return 1.0
    if k >= n * p:  # at or above the mean: over a third for sure, never small
        return max(0.3, 1 - math.exp(log_term(k + 1)))
    total, i, top = 0.0, k, log_term(k)
    while i >= 0 and (term := math.exp(log_term(i) - top)) > 1e-17:
        total, i = total + term, i - 1
    return math.exp(top) * total


def safe_cutoffs(labelled: DataFrame, is_good: Column, scores: dict[str, Column],
                 stratum: Column, max_rejected: float = 0.05, error: float = 0.05,
                 levels: int = 100) -> dict[str | None, dict[str, float]]:
    """The most useful safe cutoff of each rule, by stratum.

    With probability ``1 - error``, all rules together reject at most the share
    ``max_rejected`` of the good documents of every stratum. Of the safe cutoffs,
    the one with the largest surplus of bad over good rejected documents counts,
    and the loosest of equals. Only counts per stratum, rule and level reach this
    function, so the strata should be few (languages, not hosts).
    """
    bins = F.array(*[F.struct(F.lit(name).alias("rule"), F.ceil(s * levels).cast("int").alias("level"))
                     for name, s in scores.items()])
    counted = (labelled.select(stratum.alias("stratum"), is_good.alias("good"), F.explode(bins).alias("b"))
               .groupBy("stratum", "b.rule", "b.level")
               .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
               .collect())
    found: dict = defaultdict(dict)
    for row in counted:
        found[row["stratum"], row["rule"]][row["level"]] = row["good"], row["bad"]
    share, chance = max_rejected / len(scores), error / max(1, len(found))
    cutoffs: dict = defaultdict(dict)
    for (name, rule), by_level in found.items():
        n, good_over, surplus, most = sum(g for g, _ in by_level.values()), 0, 0, 0
        for level in range(levels - 1, -1, -1):
            good, bad = by_level.get(level + 1, (0, 0))
            good_over, surplus = good_over + good, surplus + bad - good
            if at_most_probability(good_over, n, share) > chance:
                break
            if surplus > most:
                cutoffs[name][rule], most = level / levels, surplus
    return dict(cutoffs)


def passes(cutoffs: dict[str | None, dict[str, float]], scores: dict[str, Column],
           stratum: Column) -> Column:
    """True unless a rule with a safe cutoff in the document's stratum rejects it."""
    bad = F.lit(False)
    for name, rules in cutoffs.items():
        over = F.lit(False)
        for rule, cutoff in rules.items():
            over = over | (scores[rule] > cutoff)
        bad = bad | (stratum.eqNullSafe(F.lit(name)) & over)
    return ~bad


def fit_cutoffs(counted: DataFrame, labels: DataFrame, counts: str = "counts") -> dict:
    """Safe cutoffs per language from ``counted`` (doc_id, lang, counts) and ``labels``.

    Only labelled documents that pass the base rule take part; quality 1 is good.
    """
    marks = (labels.where("quality IS NOT NULL").groupBy("doc_id")
             .agg(F.min("quality").alias("quality")))
    held = counted.where(~fails_base(counts)).join(marks, "doc_id")
    return safe_cutoffs(held, F.col("quality") == 1, rule_scores(counts), F.col("lang"))


def judged(counted: DataFrame, cutoffs: dict, counts: str = "counts") -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that have ``lang`` and ``counts``.

    Empty and NULL texts have no words and fail the base rule. Documents of an
    unknown language have their own cutoffs, if enough of them are labelled.
    """
    fine = passes(cutoffs, rule_scores(counts), F.col("lang"))
    return (counted.withColumn("base_failed", fails_base(counts))
            .withColumn("kept", ~F.col("base_failed") & fine))
