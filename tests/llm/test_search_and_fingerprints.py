import math
import random
import re
from collections import Counter

import pytest
import xxhash

from tickweave.llm import simhash
from tickweave.llm.ranked_search import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda c: c.group().lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    """Scores of all documents for all items by the plain formula."""
    counts = [(key, Counter(terms(text))) for key, text in docs]
    n_docs = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in items.items():
        scores = []
        for key, own in counts:
            m = 50 + 50 * own.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * own[t] // (1000 * own[t] + 20 * m)) for t in set(terms(text)) if own[t])
            if score > 0 and key is not None:
                scores.append((-score, key))
        rows += [(item, i + 1, key, -score) for i, (score, key) in enumerate(sorted(scores)[:k])]
    return sorted(rows, key=str)


@pytest.mark.parametrize("k", [3, 500])
def test_search_equals_brute_force(spark, documents, odd_rows, k):
    random.seed(7)
    words = [f"{random.choice(['Wort', 'mot', 'É'])}{i}" for i in range(60)]
    rows = [*odd_rows, *[(i, " ".join(random.choices(words, weights=range(1, 61), k=random.randint(1, 40))))
                         for i in range(20, 400)]]
    items = {1: "WORT3, mot4-É5 É5 wort3", 2: None, 3: "unknown", None: " ".join(words), 5: "text of SAME line"}
    table = spark.createDataFrame([(i, t, 0) for i, t in items.items()], "item_id long, text string, rank int")
    got = ranked_search(documents(rows), table, k=k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == ranked(rows, items, k)
    several = ranked_search(documents(rows), table, k=k, pass_bytes=100)
    assert sorted(map(tuple, several.collect()), key=str) == ranked(rows, items, k)


def test_search_of_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked_search(documents([]), items).collect() == []
    assert ranked_search(documents([(1, "word")]), items.where("false")).collect() == []


def test_every_pair_of_bits_is_outside_a_mask():
    masks = simhash.covering_masks()
    assert len(masks) == 7
    for a in range(64):
        for b in range(64):
            assert any(not m >> a & 1 and not m >> b & 1 for m in masks)


def test_fingerprints_equal_the_plain_majority(documents, odd_rows):
    rows = [*odd_rows, (20, "One two  THREE four É"), (21, "one")]
    got = {r.doc_id: r.fingerprint for r in simhash.simhash_classes(documents(rows)).collect()}
    for key, text in rows:
        words = re.sub("[A-Z]", lambda c: c.group().lower(), text or "").split(" ")
        words = re.findall(r"[^\x20\x09-\x0D]+", " ".join(words))
        runs = [words[i: i + 3] for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(" ".join(r), 42) for r in runs]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[key] == f"{bits:016x}"


@pytest.mark.parametrize("compared", [64, 1])
def test_links_join_all_close_fingerprints(spark, compared):
    random.seed(8)
    values = {0, 3, -1, -2}
    for _ in range(40):  # made-up fingerprints, up to four bits apart
        base = random.getrandbits(64) - (1 << 63)
        values |= {base ^ (1 << random.randrange(63)) ^ (1 << random.randrange(63)) * random.randint(0, 1)
                   for _ in range(6)}

    def joined(links):
        root = {v: v for v in values}
        for a, b in links:
            root = {v: root[a] if r == root[b] else r for v, r in root.items()}
        return {frozenset(v for v in values if root[v] == r) for r in root.values()}
    prints = spark.createDataFrame([(v,) for v in values], "node long")
    got = [(r.a, r.b) for r in simhash.close_links(prints, compared).collect()]
    pairs = [(a, b) for a in values for b in values if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
    assert set(got) <= set(pairs) and joined(got) == joined(pairs)


def test_classes_of_documents(documents):
    text = " ".join(f"w{i}" for i in range(3000))  # made-up words
    rows = simhash.simhash_classes(documents([(4, text), (None, text), (9, text + " more"), (5, ""), (6, None), (7, "z")]))
    assert {r.doc_id: r.component_id for r in rows.collect()} == {4: 4, None: 4, 9: 4, 5: 5, 6: 5, 7: 7}
    assert simhash.simhash_classes(documents([])).collect() == []
