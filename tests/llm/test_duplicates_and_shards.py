import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tickweave.llm import exact, lines, near, sharding
from tickweave.llm.components import components


def test_exact_duplicates_and_their_removal(documents, odd_rows):
    docs = documents([*odd_rows, (9, "s a m e "), (10, "other")])
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact.exact_duplicates(docs).collect()}
    assert got[9] == (9, 3, True) and got[8] == (9, 3, False)
    assert got[1] == (3, 3, False) and got[3] == (3, 3, True)
    assert got[7] == (6, 2, False) and got[10] == (10, 1, True) and got[None] == (None, 1, True)
    kept = exact.without_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 5, 6, 9, 10]
    assert exact.without_copies(documents([])).count() == 0


def test_largest_shard_is_as_small_as_possible():
    random.seed(5)
    for _ in range(100):
        sizes = [random.randint(1, 9) for _ in range(random.randint(4, 8))]
        starts = sharding.smallest_split(sizes, 3)

        def largest(cuts, sizes=sizes):
            return max(sum(sizes[a:b]) for a, b in itertools.pairwise([0, *cuts, len(sizes)]))
        assert len(starts) == 3
        assert largest(starts[1:]) == min(largest(c) for c in itertools.combinations_with_replacement(
            range(len(sizes) + 1), 2))


def test_shards_beside_large_groups_are_even(documents):
    """Groups of a third, or two of a fifth, of all bytes get shards of their own; the rest is even."""
    random.seed(6)
    small = [(i, "x" * random.randint(50, 150) + str(i)) for i in range(6000)]
    for groups in ([200], [120, 120], [120, 120, 40]):  # copies of texts of 1,000 characters for each group
        copies = [(10_000 * (g + 1) + i, chr(97 + g) * 3000) for g, n in enumerate(groups) for i in range(n)]
        sizes = {}
        for r in sharding.shard(documents(small + copies), shards=10).collect():
            sizes.setdefault(r.shard, [0, set()])
            sizes[r.shard][0] += r.size
            sizes[r.shard][1].add(r.size == 3016)
        assert set(sizes) == set(range(10))
        own = [size for size, kinds in sizes.values() if kinds == {True}]
        rest = [size for size, kinds in sizes.values() if kinds != {True}]
        fair = sum(rest) / len(rest)
        assert len(own) >= sum(n * 3016 > fair * 1.2 for n in groups)
        assert all(0.9 * fair < size < 1.1 * fair for size in rest)


def test_an_even_split_next_to_the_smallest_capacity():
    random.seed(7)
    sizes = [random.randint(50, 150) for _ in range(10000)]
    starts = sharding.smallest_split(sizes, 39)
    filled = [sum(sizes[a:b]) for a, b in itertools.pairwise([*starts, len(sizes)])]
    assert max(filled) < 1.01 * sum(sizes) / 39 and min(filled) > 0.99 * sum(sizes) / 39
    for place in (0, 700, 10000):
        large = sizes[:place] + [sum(sizes) // 2] + sizes[place:]
        assert sharding.above_fair_share(large, 40) == [place]


def test_shards_keep_copies_together_and_slots_gapless(documents, odd_rows):
    docs = documents([*odd_rows, *[(i, f"text {i % 50} " * (i % 7)) for i in range(20, 220)]])
    rows = sharding.shard(docs, shards=4, slot_rows=10).collect()
    assert len(rows) == docs.count()
    shards = {}
    for r in rows:
        assert shards.setdefault(r.text_crc32, r.shard) == r.shard
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard(documents([])).count() == 0


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, **{k: 100 for k in range(101, 140)}}


def test_near_duplicates_equal_brute_force(documents, odd_rows):
    random.seed(1)
    base = [f"w{random.randint(0, 10 ** 6)}" for _ in range(200)]
    rows = list(odd_rows)
    for i in range(20, 60):  # made-up copies with some words replaced
        copy = list(base)
        for _ in range(i % 9):
            copy[random.randrange(200)] = f"x{i}{random.random()}"
        rows.append((i, " ".join(copy)))

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))] if words else []
        return {(run, runs[:k].count(run)) for k, run in enumerate(runs)} if len(runs) < 500 else {text}
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        same = (rows[a][1] or "") == (rows[b][1] or "")
        if same or (sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])):
            group = [group[a] if g == group[b] else g for g in group]
    for size in (1000, 5):
        got = {r.doc_id: r.class_id for r in near.near_duplicates(documents(rows), group_size=size).collect()}
        for g in set(group):
            ids = [rows[k][0] for k in range(len(rows)) if group[k] == g]
            assert {got[i] for i in ids} == {min((i for i in ids if i is not None), default=None)}
    assert near.without_near_copies(documents([])).count() == 0


def test_near_copy_without_an_id_is_found(documents):
    text = " ".join(f"w{i}" for i in range(200))  # made-up words
    rows = near.near_duplicates(documents([(None, text), (7, text + " more")])).collect()
    assert {(r.doc_id, r.class_id, r.kept) for r in rows} == {(None, 7, False), (7, 7, True)}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2, 5, 30])
def test_bit_parallel_distance_equals_the_full_table(spark, edits):
    random.seed(edits)
    pairs = [("", ""), ("", "ab"), ("a", "a"), ("é", "\U0001f600é"), ("x" * 300, "y" + "x" * 300)]
    for _ in range(300):  # made-up texts, a few edits apart
        text = [random.choice("abc \U0001f600é") for _ in range(random.randint(0, 90))]
        copy = list(text)
        for _ in range(random.randint(0, edits + 2)):
            at = random.randint(0, len(copy))
            copy[at: at + random.randint(0, 1)] = random.choice([[], ["a"], ["b", "c"]])
        pairs.append(tuple(sorted(("".join(text), "".join(copy)), key=len)))
    found = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", lines.edit_distance_within(F.col("a"), F.col("b"), edits).alias("d")).collect()
    for r in found:
        true = distance(r.a, r.b)
        assert r.d == true if true <= edits else r.d > edits, (r.a, r.b)


def test_near_lines_equal_brute_force(documents):
    random.seed(2)
    texts = []
    for _ in range(12):
        line = [random.choice("abcdefgh ") for _ in range(30)]
        for _ in range(6):  # made-up lines, up to three edits apart
            copy = list(line)
            for _ in range(random.randint(0, 3)):
                at = random.randrange(len(copy))
                copy[at: at + 1] = random.choice([[], ["z"], [copy[at], "y"]])
            texts.append("".join(copy))
    different = set(texts)
    expected = {a: sum(a != b and distance(a, b) <= 2 for b in different) for a in different}
    docs = documents([(1, "\n".join(texts)), (2, None), (3, "short\nshorr\n"), (4, "")])
    got = {r.line: r.n_links for r in lines.near_lines(docs).collect()}
    assert got == {**expected, "short": 0, "shorr": 0}


def test_short_lines_have_partners_within_one_edit(documents):
    random.seed(3)
    texts = {"Heti eror anesti.", "Heti, eror anesti."}
    for size in range(5, 29):
        line = [random.choice("abcdefgh ") for _ in range(size)]
        for _ in range(8):  # made-up lines, up to two edits apart
            copy = list(line)
            for _ in range(random.randint(0, 2)):
                at = random.randrange(len(copy))
                copy[at: at + 1] = random.choice([[], ["z"], [copy[at], "y"]])
            texts.add("".join(copy))

    def linked(a, b):
        size = min(len(a), len(b))
        return a != b and distance(a, b) <= (size >= 8) + (size >= 24)
    got = {r.line: r.n_links for r in lines.near_lines(documents([(1, "\n".join(texts))])).collect()}
    assert got == {a: sum(linked(a, b) for b in texts) for a in texts} and got["Heti eror anesti."] == 1


def test_columns_with_clashing_names_stay(documents):
    names = ["_length", "_prefix", "_word", "_bits", "_normal", "_survives", "_node", "_gone", "node", "key", "hash", "row"]
    docs = documents([(1, "same text"), (2, "same text"), (3, "other")]).drop("row")
    for name in names:
        docs = docs.selectExpr("*", f"doc_id * 10 AS `{name}`")
    for kept in (exact.without_copies(docs), near.without_near_copies(docs)):
        assert kept.columns == docs.columns
        assert sorted((r.doc_id, r._node, r.key) for r in kept.collect()) == [(1, 10, 10), (3, 30, 30)]
