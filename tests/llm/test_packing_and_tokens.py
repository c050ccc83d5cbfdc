import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickweave.llm import attribution, packing, pieces
from tickweave.llm.queries import PIECE_BPE, vocabulary
from tickweave.llm.tokens import encoder


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = True
    return found


TEXTS = ["", "a", " a  b ", "a \n b", "it's 's <|endoftext|> x", "tab\tand 　space", "é\U0001f600 ok", "end \n"]


def test_encoding_equals_the_tokenizer(tokenizer):
    for text in TEXTS:
        assert encoder(vocabulary()).encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_cuts_are_as_cheap_as_brute_force():
    random.seed(3)
    for _ in range(50):
        steps = [random.randint(1, 4) for _ in range(9)]
        at, price = [0, *itertools.accumulate(steps)], [0, *[random.choice([0, 1, 3]) for _ in steps]]

        def cost(cuts, at=at, price=price):
            ends = [0, *cuts]
            if any(b - a > 6 for a, b in itertools.pairwise(ends)):
                return 10 ** 9
            return sum(6 - b + a + price[at.index(b)] for a, b in itertools.pairwise(ends))
        best = min(cost([*c, at[-1]]) for n in range(len(at)) for c in itertools.combinations(at[1:-1], n))
        assert cost(packing.best_cuts(at, price, 6)) == best


def test_every_id_is_packed_once(documents, odd_rows, tokenizer):
    rows = packing.pack(documents(odd_rows), vocabulary(), limit=256).collect()
    found = {}
    for r in rows:
        ids = np.frombuffer(r.ids, np.uint32)
        assert len(ids) == r.length and zlib.crc32(r.ids) == r.ids_crc32
        found.setdefault(r.doc_id, []).append((r.start, ids.tolist()))
    for key, text in odd_rows:
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        got = [i for _, part in sorted(found[key]) for i in part]
        assert sorted(got) == sorted(expected * sum(k == key for k, _ in odd_rows))
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        at = 0
        for r in group:
            assert r.offset == at
            at += r.length
        assert at <= 256
    assert packing.pack(documents([]), vocabulary()).count() == 0


def test_line_tokens_add_up_to_the_document(documents, odd_rows):
    parts = attribution.part_tokens("text", attribution.line_borders("text"), vocabulary())
    for row in documents(odd_rows).select("text", parts.alias("parts")).collect():
        text = row.text or ""
        assert sum(p.n_tokens for p in row.parts) == len(encoder(vocabulary()).encode(text))
        assert "".join(text[p.start: p.end] for p in row.parts) == text


def test_a_token_across_a_border_has_one_owner(documents):
    rows = documents([(1, "x")]).selectExpr("' inter' AS a", "'national' AS b")
    got = attribution.field_tokens(rows, ["a", "b"], vocabulary(), between="").first()
    assert (got.a_tokens, got.b_tokens) == (1, 0)  # " international" is one token


def test_pieces_decode_exactly_and_score_best(documents, odd_rows):
    path = vocabulary(PIECE_BPE)
    coded = documents(odd_rows).select("text", pieces.encode("text", path).alias("ids"))
    for row in coded.select("text", pieces.decode("ids", path).alias("back")).collect():
        assert row.back == (row.text or "")
    model = pieces.pieces(path)
    for word in ["▁there", "▁abcab", "▁xyz"]:
        def best(rest):
            return 0.0 if not rest else max(
                model.score[rest[:n]] + best(rest[n:]) for n in range(1, len(rest) + 1) if rest[:n] in model.score)
        names = [model.raw[i].as_py().decode().replace(" ", "▁") for i in model.best(word)]
        assert "".join(names) == word
        assert sum(model.score[n] for n in names) == pytest.approx(best(word))
