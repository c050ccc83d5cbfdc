"""The published corpus functions and the cleaning pipeline over whole tables, odd and empty ones too."""

import hashlib
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickweave.llm import queries

SPACE = "[\x20\x09-\x0D]"

PER_DOCUMENT = {
    queries.sharded_documents: {"doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"},
    queries.exact_duplicates: {"doc_id", "keep_id", "group_size", "kept", "text_sha256"},
    queries.toxicity_scores: {"doc_id", "held_out", "score", "predicted"},
    queries.quality_verdicts: {"doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept"},
    queries.near_duplicate_classes: {"doc_id", "class_id", "kept"},
    queries.fingerprint_classes: {"doc_id", "fingerprint", "component_id"},
}


def texts(spark, root):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}


@pytest.fixture(scope="module")
def empty(spark, data_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "pages", "benchmark"):
        spark.read.parquet(f"{data_dir}/odd/{name}.parquet").where("false").write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("function", PER_DOCUMENT, ids=lambda f: f.__name__)
def test_one_row_for_each_document(spark, data_dir, empty, function):
    got = function(spark, f"{data_dir}/odd")
    assert PER_DOCUMENT[function] <= set(got.columns)
    assert sorted(r.doc_id for r in got.select("doc_id").collect()) == sorted(texts(spark, f"{data_dir}/odd"))
    assert function(spark, empty).count() == 0


@pytest.mark.parametrize("function", [queries.packed_documents, queries.near_duplicate_lines, queries.page_texts,
                                      queries.piece_encoding, queries.line_tokens, queries.benchmark_matches],
                         ids=lambda f: f.__name__)
def test_empty_tables_give_no_rows(spark, empty, function):
    assert function(spark, empty).count() == 0


def test_quality_counts_equal_plain_python(spark, data_dir):
    root = f"{data_dir}/odd"
    found = {r.doc_id: r for r in queries.quality_verdicts(spark, root).collect()}
    for doc_id, text in texts(spark, root).items():
        words = [w for w in re.split(SPACE, text) if w]
        lines = [line for line in text.split("\n") if re.sub(SPACE, "", line)]
        runs = Counter(zip(words, words[1:], words[2:]))
        repeated = {at + k for at in range(len(words) - 2) for k in range(3) if runs[tuple(words[at: at + 3])] > 1}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_hashes_and_groups_equal_plain_python(spark, data_dir):
    root = f"{data_dir}/odd"
    known = texts(spark, root)
    groups = {}
    for doc_id, text in known.items():
        groups.setdefault(re.sub(SPACE, "", text), []).append((-len(text), doc_id))
    for r in queries.exact_duplicates(spark, root).collect():
        text = re.sub(SPACE, "", known[r.doc_id])
        keep = min(groups[text])[1]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (
            keep, len(groups[text]), r.doc_id == keep, hashlib.sha256(text.encode()).hexdigest())


def test_held_out_documents_and_toxicity_labels(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    scores = queries.toxicity_scores(spark, root)
    rows = scores.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 and r.predicted == (r.score >= 0.3) for r in rows)
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert sum(toxic) > 0.8 * len(toxic) and sum(clean) < 0.02 * len(clean)


def test_pipeline_removes_copies_and_keeps_clean_documents(spark, data_dir, tmp_path):
    """Given documents, with one clean text repeated exactly and with a changed last word."""
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = {r.doc_id for r in corpus_pipeline.run(spark, root).select("doc_id").collect()}
    chosen = docs.where(F.col("doc_id").isin(sorted(before)) & (F.size(F.split("text", " ")) > 100)).orderBy("doc_id").limit(1)
    copies = [chosen.withColumns({"doc_id": F.lit(10 ** 9 + n).cast(docs.schema["doc_id"].dataType),
                                  "text": F.concat("text", F.lit(end))}) for n, end in enumerate(("", " \n", " more"))]
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    for copy in copies:
        docs = docs.unionByName(copy)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    after = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()}
    [original] = [r.doc_id for r in chosen.collect()]
    assert before - {original} == {i for i in after if i < 10 ** 9} - {original}
    assert len(after & {original, *range(10 ** 9, 10 ** 9 + 3)}) == 1
