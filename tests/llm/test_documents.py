"""Operators on documents, held against plain single-machine versions on small rows."""

from __future__ import annotations

import hashlib
import os
import pathlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from helpers import rows_of, sf_dir
from marquee.llm import blocks, bpe, exact_index, language_id, mixing, quality, queries, simhash, token_counts
from marquee.llm.components import connected_components

RANKS = queries.tokenizer_file(queries.RANKS_FILE)
TOKENIZER = queries.tokenizer_file(queries.TOKENIZER_FILE)

# Made-up texts that are hard to tokenize, hash or compare.
ODD_TEXTS = [
    None, "", " ", "\n\n  \t", "a", "A b", "a  b   c ", "it's we'll I'D", "naïve café – “quoted” x  y\u0085z",
    "数据 処理 한국어 🙂🙂 👩‍👩‍👧", "x" * 3000, "<|endoftext|> in <|endoftext|>text <|im_end|>", "1234567 89,0.5",
    "line\r\nbreak\r\n\r\n  end", "\x1c\x1f\x00 control", "word " * 5000, "the same text", "the same text", "THE SAME text",
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with extra columns whose names clash with those used by the operators."""
    rows = [(i, t, "key", i, "x", 1.0) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, `key` string, n_bytes long, fingerprint string, score double"
    ).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")


def test_token_counts_equal_those_of_whole_texts(odd, empty):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = {r.doc_id: r for r in token_counts.count_tokens(odd, TOKENIZER).collect()}
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 1024)
    assert token_counts.count_tokens(empty, TOKENIZER).count() == 0


def test_token_counts_with_a_sentencepiece_model(odd):
    import sentencepiece

    path = queries.tokenizer_file("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(odd, path).collect()}
    assert got == {i: len(model.encode(t or "")) for i, t in enumerate(ODD_TEXTS)}


def reference_encoding() -> tiktoken.Encoding:
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=bpe.read_ranks(RANKS), special_tokens={})


def test_encoding_equals_the_library_and_decodes_to_the_text(odd, empty):
    library = reference_encoding()
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(odd, RANKS), RANKS).collect()}
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        assert np.frombuffer(bytes(got[i].ids), "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()
    assert bpe.decode(bpe.encode(empty, RANKS), RANKS).count() == 0


@pytest.mark.parametrize("letters", ["x", "ab", "ACGT", "etaoinshr", "abcdefghijklmnopqrstuvwxyz", "=-", "0123456789"])
def test_words_of_few_letters_equal_the_library(letters):
    """Made-up words whose pairs overlap, repeat and turn into pairs of lower rank."""
    draw = random.Random(4)
    words = ["".join(draw.choices(letters, k=draw.randrange(1, 80))) for _ in range(2000)]
    words.append("".join(draw.choices(letters, k=5000)))
    library = reference_encoding()
    got = bpe.Vocabulary(RANKS).encode_words([w.encode() for w in words])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [library.encode_ordinary(w) for w in words]


def test_very_long_words_equal_the_library(spark):
    draw = random.Random(6)
    texts = ["".join(draw.choices(a, k=n)) for a, n in (("abcdefghijklmnopqrstuvwxyz", 100_000), ("ACGT", 100_000), ("x", 1_000_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = reference_encoding()
    for r in bpe.encode_and_decode(docs, RANKS).collect():
        assert bytes(r.decoded) == texts[r.doc_id].encode()
        if r.doc_id < 2:
            assert np.frombuffer(bytes(r.ids), "<u4").tolist() == library.encode_ordinary(texts[r.doc_id])


def test_encoding_of_a_table_equals_the_library(spark):
    folder = sf_dir("odd")
    library = reference_encoding()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = queries.document_encodings(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = np.array(library.encode_ordinary(texts[r.doc_id]), "<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(n: int, pairs: list[tuple[int, int]]) -> list[int]:
    label = list(range(n))
    for a, b in pairs:
        lo, hi = sorted((label[a], label[b]))
        label = [lo if x == hi else x for x in label]
    return label


def test_simhash_groups_equal_brute_force(spark, odd, empty):
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(150):
        words = list(base)
        for _ in range(draw.randrange(0, 12)):
            words[draw.randrange(len(words))] = "edited"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    prints = [plain_simhash(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    want = plain_components(len(texts), pairs)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in enumerate(prints)}
    assert len(set(want)) < len(texts) - 100
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7])
def test_bit_planes_find_all_near_pairs(radius):
    draw = np.random.default_rng(radius)
    prints = draw.integers(0, 2**64, 40, dtype=np.uint64)[draw.integers(0, 40, 700)]
    for _ in range(5):
        prints ^= np.uint64(1) << draw.integers(0, 64, 700).astype(np.uint64)
    i, j = simhash.near_pairs(prints, radius)
    apart = np.bitwise_count(prints[:, None] ^ prints)
    want = [(a, b) for a, b in zip(*np.nonzero(apart <= radius)) if a < b]
    assert sorted(zip(i.tolist(), j.tolist())) == want


def test_buckets_larger_than_a_tile_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE_ROWS", 16)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 8)
    chain = [0]
    for bit in range(63):
        chain.append(chain[-1] | 1 << bit)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(chain)]
    links = simhash.fingerprint_links(spark.createDataFrame(rows, "node long, fingerprint long"), 1)
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_components_of_random_links(spark):
    draw = random.Random(5)
    pairs = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(300, 340)]
    want = plain_components(341, pairs)
    links = spark.createDataFrame(pairs + [(7, 7), (None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: want[i] for pair in pairs if pair[0] != pair[1] for i in pair}


def test_long_texts_reach_workers_in_bounded_batches(spark):
    long_texts = spark.range(3000, numPartitions=1).select(F.expr("repeat('word ', 2000)").alias("text"))

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "bytes"])

    batches = blocks.map_texts(long_texts, sizes, "n bigint, bytes bigint").collect()
    assert sum(b["n"] for b in batches) == 3000
    assert max(b["bytes"] for b in batches) < 10 << 20


def test_labels_merge_into_the_smallest_position():
    label = blocks.merge_labels(np.arange(8), np.array([7, 3, 5]), np.array([3, 1, 5]))
    assert label.tolist() == [0, 1, 2, 1, 4, 5, 6, 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exact_duplicates_match_their_sql(spark, duck_for, folder):
    con = duck_for(sf_dir(folder))
    con.execute(f"CREATE OR REPLACE VIEW documents AS FROM '{sf_dir(folder)}/documents.parquet'")
    want = con.execute(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert rows_of(queries.document_duplicates(spark, sf_dir(folder)).collect()) == rows_of(want)


def test_digest_index_grows_by_new_texts_only(spark, empty):
    def docs(*rows):
        return spark.createDataFrame(rows, "doc_id long, text string")

    index = "grown_text_digests"
    exact_index.add_documents(docs((1, "a"), (2, "a"), (3, None)), index)
    second = docs((4, "a"), (5, "b"), (6, ""), (7, "b"))
    exact_index.add_documents(second, index)
    grown = exact_index.add_documents(second, index)
    assert sorted((r.keep_id, r.group_size) for r in grown.collect()) == [(2, 2), (3, 1), (7, 2)]
    assert {(r.doc_id, r.keep_id, r.kept) for r in exact_index.look_up(second, grown).collect()} == {
        (4, 2, False), (5, 7, False), (6, 3, False), (7, 7, True),
    }
    assert exact_index.exact_duplicates(empty).count() == 0


def test_index_is_joined_without_a_shuffle(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    index = exact_index.add_documents(docs, "joined_text_digests")
    batch = docs.select(exact_index.text_digest().alias("digest"))
    plan = batch.join(index.hint("merge"), "digest", "left_anti")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 1


def test_language_is_found_on_held_out_documents(spark):
    folder = sf_dir("sf0.01")
    lang = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, folder).join(lang, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_language_of_odd_texts(spark, odd, empty):
    assert language_id.reference_texts(empty) == {}
    refs = {"en": "the same text in a line with words and more of the words", "de": "und der text ist nicht lang"}
    got = {r.doc_id: r for r in language_id.identify_language(odd, refs).collect()}
    assert len(got) == len(ODD_TEXTS)
    for i, text in enumerate(ODD_TEXTS):
        letters = any(c.isalpha() for c in text or "")
        assert (got[i].lang_pred != "und") == letters
        assert 0 <= got[i].score <= 1
    assert got[16].lang_pred == "en"
    assert {r.lang_pred for r in language_id.identify_language(odd, {}).collect()} == {"und"}
    kept = language_id.with_known_language(odd, refs)
    assert kept.columns == odd.columns
    assert kept.count() == sum(any(c.isalpha() for c in t or "") for t in ODD_TEXTS)


def test_phrases_are_longest_matches_of_the_reference():
    reference, text = "abracadabra alakazam", "abrakadabra zamala cadabrab" * 3
    want, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in reference:
            size += 1
        at, want = at + size, want + 1
    counter = language_id.PhraseCounter({"x": reference, "y": "zzz"})
    data = np.frombuffer(text.encode() * 2, np.uint8)
    bounds = np.array([0, len(text), len(text), 2 * len(text)])
    assert counter.count(data, bounds)[:, 0].tolist() == [want, 0, want]


def test_quality_is_found_on_held_out_documents(spark):
    folder = sf_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = queries.document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    good, bad = ([r.predicted for r in rows if r.quality == q] for q in (1, 0))
    assert len(bad) > 50
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.1
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_of_odd_texts_and_without_labels(spark, odd, empty):
    labels = spark.createDataFrame([(i, i % 2) for i in range(12)] + [(3, None), (99, 1)], "doc_id long, label int")
    rows = quality.score_quality(odd, labels).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(ODD_TEXTS)))
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in quality.score_quality(odd, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(empty, labels).count() == 0


def test_ridge_equals_a_direct_solution(spark):
    draw = np.random.default_rng(1)
    x, y = draw.normal(size=(300, 3)), draw.integers(0, 2, 300).astype(float)
    features = quality.FourierFeatures(x.mean(axis=0), x.std(axis=0))
    rows = spark.createDataFrame(list(zip(x.tolist(), y.tolist())), "stats array<double>, label double").repartition(5)
    import pyarrow as pa

    z = features(pa.array(x.tolist()))
    want = np.linalg.solve(z.T @ z + quality.RIDGE * np.eye(z.shape[1]), z.T @ y)
    assert np.allclose(quality.fit_ridge(rows, features), want)


def sentence(draw: random.Random, n: int) -> list[str]:
    return [f"{draw.choice('abcdefgh')}{draw.randrange(3000)}" for _ in range(n)]


@pytest.mark.parametrize(
    "weights",
    [[5.0, 3.0, 1.0, 0.2, 0.013], [20.0] + [1.0] * 20, [300.0] + [1.0] * 300, [1 / (i + 1) for i in range(400)]],
)
def test_every_prefix_of_the_mix_is_within_a_block_of_the_weights(weights):
    n, total = 20_000, sum(weights)
    source, block = mixing.fair_order([int(n * w / total) + 1 for w in weights], weights)
    for i, weight in enumerate(weights):
        own = source == i
        assert (block[own] == np.arange(own.sum())).all()
        assert (np.abs(own.cumsum()[:n] - np.arange(1, n + 1) * weight / total) < 1 + 1e-6).all()


def test_sources_that_run_out_leave_their_share_to_the_others_by_weight():
    source, _ = mixing.fair_order([10, 4000, 2000], [7.0, 2.0, 1.0])
    assert np.bincount(source).tolist() == [10, 4000, 2000]
    assert (np.flatnonzero(source == 0) < 16).all()
    late = (source[100:] == 1).cumsum() - np.arange(1, len(source) - 99) * 2 / 3
    assert (np.abs(late) < 2).all()


def test_mix_keeps_every_row_and_follows_the_weights(spark, odd, empty):
    rows = [(i, ["a", "a", "a", "b", None][i % 5], "x" * 99, i % 7) for i in range(5000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, slot long")
    weights = {"a": 1.0, "b": 3.0}
    placed = mixing.mix_sources(docs, weights, block_bytes=1000).orderBy("slot").collect()
    assert sorted(r.doc_id for r in placed) == list(range(5000))
    early = [r.source for r in placed if r.slot < 100]
    assert 0.45 < early.count("b") / len(early) < 0.75
    ordered = mixing.in_mixed_order(docs, weights, block_bytes=1000)
    slot_of = {r.doc_id: r.slot for r in placed}
    assert ordered.columns == docs.columns
    order = [slot_of[r.doc_id] for r in ordered.collect()]
    assert order == sorted(order) and len(order) == 5000
    assert mixing.mix_sources(odd.withColumn("source", F.lit("one"))).count() == len(ODD_TEXTS)
    assert mixing.mix_sources(empty).count() == 0
    many = docs.withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 400))
    assert mixing.mix_sources(many, block_bytes=1000).count() == 5000
    equal = {f"s{i}": 1.0 for i in range(400)}
    first = mixing.mix_sources(many, equal, block_bytes=2000).where("slot < 400")
    assert first.select("source").distinct().count() == 400


def test_pipeline_stages_pass_on_whole_documents(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = sf_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = kept.count()
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
        assert 0.8 * before < kept.count() <= before
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == ids
    assert os.environ["TOKENIZER_DIR"]


def test_token_ids_carry_the_slot_of_their_document(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    rows = [(i, f"s{i % 3}", f"text {i} " * 60_000) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    slots = {r.doc_id: r.slot for r in mixing.mix_sources(docs).collect()}
    tokens = corpus_pipeline.tokenize(spark, corpus_pipeline.mix(spark, docs, ""), "")
    assert {r.doc_id: r.slot for r in tokens.select("doc_id", "slot").collect()} == slots
    assert len(set(slots.values())) > 3


def test_documents_without_any_language_label_are_kept(spark, odd):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = odd.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert kept.count() == sum(any(c.isalpha() for c in t or "") for t in ODD_TEXTS)
