"""Corpus operators on documents, against brute-force versions and round trips over small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tessera.llm import attribution, decontamination, fingerprints, near_duplicates, quality, toxicity
from tessera.llm.encoding import TokenEncoder
from tessera.llm.labelled import held_out, labelled_sample
from tessera.llm.packing import pack

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, bucket string"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(n)]


def documents(spark, texts: dict):
    """Documents with a column whose name operators could use for themselves."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x") for i, t in texts.items()], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shingle_set(text: str | None) -> set:
    found = [w.lower() for w in (text or "").split()]
    return {tuple(found[i:i + 5]) for i in range(len(found) - 4)} if len(found) >= 5 else {tuple(found)} - {()}


def test_near_duplicates_equal_all_pairs(spark):
    rng, texts = random.Random(1), {}
    for group in range(12):
        base = words(rng, rng.choice([3, 20, 60, 200]))
        for copy in range(rng.choice([1, 2, 9])):
            own = list(base)
            for _ in range(copy % 4):
                own[rng.randrange(len(own))] = "changed"
            texts[100 * copy + group] = " ".join(own)
    texts |= {900: None, 901: "", 902: " \t\n", 903: "one", 904: "ONE", 905: texts[0].upper().replace("É", "é")}
    assert_equal_to_all_pairs(spark, texts)


def assert_equal_to_all_pairs(spark, texts: dict) -> None:
    sets, root = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}

    def find(i):
        return i if root[i] == i else find(root[i])

    for i in texts:
        for j in texts:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    got = near_duplicates.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(sets[i]), find(i), find(i) == i) for i in texts}


def test_crowds_with_a_common_passage_equal_all_pairs(spark):
    """Hundreds of documents share most of their words, a few of them nearly all."""
    rng, texts = random.Random(7), {}
    passage = words(rng, 60)
    for i in range(500):
        own = passage + words(rng, 25) if i < 400 or i % 10 else texts[i - 300].split()
        if i >= 400 and i % 10 == 0:
            own[rng.randrange(60, 80)] = "changed"
        texts[i] = " ".join(own)
    sizes = near_duplicates.buckets(near_duplicates.signed(documents(spark, texts), 5).withColumnRenamed("doc_id", "id"))
    assert sizes.where("crowded").count() > 0
    assert_equal_to_all_pairs(spark, texts)


def test_alike_sets_share_a_rare_shingle(spark):
    rng = np.random.default_rng(3)
    common = rng.integers(-2 ** 62, 2 ** 62, 40)
    rows = []
    for i in range(0, 200, 2):
        own = rng.integers(-2 ** 62, 2 ** 62, rng.integers(1, 60))
        both = np.concatenate([common[:rng.integers(0, 40)], own])
        changed = both.copy()
        changed[:len(both) // 8] = rng.integers(-2 ** 62, 2 ** 62, len(both) // 8)
        rows += [(i, sorted(both.tolist())), (i + 1, sorted(changed.tolist()))]
    found = near_duplicates.rarest_shingles(spark.createDataFrame(rows, "doc_id bigint, grams array<bigint>").repartition(3), 75)
    keys = {}
    for row in found.collect():
        keys.setdefault(row.id, set()).add(row.bucket)
    assert len(rows) == len(keys)
    for (i, a), (j, b) in zip(rows[::2], rows[1::2]):
        assert keys[i] & keys[j] or 4 * len(set(a) & set(b)) < 3 * len(set(a) | set(b))


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(documents(spark, {1: "a"}).limit(0)).count() == 0


def test_signatures_estimate_likeness():
    values = near_duplicates.mix(np.arange(1, 1501, dtype=np.uint64))
    a, b = near_duplicates.signatures([values[:1000], values[500:]])
    assert abs((a == b).mean() - 1 / 3) < 0.13


def test_fingerprints_keep_their_guarantee(spark):
    rng = random.Random(2)
    shared = words(rng, 8)  # k + window - 1
    rows = [(i, " ".join(words(rng, rng.randint(0, 30)) + shared + words(rng, rng.randint(0, 30)))) for i in range(40)]
    found = spark.createDataFrame([*rows, (40, None), (41, ""), (42, "one  two"), (43, "one two")], "i int, t string").select(
        "i", fingerprints.fingerprint(F.col("t")).alias("f")).select(
        "i", fingerprints.hashes(F.col("f")).alias("h"), fingerprints.positions(F.col("f")).alias("p"),
        fingerprints.as_text(F.col("f")).alias("s")).orderBy("i").collect()
    for row, (_, text) in zip(found, rows):
        assert set(row.h) & set(found[0].h)
        assert row.p == sorted(row.p) and row.p[-1] <= len(text.split()) - 5
        assert max(np.diff(row.p), default=0) <= 4
    assert found[40].s == found[41].s and found[42].s == found[43].s != found[41].s


def test_word_memory_gives_the_ids_of_the_tokenizer(tokenizer):
    rng = random.Random(3)
    letters = "abÉé'st.,!? \n\t\r\x0b\x1c\x85\xa0 ́<|>09漢字🙂ΣİﬁＡ"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)]
    texts += ["a<|endoftext|>b <|endoftext|>", "it's I'LL", "é e ́"]
    encoder, whole = TokenEncoder(tokenizer, max_words=500), Tokenizer.from_file(tokenizer)
    assert encoder.by_word
    for i in range(0, len(texts), 100):
        for text, ids in zip(texts[i:i + 100], encoder.encode(texts[i:i + 100])):
            assert np.frombuffer(ids, encoder.kind).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_packing_is_gapless_and_keeps_every_token(spark, tokenizer):
    rng = random.Random(4)
    texts = {i: " ".join(words(rng, rng.choice([0, 1, 30, 400]))) for i in range(60)} | {60: None}
    pieces = pack(documents(spark, texts).repartition(5), tokenizer, length=64).collect()
    whole, at = Tokenizer.from_file(tokenizer), 0
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.sequence_id * 64 + piece.offset == at
        at += piece.length
    for i, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 2] and own[0].doc_tokens == len(ids)


def test_tokens_belong_to_the_part_with_most_of_them(spark):
    assert attribution.tokens_by_part(np.array([2, 4, 3]), np.array([3, 3, 9])).tolist() == [1, 0, 2]
    assert attribution.tokens_by_part(np.array([4]), np.array([1, 3, 4])).tolist() == [0, 1, 0]
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = {1: "One line.\nAnother,\n\n\n longer one é\n", 2: None, 3: "", 4: "\n"}
    docs = documents(spark, texts)
    rows = attribution.count_tokens(docs, attribution.paragraphs(F.col("text")), ranks).collect()
    for i, text in texts.items():
        own = [r for r in rows if r.doc_id == i]
        assert sum(r.n_tokens for r in own) == len(attribution.ranked(ranks)[0].encode_ordinary(text or ""))
        assert sum(r.n_bytes for r in own) == len((text or "").encode())


def test_reworded_benchmark_passages_are_found(spark):
    rng = random.Random(5)
    items = [words(rng, rng.randint(15, 60)) for _ in range(20)]
    texts = {i: " ".join(words(rng, 300)) for i in range(30)} | {90: None, 91: ""}
    for i in range(10):
        reworded = [w if rng.random() > 0.15 else "other" for w in items[i]]
        at = rng.randint(0, 200)
        before = texts[i].split()
        texts[i] = " ".join(before[:at] + reworded + before[at:])
    texts[10] = " ".join(items[10]).upper()
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(98, None), (99, " ")], "item_id bigint, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(11)]
    assert decontamination.find_leaks(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_long_benchmark_passages_are_found(spark):
    rng = random.Random(9)
    items = [words(rng, n) for n in (100, 200, 300, 300, 600)]
    texts = {i: " ".join(words(rng, 210 + 7 * i) + item + words(rng, 200)) for i, item in enumerate(items)}
    texts |= {i: " ".join(words(rng, 500)) for i in range(10, 20)}
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(5)]


def test_short_passages_of_a_large_benchmark_are_found(spark):
    rng = random.Random(10)
    common, weights = words(rng, 3000), [1 / (i + 3) for i in range(3000)]
    items = [rng.choices(common, weights, k=rng.randint(15, 24)) for _ in range(2000)]
    texts = {}
    for i in range(0, 2000, 2):
        reworded = [rng.choices(common, weights)[0] if j % 5 == 2 else w for j, w in enumerate(items[i])]
        texts[i] = " ".join(rng.choices(common, weights, k=100) + reworded + rng.choices(common, weights, k=100))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert np.mean([(i, i) in found for i in texts]) > 0.97


@pytest.mark.parametrize("module, column", [(toxicity, "toxic"), (quality, "quality")])
def test_classifiers_are_right_on_held_out_texts(spark, module, column):
    rng = random.Random(7)
    texts, labels = {}, []
    for i in range(500):
        text, label = words(rng, rng.randint(20, 80)), i % 3 == 0
        for _ in range(5 * label):  # made-up marker words
            text[rng.randrange(len(text))] = rng.choice(["ZZQ!!", "##XK"])
        texts[i] = " ".join(text)
        labels.append((i, int(label)))
    docs = documents(spark, texts | {900: None, 901: ""})
    train, score = (getattr(module, f"{verb}_{module.__name__.rsplit('.', 1)[-1]}") for verb in ("train", "score"))
    model = train(docs, spark.createDataFrame(labels, f"doc_id bigint, {column} int"))
    scored = {r.doc_id: r.s for r in score(docs, model, "s").collect()}
    from zlib import crc32
    held = [i for i in texts if crc32(str(i).encode()) % 5 == 0]
    assert len(scored) == 502 and all(0 <= s <= 1 for s in scored.values())
    assert np.mean([(scored[i] >= 0.5) == (i % 3 == 0) for i in held]) > 0.93


def test_a_very_long_text_does_not_end_the_training_sample(spark):
    docs = documents(spark, {i: "x" * (5000 if i % 10 == 0 else 20) for i in range(200)})
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, toxic int")
    texts, found = labelled_sample(docs, labels, "toxic", 1000, 4000)
    n = labels.where(~held_out(F.col("doc_id")) & (F.col("doc_id") % 10 != 0)).count()
    assert len(texts) == len(found) == n


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1), (3, 1), (4, 1)]])
def test_all_documents_stay_if_labels_teach_nothing(spark, tmp_path, labels):
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = documents(spark, {i: f"text {i}" for i in range(10)})
    assert corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).count() == 10
