"""All stages of the corpus pipeline, on tables that the tests build."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from tessera.llm.common import stored, stored_alone

DOCUMENTS = "doc_id bigint, source string, lang string, text string, n_chars bigint"


def words(seed: int, n: int) -> str:
    """Made-up words, so that texts have nothing in common by chance."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def save(spark, folder, documents, labels, benchmark):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, "doc_id bigint, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id bigint, text string")):
        spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


def test_each_stage_takes_what_it_should(spark, tmp_path):
    shared, question = words(1, 70), words(2, 40)
    texts = {1: words(10, 120), 2: words(10, 120) + " " + words(11, 2),  # 2 is nearly 1
             3: words(12, 90) + " " + shared, 4: words(13, 90) + " " + shared,
             5: words(14, 60) + " " + question + " " + words(15, 60), 6: None, 7: "", 8: words(16, 30)}
    rows = [(i, None, "en", t, len(t or "")) for i, t in texts.items()]
    save(spark, tmp_path, rows + [rows[7]], [], [(1, question), (2, None)])
    docs, left = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        after = stored(stage(spark, docs, str(tmp_path)), name)
        if name != "packing":
            assert after.schema == docs.schema
            left[name] = {r.doc_id: r.text for r in after.collect()}
        docs = after
    assert left["toxicity"] == texts
    assert left["near_duplicates"].keys() == texts.keys() - {2}
    cut = left["repeated_passages"]
    assert cut[3] == texts[3] and shared not in cut[4] and cut[4].split() == texts[4].split()[:90]
    assert left["decontamination"].keys() == texts.keys() - {2, 5}
    assert {r.doc_id for r in docs.select("doc_id").collect()} == texts.keys() - {2, 5}


def test_empty_tables_give_an_empty_result(spark, tmp_path):
    save(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_tables_on_the_way_are_deleted(spark):
    made = []

    def steps():
        made.append(stored(spark.range(5), "first"))
        return made[0].where("id > 2")

    kept = stored(spark.range(3), "kept")
    assert stored_alone(steps, "last").count() == 2 and kept.count() == 3
    folders = [df.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0] for df in (made[0], kept)]
    assert [os.path.exists(f) for f in folders] == [False, True]
