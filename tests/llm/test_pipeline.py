"""The whole pipeline on a few made-up documents whose fate is known."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from market_breadth.llm.tables import saved, saved_alone


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer's vocabulary")
def test_each_document_meets_its_fate(spark, scratch_dir):
    random.seed(21)
    word = lambda: "".join(random.choices("aeiou", k=2)) + "".join(random.choices("bcdfglmnprst", k=random.randint(1, 4)))
    prose = lambda n=120: "\n".join(" ".join(word() for _ in range(12)) + "." for _ in range(n // 12))
    clean, copied, passage = prose(), prose(), " ".join(word() for _ in range(40))
    near = copied.replace(copied.split()[30], "changed", 1)
    texts = {
        1: clean, 2: copied, 3: copied, 4: near, 5: "too short", 6: f"{prose()}\n{passage}\n{prose()}", 7: None, 8: "",
        9: "again and again " * 60, 10: f"{prose()}\n{clean.splitlines()[0].upper()}", 11: prose(30_000),
    }
    rows = [(k, text, "en", None, len(text or "")) for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")

    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = stage(spark, before, scratch_dir)
        assert before.columns == docs.columns, name
    left = {r.doc_id: r for r in before.collect()}
    assert set(left) == {1, 2, 10, 11}
    assert left[1].text == clean and left[10].text == texts[10].rpartition("\n")[0] and left[10].n_chars == len(left[10].text)

    packed = corpus_pipeline.run(spark, scratch_dir)
    pieces = packed.groupBy("doc_id").agg(F.sum("length").alias("tokens"), F.max("doc_tokens").alias("all")).collect()
    assert {r.doc_id for r in pieces} == set(left) and all(r.tokens == r.all for r in pieces)


def test_a_step_keeps_only_its_result_on_disk(spark):
    made = []

    def step():
        made.append(saved(spark.range(9), "half_way"))
        return made[0].where("id > 5")

    other = saved(spark.range(3), "other")
    result = saved_alone(step, "result")
    stored = lambda df: [os.path.exists(f.removeprefix("file:")) for f in df.inputFiles()]
    assert [r.id for r in result.orderBy("id").collect()] == [6, 7, 8]
    assert all(stored(result)) and all(stored(other)) and not any(stored(made[0]))
