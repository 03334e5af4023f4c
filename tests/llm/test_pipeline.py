"""The corpus pipeline on a small folder of tables; all texts are made up for the test."""

import random

import corpus_pipeline
from parcelflow.llm import records

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id string"


def tables(spark, folder, docs, labels, benchmark):
    for name, rows, schema in (("documents", docs, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", benchmark, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randrange(3, 9))) for _ in range(3000)]

    def prose(n=80):
        return "\n".join(" ".join(rng.choices(words, k=10)) for _ in range(n // 10))

    passage = prose(60)
    good = [prose() for _ in range(60)]
    texts = good + ["$$ ## 11 22 !!\n" * 12 for _ in range(30)] + [good[0], good[0] + " end", f"{prose()}\n{passage}\n{prose()}", None, "", "one"]
    docs = [(i, t, None if i % 9 == 0 else "en", [None, "a", "b"][i % 3], None, 0.5, "x") for i, t in enumerate(texts)]
    docs += [docs[5]]
    labels = [(i, int(i < 60), 0) for i in range(90)] + [(None, 1, 0), (3, None, None)]
    data_dir = tables(spark, tmp_path, docs, labels, [(1, passage), (2, None), (3, "")])

    kept, left = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, data_dir)
        left.append({r.doc_id for r in kept.select("doc_id").collect()})
        assert kept.columns == [c.split()[0] for c in DOCUMENTS.split(", ")]
    assert set(range(60)) <= left[0] and not left[0] & set(range(60, 90))
    assert left[0] - left[1] == {90, 91} & left[0]
    assert left[1] - left[2] == {92}

    manifest = corpus_pipeline.run(spark, data_dir)
    assert manifest.agg({"docs": "sum"}).first()[0] > 0
    folder = manifest.first()["data"].rsplit("/", 1)[0]
    written = {r.doc_id for r in records.read_records(manifest, f"file://{folder}").select("doc_id").collect()}
    assert written and written <= left[2]


def test_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, tables(spark, tmp_path, [], [], [])).where("docs > 0").count() == 0
