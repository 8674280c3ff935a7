import random

from texts import ODD

import corpus_pipeline


def _write(spark, rows, labels, folder):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, workdir):
    """Prose, copies and junk made up for the test."""
    rng = random.Random(1)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(2000)]
    prose = ["\n".join(" ".join(rng.choices(words, k=15)) for _ in range(8)) for _ in range(60)]
    junk = ["\n".join(f"{rng.random()} | {rng.choice(words).upper()} !!" for _ in range(40)) for _ in range(40)]
    texts = [*prose, *junk, *prose[:5], *ODD]
    rows = [(i, t, None, None, None if t is None else len(t)) for i, t in enumerate(texts)]
    labels = [(i, int(i < 60), None) for i in range(100)] + [(0, None, None)]
    _write(spark, rows, labels, workdir)

    docs, kept = spark.read.parquet(f"{workdir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workdir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        kept.append(sorted(r.doc_id for r in docs.collect()))
    assert kept[1] == [*range(60), *range(100, 105)]
    assert kept[2] == kept[3] == list(range(60))
    packed = corpus_pipeline.run(spark, workdir)
    assert sorted(r.doc_id for r in packed.select("doc_id").distinct().collect()) == list(range(60))


def test_no_documents(spark, workdir):
    _write(spark, [], [], workdir)
    assert corpus_pipeline.run(spark, workdir).count() == 0
