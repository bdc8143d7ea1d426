"""The whole pipeline over a small corpus made up for this test."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables, and the ids that each stage is meant to drop."""
    pick = random.Random(12)

    def prose(n, extra=()):
        words = ["".join(pick.choice("aeiourstln") for _ in range(pick.randrange(2, 9))) for _ in range(n)]
        for word in extra:
            words[pick.randrange(n)] = word
        return "\n".join(" ".join(words[i:i + 12]) for i in range(0, n, 12))

    insults = ["zorkface", "blorghead", "quimpnose"]
    texts = {i: prose(150) for i in range(60)}
    texts |= {i: prose(150, insults * 4) for i in range(60, 100)}
    texts |= {100 + i: texts[i].replace(texts[i].split()[70], "changed", 1) for i in range(10)}
    items = [prose(40).replace("\n", " ") for _ in range(3)]
    texts |= {120 + i: prose(60) + "\n" + item + "\n" + prose(60) for i, item in enumerate(items)}
    texts |= {130: None, 131: ""}
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "xx", "web", len(t or "")) for i, t in texts.items()], DOCUMENTS)
    docs.repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(60 <= i < 100)) for i in range(0, 100)], "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def test_each_stage_drops_what_it_should(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
        if name != "tokens":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    toxic, lines, copies, clean, tokens = left
    assert set(texts) - toxic <= set(range(60, 100)) and len(set(texts) - toxic) >= 36
    assert copies == lines - set(range(100, 110))
    assert clean == copies - {120, 121, 122} and tokens == clean
    assert set(range(60)) | {130, 131} <= clean
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(whole[i] == texts[i] for i in range(60)) and whole[130] == ""


def test_no_documents(spark, corpus, tmp_path):
    folder, _ = corpus
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
