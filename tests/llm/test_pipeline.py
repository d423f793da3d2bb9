"""The corpus pipeline, stage by stage, on invented documents with nulls, empty texts and repeated rows."""

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, start string, id long, node string"
TEST_ITEM = "which invented river runs past the old paper mill before it reaches the quiet harbour"
NULL, EMPTY, TOXIC, COPIES, LEAKS, REPEATED = 1000, 1001, range(2000, 2060), (3000, 3001, 3002), (4000, 4001), 5000


def invented_documents():
    """Clean documents in two made-up languages, and some for each stage to find."""
    rng = random.Random(11)
    vocabulary = {lang: ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(400)] for lang, letters in (("aa", "abcdefghi"), ("bb", "nopqrstuv"))}
    prose = lambda lang, n=80: " ".join(rng.choices(vocabulary[lang], k=n))
    texts = [(i, prose(lang) + ".", lang) for i, lang in enumerate(["aa", "bb"] * 120)]
    # Made-up insults stand for what labels call toxic.
    texts += [(i, " ".join(w + " YOU zorg!!!" for w in prose("aa", 40).split()), "aa") for i in TOXIC]
    copied = prose("bb", 200)
    texts += [(i, copied + end, "bb") for i, end in zip(COPIES, ("", "", " " + vocabulary["bb"][0]))]
    texts += [(i, f"{prose('aa')} {TEST_ITEM} {prose('aa')}", "aa") for i in LEAKS]
    texts += [(NULL, None, "aa"), (EMPTY, "", None)] + [(REPEATED, prose("aa"), "aa")] * 2
    return [(i, text, lang, None, "x", 7, None) for i, text, lang in texts]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = invented_documents()
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i in TOXIC)) for i in sorted({r[0] for r in rows})]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, TEST_ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


GONE = {"language": {NULL, EMPTY}, "toxicity": set(TOXIC), "near duplicates": set(COPIES[1:]), "decontamination": set(LEAKS)}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_each_stage_drops_its_own_documents_alone(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = stage(spark, docs, folder)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(r[0] for r in invented_documents() if r[0] not in GONE[name])


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in pieces} == {r[0] for r in invented_documents()} - set().union(*GONE.values())


def test_no_documents_give_no_pieces(spark, folder, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
