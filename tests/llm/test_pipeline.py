"""The whole pipeline and the corpus jobs on odd documents."""

import random

import pytest

import corpus_pipeline
from emporium.llm import jobs

DOCS = ("doc_id long, text string, lang string, source string, n_chars long, _id string, score double, "
        "dropped_lines string, toxicity string")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(4)

    def prose(words):
        return " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(words))

    texts = [None, "", "word " * 3000, *[prose(rng.randint(20, 60)) for _ in range(60)]]
    rows = list(enumerate(texts)) + [(None, prose(30)), (None, prose(30)), (5, prose(30)), (90, texts[9]), (9, texts[9])]
    # Made-up insults, of which half are labelled for training.
    rows += [(100 + i, prose(10) + " you zorgling fool " + prose(10)) for i in range(40)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(d, t, "en", rng.choice(["a", "b", None]), len(t or ""), "own", 0.9, "own", "own")
                           for d, t in rows], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(d, 1, int(d >= 100)) for d, _ in rows if d is not None and d % 2 == 0],
                          "doc_id long, quality int, toxic int").distinct().write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_unlike_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder)
    assert clean.columns == docs.columns
    assert clean.where("doc_id >= 100").count() == 0
    assert clean.count() == docs.where("doc_id IS NULL OR doc_id < 100").count()
    for name in ("line_dedup", "near_dedup", "source_mix"):
        found = stages[name](spark, docs, folder)
        assert found.columns == docs.columns
        assert found.where("_id <> 'own' OR score <> 0.9 OR dropped_lines <> 'own' OR toxicity <> 'own'").isEmpty()
    kept = stages["near_dedup"](spark, docs, folder)
    assert kept.where("doc_id IS NULL").count() == 2 and kept.where("doc_id = 5").count() == 2
    assert kept.where("doc_id IN (9, 90)").count() == 1


def test_the_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    assert packed and all(r.doc_id is None or r.doc_id < 100 for r in packed)


def test_the_pipeline_runs_on_an_empty_table(spark, folder, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("job,columns", [
    (jobs.personal_data_report, ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]),
    (jobs.toxicity_scores, ["doc_id", "held_out", "score", "predicted"]),
    (jobs.source_mix, ["doc_id", "size", "source_size", "target", "taken"]),
    (jobs.near_duplicate_groups, ["doc_id", "fingerprint", "component_id"])])
def test_jobs_report_each_document(spark, folder, job, columns):
    found = job(spark, folder)
    assert found.columns == columns
    assert found.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
