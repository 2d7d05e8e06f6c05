"""Every corpus job and the pipeline over stored tables, and over tables without rows."""

import os

import pytest

import corpus_pipeline
from tillcast.llm import jobs

ONE_ROW_EACH = [
    jobs.judge_quality,
    jobs.encode_documents,
    jobs.group_near_duplicates,
    jobs.drop_shared_lines,
    jobs.fingerprint_edits,
    jobs.identify_languages,
]
OTHERS = [jobs.find_licenses, jobs.pack_documents, jobs.mix_document_sources, jobs.count_tokens_by_context]


@pytest.mark.parametrize("job", ONE_ROW_EACH)
def test_one_row_for_each_document(spark, odd_dir, job):
    found = job(spark, odd_dir)
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == sorted(r.doc_id for r in jobs.documents(spark, odd_dir).select("doc_id").collect())


@pytest.mark.parametrize("job", [*ONE_ROW_EACH, *OTHERS, jobs.judge_page_urls, corpus_pipeline.run])
def test_tables_without_rows(spark, odd_dir, tmp_path, job):
    for name in ("documents", "pages"):
        spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert job(spark, str(tmp_path)).count() == 0


def test_stages_hand_on_documents(spark, odd_dir):
    docs = first = jobs.documents(spark, odd_dir)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.dtypes == first.dtypes


def test_pipeline_encodes_what_it_keeps(spark, odd_dir):
    found = corpus_pipeline.run(spark, odd_dir)
    assert 0 < found.count() and found.where("n_tokens > 0").count() > 0


def test_pipeline_goes_on_after_its_last_finished_stage(spark, odd_dir, tmp_path, monkeypatch):
    ran = []

    def stage(name, breaks=False):
        def run(spark, docs, base_dir):
            ran.append(name)
            if breaks and ran.count(name) == 1:
                raise RuntimeError("made-up failure")
            return docs.limit(5)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("first"), stage("second", breaks=True), stage("third")])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, odd_dir, str(tmp_path))
    assert corpus_pipeline.run(spark, odd_dir, str(tmp_path)).count() == 5
    assert ran == ["first", "second", "second", "third"]
