"""Each pipeline stage takes effect on whole rows and keeps the columns of documents."""

from __future__ import annotations

import corpus_pipeline
from fleetpulse.llm import simhash, sort_dedup
from tests.llm.rows import clashing, frame, invented, odd_rows


def test_dedup_filters_keep_one_row_per_group(spark):
    near = invented(9, 800, 3000)
    rows = odd_rows() + [(50, near), (51, near + " end"), (52, near)]
    docs = clashing(frame(spark, rows))
    exact = sort_dedup.drop_equal_texts(docs, keep="largest")
    assert exact.columns == docs.columns
    texts = [r.text or "" for r in exact.collect()]
    assert sorted(texts) == sorted({t or "" for _, t in rows})
    groups = simhash.group_near_duplicates(docs)
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    ids = [r.doc_id for r in left.collect()]
    assert sorted(map(str, ids)) == sorted(str(r.component_id) for r in groups.select("component_id").distinct().collect())
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_each_stage_reads_the_stored_result_of_the_one_before(spark, scratch, monkeypatch):
    frame(spark, [(1, "a"), (2, "b")]).write.parquet(f"{scratch}/documents.parquet")
    read = []

    def stage(spark, docs, tables_dir):
        read.append({f.rsplit("/", 1)[0] for f in docs.inputFiles()})
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", stage), ("second", stage)])
    out = corpus_pipeline.run(spark, scratch)
    read.append({f.rsplit("/", 1)[0] for f in out.inputFiles()})
    assert out.count() == 2 and len(set.union(*read)) == 3


def test_stages_run_over_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    columns, size = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables_dir).checkpoint()
        assert docs.columns == columns, name
        if name != "source mix":
            assert 0.5 * size < docs.count() <= size, name
            assert docs.select("doc_id").distinct().count() == docs.count()
        size = docs.count()
    out = corpus_pipeline.run(spark, tables_dir)
    assert out.count() == size and out.where("n_tokens < 50").count() == 0


def test_odd_rows_from_end_to_end(spark, scratch):
    prose = " ".join(f"{w} the" if i % 9 == 0 else w for i, w in enumerate(invented(3, 400, 5000).split()))
    copies = [(60, prose), (61, prose), (None, prose), (62, prose)]
    clashing(frame(spark, odd_rows() + copies)).write.parquet(f"{scratch}/odd/documents.parquet")
    out = corpus_pipeline.run(spark, f"{scratch}/odd")
    assert {r.doc_id for r in out.select("doc_id").collect()} <= {r[0] for r in odd_rows() + copies}
    assert out.where("doc_id in (60, 61) or doc_id is null").count() == 0       # copies of 62
    assert out.where("n_tokens < 50").count() == 0                              # too short to be kept

    frame(spark, []).write.parquet(f"{scratch}/none/documents.parquet")
    empty = corpus_pipeline.run(spark, f"{scratch}/none")
    assert empty.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] and empty.count() == 0
