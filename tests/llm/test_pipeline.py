"""The stages of the corpus pipeline, one after the other, on real tables."""

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm.near_duplicates import similar_documents
from tallyspark.llm.repeated_lines import repeated_lines
from tallyspark.llm.tables import read_table
from tallyspark.session import materialize


def test_each_stage_does_its_work(spark, data_root):
    folder = f"{data_root}/sf0.001"
    source = read_table(spark, folder, "documents")
    steps = {"source": source}
    documents = source
    for name, stage in corpus_pipeline.STAGES:
        documents = steps[name] = materialize(stage(spark, documents, folder), "test-pipeline")
        assert documents.count() > 0
        if name != corpus_pipeline.STAGES[-1][0]:
            assert documents.columns == source.columns
    ids = {name: Counter(r.doc_id for r in df.select("doc_id").collect()) for name, df in steps.items()}

    assert set(ids["quality rules"]) < set(ids["source"])
    kept = steps["quality rules"].exceptAll(source)
    assert kept.count() == 0  # good documents are not changed

    lines = steps["line dedup"]
    assert repeated_lines(lines).count() == 0
    assert lines.where(F.col("n_chars") != F.char_length("text")).count() == 0

    distinct = steps["near duplicates"]
    assert similar_documents(distinct).where("component_id != doc_id").count() == 0
    groups = similar_documents(lines).groupBy("component_id").count().count()
    assert distinct.count() == groups  # one of each group stays

    assert set(ids["mixture"]) <= set(ids["near duplicates"]) and max(ids["mixture"].values()) <= 4
    words = F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0))
    before, longest = distinct.agg(F.sum(words), F.max(words)).first()
    leaves = 2 * distinct.select("lang", "source").distinct().count()  # long and short form of each
    assert abs(steps["mixture"].agg(F.sum(words)).first()[0] - before) <= leaves * longest  # each budget is met to within a document
    assert ids["tokens"] == ids["mixture"]
