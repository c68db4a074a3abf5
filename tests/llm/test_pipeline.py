"""The corpus pipeline stage by stage on the small table of documents."""

import corpus_pipeline
from tabula.llm.common import stored
from tabula.sources.tables import read_table


def test_stages_keep_columns_and_take_effect(spark, sf01):
    docs = read_table(spark, sf01, "documents")
    counts, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf01), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[2] < counts[1] and counts[3] < counts[2] and counts[4] == counts[3]
    assert docs.where("text rlike '@mail[0-9]+[.]example'").count() == 0
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf01)
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_empty_table(spark, sf01):
    docs = read_table(spark, sf01, "documents").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf01), name)
        assert docs.count() == 0
        if name == "personal_data":
            assert "text" in docs.columns
