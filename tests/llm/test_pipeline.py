import corpus_pipeline
from eventlake.llm.common import read_table, staged
from tests.conftest import tables


def test_every_stage_keeps_the_columns_and_passes_on_rows(spark):
    docs = read_table(spark, tables("sf0.001"), "documents")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, tables("sf0.001")), name)
        assert docs.count() > 0
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    assert {"tokens", "sequence_id", "offset"} <= set(docs.columns)
