import pytest
from texts import ODD, prose

from corpus_pipeline import STAGES


@pytest.fixture
def folder(spark, tmp_path):
    """Labels that teach nothing, and one made-up benchmark item."""
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(50, 40))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_what_it_is_for_and_takes_odd_rows(spark, documents, folder):
    clean = {k: prose(k, 60) for k in range(1, 6)}
    docs = documents([*clean.items(), (10, prose(2, 60)), (11, f"{prose(60, 30)} {prose(50, 40)} {prose(61, 30)}"), *ODD])
    columns = docs.columns
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        docs = spark.createDataFrame(docs.collect(), docs.schema)
        assert {r.doc_id: r.text for r in docs.collect() if r.doc_id in clean} == clean, name
    left = {r.doc_id for r in docs.collect()}
    assert 10 not in left and 11 not in left
    packed = STAGES[-1][1](spark, docs, folder)
    assert set(clean) <= {r.doc_id for r in packed.select("doc_id").collect()}
