import os

import corpus_pipeline
from adsight.sources.tables import read_table


def test_stages_keep_columns_and_clean_documents(spark, sf_small):
    docs = read_table(spark, sf_small, "documents")
    count = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns
        assert kept.count() > 0.7 * count, name


def test_pipeline_packs_full_sequences(spark, sf_small):
    lengths = corpus_pipeline.run(spark, sf_small).groupBy("sequence_id").sum("length").collect()
    assert lengths and sum(r[1] == 2048 for r in lengths) > 0.8 * len(lengths)
    assert os.path.isdir(sf_small)
