import corpus_pipeline


def test_all_stages_run(spark, data_dir):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert 0 < len(rows) and all(r.round_trip for r in rows)
