"""The whole corpus pipeline on the small tables."""

import corpus_pipeline as pipeline


def test_every_stage_hands_on_documents(spark, data_dir):
    base_dir = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        result = stage(spark, docs, base_dir)
        assert result.dtypes == docs.dtypes, name
        docs = result.checkpoint()
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    assert counts[3] == counts[4] > 0.5 * counts[0]


def test_run_gives_exact_tokens(spark, data_dir):
    found = pipeline.run(spark, f"{data_dir}/sf0.001")
    assert found.count() > 0 and found.where("not exact or n_tokens != size(token_ids)").count() == 0


def test_all_stages_take_odd_rows(spark, tmp_path):
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, "one two three", "en", None, 13),
            (3, "one two three", "en", None, 13), (None, "four five", None, "b", 9)]
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    for part, folder in ((rows, "odd"), ([], "none")):
        spark.createDataFrame(part, kind).write.parquet(f"{tmp_path}/{folder}/documents.parquet")
        found = pipeline.run(spark, f"{tmp_path}/{folder}")
        assert found.count() == (3 if part else 0)


def test_the_tokens_carry_the_mixed_order(spark):
    """Files come back in any order, so the rows are dealt anew before the last stage."""
    docs = spark.range(900).selectExpr("id as doc_id", "concat('text ', id) as text", "'en' as lang",
                                       "if(id % 9 = 0, 'small', 'large') as source", "8L as n_chars")
    mixed = [row.doc_id for row in pipeline.mixed_sources(spark, docs, "").collect()]
    found = pipeline.tokens(spark, docs.repartition(7), "").checkpoint()
    assert [row.doc_id for row in found.collect()] == mixed
    assert [row.doc_id for row in found.repartition(5).orderBy("mix_block", "mix_place").collect()] == mixed


def test_documents_stay_if_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "one two", None), (2, "drei", None)],
                                 "doc_id long, text string, lang string")
    assert pipeline.known_language(spark, docs, "").count() == 2
