"""Every stage of the corpus pipeline keeps whole rows, and its decisions take effect."""

import corpus_pipeline
from tidewater.llm.storage import stored


def test_stages_filter_in_turn_and_pack_what_is_left(spark, sf_dir):
    first = docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    sizes = [docs.count()]
    toxic = {r.doc_id for r in spark.read.parquet(f"{sf_dir}/labels.parquet").where("toxic = 1").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "stage")
        assert docs.schema.names == first.schema.names
        assert docs.exceptAll(first).count() == 0
        sizes.append(docs.count())
        if name == "toxicity":
            left = {r.doc_id for r in docs.select("doc_id").collect()}
            assert len(left & toxic) < 0.3 * len(toxic)
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] > sizes[4] > 0.7 * sizes[0]
    pieces = corpus_pipeline.pack(spark, docs, sf_dir)
    assert pieces.select("doc_id").distinct().count() == sizes[4]


def test_odd_rows_pass_through_the_whole_pipeline(spark, tmp_path):
    docs = spark.createDataFrame(
        [(1, "the cat sat on the mat and slept", "en", None), (2, None, None, 3), (None, "the dog ran in the park", "en", 1),
         (3, "", "en", 1), (4, "the cat sat  on the mat and slept", None, 1), (4, "12 34", "en", 1),
         (1, "the cat sat on the mat and slept", "en", None)],
        "doc_id long, text string, lang string, toxicity int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 0), (None, 1), (9, None)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    left = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert left == {4, None}
