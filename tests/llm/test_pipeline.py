"""The whole preparation of a folder's documents, on the smallest tables."""

import corpus_pipeline


def test_all_stages(spark, small_dir):
    before = spark.read.parquet(f"{small_dir}/documents.parquet")
    after = corpus_pipeline.run(spark, small_dir).collect()
    known = {r["doc_id"] for r in before.select("doc_id").collect()}
    ids = [r["doc_id"] for r in after]
    assert len(ids) == len(set(ids)) and set(ids) <= known and len(ids) > 0.3 * len(known)
    places = sorted((r["shard"], r["slot"]) for r in after)
    assert all(slot == 0 or places[i - 1] == (shard, slot - 1) for i, (shard, slot) in enumerate(places))
