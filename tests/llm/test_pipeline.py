"""The pipeline from a folder of documents to packed sequences; all texts are made up."""

import random

import corpus_pipeline


def test_stages_take_effect_from_end_to_end(spark, scratch):
    chance = random.Random(2)
    words = ["".join(chance.choice("etaoinshrdlu") for _ in range(chance.randint(2, 8))) for _ in range(400)]
    fresh = lambda n: " ".join(chance.choice(words) for _ in range(n))
    passage = fresh(70)
    texts = [fresh(120) for _ in range(30)] + [fresh(60) + " " + passage + " " + fresh(60) for _ in range(4)]
    texts += [texts[0], texts[0], None, "", "\x01\x02\x03#~\x04" * 60]
    rows = [(k, t, "en" if k < 36 else None, "site", len(t or "")) for k, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).toPandas()
    kept = set(packed.doc_id)
    assert kept >= set(range(1, 34)) and len(kept & {0, 34, 35}) == 1 and not kept & {36, 37, 38}
    assert (packed.groupby("doc_id").length.sum() == packed.groupby("doc_id").doc_tokens.first()).all()
    whole = packed.groupby("doc_id").doc_tokens.first()
    assert whole[30] < 0.8 * len(texts[30].split()) * whole[1] / len(texts[1].split())  # the shared passage is gone
