"""The corpus pipeline on made-up documents whose ids are null or repeated."""

import random

import corpus_pipeline
from lotwise.llm import identifiers
from lotwise.llm.storage import saved


def test_null_and_repeated_ids_neither_lose_nor_multiply_rows(spark, tmp_path):
    # All addresses are made up for the test.
    rng = random.Random(3)
    texts = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(20)) for _ in range(6)]
    mail = lambda i: f"{texts[i]} ann@mail.example"
    rows = [(None, texts[0]), (None, mail(1)), (5, mail(2)), (5, mail(2)), (6, mail(3)), (6, mail(4)), (7, texts[5]), (None, texts[5])]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    spark.createDataFrame([(1, "nowhere to be found in any of them")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = saved(stage(spark, docs, str(tmp_path)))
    hidden = lambda i: f"{texts[i]} <email>"
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=str) == sorted(
        [(None, texts[0]), (None, hidden(1)), (5, hidden(2)), (6, hidden(3)), (6, hidden(4)), (7, texts[5])], key=str)


def test_identifiers_of_rows_with_null_and_equal_keys(spark):
    # The key is made up for the test.
    secret = "0a" * 20
    docs = spark.createDataFrame([(None, secret), (1, f"a {secret}"), (1, "nothing")], "doc_id long, text string")
    found = [(r.doc_id, [(s.start, s.end) for s in r.found]) for r in identifiers.find_identifiers(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, [(0, 40)]), (1, [(2, 42)]), (1, [])], key=str)
