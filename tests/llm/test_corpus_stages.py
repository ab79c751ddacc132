"""Stages of the corpus pipeline on small made-up rows."""

from corpus_pipeline import drop_near_duplicates, hide_secrets, mix

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents(spark):
    one, other = " ".join(f"a{k}" for k in range(80)), " ".join(f"b{k}" for k in range(50))
    # The credential is made up.
    key = "token = abcdefgh12345678"
    texts = [(1, one), (2, one + " end"), (3, other), (3, other), (None, one), (None, key), (4, None), (5, key)]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in texts], DOCS)

    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    rows = [(r["doc_id"], r["text"]) for r in kept.collect()]
    assert sorted(rows, key=str) == sorted([texts[0], texts[2], *texts[4:7], texts[7]], key=str)

    hidden = hide_secrets(spark, kept, "")
    assert hidden.columns == docs.columns and hidden.count() == len(rows)
    mixed = {r["doc_id"]: r for r in mix(spark, hidden, "").where("doc_id is not null").collect()}
    assert {k: r["text"] for k, r in mixed.items()} == {1: one, 3: other, 4: None, 5: "[secret]"}
    assert (mixed[1]["size"], mixed[1]["taken"], mixed[4]["taken"]) == (80, 80, 0)
