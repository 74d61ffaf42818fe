"""Each pipeline stage's decisions on a small made-up corpus."""

import random

import pyarrow as pa
import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def corpus():
    rng = random.Random(1)
    prose = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    long = prose(600)
    texts = {i: prose(80) for i in range(10, 60)}
    texts |= {1: long, 2: long, 3: long.upper(), 4: "too short", 5: None, 6: "", 7: prose(40) + " jo@example.org"}
    rows = [(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    return [*rows, rows[0], (None, prose(50), None, None, None)]


def test_stages(spark):
    docs = spark.createDataFrame(corpus(), SCHEMA)
    counts, text = [], {}
    for name, stage in corpus_pipeline.STAGES:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), stage(spark, docs, "").schema)
        counts.append(docs.count())
        if name != "encoding":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
            text[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert counts[0] == len(corpus()) - 3 and not {4, 5, 6} & set(text["quality rules"])
    assert counts[1] == counts[0] - 3 and {1, 2, 3} & set(text["near-duplicates"]) == {1}
    assert counts[2] == counts[1] and text["personal data"][7].endswith(" <email>")
    assert "ids" in docs.columns and "text" not in docs.columns and counts[4] == counts[3] > 0
    assert all(r["round_trip"] for r in docs.collect())


def test_encoding_gives_python_small_batches(spark, monkeypatch):
    """A worker never holds more than a few megabytes of rows, however long the texts are."""
    def sized(docs, model_file):
        def measure(batches):
            for batch in batches:
                sizes = pa.array([[batch.nbytes]] * len(batch), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, sizes], [*batch.schema.names, "ids"])

        return docs.mapInArrow(measure, "doc_id long, text string, ids array<long>")

    monkeypatch.setattr(corpus_pipeline, "with_piece_ids", sized)
    monkeypatch.setattr(corpus_pipeline, "with_decoded_text", lambda df, model_file, column: df.withColumn(column, df.text))
    docs = spark.range(400, numPartitions=1).selectExpr("id AS doc_id", "repeat('word ', 10000) AS text")
    rows = corpus_pipeline.encode_texts(spark, docs, "").collect()
    assert len(rows) == 400 and max(r["ids"][0] for r in rows) < 8_000_000
