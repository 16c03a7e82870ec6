"""The pipeline's stages on made-up documents with near copies, missing ids and repeated ids."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def lines(rng, count):
    return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(20)) for _ in range(count)]


def test_one_whole_document_of_each_near_copy_stays(spark):
    rng = random.Random(1)
    texts = [lines(rng, 20) for _ in range(12)]
    rows = [(i, "\n".join(t), "en", "web", 1) for i, t in enumerate(texts)]
    for i, t in enumerate(texts[:8]):
        changed = t[7].split()
        changed[3:5] = ["other", "words"]
        rows.append(([100 + i, None, i][i % 3], "\n".join([*t[:7], " ".join(changed), *t[8:]]), "en", "web", 1))
    unlike = ["\n".join(lines(rng, 5)) for _ in range(4)]
    rows += [(None, unlike[0], "en", "web", 1), (None, unlike[1], "en", "web", 1), (3, unlike[2], "en", "web", 1), (3, unlike[2], "en", "web", 1)]
    rows.append((200, "short text with few words", "en", "web", 1))
    docs = spark.createDataFrame(rows, SCHEMA)
    # First line and number of lines; of two documents with one id, either version may stay.
    shape = lambda text: (text.split("\n")[0], text.count("\n") + 1)
    want = sorted([(t[0], 20) for t in texts] + [shape(t) for t in unlike[:3]] + [("short text with few words", 1)])

    deduplicated = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert sorted(shape(r.text) for r in corpus_pipeline.keep_one_of_similar(spark, deduplicated, "").collect()) == want
    # The join alone keeps one of each too, whatever the ids are.
    alone = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert alone.columns == docs.columns
    assert sorted(shape(r.text) for r in alone.collect()) == want


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, empty, "").collect() == []
