"""Every stage of the corpus pipeline on made-up documents: its decisions take effect and clean rows pass unchanged."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score string, size string, draw long"


def sentence(seed, n=30):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    # Made-up insults mark toxic texts; copies, near copies, a shared line, odd and very long texts follow.
    texts = {i: sentence(i) + (" grumbleface snotbucket" if i % 5 == 0 else "") for i in range(200)}
    texts |= {300: texts[1], 301: sentence(301, 200), 302: sentence(301, 200).replace(" ", " new ", 1), 303: sentence(303) + "\n" + texts[2],
              304: None, 305: "", 306: " \n\t", 307: "one", 308: "endless " * 30_000, 309: "y" * 50_000}
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, len(t or ""), "r", "s", "z", i) for i, t in texts.items()]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, documents):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 200) if i % 4], "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


def rows_of(frame):
    return Counter(map(tuple, frame.collect()))


def test_toxic_documents_go_and_all_others_stay_as_they_are(spark, documents, folder):
    kept = corpus_pipeline.drop_toxic(spark, documents, folder)
    assert kept.columns == documents.columns
    assert rows_of(kept) == rows_of(documents.where("doc_id >= 200 OR doc_id % 5 != 0"))


def test_repeated_lines_go(spark, documents, folder):
    kept = corpus_pipeline.drop_repeated_lines(spark, documents, folder)
    texts = {r.doc_id: r for r in kept.collect()}
    assert kept.columns == documents.columns
    assert not {300, 304, 305, 306} & set(texts)
    assert texts[303].text == sentence(303) and texts[303].n_chars == len(sentence(303))
    assert texts[308].text == "endless " * 30_000


def test_one_of_each_near_duplicate_group_stays(spark, documents, folder):
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, documents, folder)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert kept.columns == documents.columns
    assert {r.doc_id for r in documents.select("doc_id").collect()} - ids == {300, 302}


def test_mix_repeats_whole_rows(spark, documents, folder):
    mixed = corpus_pipeline.mix(spark, documents, folder)
    assert mixed.columns == documents.columns
    given = rows_of(documents)
    # Rows without a word add nothing, however often they are taken.
    assert all(row in given and (n <= 3 * given[row] or not (row[1] or "").strip()) for row, n in rows_of(mixed).items())
    assert rows_of(mixed) == rows_of(corpus_pipeline.mix(spark, documents.repartition(3), folder))


def test_tokens_equal_the_library(spark, documents, folder):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    some = documents.where("doc_id < 20 OR doc_id >= 300")
    texts = {r.doc_id: r.text or "" for r in some.collect()}
    for r in corpus_pipeline.tokenise(spark, some, folder).collect():
        assert r.ids == library.encode(texts[r.doc_id], add_bos=True, add_eos=True)


def test_stages_take_an_empty_table(spark, documents, folder):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), folder).count() == 0, name
