"""Operators over a whole corpus, against brute force or held-out accuracy, on small made-up rows."""

from __future__ import annotations

import math
import pickle
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxtally.llm.components import Forest, connected_components
from boxtally.llm.language_id import fit_languages, predict_languages
from boxtally.llm.line_dedup import dedup_lines, repeated_lines
from boxtally.llm.minhash_dedup import near_duplicates
from boxtally.llm.source_mix import mix_sources
from boxtally.llm.toxicity import ExampleIndex, fit_toxicity, labelled_examples, score_toxicity
from boxtally.llm.vector_search import nearest_neighbours

DOCUMENTS = "doc_id long, text string, lang string, source string, score string"


def words(seed, n, size=400):
    draw = random.Random(seed)
    return [f"w{draw.randrange(size)}" for _ in range(n)]


def test_components_of_random_edges(spark):
    draw, forest = random.Random(3), Forest()
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(i, i + 1) for i in range(1000, 1100)]
    for a, b in edges:
        forest.join(a, b)
    edges = [e for e in edges if e[0] != e[1]]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long").repartition(5)).collect()}
    assert got == {n: forest.root(n) for e in edges for n in e}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_brute_force(spark, width):
    draw, texts = random.Random(width), []
    for group in range(12):
        base = words(group, draw.choice([3, 8, 60, 300]))
        for _ in range(6):
            copy = list(base)
            for _ in range(draw.randrange(0, max(2, len(base) // 12))):
                copy[draw.randrange(len(copy))] = "changed" + str(draw.randrange(50))
            texts.append(" ".join(copy))
    texts += [None, "", " \n", "One", "one", "ÉTÉ", "été"]
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(
        [(i, t, None, None, "x") for i, t in enumerate(texts)], DOCUMENTS), width=width).collect()}
    sets, forest = [], Forest()
    for text in texts:
        found = (text or "").encode().lower().split()
        size = min(width, len(found))
        sets.append({tuple(found[i:i + size]) for i in range(len(found) - size + 1)} if found else set())
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                forest.join(i, j)
    assert {i: (r.component_id, r.n_shingles) for i, r in got.items()} == {i: (forest.root(i), len(s)) for i, s in enumerate(sets)}


def test_repeated_lines(spark):
    line = "one two three four five six seven"
    texts = [line, line + "\nshort line", "x\n" + line.replace("four", "4"), line + " eight\nother words stand in this line",
             line.replace("one two", "1 2"), "short line", None, ""]
    frame = spark.createDataFrame([(i, t, None, None, "x") for i, t in enumerate(texts)], DOCUMENTS)
    assert {r.doc_id: r.removed for r in repeated_lines(frame).collect()} == {1: [0], 2: [1], 3: [0], 5: [0]}
    kept = {r.doc_id: r.text for r in dedup_lines(frame).collect()}
    assert kept == {0: line, 1: "short line", 2: "x", 3: "other words stand in this line", 4: texts[4], 5: "", 6: None, 7: ""}
    assert dedup_lines(frame.limit(0)).count() == 0


def removed_lines(spark, lines):
    """The numbers of the lines that go if each is a document of its own."""
    frame = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    return sorted(r.doc_id for r in repeated_lines(frame).collect())


def test_short_and_unspaced_lines_repeat_too(spark):
    lines = ["Read more", "Read less", "Read more", "Home", "Away", " Home ", "", " ", " ", "",
             "本网站使用饼干来改善您的体验", "版权所有", "本网站使用饼干来改善您的体验", "本网站使用饼干来改善你的体验", "版权没有", "版权所有",
             "今天我们去公园散步然后回家吃饭"]
    assert removed_lines(spark, lines) == [2, 5, 12, 13, 15]


def test_table_rows_with_repeated_cells(spark):
    assert removed_lines(spark, ["| 1 | 1 | total | 40 |", "| 2 | 2 | total | 40 |", "| 2 | 2 | total | 41 |"]) == [2]


def test_near_lines_of_few_words_equal_brute_force(spark):
    rng = random.Random(3)
    lines = [rng.choices("ab", k=rng.randint(5, 9)) for _ in range(60)] + [rng.choices("abcdef", k=rng.randint(5, 9)) for _ in range(400)]

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    wanted = [i for i, line in enumerate(lines) if any(near(line, other) for other in lines[:i])]
    assert 0 < len(wanted) < len(lines)
    assert removed_lines(spark, [" ".join(line) for line in lines]) == wanted


def test_source_mix_reaches_capped_targets(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(["w"] * draw.randrange(1, 60)), None, draw.choice(["a", "b", "b", "b", "c", None]), "x") for i in range(600)]
    rows += [(600, None, None, "a", "x"), (601, "tiny source", None, "é", "x")]
    frame = spark.createDataFrame(rows, DOCUMENTS)
    got = mix_sources(frame).collect()
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    weights = dict(zip(["a", "b", "c", "é", None], [5, 2, 1, 5, 2]))
    targets, capped = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        targets = {s: left * w / sum(weights[o] for o in weights if o not in capped) for s, w in weights.items() if s not in capped}
        over = {s for s, t in targets.items() if t > 3 * sizes[s]}
        if not over:
            break
        capped |= over
    targets |= {s: 3 * sizes[s] for s in capped}
    for source, target in targets.items():
        mine = [r for r in got if r.source == source]
        assert all(math.isclose(r.target, target) and r.source_size == sizes[source] and r.repeats <= 3 for r in mine)
        assert abs(sum(r["size"] * r.repeats for r in mine) - target) <= 2
    assert sorted(got, key=str) == sorted(mix_sources(frame.repartition(3)).collect(), key=str)
    assert mix_sources(frame.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    # Made-up languages: words over different letters.
    draw = random.Random(2)
    make = lambda letters: " ".join("".join(draw.choices(letters, k=draw.randrange(2, 8))) for _ in range(30))
    rows = [(i, make("abcde" if i % 2 else "defgh"), "odd" if i % 2 else "even", None, "x") for i in range(200)]
    frame = spark.createDataFrame(rows + [(200, None, "odd", None, "x"), (201, "123 !", None, None, "x")], DOCUMENTS)
    model = fit_languages(frame.where("doc_id < 150 OR doc_id >= 200"))
    got = {r.doc_id: r for r in predict_languages(frame, model).collect()}
    assert all(got[i].lang_pred == ("odd" if i % 2 else "even") and 0.5 < got[i].score <= 1 for i in range(150, 200))
    assert got[200].lang_pred == got[201].lang_pred == "und"
    assert {r.lang_pred for r in predict_languages(frame, fit_languages(frame.limit(0))).collect()} == {"und"}


def test_toxicity_of_held_out_texts(spark):
    # Made-up insults stand for toxic words.
    rows = [(i, " ".join(words(i, 40) + (["grumbleface", "snotbucket"] if i % 5 == 0 else [])), None, None, "x") for i in range(400)]
    frame = spark.createDataFrame(rows + [(400, None, None, None, "x"), (401, "", None, None, "x")], DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    index = fit_toxicity(frame, labels, frame)
    got = {r.doc_id: r for r in score_toxicity(frame, index).collect()}
    assert all(got[i].predicted == int(i % 5 == 0) for i in range(300, 400))
    assert got[400].predicted == got[401].predicted == 0 and not got[400].evidence and got[395].evidence
    untaught = fit_toxicity(frame, labels.limit(0), frame)
    assert {r.predicted for r in score_toxicity(frame, untaught).collect()} <= {0, 1}


def test_examples_are_ranked_in_buckets_first(spark):
    frame = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"), (F.col("id") % 3 == 0).cast("int").alias("toxic"))
    examples = labelled_examples(frame, frame, "doc_id", "text", "toxic", 100)
    ranked = frame.select("doc_id", "toxic", F.xxhash64(F.lit(5), "doc_id").alias("draw")).collect()
    wanted = {r.doc_id for toxic in (0, 1) for r in sorted((r for r in ranked if r.toxic == toxic), key=lambda r: r.draw)[:100]}
    assert {r.key for r in examples.collect()} == wanted
    assert "hashpartitioning(toxic, bucket" in re.sub(r"#\d+L?", "", examples._jdf.queryExecution().toString())


def test_nearest_examples_equal_brute_force():
    # Made-up examples: random counts of forty terms.
    rng = np.random.default_rng(3)
    draw = lambda: {f"t{t}": int(rng.integers(1, 4)) for t in rng.choice(40, rng.integers(1, 6), replace=False)}
    index = ExampleIndex({f"t{t}": 0.5 + t / 10 for t in range(40)})
    index.add([(i, i % 2, 1.0, draw()) for i in range(900)])
    index = pickle.loads(pickle.dumps(index))
    dense = index.postings.transpose(0, 2, 1).reshape(-1, 40)
    for _ in range(50):
        terms, values = index.vector(draw())
        cosines = dense[:, terms] @ values
        got = index.nearest((terms, values))
        assert np.allclose([s for s, _ in got], np.sort(cosines)[::-1][:len(got)])
        assert np.allclose([cosines[at] for _, at in got], [s for s, _ in got])
        assert len(got) == min(15, int((cosines > 0).sum()))
    assert index.nearest(index.vector({})) == []


def test_nearest_neighbours_equal_brute_force(spark):
    draw = random.Random(4)
    vectors = {i: [draw.gauss(0, 1) for _ in range(6)] for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 330)}
    odd = {400: None, 401: [0.0] * 6, 402: [1.0, None] * 3, 403: [float("nan")] * 6, 404: [float("inf")] * 6, 405: []}
    frame = spark.createDataFrame([(i, v, "x") for i, v in {**vectors, **odd}.items()], "vec_id long, embedding array<double>, score string")
    got = nearest_neighbours(frame, frame.where(F.col("vec_id") % 50 == 0), share=1.0, centroids=4).collect()
    for query in range(0, 301, 50):
        near = sorted((math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query)[:10]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert [i for _, i, _ in mine] == [i for _, i in near] and [r for r, *_ in mine] == list(range(1, 11))
        assert all(math.isclose(s, d, abs_tol=1e-12) for (_, _, s), (d, _) in zip(mine, near))
    assert {r.query_id for r in got} == set(range(0, 301, 50))
    assert nearest_neighbours(frame.limit(0), frame).count() == 0


def test_index_recall_beyond_its_sample(spark):
    """The multi-index alone finds nine of ten neighbours, with fewer sampled vectors than there are."""
    rng = np.random.default_rng(6)
    points = rng.normal(size=(6000, 16))
    frame = spark.createDataFrame([(i, p) for i, p in enumerate(points.tolist())] + [(9000, [1.0, 2.0]), (9050, [1.0, 3.0])],
                                  "vec_id long, embedding array<double>")
    got = nearest_neighbours(frame, frame.where(F.col("vec_id") % 50 == 0), sample=1500, centroids=64).collect()
    mine = {}
    for r in got:
        mine.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query in range(0, 6000, 50):
        distances = ((points - points[query]) ** 2).sum(axis=1)
        distances[query] = np.inf
        assert len(mine[query]) == 10
        hits += len(mine[query] & set(np.argsort(distances)[:10].tolist()))
    assert hits >= 0.9 * 10 * 120
    assert mine[9000] == {9050} and mine[9050] == {9000}
