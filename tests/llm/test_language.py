"""The language model's word reader, its probabilities and its training sample."""

import itertools
import random

import numpy as np

from paywatch.llm import language
from tests.llm.rows import docs

CHINESE = "我们在河边走路看见一只小狗它很高兴今天天气好孩子们都去学校了晚上一起吃饭"
JAPANESE = "わたしたちは川のそばを歩いて小さな犬を見ましたとてもうれしそうです今日は天気がいいです"


def test_unspaced_scripts_are_told_apart_beyond_their_first_characters(spark):
    pick = random.Random(2)
    text = lambda letters: "".join(pick.choices(letters, k=60))
    rows = [(text(s), lang) for _ in range(40) for s, lang in ((CHINESE, "zh"), (JAPANESE, "ja"))]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    shared = "天気今日小犬"
    found = language.identify_language(docs(spark, [shared + text(CHINESE), shared + text(JAPANESE)]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in found] == ["zh", "ja"]


def test_long_words_are_cut_between_characters_without_loss():
    words = ["a" * n for n in range(1, 40)] + ["é" * n for n in range(1, 20)] + ["日" * 9, "𝔘" * 9, "a𝔘é日" * 7]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    low, high = language.cut_long(data, np.append(0, ends[:-1]), ends)
    pieces = [data[a:b].tobytes().decode() for a, b in zip(low, high)]
    assert "".join(pieces) == "".join(words) and set(ends) <= set(high)
    assert all(0 < len(p.encode()) <= language.LONGEST for p in pieces)


def test_word_probabilities_match_all_label_sequences():
    random_ = np.random.default_rng(1)
    emission, moves = random_.uniform(0.1, 1, (9, 3)), random_.uniform(0.1, 1, (3, 3))
    first = np.array([0, 4, 4, 5, 9])
    got, pairs = language.word_probabilities(emission, moves, first)
    expected, expected_pairs = np.zeros((9, 3)), np.zeros((3, 3))
    for a, b in zip(first[:-1], first[1:]):
        paths = list(itertools.product(range(3), repeat=b - a))
        weight = np.array([np.prod(emission[np.arange(a, b), list(p)]) * np.prod([moves[x, y] for x, y in zip(p, p[1:])]) for p in paths])
        for path, share in zip(paths, weight / weight.sum()):
            for k, label in enumerate(path):
                expected[a + k, label] += share
            for x, y in zip(path, path[1:]):
                expected_pairs[x, y] += share
    assert np.allclose(got, expected) and np.allclose(pairs, expected_pairs)


def test_training_sample_is_bounded_where_texts_are_read(spark):
    rows = spark.range(40_000).selectExpr("concat('text ', id % 30000) AS text", "IF(id < 39000, 'en', 'de') AS lang")
    rows = rows.unionAll(spark.range(9000).selectExpr("'one text' AS text", "'en' AS lang"))
    sample = language.labelled_sample(rows, 100, 6)
    found = sample.collect()
    assert sorted(r.lang for r in found) == ["de"] * 100 + ["en"] * 100
    assert len({r.hash for r in found if r.lang == "en"}) == 100 and all(len(r.text) == 6 for r in found)
    assert language.labelled_sample(rows.where("lang = 'xx'"), 100, 6).collect() == []
