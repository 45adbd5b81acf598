"""The toxicity model on made-up labelled texts. The insults are invented words."""

from __future__ import annotations

import random

from effectpanel.llm.toxicity import THRESHOLD, ToxicityModel, fold, learn_toxicity, score_toxicity


def labelled(spark, n: int = 600):
    draw = random.Random(2)
    plain = ["".join(draw.choices("bcdfglmnprstaeiou", k=5)) for _ in range(300)]
    texts, labels = [], []
    for i in range(n):
        words = draw.choices(plain, k=draw.randint(5, 120))
        if i % 5 == 0:
            insult = draw.choice(["zorglump", "z0rglump", "zоrglumps", "quibbat"])  # the second o is Cyrillic
            for _ in range(1 + len(words) // 30):
                words.insert(draw.randrange(len(words)), insult)
        elif i % 20 == 1:  # harmless in this phrase
            words.insert(0, "quibbat nest")
        texts.append((i, " ".join(words), 0.5))
        labels.append((i, int(i % 5 == 0)))
    texts += [(n, None, 0.5), (n + 1, "", 0.5), (None, "zorglump", 0.5), (n + 2, "ZORGLUMP!", 0.5)]
    labels += [(None, 1), (n, 0), (n + 50, 1), (n + 1, None)]
    return (
        spark.createDataFrame(texts, "doc_id long, text string, score double"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


def test_held_out_accuracy(spark):
    docs, labels = labelled(spark)
    model = learn_toxicity(docs, labels.filter("doc_id % 3 <> 1"))
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    held_out = [i for i in range(600) if i % 3 == 1]
    right = sum((scores[i] >= 0.7) == (i % 5 == 0) for i in held_out)
    assert right >= 0.97 * len(held_out)
    assert scores[602] >= 0.7 and scores[None] >= 0.7
    assert scores[600] == scores[601] < 0.1


def test_scores_do_not_depend_on_the_sample_size(spark):
    draw = random.Random(3)
    plain = ["".join(draw.choices("bcdfglmnprstaeiou", k=5)) for _ in range(300)]
    # The invented insult is in all 100 toxic texts and in 100 of 900 clean ones, so it decides nothing.
    rows = [(i, " ".join(draw.choices(plain, k=20)) + " zorglump" * (i < 200), int(i < 100)) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    for sample in (100, 1000):
        model = learn_toxicity(docs.drop("toxic"), docs.drop("text"), sample_per_class=sample)
        assert 0.3 < model.score(rows[0][1]) < THRESHOLD


def test_without_both_classes_nothing_is_toxic(spark):
    docs, labels = labelled(spark, 20)
    model = learn_toxicity(docs, labels.filter("toxic = 0"))
    assert model.weights == {}
    assert all(r.score < 0.1 for r in score_toxicity(docs, model).collect())


def test_folding_and_exceptions():
    assert fold("Id10t, ІDІОТ") == " idiot  idiot "
    model = ToxicityModel({" trash": 3.0}, frozenset({" trash can"}))
    assert [m for m in model.found(fold("a trash can"))] == []
    assert len(list(model.found(fold("trash and trashy trash can")))) == 2
