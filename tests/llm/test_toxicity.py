from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerlens.llm import toxicity


def made_up_posts(n: int, seed: int) -> list[tuple[int, str, int, int]]:
    """Invented posts: insults are compounds of two stems, and threats occur only among insults."""
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(draw.choice([5, 50, 600]))]
        insult = draw.random() < 0.3
        threat = insult and draw.random() < 0.5
        for stem, on in (("grumpo", insult), ("bashum", threat)):
            if on:
                words.insert(draw.randrange(len(words)), stem + "".join(draw.choices("xyz", k=3)))
        rows.append((seed * 10**6 + i, " ".join(words), int(insult), int(threat)))
    return rows


def test_held_out_accuracy_of_both_categories(spark):
    schema = "doc_id long, text string, insult int, threat int"
    known = spark.createDataFrame(made_up_posts(1500, 1), schema)
    chain = toxicity.fit_chain(known.select("doc_id", "text"), known.drop("text"), ("insult", "threat"), sample=1200)
    assert len(chain[1].earlier) == 1 and chain[1].earlier[0] > 0
    fresh = spark.createDataFrame(made_up_posts(600, 2), schema)
    rated = fresh.withColumn("p", toxicity.category_probabilities(F.col("text"), chain)).collect()
    for category in ("insult", "threat"):
        assert sum((r["p"][category] >= 0.5) == r[category] for r in rated) >= 0.97 * len(rated)


def test_odd_texts_and_missing_labels(spark, odd_texts):
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    chain = toxicity.fit_chain(odd_texts, labels, ("toxic",))
    rated = odd_texts.withColumn("p", toxicity.category_probabilities(F.col("text"), chain))
    assert rated.filter("p.toxic < 0.5").count() == odd_texts.count()
    one_class = spark.createDataFrame([(i, 0) for i in range(12)], "doc_id long, toxic int")
    chain = toxicity.fit_chain(odd_texts, one_class, ("toxic",))
    assert odd_texts.limit(0).withColumn("p", toxicity.category_probabilities(F.col("text"), chain)).count() == 0
