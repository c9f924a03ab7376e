"""Lexicon search against plain edit distances; scores on made-up texts with invented insults."""

import random

from logweave.llm import toxicity
from logweave.llm.lexicon import LEAST_MISSPELLED, OPEN, Automaton

INSULTS = ["grumfel", "snorbit", "quaxo"]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_search_equals_edit_distances():
    rng = random.Random(8)
    word = lambda low, high: "".join(rng.choices("abc", k=rng.randint(low, high)))
    terms = sorted({word(3, 7) for _ in range(25)} | {word(3, 5) + OPEN for _ in range(4)})
    automaton = Automaton(terms)
    for _ in range(5000):
        text = word(1, 9)
        found = automaton.find(text)
        begun = any(t.endswith(OPEN) and text.startswith(t[:-1]) for t in terms)
        near = {t for t in terms if not t.endswith(OPEN) and len(t) >= LEAST_MISSPELLED and distance(t, text) == 1}
        if text in terms:
            assert found == (text, 0)
        elif begun:
            assert found.edits == 0 and text.startswith(found.term[:-1])
        elif near:
            assert found.edits == 1 and found.term in near
        else:
            assert found is None


def made_up(spark, more):
    """Random words; every fourth text has insults, and the texts in ``more`` follow without labels."""
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(800):
        words = rng.choices(vocabulary, k=rng.randint(5, 60))
        if i % 4 == 0:
            words[rng.randrange(len(words))] = rng.choice(INSULTS)
        rows.append((i, " ".join(words), None, 0.5))
    rows += [(1000 + i, text, "x", 0.5) for i, text in enumerate(more)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(3, None), (0, 1)], "doc_id long, toxic int")
    return spark.createDataFrame(rows, "doc_id long, text string, id string, total double"), labels


def test_held_out_texts_quotations_and_misspellings(spark):
    more = ["you are a grumfel", "they wrote \"grumfel\" on the wall", "he said the word “grumfel” was used", "you are a grumfle grumfl",
            None, "", "GRUMFEL!"]
    docs, labels = made_up(spark, more)
    scores = {r.id: r.score for r in toxicity.score(docs, "doc_id", "text", toxicity.learn(docs, labels)).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(600, 800))
    abuse, quoted, reported, misspelled, null, empty, loud = (scores[1000 + i] for i in range(len(more)))
    assert abuse > 0.5 > quoted > reported and misspelled > quoted and loud > 0.5 and null == empty < 0.5


def test_no_labels_and_no_documents(spark):
    docs, labels = made_up(spark, [])
    model = toxicity.learn(docs, labels.where("false"))
    assert not model.lexicon.weights and all(0 <= r.score <= 1 for r in toxicity.score(docs, "doc_id", "text", model).collect())
    assert toxicity.score(docs.where("false"), "doc_id", "text", toxicity.learn(docs.where("false"), labels)).count() == 0
