"""Repeated passages equal those of a plain search for every window."""

import random
import re

import pytest

from subtally.llm.repeated_passages import remove_repeated_passages


def plain_removal(rows, window):
    """``rows`` as (doc_id, text), with the words left and the number of words removed."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    first = {}
    for (doc_id, _), own in zip(rows, words):
        for k in range(len(own) - window + 1):
            key = tuple(own[k:k + window])
            if doc_id is not None:
                first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for (doc_id, text), own in zip(rows, words):
        gone = set()
        for k in range(len(own) - window + 1):
            if doc_id is not None and first[tuple(own[k:k + window])] < doc_id:
                gone.update(range(k, k + window))
        left = None if text is None else " ".join(word for k, word in enumerate(own) if k not in gone)
        out.append((doc_id, left, len(own), len(gone)))
    return out


@pytest.mark.parametrize("window", [5, 12, 50])
def test_equals_a_search_for_every_window(spark, window):
    draws = random.Random(window)
    words = ["a", "b", "Ab", "é", "x\x00y", "漢字", "c d"] + [f"w{k}" for k in range(400)]
    passages = [[draws.choice(words) for _ in range(draws.randint(window - 1, 3 * window))] for _ in range(12)]
    rows = []
    for doc_id in range(120):  # passages in changing company, some with a changed word, some cut short
        text = []
        for _ in range(draws.randint(0, 6)):
            part = list(draws.choice(passages))
            if draws.random() < 0.3:
                part[draws.randrange(len(part))] = "changed"
            text += part[draws.randint(0, 3):] + [draws.choice(words) for _ in range(draws.randint(0, 9))]
        rows.append((doc_id * 7 % 120, draws.choice([" ", "\n", "\t  "]).join(text)))
    rows += [(500, rows[3][1]), (501, "a " * 300), (502, "a " * 299), (503, "a b " * 200), (504, None), (505, ""), (506, " \n"),
             (None, rows[5][1]), (507, rows[3][1]), (507, "new words " + rows[5][1]), (507, rows[3][1])]
    docs = spark.createDataFrame([(*row, "x", 5) for row in rows], "doc_id long, text string, spans string, n_words int").repartition(4)
    got = remove_repeated_passages(docs, window)
    assert got.columns == ["doc_id", "text", "spans", "n_words", "n_removed"]
    found = sorted([(row.doc_id, row.text, row.n_words, row.n_removed) for row in got.collect()], key=str)
    assert found == sorted(plain_removal(rows, window), key=str)


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
