"""Aligned tokens equal those found from the bytes of each token, for whole texts encoded by the libraries."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from subtally.llm import alignment, jobs
from subtally.llm.tokens import TextEncoder


@pytest.fixture(scope="module")
def documents():
    draw = random.Random(9)
    words = ["Hello", "unbelievably", "naïve", "漢字", "🙂", "x1234", "don't", "<|endoftext|>", "</s>", "<0x41>", "...", "é", "▁", "\xa0", "\0"]
    texts = [draw.choice([" ", "  ", "\n", " \n ", ""]).join(draw.choices(words[:-3] if k % 4 else words, k=draw.randint(1, 30))) for k in range(150)]
    return [None, "", " ", "\n", *texts, texts[3]]


def plain_alignment(texts):
    """(ids of A, ids of B, groups as text, links) of each text; all is compared byte by byte."""
    a_path, b_path = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (jobs.BYTE_TOKENIZER, jobs.PIECE_TOKENIZER))
    first, second = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
    first.encode_special_tokens = True
    a_bytes, b_bytes = TextEncoder(a_path).vocabulary(), TextEncoder(b_path).vocabulary()
    out = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if not text or {b"".join(a_bytes[k] for k in a), b"".join(b_bytes[k] for k in b)} != {f" {text}".encode()}:
            out.append(([], [], "", []))
            continue
        a_owner, b_owner = ([k for k, one in enumerate(ids) for _ in spelling[one]] for ids, spelling in ((a, a_bytes), (b, b_bytes)))
        links = sorted(set(zip(a_owner, b_owner)))
        groups, a_group, b_group = [], [], []
        for at, (i, j) in enumerate(zip(a_owner, b_owner)):
            a_group += [i] * (i not in a_group)
            b_group += [j] * (j not in b_group)
            if at + 1 == len(a_owner) or (a_owner[at + 1] != i and b_owner[at + 1] != j):
                groups.append(",".join(str(a[k]) for k in a_group) + "|" + ",".join(str(b[k]) for k in b_group))
                a_group, b_group = [], []
        out.append((a, b, ";".join(groups), [(a[i], b[j]) for i, j in links]))
    return out


def test_equals_comparing_bytes(spark, documents, scratch):
    spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    plain = plain_alignment(documents)
    assert 0 < sum(not ids for ids, *_ in plain[4:]) < 60  # some texts hold a sign that the second tokenizer takes for a space
    counts = Counter(pair for *_, links in plain for pair in links)
    highest = Counter()
    for (_, b), count in counts.items():
        highest[b] = max(highest[b], count)
    expected = [(doc_id, len(a), len(b), groups.count(";") + bool(groups), len(links), sum(counts[pair] == highest[pair[1]] for pair in links),
                 sum(counts[pair] for pair in links), groups and hashlib.sha256(groups.encode()).hexdigest())
                for doc_id, (a, b, groups, links) in enumerate(plain)]
    assert sorted(map(tuple, jobs.align_tokens(spark, scratch).collect())) == expected


def test_shifts_and_long_runs():
    draw = random.Random(2)
    for _ in range(200):
        ends = np.cumsum([draw.randint(1, 4) for _ in range(draw.randint(1, 300))])
        keep = [np.array([draw.random() < share for _ in ends[:-1]] + [True]) for share in (draw.choice([1, 0.98, 0.5]), 0.95)]
        a, b = ends[keep[0]], ends[keep[1]]
        a_sizes, b_sizes, a_linked, b_linked = alignment.align(a, b)
        common = np.intersect1d(a, b)
        assert a[np.cumsum(a_sizes) - 1].tolist() == b[np.cumsum(b_sizes) - 1].tolist() == common.tolist()
        both = np.union1d(a, b)
        assert sorted(zip(a_linked, b_linked)) == list(zip(np.searchsorted(a, both), np.searchsorted(b, both)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    path = os.environ["TOKENIZER_DIR"]
    assert alignment.align_documents(docs, f"{path}/{jobs.BYTE_TOKENIZER}", f"{path}/{jobs.PIECE_TOKENIZER}").count() == 0
