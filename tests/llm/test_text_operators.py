"""The corpus operators on small rows, against plain statements of what they compute. All texts are made up."""

import base64
import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from subtally.llm import (decontaminate, fingerprints, hashing, jobs, language, line_dedup, near_dedup, packing, quality,
                          storage, token_records, toxicity, warc)
from subtally.llm.tokens import TextEncoder

ODD = [None, "", " ", "\n\n", "One", "...", "a  b\t c", "it's\xa0odd 　", "x" * 30_000]
WORDS = [a + b for a in "bdfgklmnprst" for b in ("a", "e", "i", "o", "un", "er", "al")]


def prose(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(WORDS, k=2)) for _ in range(n))


def table(spark, texts, **columns):
    """Documents numbered from 0, with a column whose name an operator could use for itself."""
    rows = [(i, text, "kept", *[values[i] for values in columns.values()]) for i, text in enumerate(texts)]
    kinds = "".join(f", {name} {'string' if name == 'lang' else 'int'}" for name in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string, key string{kinds}")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_words_match_a_regular_expression():
    texts = [*ODD[1:], "Foo, bar!foo", prose(1, 30_000), "ÄPFEL äpfel"]
    codes, at = hashing.words(pa.array(texts))
    named = defaultdict(set)
    for text, lo, hi in zip(texts, at[:-1], at[1:]):
        if text.isascii():
            plain = re.findall(r"[a-z0-9]+", text.lower())
            assert hi - lo == len(plain)
            for code, word in zip(codes[lo:hi].tolist(), plain):
                named[code].add(word)
    assert all(len(words) == 1 for words in named.values())
    assert codes[at[-2]] == codes[at[-2] + 1]


@pytest.mark.parametrize("name", [jobs.WORD_TOKENIZER, jobs.BYTE_TOKENIZER])
def test_encoding_by_words_equals_whole_texts(name):
    draw = random.Random(5)
    parts = [" ", "  ", "\n", "\t", "\xa0", "\u3000", "\u2003", "\x85", "\r\n", "\0", "a", "The", "'s", "é", "e\u0301", "漢", "Σ", "12", "!", "”", "<|endoftext|>"]
    texts = [*ODD, prose(2, 500) + "\nNew. Line", *("".join(draw.choices(parts, k=12)) for _ in range(3000))]
    whole = Tokenizer.from_file(tokenizer(name))
    for plain in (False, True):
        ids, at = TextEncoder(tokenizer(name), plain).encode(pa.array(texts))
        whole.encode_special_tokens = plain
        assert [ids[lo:hi].tolist() for lo, hi in zip(at[:-1], at[1:])] == [
            whole.encode(text or "", add_special_tokens=False).ids for text in texts]


def best_fit_decreasing(counts, capacity):
    room = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [(left, at) for at, left in enumerate(room) if left >= length]
            if fits:
                room[min(fits)[1]] -= length
            else:
                room.append(capacity - length)
    return len(room)


def test_packing(spark):
    draw = random.Random(4)
    for _ in range(50):
        counts = {length: draw.randint(1, 9) for length in draw.sample(range(1, 31), 8)}
        used = set()
        for length, rows in packing.plan(counts, 30).items():
            rank = np.arange(counts[length])
            first_rank, first, each, _ = rows[np.searchsorted(rows[:, 0], rank, "right") - 1].T
            used.update((first + (rank - first_rank) // each).tolist())
        assert len(used) == best_fit_decreasing(counts, 30)
    rows = packing.pack_documents(table(spark, [*ODD, prose(3, 200)]), tokenizer(jobs.WORD_TOKENIZER), 1, capacity=64).collect()
    filled = defaultdict(list)
    for row in rows:
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
    for places in filled.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    lengths = defaultdict(int)
    for row in rows:
        lengths[row["length"]] += 1
    assert len(filled) == best_fit_decreasing(lengths, 64)
    whole = Tokenizer.from_file(tokenizer(jobs.WORD_TOKENIZER))
    expected = []
    for doc_id, text in enumerate([*ODD, prose(3, 200)]):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected += [(doc_id, start // 64, start, len(ids[start:start + 64]), zlib.crc32(ids[start:start + 64].tobytes()))
                     for start in range(0, len(ids), 64)]
    assert sorted((row["doc_id"], row["piece"], row["start"], row["length"], row["ids_crc32"]) for row in rows) == expected
    assert packing.pack_documents(table(spark, []), tokenizer(jobs.WORD_TOKENIZER), 1).count() == 0


def edit_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item):
        new = [i + 1]
        for j, b in enumerate(text):
            new.append(min(row[j] + (a != b), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_benchmark_items_are_found_with_changed_words(spark):
    item = prose(5, 40).split()
    changed = item[:7] + ["other"] + item[8:20] + item[21:]
    too_many = [word if k % 5 else "other" for k, word in enumerate(item)]
    docs = table(spark, [*ODD, *(" ".join(prose(k, 50).split() + words + prose(k + 9, 50).split())
                                 for k, words in enumerate([item, changed, too_many], 10))])
    items = spark.createDataFrame([(1, " ".join(item).upper()), (2, None), (3, "too short")], "item_id long, text string")
    found = {(row["doc_id"], row["item_id"]): row["errors"] for row in decontaminate.find_items(docs, items).collect()}
    assert found == {(len(ODD), 1): 0, (len(ODD) + 1, 1): 2}
    kept = decontaminate.drop_contaminated(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    draw = random.Random(6)
    for _ in range(300):
        a, b = ([draw.randint(0, 3) for _ in range(draw.randint(1, 70))] for _ in range(2))
        assert decontaminate._Item(0, np.array(a, np.uint64), 0).closest(b)[0] == edit_distance(a, b)


def test_short_and_unspaced_benchmark_items_are_found(spark):
    unspaced = "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往"
    docs = table(spark, ["So who wrote it? Nobody knows, who wrote it.", f"見よ、{unspaced[:9]}白{unspaced[10:]}ラーメン", "Who wrote", "it", None])
    items = spark.createDataFrame([(1, "Who wrote it?"), (2, unspaced), (3, "knows"), (4, "?!"), (5, "ラーメン"), (6, "wrote it")],
                                  "item_id long, text string")
    assert sorted(map(tuple, decontaminate.find_items(docs, items).collect())) == [
        (0, 1, 1, 3, 0), (0, 3, 5, 1, 0), (0, 6, 2, 2, 0), (1, 2, 2, 20, 1), (1, 5, 22, 4, 0)]
    assert sorted(row["doc_id"] for row in decontaminate.drop_contaminated(docs, items).collect()) == [2, 3, 4]


def test_archives_round_trip_and_recover(spark, scratch):
    payloads = [b"", b"", b"<p>one</p>", b"<p>one</p>", "é".encode() * 90_000, None]
    rows = spark.createDataFrame([(k, None if k == 2 else f"http://x/{k}\r\n", p) for k, p in enumerate(payloads)],
                                 "record_id long, target_uri string, payload binary")
    files = warc.write_archives(rows, os.path.join(scratch, "warc"))
    got = {row["record_id"]: row for row in warc.read_archives(spark, files).collect()}
    originals = {0: 5, 1: 5, 2: 3}
    for k, payload in enumerate(payloads):
        assert got[k]["problem"] is None and got[k]["refers_to"] == originals.get(k)
        assert got[k]["record_type"] == ("revisit" if k in originals else "response")
        assert got[k]["payload_bytes"] == len(payload or b"")
        assert got[k]["payload_digest"] == base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()
    digest = base64.b32encode(hashlib.sha1(b"x").digest()).decode()
    records = [warc.record(k, None, b"x", 1, digest, None) for k in range(6)]
    records[1] = records[1][:40] + b"\0\0" + records[1][42:]  # damaged on purpose
    records[3] = records[3][:25]
    for packed in (True, False):
        damaged = os.path.join(scratch, f"damaged-{packed}.warc")
        plain = [zlib.decompress(warc.record(k, None, b"x", 1, digest, None), 31) for k in range(6)]
        plain[1], plain[3] = plain[1].replace(b"\r\n\r\nx", b"\r\n\r\ny"), plain[3][:50]
        with open(damaged, "wb") as out:
            out.write(b"".join(records if packed else plain))
        rows = warc.read_archives(spark, [damaged]).collect()
        assert [row["record_id"] for row in rows if row["problem"] is None] == [0, 2, 4, 5]
        spans = sorted((row["offset"], row["end"]) for row in rows)
        assert spans[0][0] == 0 and spans[-1][1] == os.path.getsize(damaged)
        assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))


def test_archives_keep_addresses_that_hold_a_version(spark, scratch):
    digest = base64.b32encode(hashlib.sha1(b"x").digest()).decode()
    addresses = ["http://x/WARC/1.1", "http://x/?q=WARC/1.0&b", "http://x/3"]
    packed = [warc.record(k, address, b"x", 1, digest, None) for k, address in enumerate(addresses)]
    plain = [zlib.decompress(one, 31) for one in packed]
    cut = plain[2][:plain[2].index(b"/3\r\n")]  # cut off in its address on purpose
    for name, records, ids in (("packed", packed, [0, 1, 2]), ("plain", plain, [0, 1, 2]), ("cut", [cut, *plain], [None, 0, 1, 2])):
        file = os.path.join(scratch, name)
        with open(file, "wb") as out:
            out.write(b"".join(records))
        rows = warc.read_archives(spark, [file]).orderBy("offset").collect()
        assert [(row["record_id"], row["target_uri"]) for row in rows] == [(k, None if k is None else addresses[k]) for k in ids]


def test_line_dedup_equals_comparing_all_lines(spark):
    draw = random.Random(8)
    lines = [prose(k, draw.randint(3, 30)) for k in range(25)]
    texts = []
    for _ in range(40):
        chosen = [draw.choice(lines).split() for _ in range(draw.randint(1, 4))]
        for words in chosen:
            if draw.random() < 0.5:
                words[draw.randrange(len(words))] = "changed"
        texts.append("\n".join(map(" ".join, chosen)))
    texts += [None, "", "a b", "b  a b", "a c d e", "a b c d e", "e d c a", texts[0]]
    seen, expected = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            words = set(line.split(" "))
            if not line or not any(len(words & other) >= 0.8 * len(words | other) for other in seen):
                kept.append(line)
            if line:
                seen.append(words)
        expected.append(None if text is None else "\n".join(kept))
    docs = table(spark, texts).withColumns({name: F.lit(7) for name in ("removed", "lines_removed", "row", "first")})
    got = line_dedup.dedup_lines(docs).orderBy("doc_id").collect()
    assert [row["text"] for row in got] == expected and got[0]["removed"] == got[0]["row"] == 7
    assert sum(row["lines_removed"] for row in got) == sum((a or "").count("\n") - (b or "").count("\n") + (bool(a) and not b)
                                                           for a, b in zip(texts, expected))
    assert line_dedup.dedup_lines(docs, count_as=None).columns == docs.columns
    assert line_dedup.dedup_lines(table(spark, [])).count() == 0


def test_line_dedup_removes_equal_lines_of_any_length(spark):
    unspaced = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    texts = [f"Menu\n\n{unspaced}\n \nRead more now", f"Menu\n\n{unspaced}\n \nRead more here", "Menu"]
    got = line_dedup.dedup_lines(table(spark, texts)).orderBy("doc_id").collect()
    assert [(row["text"], row["lines_removed"]) for row in got] == [(texts[0], 0), ("\n \nRead more here", 2), ("", 1)]


def test_line_dedup_stores_less_than_the_texts(spark, monkeypatch):
    draw, sizes = random.Random(17), []

    def stored(df, name):
        table = storage.stored(df, name)
        sizes.append(sum(os.path.getsize(os.path.join(table.stored_path, file)) for file in os.listdir(table.stored_path)))
        return table

    monkeypatch.setattr(line_dedup, "stored", stored)
    lines = [[f"{draw.getrandbits(32):08x}" for _ in range(size)] for size in [60] * 2000 + [100, 66]]  # made-up words
    lines += [["changed", *lines[-2][5:]], lines[-1][:60]]
    texts = [" ".join(words) for words in lines]
    got = line_dedup.dedup_lines(table(spark, texts)).where("lines_removed > 0")
    assert sorted(row["doc_id"] for row in got.collect()) == [2002, 2003]
    assert max(sizes) < sum(map(len, texts)) / 2


def test_line_dedup_compares_few_pairs_of_many_near_copies(spark, monkeypatch):
    draw, rows = random.Random(23), []

    def stored(df, name):
        table = storage.stored(df, name)
        rows.append(table.count())
        return table

    monkeypatch.setattr(line_dedup, "stored", stored)
    base = [f"word{k}" for k in range(40)]
    copies = []
    for k in range(150):  # made up: each is similar to the base, but hardly any to each other
        copies.append(list(base))
        for at in draw.sample(range(40), 3):
            copies[-1][at] = f"other{k}at{at}"
    texts = [" ".join(words) for words in [copies[0], base, base, *copies[1:]]]
    got = line_dedup.dedup_lines(table(spark, texts)).where("lines_removed = 0")
    assert [row["doc_id"] for row in got.collect()] == [0]
    assert max(rows) <= 2 * len(texts)


def test_near_duplicates(spark):
    base = prose(9, 200).split()
    near = [" ".join(base[:k] + ["other"] + base[k + 1:]) for k in (20, 90, 150)]
    texts = [" ".join(base), *near, prose(10, 200), prose(11, 3), prose(11, 3), None, None, "", "", "...", " ".join(base[:100])]
    docs = table(spark, texts)
    classes = dict(near_dedup.near_duplicates(docs).collect())
    assert [classes[k] for k in range(len(texts))] == [0, 0, 0, 0, 4, 5, 5, 7, 8, 9, 9, 11, 12]
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 4, 5, 7, 8, 9, 11, 12]
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


def test_near_duplicates_meet_once_however_many_bands_they_share(spark, monkeypatch):
    stored, met = near_dedup.stored, []

    def watched(df, name):
        if name == "likely":
            assert "Aggregate" not in df._jdf.queryExecution().optimizedPlan().toString()  # nothing takes out repeated pairs
            met.append([tuple(row) for row in df.select("node_a", "node_b").collect()])
        return stored(df, name)
    monkeypatch.setattr(near_dedup, "stored", watched)
    base = prose(12, 200).split()
    texts = [" ".join("other" if k % 40 == n else word for k, word in enumerate(base)) for n in range(20)]
    near_dedup.near_duplicates(table(spark, texts)).count()
    assert met[0]
    assert all(len(pairs) == len(set(pairs)) for pairs in met)
    later = [pair for pairs in met[1:] for pair in pairs]
    assert len(later) == len(set(later))


def test_components_of_a_chain(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(20)] + [(30, 31), (31, 31)], "a long, b long")
    assert dict(near_dedup.components(chain).collect()) == {**{k: 0 for k in range(1, 21)}, 31: 30}


def test_token_records_are_summed_up_by_the_worker_that_reads_them(spark, sf0001, capsys):
    got = jobs.write_token_records(spark, sf0001, os.path.dirname(tokenizer(jobs.BYTE_TOKENIZER)))
    got.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1  # a second one would start more Python workers
    first = storage.read_table(spark, sf0001, "documents").orderBy("doc_id").first()
    whole = Tokenizer.from_file(tokenizer(jobs.BYTE_TOKENIZER))
    ids = np.array([*whole.encode(first["text"] or "", add_special_tokens=False).ids, 0], "<u4")
    assert tuple(got.orderBy("start").first()) == (first["doc_id"], 0, len(ids), zlib.crc32(ids.tobytes()))


def test_token_records_round_trip(spark, scratch):
    texts = [*ODD, prose(12, 100)]
    path = os.path.join(scratch, "records")
    token_records.write_documents(table(spark, texts), path, tokenizer(jobs.BYTE_TOKENIZER), 0)
    whole, start = Tokenizer.from_file(tokenizer(jobs.BYTE_TOKENIZER)), 0
    rows = token_records.read_documents(spark, path).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert (row["start"], np.frombuffer(bytes(row["ids"]), "<u4").tolist()) == (start, [*ids, 0])
        start += len(row["ids"]) // 4
    place = token_records.read_index(spark, path).where("doc_id = 4").first()
    doc_id, ids = token_records.read_record(place["file"], place["offset"])
    assert doc_id == 4 and ids.tobytes() == np.frombuffer(bytes(rows[4]["ids"]), "<u4").astype("<u2").tobytes()
    with open(place["file"], "r+b") as file:
        file.seek(place["offset"] + 14)
        file.write(b"\xff\xff")
    with pytest.raises(ValueError):
        token_records.read_record(place["file"], place["offset"])


def test_fingerprints_estimate_likeness(spark):
    base = prose(13, 400).split()
    texts = [" ".join(base), " ".join(base), " ".join(base[:200] + prose(14, 200).split()), prose(15, 400), None, ""]
    marks = fingerprints.fingerprints(pa.array(texts)).to_pylist()
    assert marks[0] == marks[1] and marks[4] == marks[5]
    pairs = spark.createDataFrame([(marks[0], mark) for mark in marks[1:4]], "a string, b string")
    alike = [row[0] for row in pairs.select(fingerprints.likeness("a", "b")).collect()]
    assert alike[0] == 1 and abs(alike[1] - 1 / 3) < 0.15 and alike[2] < 0.05


def test_quality_keeps_good_documents(spark):
    good, junk = [prose(k, 60) for k in range(200)], [" ".join(f"{w}$$$ |" for w in prose(k, 30).split()) for k in range(300, 360)]
    docs = table(spark, good + junk + ODD)
    labels = spark.createDataFrame([(k, int(k < 200)) for k in range(260)] + [(None, 1), (5, None)], "doc_id long, quality int")
    model, weights = quality.fit(docs, labels)
    kept = {row["doc_id"] for row in quality.select(docs, model).collect()}
    assert len(kept & set(range(200))) >= 195 and len(kept & set(range(200, 260))) <= 2
    assert kept == {row["doc_id"] for row in weights.where(F.col("noisy_weight") >= model.smallest).collect()}
    assert quality.select(docs, quality.fit(docs, labels.where("quality = 1"))[0]).count() == docs.count()


def test_languages_and_toxicity_on_held_out_documents(spark, sf001):
    found = jobs.identify_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = language.identify(table(spark, ODD), {"aa": b"one two three", "bb": b"uno dos tres"}).orderBy("doc_id").collect()
    assert [row["lang"] == "und" for row in odd] == [not text or not any(map(str.isalpha, text)) for text in ODD]

    draw = random.Random(16)
    toxic = [int(k % 3 == 0) for k in range(600)]
    texts = [prose(k, 40).split() for k in range(600)]
    for words, label in zip(texts, toxic):
        if label:
            words[draw.randrange(40)] = draw.choice(["zyxxo", "zyxxos", "qyzzig", "qyzzigly"])
    model = toxicity.fit(pa.array([" ".join(words) for words in texts[:500]]), np.array(toxic[:500], float))
    scores = model.scores(pa.array([" ".join(words) for words in texts[500:]]))
    assert ((scores >= 0.5) == np.array(toxic[500:])).mean() > 0.9
    known, unseen, plain, empty = model.scores(pa.array([*(prose(1, 20) + end for end in (" zyxxo", " zyxxoed", "")), None]))
    assert known > unseen > 10 * plain and empty <= plain


@pytest.mark.parametrize("marked", [1, 0])
def test_toxicity_ranks_whichever_label_passages_mark(spark, marked):
    texts = [prose(k, 20) + (" zyxxo " if k % 3 == 0 else " ") + prose(-k, 20) for k in range(600)]
    labels = [marked if k % 3 == 0 else 1 - marked for k in range(600)]
    known = spark.createDataFrame([(k, labels[k]) for k in range(500)], "doc_id long, toxic int")
    docs = table(spark, [*texts, ""])
    scores = [row["toxicity"] for row in toxicity.score(docs, toxicity.train(docs, known)).orderBy("doc_id").collect()]
    zero, one = (np.array([score for score, label in zip(scores[500:600], labels[500:]) if label == kind]) for kind in (0, 1))
    assert (one[:, None] > zero).mean() > 0.95
    assert (scores[600] < 0.5) == (marked == 1)


def test_toxicity_still_ranks_if_the_labels_that_set_the_scale_are_wrong():
    texts = pa.array([prose(k, 20) + (" zyxxo " if k % 3 == 0 else " ") + prose(-k, 20) for k in range(400)])
    toxic = np.array([k % 3 == 0 for k in range(300)] + [k == 301 for k in range(300, 400)], float)
    model = toxicity.fit(texts, toxic)
    marked, plain = (model.scores(pa.array([prose(k, 20) + f" {word} " + prose(-k, 20) for k in range(900, 1000)])) for word in ("zyxxo", ""))
    assert (marked[:, None] > plain).mean() > 0.9


@pytest.mark.parametrize("kinds, expected", [((1,), 1), ((0,), 0), ((), 0)])
def test_toxicity_without_both_kinds_of_labels(spark, kinds, expected):
    docs = table(spark, ODD)
    labels = spark.createDataFrame([(4, kind) for kind in kinds], "doc_id long, toxic int")
    scores = [row["toxicity"] for row in toxicity.score(docs, toxicity.train(docs, labels)).collect()]
    assert len(scores) == len(ODD) and np.allclose(scores, expected)


def test_toxicity_learns_from_rare_toxic_documents(spark, monkeypatch):
    drawn = []

    def fit(texts, toxic):
        drawn.append((int(toxic.sum()), len(toxic)))
        return toxicity.Classifier(np.zeros(1))

    monkeypatch.setattr(toxicity, "fit", fit)
    docs = table(spark, ["some text"] * 400)
    labels = spark.range(500).selectExpr("id as doc_id", "int(id % 20 = 0) as toxic")
    models = [toxicity.train(docs, labels, rows) for rows in (15, 100, 300)]
    assert drawn == [(15, 30), (20, 200), (20, 400)]
    assert np.allclose([model.shift for model in models], np.log([20 / 380, (20 / 380) / (20 / 180), 1]))


def test_near_duplicate_classes_equal_comparing_all_pairs(spark):
    draw = random.Random(21)
    texts = []
    for k in range(12):
        base = prose(100 + k, draw.choice([20, 90, 300])).split()
        for _ in range(draw.choice([1, 8, 30])):  # copies with some words changed, so that links form chains
            words = [draw.choice(WORDS) if draw.random() < draw.choice([0, 0.01, 0.03]) else word for word in base]
            texts.append(" ".join(words))
    docs = table(spark, texts)
    vectors = list(near_dedup._shingles(pa.array(texts), near_dedup.word_rarity(docs)))
    classes = dict(near_dedup.near_duplicates(docs).collect())
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if near_dedup.weighted_jaccard(vectors[a], vectors[b]) >= near_dedup.THRESHOLD:
                root = [root[b] if one == root[a] else one for one in root]
    expected = {k: root.index(one) for k, one in enumerate(root)}
    alike = sum(classes[k] == expected[k] for k in classes)
    assert alike >= 0.99 * len(texts)  # a chance remains that no band shows a pair just above the threshold
