"""Corpus operators against brute force, exact round trips and held-out accuracy, odd rows included."""

import hashlib
import math
import os
import re
import tracemalloc
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from riskloom.llm import bpe, decontamination, jaccard, licenses, pii, quality, repeats, sharding, toxicity, vector_search

WORDS = [f"w{i}" for i in range(400)]


def text(start, n):
    return " ".join(WORDS[(start * 7 + i * (start % 5 + 1)) % 400] for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made up for the tests: copies, near copies, a shared passage, and null, empty and long texts."""
    shared, base = text(3, 60), text(11, 100).split()
    rows = [(i, text(i, 30 + i)) for i in range(20, 40)]
    rows += [(i, " ".join([*base[:i], "edited", *base[i + 1 :]])) for i in range(5, 11)]
    rows += [(1, " ".join(base)), (2, " ".join(base).upper()), (3, text(50, 20) + " " + shared), (4, shared + "\n" + text(51, 30))]
    rows += [(100, None), (101, ""), (102, " \n "), (103, "one two"), (104, "One  TWO"), (105, "x" * 50_000 + " " + text(60, 3000)), (None, "no id")]
    return spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, block string").repartition(3).cache()


def words(t):
    return re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())


def alnum(t):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())


def test_shards_are_stable_and_slots_gapless(docs):
    rows = sharding.shard_report(docs, 5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 5)
    assert len(rows) == docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    grown = {r.doc_id: r.shard for r in sharding.shard_report(docs, 6).collect()}
    assert grown == {r.doc_id: r.grown_shard for r in rows}


@pytest.mark.parametrize(("size", "least"), [(4, Fraction(85, 100)), (2, Fraction(1, 2))])
def test_near_duplicates_match_all_pairs(docs, size, least):
    sets = {}
    for r in docs.where("doc_id is not null").collect():
        w = words(r.text)
        sets[r.doc_id] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs, size, least).collect()}
    assert found.pop(None)[1] is None
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}


def test_counting_a_bucket_of_shingles_takes_little_memory():
    n, sets = 400_000, 2_000
    hashes = np.random.default_rng(1).integers(0, 1 << 48, n, np.uint64)
    hashes[: n // 2 : 100] = hashes[n // 2 :: 100]
    keys = [i.to_bytes(16, "little") for i in range(sets)]
    owner, bucket = np.repeat(np.arange(sets, dtype=np.int32), n // sets), np.zeros(n, np.int64)
    table = pa.Table.from_batches([jaccard._packed(hashes, owner, bucket, keys, np.full(sets, n // sets, np.int32), np.ones(n, np.int8))])
    tracemalloc.start()
    found = jaccard._count(1)(table)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(len(often) for often in found["often"].to_pylist()) == 2 * n // 200
    assert most < 35 * n


def test_repeated_passages_match_all_windows(docs):
    have, own = defaultdict(set), {r.doc_id: words(r.text) for r in docs.where("doc_id is not null").collect()}
    for i, w in own.items():
        for k in range(len(w) - 49):
            have[tuple(w[k : k + 50])].add(i)
    covered = {(i, j) for i, w in own.items() for k in range(len(w) - 49) if len(have[tuple(w[k : k + 50])]) > 1 for j in range(k, k + 50)}
    found = repeats.repeated_passages(docs).collect()
    assert {(r.doc_id, j) for r in found for j in range(r.start_word, r.end_word)} == covered
    assert covered


def test_passages_that_differ_in_one_word_are_not_repeated(spark):
    # Of these windows' hashes, the last 32 bits are equal.
    shared = " ".join(f"s{i}" for i in range(49))
    table = spark.createDataFrame([(1, f"w63990 {shared}"), (2, f"w220761 {shared}")], "doc_id long, text string").repartition(2, "doc_id")
    assert repeats.repeated_passages(table).collect() == []


@pytest.mark.parametrize("block", [8 << 20, 200])
def test_benchmark_phrases_match_a_plain_search(spark, docs, block):
    items = spark.createDataFrame([(1, text(25, 40)), (2, "one, TWO"), (3, None), (4, "!"), (None, text(30, 12))], "item_id long, text string")
    wanted = defaultdict(set)
    for r in items.collect():
        w = alnum(r.text)
        for k in range(max(1, len(w) - 9) if w else 0):
            wanted[tuple(w[k : k + 10])].add(r.item_id)
    for r in decontamination.find_contamination(docs, items, block_bytes=block).collect():
        w, hit, ids = alnum(r.text), set(), set()
        for n in {len(p) for p in wanted}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in wanted:
                    hit.update(range(k, k + n))
                    ids |= wanted[tuple(w[k : k + n])]
        assert r.n_words == len(w)
        assert {j for s in r.spans for j in range(s.start, s.end)} == hit
        assert r["items"] == sorted(str(i) for i in ids if i is not None)


def test_vector_search_matches_brute_force(spark):
    rows = [(i, [math.sin(i * (j + 1)) for j in range(8)]) for i in range(400)] + [(i, [0.5] * 8) for i in range(400, 460)]
    rows += [(500, None), (600, [float("nan")] * 8), (601, [None] * 8), (700, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in rows[:460]}
    expected = set()
    for q in range(0, 460, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])}
    assert {tuple(r) for r in vector_search.nearest(table, F.col("vec_id") % 100 == 0).collect()} == expected


#: Pieces of text that byte-level BPE encodes separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_tokens_match_the_tokenizer_library_and_decode_to_the_text(docs):
    data = bpe.read_vocabulary()
    vocabulary = bpe.vocabulary(data)
    library = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for r in bpe.decode_ids(bpe.encode_texts(docs, data), data).collect():
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    report = {r.doc_id: r for r in bpe.token_report(docs, data).collect()}
    for r in docs.collect():
        ids = library.encode_ordinary(r.text or "")
        digests = [hashlib.sha256(x).hexdigest() for x in (" ".join(map(str, ids)).encode(), (r.text or "").encode())]
        assert [report[r.doc_id].n_tokens, report[r.doc_id].ids_sha256, report[r.doc_id].decoded_sha256] == [len(ids), *digests]
    first = vocabulary.last_tokens(b" encod")
    assert vocabulary.last_tokens(b" encoding", first) == vocabulary.last_tokens(b" encoding")


def test_classifiers_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    d, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    odd = spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string")
    every = d.select("doc_id", "text").union(odd)
    good = quality.quality_report(every, labels)
    assert good.count() == every.count()
    right = good.join(labels, "doc_id").where("held_out").select(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    toxic = toxicity.toxicity_report(every, labels).withColumnRenamed("toxic", "found").join(labels, "doc_id")
    held = toxic.where(F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    assert held.select(F.avg((F.col("found").cast("int") == F.col("toxic")).cast("int"))).first()[0] > 0.9


def test_license_phrases_and_rules(spark):
    texts = {1: None, 2: "", 3: "CC-BY cc by", 4: "x All rights\nreserved GNU General Public License, version 3.", 5: "Released under the MIT License.", 6: "mit freundlichen"}
    found = {r.doc_id: r for r in licenses.license_report(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert {i: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for i, r in found.items()} == {
        1: (0, 0, None, None, ""), 2: (0, 0, None, None, ""), 3: (4, 2, 0, 2, "cc-by"), 4: (10, 2, 1, 5, "gpl,reserved"), 5: (5, 0, None, None, ""), 6: (2, 0, None, None, ""),
    }
    assert found[4].labels == "gpl,gpl-3.0,reserved"
    assert (found[5].labels, found[6].labels) == ("mit", "")


def examples(pattern):
    """Texts that a rule's pattern matches: each choice within it is taken once, optional parts are left out and put in."""
    pattern = re.sub(r"\(\?i\)|\(\?<= \)|\(\?= \)", "", pattern).replace(r"\w*", "")
    groups = re.compile(r"\((?:\?:)?([^()]*)\)(\??)")
    found = set()
    for pick in range(8):
        text = pattern
        while m := groups.search(text):
            choices = m[1].split("|")
            text = text[: m.start()] + ("" if m[2] and pick % 2 else choices[pick % len(choices)]) + text[m.end() :]
        text = re.sub(r"\[(.)[^]]*\]", r"\1", text)
        found.add(re.sub(r"(.)\?", "" if pick % 2 else r"\1", text))
    return found


def test_every_license_rule_applies_in_the_whole_scan(spark):
    texts = {(label, e) for _, label, _, pattern, _ in licenses.rules() if "{" not in pattern for e in examples(pattern) if re.search(pattern, f" {e} ")}
    texts |= {("mit", "Released under MIT."), ("apache-2.0", "Distributed under Apache 2.0"), ("mit", "Released under the Expat license")}
    assert {label for label, _ in texts} == {rule[1] for rule in licenses.rules()}
    table = spark.createDataFrame(sorted(texts), "label string, text string").repartition(8)
    found = licenses.scan_licenses(table).select("label", "text", F.col("detections.label").alias("labels")).collect()
    assert [(r.label, r.text, r.labels) for r in found if not r.labels] == []
    assert {r.label for r in found if r.label in r.labels} == {label for label, _ in texts}


def test_license_files_without_a_naming_phrase(spark):
    mit = 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so'
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    apache = '"License" shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document.'
    texts = [
        ("MIT License\n\nCopyright (c) 2024 Someone\n\nPermission is hereby granted, free of charge", "mit"),
        (f"{mit}, subject to the following conditions:", "mit"),
        (f"{mit}.\n\nTHE SOFTWARE IS PROVIDED", "mit-0"),
        (f"{bsd}\n\nTHIS SOFTWARE IS PROVIDED", "bsd-2-clause"),
        (f"{bsd}\n3. Neither the name of the copyright holder", "bsd-3-clause"),
        (f"{bsd}\n3. All advertising materials mentioning", "bsd-4-clause"),
        (bsd, "bsd"),
        (f"{isc}, provided that the above copyright notice and this permission notice appear in all copies.", "isc"),
        (f"{isc}.", ""),
        (apache, "apache-2.0"),
        ("Apache License, Version 2.0", "apache-2.0"),
        ("The Apache 2.0 License", "apache-2.0"),
        ("Creative Commons Attribution-ShareAlike 4.0 International License", "cc"),
        ("mit Apache 2.0 und Creative Commons", ""),
    ]
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.license_report(table).collect()}
    assert [found[i] for i in range(len(texts))] == [label for _, label in texts]


def test_personal_data(spark):
    # All addresses, numbers and keys are made up for the test.
    texts = ["a@b.cx_y@d.e", "x 1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111, 4111 1111 1111 1112", "+1 (706) 555-3138 or +12", "é😀 a.b@c-d.org", None, "", "1" * 30_000]
    texts += [f'token = "{hashlib.md5(str(i).encode()).hexdigest()}"' for i in range(5)] + ['token = "abc12345678"', 'other "abc12345678"']
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in pii.personal_data_report(table).collect()}
    assert [found[i].spans for i in range(8)] == ["email:0:6,email:6:12", "ip:2:9,ip:10:17", "card:0:19", "phone:0:17", "email:3:14", "", "", ""]
    assert (found[13].spans, found[14].spans) == ("id:9:20", "")
    clean = {r.doc_id: r.text for r in pii.redact(table).collect()}
    assert (clean[0], clean[4], clean[5], clean[13]) == ("[email][email]", "é😀 [email]", None, 'token = "[id]"')


def test_every_fixed_form_teaches_its_contexts(spark):
    # All names, addresses and numbers are made up for the test.
    texts = [f"Email: {n}.doe@example.org" for n in ("jane", "john", "jo")] + ["Email: jane_doe_77"]
    texts += [f"Phone: +1 (706) 555-313{i}" for i in range(3)] + ["Phone: 706-555-3138"]
    texts += [f"my account is {n}" for n in ("4111 1111 1111 1111", "5500 0000 0000 0004", "3400 0000 0000 009")] + ["my account is 12345678"]
    # Most of what follows these words is no personal data.
    texts += [f"seen on 10.0.0.{i}" for i in range(3)] + [f"seen on 2024-01-1{i}" for i in range(9)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in pii.personal_data_report(table).collect()}
    assert (found[3], found[7], found[11]) == ("id:7:18", "id:7:19", "id:14:22")
    assert {found[i] for i in range(15, len(texts))} == {""}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    for report in (sharding.shard_report, jaccard.near_duplicates, repeats.repeated_passages, licenses.license_report, pii.personal_data_report):
        assert report(empty).count() == 0
    assert Counter(bpe.token_report(empty, bpe.read_vocabulary()).collect()) == Counter()
