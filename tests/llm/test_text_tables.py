"""Word tokens, source audits and conversation repairs against the tokenizer library and brute force."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from riskloom.llm import conversations, divergence, edit_lattice, word_split, word_tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return word_tokens.read_tokenizer()


def test_pieces_match_the_library_on_mixed_texts(tokenizer_file):
    import pyarrow as pa

    draw, library = random.Random(1), word_tokens.encoder(tokenizer_file).tokenizer.pre_tokenizer
    parts = ["'", "s", "t", "re", "ve", "ll", "d", " ", "  ", "\n", "a", "B", "é", "1", "²", "!", "😀", " ", "中", "'s", "\r\n", "́", "\u0085", "\x1c", "Ᲊ"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(20_000)] + ["", None, "'", "''s"]
    pieces, first = word_split.split(pa.array(texts))
    found = pieces.to_pylist()
    for i, text in enumerate(texts):
        assert found[first[i] : first[i + 1]] == [text[a:b] for _, (a, b) in library.pre_tokenize_str(text or "")]


def test_word_tokens_match_the_library_and_decode(spark, tokenizer_file, data_root):
    library = word_tokens.encoder(tokenizer_file).tokenizer
    texts = [None, "", "  ", "a<|endoftext|>b <|endoftext|> ", "!!<|endoftext|>", "x" * 20_000, "it's  we'll　é\x00b", "\n\n \n", "😀" * 300, "<|endoftext|", "same", "same"]
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("doc_id", "text")
    docs = spark.createDataFrame([(-1 - i, t) for i, t in enumerate(texts)], "doc_id long, text string").union(stored)
    wanted = {r.doc_id: r.text or "" for r in docs.collect()}
    found = word_tokens.decode_ids(word_tokens.encode_texts(docs, tokenizer_file), tokenizer_file).collect()
    assert len(found) == len(wanted)
    for r in found:
        assert r.ids == library.encode(wanted[r.doc_id], add_special_tokens=False).ids
        assert r.decoded == wanted[r.doc_id]
    report = {r.doc_id: r for r in word_tokens.word_token_report(docs, tokenizer_file).collect()}
    for r in found:
        ids = ",".join(map(str, r.ids))
        assert (report[r.doc_id].n_tokens, report[r.doc_id].ids_sha256) == (len(r.ids), hashlib.sha256(ids.encode()).hexdigest())
        assert report[r.doc_id].decoded_sha256 == hashlib.sha256(wanted[r.doc_id].encode()).hexdigest()


def test_unknown_ids_and_broken_bytes_decode_to_a_defined_text(spark, tokenizer_file):
    pieces = word_tokens.encoder(tokenizer_file).pieces.to_pylist()
    rows = [(1, [pieces.index(b"a"), 999_999, None, -3, pieces.index(b"b")], "x"), (2, None, "x"), (3, [pieces.index(b"\xe2")], "x")]
    table = spark.createDataFrame(rows, "doc_id long, ids array<int>, decoded string")
    assert {r.doc_id: r.decoded for r in word_tokens.decode_ids(table, tokenizer_file).collect()} == {1: "ab", 2: "", 3: "�"}


def audited(rows, least, top):
    """All distances and marks by plain counting."""
    counts, documents, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        groups.add((lang, source))
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    found = set()
    for lang in {a for a, _ in groups}:
        kept, sources = [t for t, n in documents[lang].items() if n >= least], [s for a, s in groups if a == lang]

        def shares(own, kept=kept):
            total = sum(own[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 5) // total for t in kept}

        every = shares(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            far = sorted((-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            marks = sorted((every[t] - own[s][t], t.encode()) for t in kept if counts[lang, s][t] and own[s][t] > every[t])[:top]
            for part, ranked in (("pair", far), ("term", marks)):
                found |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return found


@pytest.mark.parametrize(("held", "shard", "cells"), [(400_000, 20_000, 2_000_000), (50, 7, 20)])
def test_source_audit_matches_plain_counting(spark, monkeypatch, held, shard, cells):
    monkeypatch.setattr(divergence, "SHARD_TERMS", shard)
    draw = random.Random(3)
    terms = ["the", "The", "é", "né", "Zu", "don", "a1b", "中文", *[f"{a}{b}" for a in "abcdef" for b in "xyz"]]
    rows = [(draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", None]), " ".join(draw.choices(terms, range(1, len(terms) + 1), k=draw.randint(0, 30)))) for _ in range(300)]
    rows += [("xx", "only", None), ("yy", "a", "rare"), ("yy", "b", ""), ("yy", "b", "")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, value int").repartition(3)
    found = [tuple(r) for r in divergence.audit_sources(docs, least=5, top=6).collect()]
    assert len(found) == len(set(found))
    assert set(found) == audited([tuple(x or "" for x in r) for r in rows], 5, 6)


def test_shares_stay_exact_for_counts_beyond_long_products(spark):
    big = spark.createDataFrame([(8 * 10**17, 9 * 10**17, 10**6)], "n long, total long, terms long")
    assert big.select(divergence.share("n", "total", "terms")).first()[0] == 1 + 10**9 * (8 * 10**17 + 5) // (9 * 10**17 + 5 * 10**6)


def cheapest(rows):
    """Least cost and first list of edits, by trying all ways to go on until nothing gets better."""
    best, changed = {(0, ""): (0, "")}, True
    while changed:
        changed = False
        for (i, end), (cost, audit) in list(best.items()):
            turn = "a" if end == "u" else "u"
            ways = [("I", 5, i, turn)]
            if i < len(rows):
                role, state = "suao"[rows[i] % 4], rows[i] // 4
                ways.append(("D", 2, i + 1, end))
                if state < 2:
                    ways.append(("R", 1 + 5 * state, i + 1, turn))
                    if role == turn or (role == "s" and not end):
                        ways.append(("K", 5 * state, i + 1, role))
            for edit, more, j, new in ways:
                if (cost + more, audit + edit) < best.get((j, new), (10**9, "")):
                    best[j, new] = cost + more, audit + edit
                    changed = True
    return min(best[len(rows), end] for end in ("", "a") if (len(rows), end) in best)


def test_cheapest_edits_match_a_full_search():
    draw = random.Random(2)
    for _ in range(3000):
        rows = bytes(draw.choices(range(12), [2, 6, 6, 1, 1, 2, 2, 1, 1, 1, 1, 1], k=draw.randint(0, 8)))
        assert edit_lattice.cheapest_edits(rows) == cheapest(rows)


def test_conversations_are_repaired_row_by_row(spark):
    # Made up for the test, with every kind of fault.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 3, "user", "Bye."),
        (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 9, "user", "So."), (2, None, "assistant", " \t"),
        (3, None, None, None), (4, 1, "user", "How?"), (4, 2, "assistant", "This way"), (None, 1, "user", "Lost."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string").repartition(5)
    audits = conversations.audit_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in audits.collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 2, "KKKD"), 2: (3, 1, 1, 0, 2, 5, "DKDR"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 1, 0, 4, "DD"),
    }
    fixed = conversations.repair_conversations(turns, audits).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.position, r.edit, r.role, r.text) for r in fixed] == [
        (1, 0, "K", "system", "Be brief."), (1, 1, "K", "user", "Hi."), (1, 2, "K", "assistant", "Hello!"), (2, 0, "K", "user", "Why?"), (2, 1, "R", "assistant", "So."),
    ]
    report = {r.conv_id: r for r in conversations.repair_report(turns, spark.createDataFrame([(2,), (7,), (7,)], "conv_id long")).collect()}
    assert report[2].repaired_sha256 == hashlib.sha256(b"user:Why?\nassistant:So.").hexdigest()
    assert tuple(report[7]) == (7, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_a_conversation_may_span_many_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    rows = [(i % 3, i, ("user", "assistant")[(i // 3) % 2], f"{i}.") for i in range(9000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r.conv_id: r.audit for r in conversations.audit_conversations(turns).collect()}
    assert found == dict.fromkeys(range(3), "K" * 3000)
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.repair_report(turns, turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(f"{r}:{t}" for k, _, r, t in rows if k == c).encode()).hexdigest() for c in range(3)}


def test_empty_tables(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert word_tokens.word_token_report(docs, tokenizer_file).collect() == []
    assert divergence.audit_sources(docs).collect() == []
    assert conversations.repair_report(turns, turns).collect() == []
