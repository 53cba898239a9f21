"""The operators on documents against brute force, with odd rows and empty tables."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from aquaflow.llm import decontaminate, idfiles, jaccard, mixture, quality_model, quality_rules, suffixes
from aquaflow.llm.encoding import WordEncoder
from tests.llm.rows import SCHEMA, documents, odd_documents, sentence

WORD = r"[^\x20\x09-\x0D]+"


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def data(text) -> bytes:
    return (text or "").encode()


def brute_components(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[k:k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    named = [min((rows[b][0] for b in range(len(rows)) if group[b] == g and rows[b][0] is not None), default=None) for g in group]
    return Counter((r[0], len(s), c) for r, s, c in zip(rows, sets, named, strict=True))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, words, percent):
    docs = odd_documents(spark)
    found = Counter(map(tuple, jaccard.near_duplicates(docs, words, percent).collect()))
    assert found == brute_components([(r.doc_id, r.text) for r in docs.collect()], words, percent)


def test_chains_of_near_copies_are_one_group(spark):
    rng = random.Random(5)
    text, texts = sentence(rng, 120).split(), []
    for k in range(30):
        text[(4 * k) % 120] = f"new{k}"
        texts.append(" ".join(text))
    docs = documents(spark, [*texts, *(sentence(rng, 50) for _ in range(20))])
    found = Counter(map(tuple, jaccard.near_duplicates(docs).collect()))
    assert found == brute_components([(r.doc_id, r.text) for r in docs.collect()], 5, 80)


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = jaccard.first_of_each(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[0] == 1 and not ids[1] and not ids[2] and not ids[None] and ids[4] == 1
    assert ids[6] == ids[7] == ids[8] == 1


def test_removed_passages_match_all_strings(spark):
    docs = odd_documents(spark, 3)
    rows, far = [(r.doc_id, data(r.text)) for r in docs.collect()], 1 << 62
    first: dict[bytes, int] = {}
    for i, t in rows:
        for k in range(len(t) - 49):
            s = t[k:k + 50]
            first[s] = min(first.get(s, far), far if i is None else i)
    want = Counter()
    for i, t in rows:
        gone = bytearray(len(t))
        for k in range(len(gone) - 49):
            if first[t[k:k + 50]] < (far if i is None else i):
                gone[k:k + 50] = b"\1" * 50
        spans = tuple((m.start(), m.end()) for m in re.finditer(b"\1+", bytes(gone)))
        want[i, len(gone), spans, bytes(c for c, g in zip(t, gone, strict=True) if not g)] += 1
    found = suffixes.without_repeats(docs).collect()
    assert Counter((r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in found) == want


def test_deep_shallow_sort_is_a_sort():
    rng = np.random.default_rng(2)
    rows = rng.integers(0, 2, (400, 12), np.uint8)
    group = rng.integers(0, 3, 400)
    order, common = suffixes.deep_shallow(group, rows)
    keys = [(group[k], rows[k].tobytes()) for k in order]
    assert keys == sorted(keys)
    for a, b, n in zip(keys, keys[1:], common, strict=False):
        assert n == (-1 if a[0] != b[0] else len(os.path.commonprefix([a[1], b[1]])))


def test_base_counts_match_plain_text_rules(spark):
    docs = odd_documents(spark)
    empty = spark.createDataFrame([], "doc_id long, quality int")
    found = {(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.kept)
             for r in quality_rules.judged(docs, empty).collect()}
    want = set()
    for i, t in docs.select("doc_id", "text").collect():
        t = t or ""
        w = re.findall(WORD, t)
        runs = Counter(tuple(w[k:k + 3]) for k in range(len(w) - 2))
        again = {k + j for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in t.split("\n") if re.search(WORD, x)]
        failed = len(w) < 50 or 100 * len(again) > 50 * len(w)
        want.add((i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again), failed,
                  not failed))
    assert found == want


def labelled(spark, seed):
    """Made-up prose with label 1 and prose full of marks with label 0."""
    rng = random.Random(seed)
    good = [sentence(rng, 80) for _ in range(240)]
    bad = [" ".join(w + rng.choice(["###", "&&&"]) for w in sentence(rng, 80).split()) for _ in range(60)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(k, int(k < 240)) for k in range(300) if k % 3] + [(None, 1), (5, None)], "doc_id long, quality int")
    return docs, labels, {k: k < 240 for k in range(300) if not k % 3}


def test_rules_and_classifier_judge_unseen_rows(spark):
    docs, labels, unseen = labelled(spark, 7)
    kept = {r.doc_id: r.kept for r in quality_rules.judged(docs, labels).collect()}
    assert np.mean([kept[k] == v for k, v in unseen.items()]) > 0.95
    assert {r.doc_id for r in quality_rules.kept_documents(docs, labels).collect()} == {k for k, v in kept.items() if v}
    score = {r.doc_id: r.score for r in quality_model.scored(docs, labels).collect()}
    assert np.mean([(score[k] >= 0.5) == v for k, v in unseen.items()]) > 0.9


def test_negative_part_of_the_risk_is_kept_from_falling_below_zero():
    rng = np.random.default_rng(0)
    p = np.concatenate([rng.normal(1, 1, (5, 8)), np.ones((5, 1))], 1)
    u = np.concatenate([rng.normal(0, 1, (9, 8)), np.ones((9, 1))], 1)
    p, u = p.T @ p / len(p), u.T @ u / len(u)

    def negative(w):
        return (w @ u @ w + 2 * w @ u[-1] + 1) / 4 - 0.9 * (w @ p @ w + 2 * w @ p[-1] + 1) / 4

    free = np.linalg.solve(u + 1e-3 * np.eye(9), 1.8 * p[-1] - u[-1])
    bounded = quality_model.fit_weights(p, u, 0.9, 1e-3)
    assert negative(free) < 0 and negative(bounded) > negative(free)


def test_benchmark_items_are_found_through_edits(spark):
    rng = random.Random(4)
    items = [sentence(rng, 30) for _ in range(12)] + [None, "", "short"]
    texts = [sentence(rng, 100) for _ in range(20)]
    for k in range(12):
        item = items[k].upper().replace(" ", "\n", 2) if k % 2 else items[k][:20] + "xy" + items[k][23:]
        texts[k] = texts[k][:150] + " " + item + " " + texts[k][150:]
    docs = documents(spark, [*texts, None, "", "short"])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()} == {
        *((k, k) for k in range(12)), (22, 14)}
    clean = decontaminate.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == set(range(12, 22))


def test_large_benchmarks_are_searched_pass_by_pass(spark, monkeypatch):
    rng = random.Random(9)
    items = [sentence(rng, 30) for _ in range(12)]
    docs = documents(spark, [*(f"{sentence(rng, 20)} {item}" for item in items), sentence(rng, 50), None, ""])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    steps = []

    def noted(name):
        call = getattr(decontaminate, name)
        monkeypatch.setattr(decontaminate, name, lambda *args: (steps.append(name), call(*args))[1])

    noted("prepared")
    noted("stored")
    monkeypatch.setattr(decontaminate, "BYTES_A_PASS", sum(len(i.encode()) for i in items) // 3 + 1, raising=False)
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, benchmark).collect()} == {(k, k) for k in range(12)}
    clean = decontaminate.clean_documents(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {12, 13, 14}
    assert steps == ["prepared", "stored"] * 6


def edited(rng, text: bytes, edits: int) -> bytes:
    """``text`` after random edits, made up for the tests."""
    out = bytearray(text)
    for _ in range(edits):
        k = rng.randrange(len(out))
        out[k:k + rng.randint(0, 1)] = rng.choice([b"", b"q", b"w"])
    return bytes(out)


def test_long_items_are_found_among_short_ones():
    rng = random.Random(6)
    items = [sentence(rng, 12).encode() for _ in range(200)] + [sentence(rng, 500).encode()[:3000] for _ in range(20)]
    texts = [sentence(rng, 40).encode() + edited(rng, item, len(item) // 10) + sentence(rng, 40).encode() for item in items[200:]]
    found = decontaminate.passages(texts, decontaminate.prepared(list(range(220)), items))
    assert {(doc, item) for doc, item, _ in found} >= {(k, 200 + k) for k in range(20)}


def test_passages_match_the_edit_distance_of_all_pairs():
    rng = random.Random(8)
    items = [sentence(rng, n).encode() for n in [*range(1, 30), 60, 200]] + [b"q", b"to", b"item of 15 byte"]
    texts = [b"", b"to"]
    for item in items:
        even = bytearray(item)
        for k in range(9, len(item), 10):
            even[k] = 113
        for passage in (bytes(even), edited(rng, item, len(item) // 10), edited(rng, item, len(item) // 8)):
            texts.append(sentence(rng, 9).encode() + passage + sentence(rng, 9).encode())
    for limit in (0, 0.1, 0.2):
        every = [(d, i, decontaminate.distance_within(item, text)) for d, text in enumerate(texts) for i, item in enumerate(items)]
        found = decontaminate.passages(texts, decontaminate.prepared(list(range(len(items))), items, limit))
        assert sorted(found) == [(d, i, n) for d, i, n in every if n <= int(limit * len(items[i]))]


def test_edit_distance_matches_the_table_of_all_prefixes():
    rng = random.Random(1)
    for _ in range(200):
        a, b = (bytes(rng.choices(b"abc", k=rng.randint(1, 14))) for _ in range(2))
        above = [0] * (len(b) + 1)
        for k, x in enumerate(a, 1):
            row = [k]
            for j, y in enumerate(b, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
            above = row
        assert decontaminate.distance_within(a, b) == min(above)


def test_words_encode_as_whole_texts():
    tokenizer, own = Tokenizer.from_file(vocabulary()), WordEncoder(vocabulary())
    for text in ["", "a b", "İstanbul ΣΑΣ don't we'll x1y2", "<|endoftext|>z 's 't... 12.5%", "a\x1cb a\x85b 日本語 ﬁ __a_b__",
                 "Straße, été; naïve!? é ʼn ª"]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("bits", [1, 8])
def test_token_files_give_back_all_ids(spark, bits):
    docs, tokenizer = odd_documents(spark), Tokenizer.from_file(vocabulary())
    files = idfiles.write_id_files(docs, vocabulary(), 2, bits=bits, chunk_ids=64)
    found = sorted(idfiles.read_ids(files).collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, data(r.text)))
    assert [(r.doc_id, r.ids) for r in found] == [
        (r.doc_id, [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]) for r in rows]
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    sums = {(r.start, r.ids_crc32) for r in idfiles.read_checksums(files).collect()}
    assert sums == {(r.start, zlib.crc32(np.array(r.ids, "<u4").tobytes())) for r in found}


def test_mixture_meets_its_targets(spark):
    docs = odd_documents(spark)
    plan, slots = mixture.mix(docs, block_words=64)
    rows = plan.collect()
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((r.doc_id, len(re.findall(WORD, r.text or ""))) for r in docs.collect())
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) < 1
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    again = mixture.mix(docs.repartition(5), block_words=64)
    assert Counter(map(tuple, again[0].collect())) == Counter(map(tuple, rows))
    order = [r.source for r in sorted(slots.collect(), key=lambda r: r.slot)]
    half = Counter(order[:len(order) // 2])
    assert all(abs(half[s] - n / 2) <= 4 for s, n in Counter(order).items())
    assert mixture.mixed_documents(docs).columns == docs.columns


def test_mixed_sequence_fills_every_slot_in_order(spark):
    rng = random.Random(2)
    docs = documents(spark, [sentence(rng, rng.randint(1, 200)) for _ in range(60)] + [None, ""])
    plan, slots = mixture.mix(docs, block_words=64)
    rows = sorted(mixture.mixed_sequence(docs, block_words=64).collect(), key=lambda r: (r.slot, r.place))
    filled, taken, first = Counter(), Counter(), {}
    for r in rows:
        assert r.place == filled[r.slot, r.source] and 0 <= r.start < r.end
        filled[r.slot, r.source] += r.end - r.start
        taken[r.doc_id] += r.end - r.start
        first.setdefault(r.doc_id, r.slot)
    assert filled == {(r.slot, r.source): r.words for r in slots.collect()}
    assert {r.doc_id: (r.taken, r.first_slot) for r in plan.collect()} == {k: (taken[k], first.get(k)) for k in range(62)}


def test_targets_stop_at_twice_a_source():
    assert mixture.targets([10, 100, 100], [5, 2, 1]) == pytest.approx([20, 2 / 3 * 295, 295 / 3])
    assert mixture.targets([], []) == []


def test_empty_tables_have_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    files = idfiles.write_id_files(docs, vocabulary(), 2)
    for result in (jaccard.near_duplicates(docs), jaccard.first_of_each(docs), suffixes.without_repeats(docs),
                   quality_rules.judged(docs, labels), quality_rules.kept_documents(docs, labels), quality_model.scored(docs, labels),
                   decontaminate.contaminated(docs, items), decontaminate.clean_documents(docs, items), idfiles.read_ids(files),
                   mixture.mix(docs)[0], mixture.mixed_documents(docs), mixture.mixed_sequence(docs)):
        assert result.count() == 0
