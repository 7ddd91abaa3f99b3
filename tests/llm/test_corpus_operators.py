"""Corpus operators against plain searches, on made-up texts with copies, gaps and odd rows."""

import collections
import os
import random
import re
import zlib
from datetime import date

import numpy as np
import pytest

from lotwise.llm import (components, contamination, identifiers, licences, near_copies, packing, passages, quality,
                         shards, suffixes, token_counts)
from lotwise.llm.storage import saved

SCHEMA = "doc_id long, text string, lang string, source string, words int, start int, body string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[str | None]:
    rng = random.Random(4)
    vocabulary = ["the", "of", "and", "é", "Ünder"] + [f"w{i}" for i in range(300)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base, passage = prose(150), prose(30)
    edited = base.split()
    edited[70] = "changed"
    texts = [None, "", " \n\t", "one", "One", "two words", base, base, base.upper(), " ".join(edited),
             prose(40) + "\n" + passage + "\n" + prose(40), passage + " " + prose(60), passage, "a " * 900, "b" * 3000,
             " ".join(base.split()[:128]), prose(6000)]
    return texts + [prose(rng.randint(1, 200)) for _ in range(30)]


TEXTS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "en", "xx"][i % 3], None if i % 5 == 0 else "big", i, i, "x") for i, t in enumerate(TEXTS)]
    return saved(spark.createDataFrame(rows, SCHEMA).repartition(3))


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)


def test_repeated_passages_keep_their_first_copy(docs):
    seen, left = set(), {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        left[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    assert {r.doc_id: r.text for r in passages.remove_repeated_passages(docs).collect()} == left


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("crowded", [2000, 1])  # with 1, every anchor takes the way of very frequent ones
def test_repeated_strings(docs, monkeypatch, keep_first, crowded):
    monkeypatch.setattr(suffixes, "MAX_BODIES", crowded)
    span, data = 100, [(t or "").encode() for t in TEXTS]
    count = collections.Counter(b[k : k + span] for b in data for k in range(len(b) - span + 1))
    seen, left = set(), {}
    for i, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - span + 1):
            window = b[k : k + span]
            if (window in seen) if keep_first else count[window] > 1:
                gone[k : k + span] = True
            seen.add(window)
        left[i] = np.frombuffer(b, np.uint8)[~gone].tobytes()
    found = suffixes.remove_repeated_strings(docs, span=span, keep_first=keep_first).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == left


def test_near_copies_equal_all_pairs(docs):
    sets = {}
    for i, text in enumerate(TEXTS):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = near_copies.near_copies(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}


def test_no_linked_set_is_skipped_even_if_its_smallest_hashes_differ(spark):
    rows, key = [], 0
    for n in [*range(2, 40), 400]:
        for m in {n, n + 1, n + n // 8, n + n // 4}:
            both = -(-80 * (n + m) // 180)
            if both > min(n, m):
                continue
            for size in (n, m):  # hashes of its own come first, then the common ones
                own = [key * 10_000 + k for k in range(size - both)]
                common = [10**9 + (key // 2) * 10_000 + k for k in range(both)]
                spare = size - -(-80 * size // 100)
                rows.append((key, size, (own + common)[: spare + spare // 2 + 2]))
                key += 1
    rows.append((key, 50, list(range(2 * 10**9, 2 * 10**9 + 17))))
    sets = spark.createDataFrame(rows, "doc long, n long, tokens array<long>")
    found = near_copies._may_have_partner(sets, sets.select("doc", "n"))
    assert {r.doc for r in found.collect()} == set(range(key))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 90), (7, 7)], "a long, b long")
    assert {r.id: r.component for r in components.components(links).collect()} == {
        **dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_edited_benchmark_items_are_found_and_others_are_not(spark):
    rng = random.Random(9)
    items = [" ".join(f"q{rng.randrange(500)}" for _ in range(rng.randint(8, 50))) for _ in range(30)] + ["", None]
    texts, planted = [], set()
    for d in range(120):
        words, item = [f"q{rng.randrange(500)}" for _ in range(60)], rng.randrange(30)
        if d % 2:
            copy = items[item].upper().split()
            for _ in range(len(copy) // 5):
                k = rng.randrange(len(copy))
                copy[k : k + rng.randint(0, 1)] = [f"z{rng.randrange(9)}"] * rng.randint(0, 1)
            words[30:30] = copy
            planted.add((d, item))
        texts.append((d, " ".join(words), None))
    docs = spark.createDataFrame(texts + [(500, None, 1), (501, "", 2)], "doc_id long, text string, start int")
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_items(docs, bench).collect()}
    assert found <= planted and len(found) >= 0.98 * len(planted)
    kept = {r.doc_id for r in contamination.without_items(docs, bench).collect()}
    assert kept == {t[0] for t in texts} - {d for d, _ in found} | {500, 501}


def _fewest_edits(item: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (word != other), above[j] + 1, row[-1] + 1))
    return min(row)


def test_very_short_and_very_long_items_equal_a_plain_search(spark):
    rng = random.Random(12)
    prose = lambda n: [f"q{rng.randrange(60)}" for _ in range(n)]
    items = {date(2024, 1, n): prose(words) for n, words in enumerate([1, 2, 3, 5, 6, 12, 40, 400], 1)}
    texts = [prose(rng.randint(0, 120)) for _ in range(40)]
    for item in items.values():  # a whole copy, one with a tenth of its words changed and one cut in half
        changed = [f"z{k}" if k % 10 == 9 else w for k, w in enumerate(item)]
        texts += [prose(9) + part + prose(9) for part in (item, changed, item[: len(item) // 2])]
    edits = {(d, i): _fewest_edits(item, text) for d, text in enumerate(texts) for i, item in items.items()}
    expected = {k for k, n in edits.items() if n <= len(items[k[1]]) // 5}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id date, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in contamination.find_items(docs, bench).collect()}
    assert set(found) <= expected and len(found) >= 0.98 * len(expected)
    assert {k for k, n in edits.items() if n == 0} <= set(found)


def test_identifiers_and_the_patterns_before_them(spark):
    # All identifiers are made up for the test.
    texts = [f"filler access id = {i:040x}a1 end" for i in range(0xABCDE0, 0xABCDE8)] + [
        "filler access id = Zq-99-new-form end", "write to ann@mail.example.org or +1 (555) 555-0199",
        "host 10.0.0.256 and 10.0.0.25 paid 4111 1111 1111 1111", None, "", "x" * 50_000 + "@"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    redacted = {r.doc_id: r.text for r in identifiers.redact(docs).collect()}
    assert redacted[8] == "filler access id = <key> end"
    assert redacted[9] == "write to <email> or <phone>"
    assert redacted[10] == "host 10.0.0.256 and <ip> paid <card>"
    assert (redacted[11], redacted[12], redacted[13]) == (None, "", texts[13])


def test_keys_are_found_whatever_stands_before_them(spark):
    # All keys are made up for the test.
    aws, git, new = "AKIA" + "QWERTYUIOPASDFGH", "ghp_" + "a1B2" * 9, "Zq-99-new-form"
    texts = [f"filler access id = {i:040x}a1 end" for i in range(0xABCDE0, 0xABCDE8)] + [
        f"filler access id = {new} end", f"{aws} came first", f"someone once pasted {git}.", f"{new} again, and later {new}.",
        f"see https://host.example/{'0a' * 20}/file"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    redacted = {r.doc_id: r.text for r in identifiers.redact(docs).collect()}
    assert [redacted[i] for i in range(8, 13)] == [
        "filler access id = <key> end", "<key> came first", "someone once pasted <key>.", "<key> again, and later <key>.",
        "see https://host.example/<key>/file"]


def test_long_secrets_are_found(spark):
    # All keys and tokens are made up for the test.
    long = [".".join(["eyJ" + "aBcD" * 30, "eyJ" + "xYz7" * 150, "Qw3" * 20]), "a" * 100 + "-7-" + "b" * 100_000]
    texts = [f"filler token = {i:040x}a1 end" for i in range(0xABCDE0, 0xABCDE8)] + [f"filler token = {t} end" for t in long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    redacted = {r.doc_id: r.text for r in identifiers.redact(docs).collect()}
    assert (redacted[8], redacted[9]) == ("filler token = <key> end",) * 2


def test_patterns_are_scored_over_all_texts(spark):
    # All addresses and ids are made up for the test.
    letters = "abcdefghij"
    texts = [f"please contact me: {a}{b}@mail.example" for a in letters for b in letters] + [
        f"please contact me: member-{i:04}" for i in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    redacted = {r.doc_id: r.text for r in identifiers.redact(docs).collect()}
    assert {redacted[i] for i in range(100, 110)} == {"please contact me: <key>"}


def test_patterns_that_lead_to_one_another_are_followed_to_the_end(spark):
    rows, before = [], [(f"seed-{i}", True) for i in range(6)]
    for step in range(6):  # two thirds of a step's values are known only once the step before is trusted
        new = [(f"new-{step}-{i}", False) for i in range(6)]
        rows += [(f"step {step}", *v) for v in [(f"own-{step}-{i}", True) for i in range(6)] + before + new]
        before = new
    found = {r.value for r in identifiers.discovered(spark.createDataFrame(rows, "context string, value string, known boolean")).collect()}
    assert found == {value for _, value, _ in rows}


def test_shards_match_the_mixture(docs):
    rows = shards.interleave(docs, shards=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    by_shard = collections.defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
        assert (r.size, r.text_crc32) == (len((TEXTS[r.doc_id] or "").encode()) + 1, zlib.crc32((TEXTS[r.doc_id] or "").encode()))
    assert {len(s) for s in by_shard.values()} <= {len(TEXTS) // 4, len(TEXTS) // 4 + 1}
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in by_shard.values())
    big = [sum(r.source == "big" for r in s) for s in by_shard.values()]
    assert max(big) - min(big) <= 2


def test_packed_ids_equal_the_tokenizer(docs, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    pieces = sorted(packing.pack(docs, tokenizer, open_windows=4).collect(), key=lambda r: (r.doc_id, r.start))
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(bytes(r.ids) for r in pieces if r.doc_id == i) == ids.tobytes()
    filled = collections.defaultdict(int)
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= packing.SEQUENCE_TOKENS


def test_token_totals(docs, tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    lengths = [len(plain.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    totals = saved(token_counts.context_totals(token_counts.length_histogram(docs, tokenizer)))
    for limit in (0, 1, 77, 2048, 10**6):
        assert token_counts.total_at(totals, limit) == sum(min(n, limit) for n in lengths)


def test_licences(spark):
    texts = ["All  rights-reserved. Released under the MIT License!", "this work is licensed under a gnu General Public "
             "License version 3", "all rights are reserved", "CC, by; cc by", None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, words int")
    found = {r.doc_id: {(m.label, m.start) for m in r.matches} for r in licences.find_licences(docs).collect()}
    assert found == {0: {("reserved", 0), ("mit", 3)}, 1: {("gpl", 7), ("gpl-3.0", 0)}, 2: set(),
                     3: {("cc-by", 0), ("cc-by", 2)}, 4: set(), 5: set()}


def test_quality_counts_and_verdict(docs, spark):
    found = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert len(found) == len(TEXTS) and found[0].words == 0
    for i, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = collections.Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)})
        assert (found[i].n_words, found[i].word_chars, found[i].n_repeat_words) == (
            len(words), sum(map(len, words)), repeated)
        assert found[i].base_failed == (len(words) < 10 or 100 * repeated > 20 * len(words))
    assert quality.judge(docs).where("kept").count() == sum(r.kept for r in found.values())


def test_empty_tables(spark, tokenizer):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    results = [passages.remove_repeated_passages(none), suffixes.remove_repeated_strings(none), near_copies.near_copies(none),
               contamination.find_items(none, items), contamination.without_items(none, items), identifiers.redact(none),
               shards.interleave(none), packing.pack(none, tokenizer), licences.find_licences(none), quality.judge(none),
               token_counts.context_totals(token_counts.length_histogram(none, tokenizer))]
    assert [r.count() for r in results] == [0] * len(results)
