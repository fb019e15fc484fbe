"""Document operators against brute force on small made-up texts, odd rows included."""

import hashlib
import os
import random
import re
import textwrap
import tracemalloc
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from market_breadth.llm import gated_lm, line_dedup
from market_breadth.llm.decontamination import benchmark_overlaps, without_benchmark_passages
from market_breadth.llm.gated_lm import document_log_likelihoods, in_training
from market_breadth.llm.license_scan import license_notices
from market_breadth.llm.license_wordings import WORDINGS
from market_breadth.llm.line_dedup import LEAST_WORDS, RUN_WORDS, Words, common_runs, repeated_lines, run_keys, shared_runs, without_repeated_lines, word_edits
from market_breadth.llm.near_dedup import near_duplicate_groups, parities, without_near_duplicates
from market_breadth.llm.packing import END_ID, WINDOW, byte_tokenizer, fill_windows, packed_pieces
from market_breadth.llm.personal_data import added_spans, base_spans, passes_luhn, passes_mod_97, personal_data
from market_breadth.llm.quality_ledger import ablations, apply_policy, passing_documents, quality_ledger

SCHEMA = "doc_id long, text string, n string, component long"


@pytest.fixture(scope="module")
def texts():
    """Random words, copies with a few words changed, repeated lines, and odd rows."""
    random.seed(3)
    word = lambda: "".join(random.choices("abcdeé", k=random.randint(1, 6)))
    found = []
    for _ in range(40):
        lines = [" ".join(word() for _ in range(random.randint(1, 40))) for _ in range(random.randint(1, 5))]
        found.append("\n".join(lines))
    for k in range(40):
        words = found[k % 12].split(" ")
        for _ in range(k % 4):
            words[random.randrange(len(words))] = word()
        found.append(" ".join(words).upper() if k % 5 == 0 else " ".join(words))
    return found + [None, "", " \n\t", "one", "One", "two words", "a b c " * 300, "x" * 50_000, "  lead\x0band\x1ftrail \n"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, "clash", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (3, texts[3], None, None), (None, texts[1], None, None)], SCHEMA).repartition(3)


def _words(text):
    return (text or "").encode().lower().split()


def _roots(n, links):
    root = list(range(n))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(x) for x in range(n)]


def test_texts_that_share_an_id_are_one_document(spark):
    a, b, c = ("one two three four five six", "seven eight nine ten eleven twelve", "alone among all of these texts")
    rows = [(1, a), (2, b), (3, a), (3, b), (4, c), (5, b), (5, None)]
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(1, 1, True), (2, 1, False), (3, 1, False), (4, 4, True), (5, 1, False)}


def test_near_duplicate_groups_equal_all_pairs(docs, texts):
    sets = []
    for text in texts:
        w = _words(text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    roots = _roots(len(texts), links)
    assert len(links) > 20
    rows = near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), roots[r.doc_id], roots[r.doc_id] == r.doc_id)
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(roots) | {None}


def test_short_documents_find_their_near_duplicates(spark):
    words = [[f"w{k}x{j}" for j in range(8)] for k in range(150)]
    rows = [(2 * k + longer, " ".join(line[: 7 + longer])) for k, line in enumerate(words) for longer in (0, 1)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 2 for k, _ in rows}


def test_ledger_measures_like_plain_python(docs, texts):
    ledger = quality_ledger(docs)
    for r in ledger.where("doc_id IS NOT NULL").collect():
        text = texts[r.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        triples = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        counts = Counter(triples)
        inside = {k + d for k, t in enumerate(triples) if counts[t] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.n_dup_lines == len(lines) - len(set(lines)) and (r.failed & 1) == (len(words) < 50)
    kept = apply_policy(ledger, "v1").where("kept")
    assert kept.count() == passing_documents(docs, version="v1").count() > 0
    alone = {r.rule: (r.failing, r.rejected_by_it_alone) for r in ablations(ledger, "v1").collect()}
    assert alone["few_words"] == (ledger.where("n_words < 50").count(), ledger.where("failed & 3 = 1").count())


def test_lines_stay_once(spark):
    line = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(400))
    changed = line.replace("wordaa", "other")
    rows = [(1, f"short\n{line}", 9), (2, f"short\n{line.upper()}!", 9), (3, f"own line of five words\n{changed}", 9), (4, None, None), (5, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    found = {tuple(r) for r in repeated_lines(docs).collect()}
    assert found == {(2, 0, 1, 0), (2, 1, 1, 1), (3, 1, 1, 1)}
    left = {r.doc_id: (r.text, r.n_chars) for r in without_repeated_lines(docs).collect()}
    assert left[1] == (rows[0][1], 9) and left[2] == ("short", 5) and left[4] == (None, None) and left[5] == ("", 0)


def test_line_groups_equal_all_pairs(spark):
    random.seed(11)
    word = lambda: "".join(random.choices("abcdefgh", k=random.choice([1, 2, 5])))
    lines = []
    for n in [*range(5, 41), 80, 200]:
        lines.append([word() for _ in range(n)])
        for changes in (1, n // 20, n // 10, n // 10, n // 10 + 1):
            line = list(lines[-1] if changes == 1 else lines[-1 - random.randrange(2)])
            for k in random.sample(range(len(line)), changes):
                line[k] = word()
            if changes % 3 == 2:
                line.insert(random.randrange(len(line)), line.pop())
            lines.append(line)
    random.shuffle(lines)
    alike = lambda a, b: 10 * word_edits(a, b) <= max(len(a), len(b))
    roots = _roots(len(lines), [(a, b) for a in range(len(lines)) for b in range(a) if alike(lines[a], lines[b])])
    docs = spark.createDataFrame([(k, " ".join(line)) for k, line in enumerate(lines)], "doc_id long, text string")
    assert {(r.doc_id, r.first_doc_id) for r in repeated_lines(docs).collect()} == {(k, root) for k, root in enumerate(roots) if k != root}


def test_lines_with_other_numbers_are_other_lines(spark):
    docs = spark.createDataFrame([(1, "12 34 56 78 90\n98 76 54 32 10\n12, 34, 56, 78, 90")], "doc_id long, text string")
    assert [tuple(r) for r in repeated_lines(docs).collect()] == [(1, 2, 1, 0)]


def test_lines_that_state_other_facts_stay(spark):
    rows = [
        "Revenue rose 5 percent last year", "Revenue rose 7 percent last year",
        "The patient is allergic to penicillin today", "The patient is not allergic to penicillin today",
        "In the last year the revenue of the whole group rose by 5 percent", "In the last year the revenue of the whole group rose by 7 percent",
    ]
    docs = spark.createDataFrame([(k, row, "clash", 1) for k, row in enumerate(rows)], "doc_id long, text string, line string, node long")
    assert not repeated_lines(docs).collect() and not repeated_lines(docs.limit(0)).collect()
    assert without_repeated_lines(docs).count() == len(rows)


def test_shared_runs_hold_for_every_partner():
    n = np.arange(LEAST_WORDS, 3_000)
    plain = [min(m + 1 - RUN_WORDS * (m // 10 + 1) for m in range(k, 10 * k // 9 + 1)) for k in n.tolist()]
    assert shared_runs(n).tolist() == plain and min(plain) > 0


def test_lines_that_quote_the_same_phrase_do_not_meet(spark):
    random.seed(8)
    words = lambda n: ["".join(random.choices("abcdefgh", k=4)) for _ in range(n)]
    phrase = ["extraordinarily", "characteristic", "misunderstandings"] * 2
    lines = [" ".join(words(10) + phrase + words(10)) for _ in range(50)]
    lines.append(lines[0].replace(lines[0].split()[3], "other"))
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    encoded = [line.encode() for line in lines]
    no_numbers = np.full(len(lines), xxhash.xxh3_64_intdigest(b""), np.uint64)
    keys = [set(k.tolist()) for k in run_keys(Words.of(encoded), no_numbers, common_runs(docs))]
    assert [(a, b) for b in range(len(keys)) for a in range(b) if keys[a] & keys[b]] == [(0, 50)]
    assert [tuple(r) for r in repeated_lines(docs).collect()] == [(50, 0, 0, 0)]


def test_short_lines_and_lines_without_spaces_repeat(spark):
    text = "Share this article\n这是一个没有空格的重复句子\n}\nIntro\n \n"
    docs = spark.createDataFrame([(1, text), (2, text + "more")], "doc_id long, text string")
    assert {tuple(r) for r in repeated_lines(docs).collect()} == {(2, k, 1, k) for k in range(4)}
    assert {r.doc_id: r.text for r in without_repeated_lines(docs).collect()} == {1: text, 2: "}\nIntro\n \nmore"}


def test_word_edits_equal_the_edit_table():
    random.seed(5)
    for _ in range(300):
        a, b = (random.choices("abc", k=random.randint(0, 9)) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        assert word_edits(a, b) == row[-1]
        assert all((word_edits(a, b, most) <= most) == (row[-1] <= most) for most in range(5))


def test_benchmark_passages_are_found_with_changed_words(spark):
    item = [f"q{k}" for k in range(30)]
    third = [w if k % 3 else "new" for k, w in enumerate(item)]
    fourth = [w if k % 4 else "new" for k, w in enumerate(item)]
    bodies = ["pre " + " ".join(item).upper(), " ".join(fourth), " ".join(third), "clean text " * 20, None, "", " ".join(item[5:22]) + " end"]
    docs = spark.createDataFrame([(k, b, "x") for k, b in enumerate(bodies)] + [(None, bodies[0], "x")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short"), (None, " ".join(item))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in benchmark_overlaps(docs.drop("item_id"), benchmark).collect()} == {(0, 7), (1, 7), (6, 7)}
    assert {r.doc_id for r in without_benchmark_passages(docs, benchmark).collect()} == {2, 3, 4, 5, None}
    assert without_benchmark_passages(docs.limit(0), benchmark).columns == docs.columns


def test_packing_is_a_round_trip_without_gaps(docs, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = packed_pieces(docs.where("doc_id IS NOT NULL AND n IS NOT NULL"), lambda: byte_tokenizer(folder)).collect()
    whole, sequences = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start * 4 == len(whole.get(r.doc_id, b"")) and r.ids_crc32 == zlib.crc32(r.ids) and r.length * 4 == len(r.ids)
        whole[r.doc_id] = whole.get(r.doc_id, b"") + r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for k, text in enumerate(texts):
        assert np.frombuffer(whole[k], "<u4").tolist() == [*reference.encode(text or "", add_special_tokens=False).ids, END_ID]
    for pieces in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= WINDOW


def test_windows_are_filled_as_closely_as_possible():
    assert fill_windows({6: 1, 5: 1, 4: 2, 3: 1}, 10) == [(1, {6: 1, 4: 1}), (1, {5: 1, 4: 1})] + [(1, {3: 1})]
    random.seed(1)
    counts = Counter(random.randint(1, 99) for _ in range(500))
    plan = fill_windows(counts, 100)
    assert sum((Counter({size: n * times for size, n in used.items()}) for times, used in plan), Counter()) == counts
    left = Counter(counts)
    for times, used in plan:
        for _ in range(times):
            longest = max(left.elements())
            sums = {longest}
            for size in (left - Counter([longest])).elements():
                sums |= {s + size for s in sums if s + size <= 100}
            assert sum(size * n for size, n in used.items()) == max(sums)
            left -= Counter(used)
    assert not left


def test_personal_data_equals_the_plain_patterns(spark):
    # Made-up addresses and numbers for the test.
    texts = ["mail a.b@c.de_x@y.com, a@b, 10.0.0.1 300.1.1.1 1.2.3.4.5", "card 4111 1111 1111 1111 or 4111-1111-1111-1112 +49 (30) 1234-567.", None, "",
             "bank account DE89 3704 0044 0532 0130 00 ok", "a" * 100_000 + " " + "1" * 100_000 + "." * 9]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for text in texts[:2]:
        assert [m.span() for m in email.finditer(text)] == [(s.start, s.end) for s in base_spans(text) if s.kind == "email"]
    rows = {r.doc_id: r for r in personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for _, r in sorted(rows.items())] == [(2, 2, 0, 0), (0, 0, 1, 1), (0,) * 4, (0,) * 4, (0,) * 4, (0,) * 4]
    assert rows[4].spans == "iban:13:40" and rows[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert passes_luhn("4111111111111111") and not passes_mod_97("DE88370400440532013000")


def test_account_numbers_end_where_their_country_says():
    # Made-up texts around published sample numbers.
    for text, number in [
        ("BE68 5390 0754 7034 BIC GEBABEBB", "BE68 5390 0754 7034"), ("bank: AT611904300234573201 OK", "AT611904300234573201"),
        ("IBAN NO93 8601 1117 947 NOK", "NO93 8601 1117 947"), ("bank account BE69 5390 0754 7034", None), ("bank ZZ68 5390 0754 7034", None),
    ]:
        assert [text[s.start : s.end] for s in added_spans(text)] == [number] * bool(number)


def test_license_notices_need_the_exact_wording(spark):
    texts = ["Text. Licensed under the Apache License, Version 2.0. More.", "Licensed under the Apache License, Version 3.0.", "Driving licence lost.", None, "",
             "a\nReleased under the MIT License.\nb"]
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license, texts[r.doc_id][r.start : r.end]) for r in rows} == {
        (0, "Apache-2.0", "Licensed under the Apache License, Version 2.0."), (5, "MIT", "Released under the MIT License.")}


def test_licence_headers_and_texts_are_found_in_comments_and_over_lines(spark):
    wrapped = lambda text, mark: "\n".join(mark + line for line in textwrap.wrap(text, 70, break_on_hyphens=False))
    texts = [f"int x;\n{wrapped(text, mark)}\n\nint main() {{}}" for _, text in WORDINGS for mark in ("", " * ", "# ")]
    names = [name for name, _ in WORDINGS for _ in range(3)]
    texts += ["/* Released under\n * the MIT License. */", wrapped(WORDINGS[1][1].replace("version 2", "version 7"), "// ")]
    rows = license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == list(enumerate([*names, "MIT"]))
    assert all(not r.missing_words and not r.added_words and r.saved > 0.3 for r in rows)
    assert all(texts[r.doc_id][: r.start].strip(" *#\n") == "int x;" for r in rows if r.doc_id < len(names))


def test_language_model_learns_order_and_counts_exactly(spark):
    random.seed(2)
    follow = {w: random.sample("abcdefghij", 2) for w in "abcdefghij"}

    def text():
        words = ["a"]
        while len(words) < 80:
            words.append(random.choice(follow[words[-1]]))
        return " ".join(words)

    texts = [text() for _ in range(400)] + [None, "", "A unseen" + str(random.random())]
    rows = document_log_likelihoods(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    tokens = [[*_words(t), None] for t in texts]
    counts = Counter(w for k, t in enumerate(tokens) if in_training(k) for w in t)
    total = sum(counts.values())
    for r in rows:
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(base) and r.n_known == sum(w in counts for w in tokens[r.doc_id])
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1) and r.train_tokens == total
    held_out = [r for r in rows if r.held_out]
    assert sum(r.score for r in held_out) > 0.95 * sum(r.base_score for r in held_out)


def test_network_scores_equal_a_plain_step_by_step_network():
    random = np.random.default_rng(4)
    weights = [w * 5 for w in gated_lm.first_weights()]
    docs = [random.integers(0, gated_lm.START, n).astype(np.int32) for n in [2_000, *random.integers(1, 90, 300)]]
    inputs, recurrent, to_class, to_word = (w.astype(float) for w in weights)
    log_softmax = lambda x: x - np.log(np.exp(x).sum())
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    size, found = gated_lm.HIDDEN, gated_lm.run_network(weights, docs, False)
    for doc, score in zip(docs, found):
        state, plain, before = np.zeros(size), 0.0, gated_lm.START
        for token in doc:
            gate, again = inputs[before], state @ recurrent
            reset, update = np.split(sigmoid(gate[: 2 * size] + again[: 2 * size]), 2)
            state = (1 - update) * np.tanh(gate[2 * size :] + reset * again[2 * size :]) + update * state
            kind, word = divmod(min(token, gated_lm.VOCABULARY), gated_lm.CLASS_WORDS)
            plain += log_softmax(np.append(state, 1) @ to_class)[kind]
            if token < gated_lm.VOCABULARY:
                plain += log_softmax(np.append(state, 1) @ to_word[kind])[word]
            before = token
        assert score == pytest.approx(plain, rel=1e-4)


def test_memory_of_the_network_grows_with_the_tokens_alone():
    docs = [np.zeros(n, np.int32) for n in [20_000, *[3] * 255]]
    tracemalloc.start()
    gated_lm.run_network(gated_lm.first_weights(), docs, False)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 15_000_000


def test_only_runs_of_several_lines_are_left(monkeypatch):
    monkeypatch.setattr(line_dedup, "RUNS_AT_ONCE", 4)
    runs = {1: [5, -7, 9], 2: [5, 11, -7], 3: [13], 4: [-7, 15]}
    lines = [(node, np.array(keys, np.int64).tobytes()) for node, keys in [*runs.items(), (3, runs[3])]]
    packed = line_dedup._dealt(3)([pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*lines)], ["node", "keys"])])
    batches = pa.Table.from_batches(packed).sort_by("part").to_batches(max_chunksize=1)
    found = [(r["key"], r["node"]) for batch in line_dedup._met_again(batches) for r in batch.to_pylist()]
    assert sorted(found) == [(-7, 1), (-7, 2), (-7, 4), (5, 1), (5, 2)]


def test_texts_stay_in_place_where_few_lines_go(spark):
    docs = spark.createDataFrame([(1, "a line that repeats"), (2, "a line that repeats\nand one more")], "doc_id long, text string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = without_repeated_lines(docs)
        plan = left._jdf.queryExecution().executedPlan().toString()
        assert {r.doc_id: r.text for r in left.collect()} == {1: "a line that repeats", 2: "and one more"}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_parities_never_differ_in_more_places_than_the_shingles_do():
    numbers = np.random.default_rng(3)
    for size in (1, 40, 700, 9000):
        a = np.unique(numbers.integers(1, 1 << 63, size, np.uint64))
        b = np.union1d(a[size // 5 :], numbers.integers(1, 1 << 63, size // 6, np.uint64))
        differ = sum((x ^ y).bit_count() for x, y in zip(*(parities(s).view(np.uint64).tolist() for s in (a, b))))
        assert differ <= len(np.setxor1d(a, b))
        assert size > 700 or differ >= 0.7 * len(np.setxor1d(a, b))
