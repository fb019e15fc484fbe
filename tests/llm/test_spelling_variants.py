"""Spelling variants against brute force on made-up words."""

import random
import re
from collections import Counter

import pytest

from market_breadth.llm import spelling_variants as module
from market_breadth.llm.spelling_variants import spelling_variants


def _near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def _plain(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)))
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    near = {w: [v for v in words if _near(w, v)] for w in words}
    form = {}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        if best and words[best] >= 5 * n:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words[form[w]] if w in form else None) for w, n in words.items()}


@pytest.fixture(scope="module")
def texts():
    random.seed(11)
    syllables = ["an", "the", "ou", "ré", "st", "Éa", "x÷"]
    stems = ["".join(random.choices(syllables, k=random.randint(3, 5))) for _ in range(150)]
    found = []
    for k, stem in enumerate(stems):
        word, n = stem, 5 * 5 ** (k % 5)
        while n >= 5:  # chains of forms, each a fifth as frequent
            found += [word] * n
            at = random.randrange(len(word))
            word = random.choice([word[:at] + word[at + 1 :], word[:at] + "a" + word[at:], word[:at] + "q" + word[at + 1 :]])
            n //= 5
    random.shuffle(found)
    lines = [" ".join(found[k : k + 200]) for k in range(0, len(found), 200)]
    return [*lines, None, "", "- 12 !", *["z" * 30_000 + " " + "z" * 30_001] * 5, "WORDS, words; Words\nwOrDs words word's"]


@pytest.mark.parametrize("small", [False, True])
def test_forms_equal_brute_force(spark, monkeypatch, texts, small):
    if small:  # many cells, some of them split
        for name, value in {"SAMPLE": 100, "CELL": 8}.items():
            monkeypatch.setattr(module, name, value)
    docs = spark.createDataFrame([(t, 7, "clash") for t in texts], "text string, n long, word string").repartition(3)
    found = spelling_variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    expected = _plain(texts)
    assert len(rows) == len(expected) and set(rows) == expected
    assert any(form and root != form for _, form, root, *_ in rows)


def test_no_words_give_no_rows(spark):
    docs = spark.createDataFrame([("short text",), (None,)], "text string")
    assert not spelling_variants(docs).collect() and not spelling_variants(docs.limit(0)).collect()
