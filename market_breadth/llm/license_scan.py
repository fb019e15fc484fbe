"""Licence notices in texts, recognised by how well known wordings help to compress them.

A block that says nearly the same as a template compresses to almost nothing
with that template as raw dictionary. The template that saves most is then
confirmed, or not, by the exact differences in wording. Headers and full licence
texts run over many lines, often behind comment marks, so they are found as
sequences of words: runs of three words that occur once in a wording show where it lies.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from market_breadth.llm.license_wordings import WORDINGS
from market_breadth.llm.words import for_each_text

#: Standard notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "BSD-3-Clause": "Released under the BSD 3-Clause License.",
    "MPL-2.0": "This work is subject to the terms of the Mozilla Public License, version 2.0.",
}
_CANDIDATE = re.compile(r"(?i)licen[sc]|copyright|public domain")
#: A word without comment marks and quotes.
_PLAIN_WORD = re.compile(r"[^\W_][\w+-]*(?:\.\d+)*")
#: Words that tell related licences apart.
_NAMES = {"lesser", "affero"}
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+")
_WORD = re.compile(r"[\w+-]+(?:\.\d+)*")
#: Characters of a notice that is one sentence.
LONGEST_NOTICE = 120
#: The winner must save this share of the block's compressed size.
LEAST_SAVED = 0.3
#: Words that may differ from the template, per cent of its length. Numbers and names in capitals must always agree.
MOST_CHANGED = 20


def _compressors(notices: dict[str, str]) -> dict[str, zstandard.ZstdCompressor]:
    raw = lambda text: zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    return {name: zstandard.ZstdCompressor(level=19, dict_data=raw(text), **options) for name, text in notices.items()}


def wording_changes(notice: str, block: str) -> tuple[list[str], list[str]]:
    """The words of ``notice`` that ``block`` lacks, and those that it has instead or in between."""
    a, b = _WORD.findall(notice), _WORD.findall(block)
    steps = SequenceMatcher(None, [w.lower() for w in a], [w.lower() for w in b], autojunk=False).get_opcodes()
    changed = [(a[i:j], b[k:m]) for step, i, j, k, m in steps if step != "equal"]
    return [w for gone, _ in changed for w in gone], [w for _, new in changed for w in new]


def _telling(word: str) -> bool:
    return word[0].isdigit() or word[:2].isupper()


class LongWordings:
    """Finds wordings in a text whatever its line breaks and comment marks."""

    def __init__(self, wordings: list[tuple[str, str]], whole: set[str]):
        """``whole`` has the wordings of which no word may differ."""
        self.names, self.exact = [name for name, _ in wordings], [text in whole for _, text in wordings]
        self.words = [[w.lower() for w in _PLAIN_WORD.findall(text)] for _, text in wordings]
        self.places: dict[tuple, list[tuple[int, int]]] = {}
        for k, words in enumerate(self.words):
            runs = list(zip(words, words[1:], words[2:]))
            times = Counter(runs)
            for at, run in enumerate(runs):
                if times[run] == 1:
                    self.places.setdefault(run, []).append((k, at))

    def find(self, text: str) -> list[tuple[int, int, str, float, list[str], list[str]]]:
        """Start, end, name, saved, missing and added words of each wording; of those that overlap, the closest one."""
        spans = list(_PLAIN_WORD.finditer(text))
        words = [m[0].lower() for m in spans]
        traces: dict[int, list[list[int]]] = {}
        for p, run in enumerate(zip(words, words[1:], words[2:])):
            for k, at in self.places.get(run, ()):
                known, slack = traces.setdefault(k, []), 3 + len(self.words[k]) * MOST_CHANGED // 100
                for trace in known[-4:]:
                    if trace[3] < at and abs(p - trace[2] - at + trace[3]) <= slack:
                        trace[2:] = p, at, trace[4] + 1
                        break
                else:
                    known.append([p, at, p, at, 1])
        found = []
        for k, known in traces.items():
            wording = self.words[k]
            for p, at, last, last_at, hits in known:
                if hits < len(wording) // 10:
                    continue
                first, end = max(0, p - at), min(len(words), last + len(wording) - last_at)
                steps = [x for x in SequenceMatcher(None, wording, words[first:end], autojunk=False).get_opcodes() if x[0] != "equal"]
                # Words before and after the wording are not part of it.
                if steps and steps[0][0] == "insert" and steps[0][1] == 0:
                    steps, first, moved = steps[1:], first + steps[0][4], first
                else:
                    moved = first
                if steps and steps[-1][0] == "insert" and steps[-1][1] == len(wording):
                    end = moved + steps.pop()[3]
                missing = [w for _, i, j, _, _ in steps for w in wording[i:j]]
                added = [spans[moved + x][0] for _, _, _, i, j in steps for x in range(i, j)]
                changes = len(missing) + len(added)
                # Numbers that only come in between are those of list items.
                telling = any(w[0].isdigit() or w in _NAMES for w in missing) or any(w.lower() in _NAMES for w in added)
                if not telling and 100 * changes <= (0 if self.exact[k] else MOST_CHANGED) * len(wording):
                    found.append((changes / len(wording), -len(wording), self.names[k], first, end, k, missing, added))
        chosen: list[tuple] = []
        for _, _, name, first, end, k, missing, added in sorted(found):
            if all(end <= x[0] or x[1] <= first for x in chosen):
                data = " ".join(words[first:end]).encode()
                packer = _compressors({name: " ".join(self.words[k])})[name]
                alone = len(zstandard.ZstdCompressor(level=19, write_content_size=False).compress(data))
                chosen.append((first, end, name, round(1 - len(packer.compress(data)) / alone, 3), missing, added))
        stop = lambda at: at + (text[at : at + 1] == ".")
        return [(spans[first].start(), stop(spans[end - 1].end()), *rest) for first, end, *rest in sorted(chosen)]


def license_notices(docs: DataFrame, notices: dict[str, str] = NOTICES, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence notice: id, start and end (code points), license, saved, missing_words and added_words.

    Candidate blocks are sentences that speak of a licence, a copyright or the public domain, and whole standard headers and
    licence texts; a short notice may also be broken over lines. saved is the share
    of the compressed size that the best template takes off. A block that only resembles a template, or
    differs from it in a number or an abbreviation, is no notice of it.

    Null and empty texts have none. Repeated rows and rows without an id are scanned each for itself; other
    columns are ignored. Equal savings go to the first identifier in alphabetical order.
    """
    key = docs.select(F.col(id).alias("key")).schema["key"].dataType.simpleString()
    made: dict = {}

    def recognised(block: str) -> tuple | None:
        if "known" not in made:
            made.update(known=_compressors(notices), plain=zstandard.ZstdCompressor(level=19, write_content_size=False))
        data = block.encode()
        alone = len(made["plain"].compress(data))
        sizes = sorted((len(packer.compress(data)), name) for name, packer in made["known"].items())
        # Templates that save equally much are told apart by their wording.
        best = min((sum(map(len, wording_changes(notices[name], block))), name) for size, name in sizes if size <= sizes[0][0] + 2)[1]
        saved = 1 - next(size for size, name in sizes if name == best) / alone
        missing, added = wording_changes(notices[best], block)
        if saved < LEAST_SAVED or any(map(_telling, missing + added)):
            return None
        if 100 * (len(missing) + len(added)) > MOST_CHANGED * len(_WORD.findall(notices[best])):
            return None
        return best, round(saved, 3), missing, added

    def scanned(doc, body: bytes | None) -> Iterator[tuple]:
        whole, done = (body or b"").decode("utf-8", "replace"), 0
        if not _CANDIDATE.search(whole):
            return
        if "long" not in made:
            made["long"] = LongWordings([*WORDINGS, *notices.items()], set(notices.values()))
        # A short notice on one line is left to its sentence.
        blocks = [b for b in made["long"].find(whole) if "\n" in whole[b[0] : b[1]] or b[1] - b[0] > LONGEST_NOTICE]
        for block in blocks:
            yield doc, *block
        for word in _CANDIDATE.finditer(whole):
            if word.start() < done:
                continue
            line = max(whole.rfind("\n", done, word.start()) + 1, done)
            stops = [m.end() for m in _SENTENCE_END.finditer(whole, line, word.start())]
            start = stops[-1] if stops else line
            stop = whole.find("\n", word.end())
            stop = len(whole) if stop < 0 else stop
            end = _SENTENCE_END.search(whole, word.end(), stop)
            done = end.start() if end else stop
            if any(start < b[1] and b[0] < done for b in blocks):
                continue
            if found := recognised(whole[start:done]):
                yield doc, start, done, *found

    schema = f"key {key}, start long, end long, license string, saved double, missing_words array<string>, added_words array<string>"
    return for_each_text(docs.select(F.col(id).alias("key"), F.col(text).alias("text")), ["key"], "text", schema, scanned).withColumnRenamed("key", id)
