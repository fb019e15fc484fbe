"""Both answers on generated dirty lines against a plain-Python reading of the rules."""

import collections
import datetime
import math
import re
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from market_breadth.plans.pipelines import monthly_class_mix, symbol_class_totals
from market_breadth.sources import ingest_price_lines
from tests.helpers import lines_df, multiset

DATE = re.compile(r"^\s*(\d{4}-\d{2}-\d{2})\s*$", re.ASCII)
NUMBER = re.compile(r"^\s*([+-]?(\d+(\.\d*)?|\.\d+)|NaN)\s*$", re.ASCII)

# Made-up field values, clean and dirty, that price files are known to carry.
SYMBOLS = ["AAA", "aaa", " AAA", "BBB", "", "stock_symbol"]
DATES = ["2009-01-05", "2009-01-06", "2009-02-02", " 2009-02-03 ", "2008-12-31", "2009-02-30", "20090105", "date", "", "0000-01-01"]
PRICES = ["10", "11", "10.50", "9.99", "NaN", "x", "", " 12", "1e1", "-", "N/A"]
FILES = ["drops/a.csv", "drops/b.csv", "drops/.c.csv.inprogress", "saved/_temporary/d.csv"]

CLEAN_DATES = ["2009-01-05", "2009-01-06", "2009-02-02"]
CLEAN_PRICES = ["10", "11", "10.50", "9.99"]


def _mostly(clean, dirty):
    """Clean values three times in four, so that most generated inputs have rows to classify."""
    return st.one_of(st.sampled_from(clean), st.sampled_from(clean), st.sampled_from(clean), st.sampled_from(dirty))


line_parts = st.tuples(
    _mostly(FILES[:2], FILES),
    st.sampled_from(SYMBOLS),
    _mostly(CLEAN_DATES, DATES),
    _mostly(CLEAN_PRICES, PRICES),
    _mostly(CLEAN_PRICES, PRICES),
    _mostly([9], list(range(2, 11))),
)


def _line(symbol, date, open_, close, n_fields):
    fields = ["EX", symbol, date, open_, "12", "9", close, "100", "11", "extra"]
    return ",".join(fields[:n_fields])


def _field(parts, i):
    return parts[i] if i < len(parts) and parts[i] != "" else None


def _number(text):
    return float(text.strip()) if text is not None and NUMBER.match(text) else None


def _day(text):
    m = DATE.match(text) if text is not None else None
    if not m:
        return None
    try:
        return datetime.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def _rows(files):
    for name, lines in files.items():
        if re.search(r"(^|/)[._]", name):
            continue
        for line in lines:
            parts = line.split(",")
            symbol, date = _field(parts, 1), _field(parts, 2)
            if symbol == "stock_symbol" or date == "date":
                continue
            day = _day(date)
            if day is None or day.year != 2009:
                continue
            o, c = _number(_field(parts, 3)), _number(_field(parts, 6))
            flag = None if o is None or c is None else int(not math.isnan(c - o) and c - o > 0)
            yield symbol, day, flag


def _band(up, total, cuts, last):
    if up is None:
        return None
    share = Fraction(up, total) * 100
    return next((label for label, cut in cuts if share > cut), last)


def _counts(rows, key):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[key(row)].append(row[2])
    return {k: (None if all(f is None for f in v) else sum(f for f in v if f is not None), len(v)) for k, v in groups.items()}


def _expected_totals(files):
    per_symbol = _counts(_rows(files), lambda r: r[0])
    classes = [_band(up, n, (("A", 67), ("B", 40)), "C") for up, n in per_symbol.values()]
    return collections.Counter(classes)


def _expected_mix(files):
    per_day = _counts(_rows(files), lambda r: r[1])
    months = collections.defaultdict(list)
    for day, (up, n) in per_day.items():
        months[day.strftime("%Y-%m")].append(_band(up, n, (("A", 75), ("B", 50), ("C", 25)), "D"))
    return [
        (m, *[c.count(x) / len(c) * 100 for x in "ABCD"], len(c))
        for m, c in months.items()
    ]


@settings(max_examples=25, deadline=None)
@given(st.lists(line_parts, min_size=1, max_size=40))
def test_answers_match_a_plain_reading_of_the_rules(spark, parts):
    files = collections.defaultdict(list)
    for name, symbol, date, open_, close, n_fields in parts:
        files[name].append(_line(symbol, date, open_, close, n_fields))
    rows = ingest_price_lines(lines_df(spark, dict(files)), 2009)
    totals = collections.Counter({r.class_label: r.symbol_count for r in symbol_class_totals(rows).collect()})
    assert totals == _expected_totals(files)
    assert multiset(monthly_class_mix(rows).collect()) == multiset(_expected_mix(files))
