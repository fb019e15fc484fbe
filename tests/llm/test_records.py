"""Dialogues and archive records on small made-up rows."""

import datetime

from market_breadth.llm.perspectives import rotated_dialogues
from market_breadth.llm.revisits import resolved_revisits


def test_every_participant_is_once_the_assistant(spark):
    # Made-up turns for the test.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", None), (1, 3, None, "?"), (2, 0, "system", "x"), (None, 0, "ann", "y")]
    rows = rotated_dialogues(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.perspective) for r in rows} == {(1, "ann"), (1, "bob")} and len(rows) == 8
    trained = {(r.perspective, r.turn): r.segment[r.train_from : r.train_to] for r in rows}
    assert {k: v for k, v in trained.items() if v} == {("ann", 1): "Hi<|im_end|>", ("bob", 2): "<|im_end|>"}
    assert {r.segment for r in rows if r.turn == 1} == {"<|im_start|>assistant\nHi<|im_end|>\n", "<|im_start|>user name=ann\nHi<|im_end|>\n"}


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda hour, minute=0: datetime.datetime(2024, 1, 1, hour, minute)
    records = [
        (1, "http://www.A.com/x/?b=2&a=1#f", at(1), "response", {"etag": "e", "date": "1"}, "B1"),
        (2, "https://a.com/x?a=1&b=2", at(1, 5), "revisit", {"etag": "e", "date": "2", "server": "no"}, None),
        (3, "a.com/x?a=1&b=2", at(9), "revisit", {"etag": "f"}, None),
        (4, "a.com/y", at(9), "revisit", None, None),
        (5, None, None, "revisit", {}, None),
        (6, "a.com/x?a=1&b=2", at(9, 5), "response", {"last-modified": "m"}, "B2"),
        (7, "a.com/x?a=1&b=2", at(12), "revisit", {"last-modified": "m"}, None),
        (8, "a.com/x?a=1&b=2", at(9, 5), "revisit", {"etag": "e"}, None),
    ]
    schema = "record_id long, url string, fetched_at timestamp, kind string, headers map<string,string>, body string"
    rows = {r.record_id: (r.response_id, r.status, r.body) for r in resolved_revisits(spark.createDataFrame(records, schema)).collect()}
    assert rows == {
        2: (1, "resolved", "B1"), 3: (1, "changed", None), 4: (None, "missing", None), 5: (None, "missing", None),
        7: (6, "resolved", "B2"), 8: (1, "resolved", "B1"),
    }
