"""JSON properties against Python's parser, with malformed text of many kinds."""

from __future__ import annotations

import json

from ordermill.plans.events import event_properties, typed_properties

VALID = ['{"k": 5}', ' {"k":-3, "K": 4}\n', "{}", '{"k": "5"}', '{"k": 5.0}', '{"k": 1e3}', '{"k": null}', '{"k": [1, 2]}',
         '{"k": 9223372036854775807}', '{"k": 9223372036854775808}', '{"a": "x\\"y", "b": {"k": 1}, "c": true, "": ""}',
         '{"a": "\\u00e9"}', '{"k": 1, "a.b": 2, "a b": "] x"}']
# Made-up malformed text, among it some that a lenient parser accepts.
MALFORMED = ["", " ", "x", "5", "null", '"k"', "[1]", '[{"k": 1}]', "{", '{"k": 1', '{"k": 1,}', '{"k": 1} x', '{"k": 1}{"a": 2}',
             '{"k": 1},{"a": 2}', '{"k": 1}] x}', "{'k': 1}", "{k: 1}", '{"k": NaN}', '{"k": 01}', '{"k": "a\tb"}', '{"k": 1}\x00']


def test_properties(spark):
    texts = [*VALID, *MALFORMED, None]
    rows = typed_properties(spark.createDataFrame(list(enumerate(texts)), "event_id long, props string")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.props == texts[r.event_id] and r.valid == (None if r.props is None else r.props in VALID), r
        if not r.valid:
            assert r.k is None and r.others is None
            continue
        given = json.loads(r.props)
        k = given.get("k")
        assert r.k == (k if isinstance(k, int) and abs(k) < 2 ** 63 else None), r
        if r.k is not None:
            del given["k"]
        assert set(r.others) == set(given), r
        for name, value in given.items():
            assert r.others[name] == value if isinstance(value, str | None) else json.loads(r.others[name]) == value, r


def test_repeated_names_and_malformed_events(spark, odd, scratch):
    row = typed_properties(spark.createDataFrame([(1, '{"a": 1, "a": 2, "k": 7}')], "event_id long, props string")).first()
    assert row.valid and row.k == 7 and row.others == {"a": "1"}
    rows = event_properties(spark, odd, scratch)
    assert rows.filter("valid is null").count() > 0 and rows.filter("k is not null").count() > 0
    assert spark.read.parquet(f"{scratch}/malformed").count() == rows.filter("not valid").count()
