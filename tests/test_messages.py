"""Delay messages are decoded strictly; the payloads are made up for the test."""

from __future__ import annotations

from tidewater.streaming.messages import decode_messages


def test_only_valid_json_of_the_right_types_counts(spark):
    cases = {
        '{"dest":"A","arr_delay":1.5}': ("A", 1.5),
        '{"arr_delay":2,"dest":"A","more":[1]}': ("A", 2.0),
        '{"dest":"A","arr_delay":1} junk': (None, None),
        '{"dest":"A","arr_delay":1},{"dest":"B"}': (None, None),
        "{'dest':'A','arr_delay':1.0}": (None, None),
        '{"dest":"A","arr_delay":"NaN"}': ("A", None),
        '{"dest":"A","arr_delay":"Infinity"}': ("A", None),
        '{"dest":"A","arr_delay":NaN}': (None, None),
        '{"dest":5,"arr_delay":3}': (None, 3.0),
        '{"dest":"A","arr_delay":null}': ("A", None),
        '{"dest":"A","arr_de': (None, None),
        '{"dest":"A","arr_delay":1}]': (None, None),
        '{"dest":"A","arr_delay":1}], "more"': (None, None),
        '{"dest":"A","arr_delay":1}, "more"': (None, None),
        '{"dest":"A","arr_delay":1e400}': ("A", None),
        '{"dest":"A","arr_delay":-1e3}': ("A", -1000.0),
        "": (None, None),
        " {}\n": (None, None),
    }
    rows = [(0, i, bytearray(text.encode())) for i, text in enumerate(cases)] + [(0, len(cases), None)]
    found = decode_messages(spark.createDataFrame(rows, "partition int, offset long, value binary")).orderBy("offset").collect()
    assert [(r.dest, r.arr_delay) for r in found] == [*cases.values(), (None, None)]
