"""Decoding of service responses in each envelope shape."""

from __future__ import annotations

import datetime as dt

from gridsite.sources import payloads as PL

# Made-up response bodies, one per envelope shape.
BODIES = [
    (1, 200, '{"data":[{"settlementPoint":"A","price":1.5,"deliveryDate":"2024-01-31","deliveryHour":24}]}'),
    (2, 200, '{"fields":[{"name":"settlementPoint"},{"name":"price"},{"name":"date"}],"data":[["A","2.5","2024-01-31"]]}'),
    (3, 200, '{"fields":[{"name":"price"}],"data":[["A",1.5]]}'),
    (4, 200, '{"data":[],"_embedded":{"n":5,"x":[],"z":[{"price":1,"settlementPoint":"B","date":"2024-02-01"}],"a":[{"price":2}]}}'),
    (5, 200, '{"fields":[{"name":"price"},{"name":"settlementPoint"},{"name":"date"}],"_embedded":{"rows":[[1.5,"C","2024-02-02"]]}}'),
    (6, 200, '{"data":[]}'),
    (7, 200, '{"data":[{"price":1'),
    (8, 429, '{"statusCode":429}'),
]
T = dt.datetime(2024, 1, 1)


def payloads(spark):
    rows = [(pid, T, "q", status, body) for pid, status, body in BODIES]
    rows.append((1, T + dt.timedelta(days=1), "q", 200, '{"data":[]}'))  # a later copy of payload 1
    return spark.createDataFrame(
        rows, "payload_id long, received_at timestamp_ntz, request_query string, http_status int, body string"
    )


def test_shapes(spark):
    got = {r["payload_id"]: (r["shape"], r["n_rows"], r["copies"]) for r in PL.payload_shape_audit(payloads(spark)).collect()}
    assert got == {
        1: ("objects", 1, 2),
        2: ("arrays_named", 1, 1),
        3: ("arrays_positional", 1, 1),
        4: ("embedded_objects", 1, 1),
        5: ("embedded_arrays", 1, 1),
        6: ("no_rows", 0, 1),
        7: ("unparseable", 0, 1),
        8: ("http_error", 0, 1),
    }


def test_cells(spark):
    cells = {(r["payload_id"], r["column"]): r["value"] for r in PL.decode_payloads(payloads(spark)).collect()}
    assert cells[(1, "price")] == "1.5" and cells[(1, "deliveryHour")] == "24"
    assert cells[(2, "settlementPoint")] == "A"
    assert cells[(3, "0")] == "A" and cells[(3, "1")] == "1.5"
    assert cells[(4, "settlementPoint")] == "B" and (4, "n") not in cells
    assert cells[(5, "settlementPoint")] == "C"


def test_numbers_as_written(spark):
    bodies = [
        r'{"data":[{"a":1.50,"b":1e3,"c":-0.0,"d":"x \" 7.10, ","e":"2.50","f":true,"g":null,"h":{"i":[1.0,"3.30"]},"j":12345678901234567890.10}]}',
        '{"fields":[{"name":"p"},{"name":7}],"data":[[ 10.00 ,1E+2]]}',
        '{"data":[{"a":1.2.3}]}',
        '{"data":[%s]}' % ",".join('{"a":"%s","b":%d.0}' % ("z" * 50, i) for i in range(5000)),
    ]
    df = spark.createDataFrame(
        [(i, T, "q", 200, b) for i, b in enumerate(bodies)],
        "payload_id long, received_at timestamp_ntz, request_query string, http_status int, body string",
    )
    cells = {(r["payload_id"], r["row_index"], r["column"]): r["value"] for r in PL.decode_payloads(df).collect()}
    first = {c: v for (p, _, c), v in cells.items() if p == 0}
    assert first == {
        "a": "1.50", "b": "1e3", "c": "-0.0", "d": 'x " 7.10, ', "e": "2.50", "f": "true", "g": None,
        "h": '{"i":[1.0,"3.30"]}', "j": "12345678901234567890.10",
    }
    assert {c: v for (p, _, c), v in cells.items() if p == 1} == {"p": "10.00", "7": "1E+2"}
    assert not any(p == 2 for p, _, _ in cells)
    assert cells[3, 4999, "b"] == "4999.0" and cells[3, 4999, "a"] == "z" * 50
