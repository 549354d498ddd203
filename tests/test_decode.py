"""Decoding transaction payloads: valid, unusual, invalid and skipped records.

Every payload here is made up for the test, shaped like the wire format.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from cardwindows.config import KAFKA_SCHEMA
from cardwindows.operators import publish
from helpers import GOLDEN, landed_rows

BASE = '{"txnNo":"1","channel":1,"pan":"A","accountId":1,"amount":100,"txnDt":1672536153000}'

CASES = [
    # (payload, expected: "skip", "invalid", or a dict of decoded values)
    (BASE, {"txn_no": "1", "channel": 1, "pan": "A", "account_id": 1, "amount": Decimal("100.00"), "ms": 1672536153000}),
    ('{ "pan" : "A", "amount" : -20, "txnDt" : 1672536153000, "txnNo" : "9", "accountId" : 4, "channel" : 2 }',
     {"txn_no": "9", "channel": 2, "pan": "A", "account_id": 4, "amount": Decimal("-20.00"), "ms": 1672536153000}),
    ("{bad", "invalid"),
    *[(BASE + rest, "invalid") for rest in ("{", " x", "]", ",0]", ',"z":0}')],
    ("null x", "invalid"),
    (BASE.replace('"amount":100', '"amount":1.0000000000000000001'), "invalid"),
    ("", "invalid"),
    (None, "invalid"),
    ("[" + BASE + "]", "invalid"),
    ("null", "skip"),
    (BASE[:-1] + ',"zzz":1}', "invalid"),
    ('{"txnNo":"1","channel":1,"accountId":1,"amount":100,"txnDt":1672536153000}', "invalid"),
    (BASE.replace('"pan":"A"', '"pan":null'), "invalid"),
    ('{"txnNo":"1","channel":1,"pan":"A","accountId":1,"txnDt":1672536153000}', "invalid"),
    (BASE.replace('"amount":100', '"amount":null'), "invalid"),
    ('{"txnNo":"1","channel":1,"pan":"A","accountId":1,"amount":100}', "invalid"),
    (BASE.replace('"txnDt":1672536153000', '"txnDt":null'), "invalid"),
    (BASE.replace('"channel":1', '"channel":300'), "invalid"),
    (BASE.replace('"amount":100', '"amount":1.005'), "invalid"),
    (BASE.replace('"amount":100', '"amount":1e30'), "invalid"),
    (BASE.replace('"amount":100', '"amount":1.500'), {"amount": Decimal("1.50")}),
    ('{"txnNo":"1","pan":"A","amount":100,"txnDt":1672536153000}', {"channel": 0, "account_id": 0}),
    ('{"channel":1,"pan":"A","accountId":1,"amount":100,"txnDt":1672536153000}', {"txn_no": None}),
    (BASE.replace('"accountId":1', '"accountId":"7"').replace('"amount":100', '"amount":"12.5"'),
     {"account_id": 7, "amount": Decimal("12.50")}),
    (BASE.replace('"txnDt":1672536153000', '"txnDt":"2023-01-01T01:22:33Z"'), {"ms": 1672536153000}),
    (BASE.replace('"txnDt":1672536153000', '"txnDt":"1672536153000"'), {"ms": 1672536153000}),
    (BASE.replace('"txnDt":1672536153000', '"txnDt":"2023-01-01T01:22:33"'), "invalid"),
    (BASE.replace('"pan":"A"', '"pan":" ９１"'), {"pan": " ９１"}),
    (BASE.replace('"channel":1', '"channel":null').replace('"txnNo":"1"', '"txnNo":null'), {"channel": None, "txn_no": None}),
    (BASE.replace('"accountId":1', '"accountId":null'), {"account_id": None}),
    (BASE.replace('"txnNo":"1"', '"txnNo":7'), "invalid"),
    (BASE.replace('"channel":1', '"channel":"1"'), "invalid"),
    (BASE.replace('"amount":100', '"amount":9999999999999999.99'), {"amount": Decimal("9999999999999999.99")}),
    (BASE.replace('"amount":100', '"amount":99999999999999999.99'), "invalid"),
]


def _records(spark, payloads):
    rows = [
        (None, None if p is None else p.encode("utf-8"), "transactions", 0, i, None, 0)
        for i, p in enumerate(payloads)
    ]
    return spark.createDataFrame(rows, KAFKA_SCHEMA)


def test_encoded_text_has_fixed_field_order(spark):
    value = publish.encode_transactions(landed_rows(spark, GOLDEN[:1])).first()["value"]
    assert value == '{"txnNo":"1","channel":1,"pan":"A","accountId":1,"amount":100.00,"txnDt":1672536153000}'


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_fast_path_gives_the_same_rows_as_the_general_path(spark, folder_name):
    import os

    from conftest import data_root
    from cardwindows.functions.wire import decode_payloads
    from cardwindows.sources.tables import read_records, table_path

    records = read_records(spark, table_path(os.path.join(data_root(), folder_name), "txn_messages"))
    cols = ["partition", "offset", "txn_no", "channel", "pan", "account_id", "amount", "txn_ts", "skip", "error"]
    fast = decode_payloads(records, fast_path=True).select(cols)
    general = decode_payloads(records, fast_path=False).select(cols)
    assert fast.exceptAll(general).count() == 0
    assert general.exceptAll(fast).count() == 0
