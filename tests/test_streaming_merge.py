"""The card merge is order-free and idempotent: any batch split, order or replay gives the same table."""

import datetime as dt

from shelfspace.streaming import card_table, latest_card_records


def test_card_merge_is_idempotent_and_order_free(spark):
    # made-up card records for the test
    rows = [
        ("K1", "100", dt.datetime(2025, 1, 1)), ("K1", "200", dt.datetime(2025, 3, 1)),
        ("K1", "150", dt.datetime(2025, 3, 1)), ("Q2", "-2", dt.datetime(2025, 2, 1)),
        ("Q2", "-2", dt.datetime(2025, 2, 1)), ("K3", "300", dt.datetime(2024, 5, 1)),
    ]
    schema = "customer_card_sk string, customer_card_id string, drop_modified_date timestamp"
    a, b = spark.createDataFrame(rows[:3], schema), spark.createDataFrame(rows[3:], schema)
    once = latest_card_records(a.unionByName(b))
    replayed = latest_card_records(latest_card_records(b.unionByName(a)).unionByName(a))
    assert sorted(once.collect()) == sorted(replayed.collect())
    table = {r["customer_card_sk"]: r for r in card_table(once).collect()}
    assert table["K1"]["customer_card_id"] == "200" and table["K1"]["card_key"] == "1"
    assert table["Q2"]["linked"] is False and table["K3"]["linked"] is True
