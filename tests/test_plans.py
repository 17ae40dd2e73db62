"""Physical plans: no cartesian products, no nested-loop joins, no row-at-a-time Python."""

import contextlib
import io
import os

import pytest

from shelfspace.operators import dimensions as dims
from shelfspace.operators import transactions as tx
from shelfspace.plans import queries as q


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_till_line_scan_prunes_columns_and_pushes_the_window(spark, data_dir):
    t = q.workspace(spark, os.path.join(data_dir, "sf0.001")).t
    lines = tx.keyed_lines(t.txn_item, t.store_location, t.product_dim)
    text = plan_text(tx.sales_and_margin(lines, t.fiscal_calendar, t.unit_margin))
    scan = text[text.index("Scan parquet"):]
    assert "GreaterThanOrEqual(calendar_dt" in scan and "LessThanOrEqual(calendar_dt" in scan
    read_schema = scan[scan.index("ReadSchema"):].splitlines()[0]
    assert "customer_card_sk" not in read_schema and "transaction_tm" not in read_schema


def test_sectioned_lines_keep_only_columns_that_jobs_read(spark, data_dir):
    ws = q.workspace(spark, os.path.join(data_dir, "sf0.001"))
    for lines in (ws.card_lines, ws.sectioned_lines):
        assert not {"transaction_tm", "line_region", "retail_outlet_location_sk", "promo_sales_ind_cd"} & set(lines.columns)


def test_enrichment_joins_dimensions_without_reading_unused_columns(spark, data_dir):
    t = q.workspace(spark, os.path.join(data_dir, "sf0.001")).t
    text = plan_text(dims.enrich_transactions(t.txn_item, t.product_dim, t.store_location))
    assert "item_eng_desc" not in text and "postal_cd" not in text
