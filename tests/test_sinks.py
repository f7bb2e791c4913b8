"""Folders of JSON messages and the partitioned warehouse: what their files hold."""

import glob
import os
import tempfile

from clickwide.plans.enrichment import sink_reconciliation_daily
from clickwide.session import checkpoint_root


def stored(folder):
    return [os.path.getsize(path) for path in glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)]


def test_reconciliation_stores_messages_compressed(spark, data_dir):
    days = sink_reconciliation_daily(spark, data_dir).collect()
    assert days and all(d.events == d.wide_rows == d.json_messages == d.warehouse_rows for d in days)
    runs = os.path.join(checkpoint_root(spark).removeprefix("file:"), "runs", "sink_reconciliation_daily")
    assert 0 < sum(stored(os.path.join(runs, "*", "messages"))) < 200 * sum(d.events for d in days)
