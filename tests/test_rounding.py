"""Values that a second rounding, or a line end after an id, would get wrong."""

from __future__ import annotations

import datetime as dt

from fleetwatch.operators import reports
from fleetwatch.sources.validate import EMAIL_RE, UUID_RE


def test_mean_resolution_is_rounded_once(spark):
    start = dt.datetime(2026, 3, 1)
    rows = [(kind, "high", True, "c", start, start + dt.timedelta(microseconds=us)) for kind, us in (("low", 740_699_999), ("half", 740_700_000), ("back", -740_700_000))]
    names = "issue_type string, severity string, is_resolved boolean, connection_id string, detected_at timestamp, resolved_at timestamp"
    found = {r["issue_type"]: r["avg_resolution_mins"] for r in reports.issue_summary(spark.createDataFrame(rows, names)).collect()}
    assert found == {"low": 12.34, "half": 12.35, "back": -12.35}


def test_patterns_refuse_a_line_end(spark):
    good = "00000000-0000-0000-0000-00000000000a"
    table = spark.createDataFrame([(good, "a@b.cd"), (good + "\n", "a@b.cd\n")], "id string, email string")
    assert [tuple(r) for r in table.select(table.id.rlike(UUID_RE), table.email.rlike(EMAIL_RE)).collect()] == [(True, True), (False, False)]
