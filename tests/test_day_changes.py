"""Differences between the digests of consecutive days, and what the delivery log counts."""

from __future__ import annotations

import os
from tidings.plans.history import deliver_reports, digest_history
from tidings.sources.landed import LANDING_COLUMNS, SEPARATOR


def test_line_breaks_in_fields_add_no_records(spark, scratch):
    # Made-up lines; two company names hold a line break.
    def line(i, name):
        values = {"id": str(i), "subject_id": f"s{i}", "event_subject": name, "event_type": "type", "news_type": "5"}
        return SEPARATOR.join(values.get(column, "") for column in LANDING_COLUMNS)

    lines = spark.createDataFrame([("2024-03-05", line(1, "one\ntwo")), ("2024-03-05", line(2, "three\r\nfour")),
                                   ("2024-03-05", line(3, "five")), ("2024-03-06", line(4, "six"))], "dt STRING, line STRING")
    log = {r.run_date: r.records for r in deliver_reports(lines, os.path.join(scratch, "breaks")).collect()}
    assert log == {"2024-03-05": 3, "2024-03-06": 1}
