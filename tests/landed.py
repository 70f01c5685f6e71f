"""Build small landed-line tables for tests."""

import datetime as dt

from shoplake.schemas import LANDED_LINES

BASE = dt.datetime(2024, 1, 1)


def landed(spark, deliveries, first_line_id=1):
    """``deliveries``: (entity, batch_id, hours after BASE, [lines incl. header])."""
    rows, line_id = [], first_line_id
    for entity, batch_id, hours, lines in deliveries:
        for no, line in enumerate(lines, start=1):
            rows.append((line_id, entity, batch_id, BASE + dt.timedelta(hours=hours), no, line))
            line_id += 1
    return spark.createDataFrame(rows, LANDED_LINES)
