"""Which files could not be read at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.plans.contracts import CSV, DRIFTING_CSV, REST_API
from gatehouse.sources.resent import ResentFiles
from gatehouse.sources.staging import Staging
from gatehouse.sources.tables import Landing

NO_CELLS = "has no cells"
REPORT_COLS = ("file_id", "load_id", "source", "file_format", "path", "resent", "landed_at", "reason")


def unreadable_files(landing: Landing) -> DataFrame:
    """One row per delivered or re-sent file that can't be read, with the reason.

    JSON must be one valid array of objects, and JSON Lines valid objects; a
    CSV file needs a header line and a workbook a cell. Fixed-width files and
    REST pulls are never unreadable, and neither is an empty JSON array.
    """
    staging = Staging(landing, every_file=True, sources=[s.source for s in landing.contracts.of_kind(CSV, DRIFTING_CSV, REST_API)])
    workbooks = landing.files("xlsx").join(landing.sheet_cells.select("file_id"), "file_id", "left_anti")
    bad = staging.unreadable.select("file_id", "reason").unionByName(workbooks.select("file_id", F.lit(NO_CELLS).alias("reason")))
    delivered = landing.deliveries.join(bad, "file_id").withColumns({"resent": F.lit(False), "landed_at": F.col("arrived_at")}).select(*REPORT_COLS)
    for spec in landing.contracts.of_kind(REST_API):
        again = ResentFiles(landing, spec)
        rows = again.files.join(again.unreadable.select("file_id", "reason"), "file_id").withColumns({"resent": F.lit(True), "landed_at": F.col("resent_at")})
        delivered = delivered.unionByName(rows.select(*REPORT_COLS))
    return delivered
