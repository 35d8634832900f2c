"""Files that senders sent again on request, each stored whole in one field."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.values import strip_bom, strip_cr
from gatehouse.plans.contracts import SourceSpec
from gatehouse.sources.staging import STAGED_COLS, loads
from gatehouse.sources.tables import Landing
from gatehouse.sources.text import FILE_COLS, json_records


class ResentFiles:
    """The re-sent files of one source; exact repeated rows count once."""

    def __init__(self, landing: Landing, spec: SourceSpec):
        self.landing, self.spec = landing, spec

    @cached_property
    def files(self) -> DataFrame:
        """Every file with the unit and period of the load that it corrects; both are null for an unknown load."""
        sent = self.landing.resent_files.filter(F.col("source") == self.spec.source).dropDuplicates()
        return sent.join(loads(self.landing).drop("n_sources"), "load_id", "left")

    def lines(self) -> DataFrame:
        text = strip_bom(F.coalesce("content", F.lit("")))
        return self.files.select("file_id", "file_format", F.posexplode(F.split(text, "\n")).alias("row_idx", "line")).select(
            "file_id", "file_format", F.col("row_idx").cast("bigint").alias("row_idx"), strip_cr(F.col("line")).alias("line")
        )

    @cached_property
    def _read(self) -> tuple[DataFrame, DataFrame]:
        return json_records(self.lines(), self.files, self.spec)

    @property
    def unreadable(self) -> DataFrame:
        return self._read[1]

    def replacements(self) -> DataFrame:
        """Per delivered load its latest readable file, ties by larger id: ``load_id, file_id``."""
        readable = self.files.filter(F.col("unit_code").isNotNull()).join(self.unreadable.select("file_id"), "file_id", "left_anti")
        return readable.groupBy("load_id").agg(F.max(F.struct("resent_at", "file_id")).alias("_f")).select("load_id", F.col("_f.file_id").alias("file_id"))

    def staged(self, replacements: DataFrame) -> DataFrame:
        """The records of the chosen files as staged rows of their loads."""
        return self._read[0].join(replacements.select("file_id"), "file_id", "left_semi").select(
            *FILE_COLS, F.lit("").alias("tab"), "row_idx", F.array(*[F.col(c) for c in self.spec.field_names]).alias("vals"),
            F.lit(None).cast("array<boolean>").alias("present"), F.lit(True).alias("checked"),
        ).select(*STAGED_COLS)
