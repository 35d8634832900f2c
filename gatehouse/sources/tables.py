"""The landing zone as DataFrames: manifest, stored cells, lines, pages and marks.

``Landing`` reads each table lazily from a folder of Parquet tables. Exact
repeated manifest rows (the writer is at-least-once) are dropped here, once,
so every job sees one row per delivered file.
"""

from __future__ import annotations

import hashlib
import time
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from gatehouse.plans.contracts import Contracts, load_contracts

LANDING_TABLES = (
    "deliveries", "sheet_cells", "sheet_merges", "landed_lines", "api_pages", "mark_log", "seeded_loads", "resent_files",
    "source_specs", "field_rules", "unit_factors",
)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty one of ``schema`` if none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


@dataclass
class Landing:
    """Lazy access to the landing and contract tables of one folder.

    ``deliveries`` may be replaced by any manifest DataFrame with the same
    columns (for example one micro-batch of a stream); every job then works on
    those deliveries only.
    """

    spark: SparkSession
    tables_dir: str
    manifest: DataFrame | None = None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.tables_dir.rstrip('/')}/{name}.parquet")

    @cached_property
    def deliveries(self) -> DataFrame:
        df = self.manifest if self.manifest is not None else self.read("deliveries")
        return df.dropDuplicates()

    @property
    def sheet_cells(self) -> DataFrame:
        return self.read("sheet_cells")

    @property
    def sheet_merges(self) -> DataFrame:
        return self.read("sheet_merges")

    @property
    def landed_lines(self) -> DataFrame:
        return self.read("landed_lines")

    @property
    def api_pages(self) -> DataFrame:
        return self.read("api_pages")

    @property
    def mark_log(self) -> DataFrame:
        return self.read("mark_log")

    @property
    def seeded_loads(self) -> DataFrame:
        return self.read("seeded_loads")

    @property
    def resent_files(self) -> DataFrame:
        return self.read("resent_files")

    @cached_property
    def contracts(self) -> Contracts:
        return load_contracts(self.read("source_specs"), self.read("field_rules"), self.read("unit_factors"))

    def state(self) -> str:
        """What the tables are like now: the files, bytes and time of change of each, as a digest.

        A replaced manifest has a state of its own.
        """
        seen = [str(id(self.manifest)) + str(time.time_ns())] if self.manifest is not None else []
        for name in LANDING_TABLES:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.tables_dir.rstrip('/')}/{name}.parquet")
            store = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
            if store.exists(path):
                size = store.getContentSummary(path)
                seen.append(f"{name} {size.getFileCount()} {size.getLength()} {store.getFileStatus(path).getModificationTime()}")
        return hashlib.sha256("\n".join(seen).encode()).hexdigest()

    def with_manifest(self, manifest: DataFrame) -> Landing:
        return Landing(self.spark, self.tables_dir, manifest)

    def with_contracts(self, contracts: Contracts) -> Landing:
        """The same deliveries under other contracts."""
        other = Landing(self.spark, self.tables_dir, self.manifest)
        other.__dict__["contracts"] = contracts
        return other

    def files(self, *formats: str) -> DataFrame:
        """Distinct delivered files of the given formats, with their load and source."""
        d = self.deliveries
        if formats:
            d = d.filter(F.col("file_format").isin(*formats))
        return d.select("file_id", "load_id", "unit_code", "period", "source", "file_format", "arrived_at")

    def files_of_sources(self, sources) -> DataFrame:
        return self.files().filter(F.col("source").isin(*sources))
