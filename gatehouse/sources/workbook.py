"""Workbooks rebuilt from their stored cells and merge ranges.

A workbook lands as one row per stored cell. Tabs are rebuilt here entirely
with DataFrame operations:

* one aggregation per tab gives its width, its two header rows and its merge
  ranges, from which the flattened header is computed with higher-order
  functions (no Python);
* data rows (sheet row 3 and up) are assembled by one shuffle of the cells on
  ``(file_id, tab, block of rows)``, so a very large tab spreads over many
  tasks; row numbers come from per-block offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.functions.indexing import BLOCK_COL, block_of, dense_index
from gatehouse.plans.contracts import WORKBOOK, Contracts
from gatehouse.sources.tables import Landing

DATA_START_ROW = 3


def _first_row_value_upto(r1: Column, c: Column) -> Column:
    """The last non-null row-1 value among columns 1..c (forward fill)."""
    upto = F.transform(F.sequence(F.lit(1), c), lambda k: F.try_element_at(r1, k))
    return F.try_element_at(F.filter(upto, lambda x: x.isNotNull()), F.lit(-1))


def flatten_header(w: Column, r1: Column, r2: Column, merges: Column) -> Column:
    """Flatten a two-row header into one name per column 1..w.

    A vertical merge from row 1 over a single column gives the row-1 value; a
    horizontal merge from row 1 gives ``"{row1}: {row2}"`` (a missing part
    written as None); otherwise the row-2 value, else the forward-filled
    row-1 value.
    """

    def name(c: Column) -> Column:
        f = _first_row_value_upto(r1, c)
        v2 = F.try_element_at(r2, c)
        vertical = F.exists(
            merges,
            lambda m: (m["first_row"] == 1) & (m["last_row"] >= 2) & (m["first_col"] == c) & (m["last_col"] == c),
        )
        horizontal = F.exists(
            merges,
            lambda m: (m["first_row"] == 1) & (m["last_col"] > m["first_col"]) & (m["first_col"] <= c) & (m["last_col"] >= c),
        )
        joined = F.concat(F.coalesce(f, F.lit("None")), F.lit(": "), F.coalesce(v2, F.lit("None")))
        return F.when(vertical, f).when(horizontal, joined).otherwise(F.coalesce(v2, f))

    return F.transform(F.sequence(F.lit(1), w), name)


class Workbooks:
    """Tabs and data rows of the given workbook files.

    ``files`` has one row per file with ``file_id, load_id, source`` (and may
    carry more manifest columns); cells of other files are ignored, and with
    ``some`` they are dropped before cells are grouped, which pays if ``files``
    are only some of those delivered.
    """

    def __init__(self, landing: Landing, files: DataFrame | None = None, some: bool = False):
        self.landing, self.some = landing, some
        self.files = (files if files is not None else landing.files("xlsx")).select(
            "file_id", "load_id", "unit_code", "period", "source"
        )

    def _cells(self) -> DataFrame:
        cells = self.landing.sheet_cells
        return cells.join(self.files.select("file_id"), "file_id", "left_semi") if self.some else cells

    def tabs(self) -> DataFrame:
        """One row per file and tab with any cell: width ``w`` and ``header``."""
        cells = self._cells()
        entry = F.struct("col_num", "value")
        widths = cells.groupBy("file_id", "tab").agg(F.max("col_num").alias("w"))
        heads = cells.filter(F.col("row_num") < DATA_START_ROW).groupBy("file_id", "tab").agg(
            F.map_from_entries(F.collect_list(F.when(F.col("row_num") == 1, entry))).alias("r1"),
            F.map_from_entries(F.collect_list(F.when(F.col("row_num") == 2, entry))).alias("r2"),
        )
        per_tab = widths.join(heads, ["file_id", "tab"], "left")
        merges = self.landing.sheet_merges.groupBy("file_id", "tab").agg(
            F.collect_list(F.struct("first_row", "first_col", "last_row", "last_col")).alias("merges")
        )
        return (
            per_tab.join(self.files, "file_id")
            .join(merges, ["file_id", "tab"], "left")
            .select(
                "file_id", "load_id", "unit_code", "period", "source", "tab", "w",
                flatten_header(
                    F.col("w"), F.col("r1"), F.col("r2"),
                    F.coalesce(F.col("merges"), F.array().cast("array<struct<first_row:int,first_col:int,last_row:int,last_col:int>>")),
                ).alias("header"),
            )
        )

    def rows(self, tabs: DataFrame | None = None) -> DataFrame:
        """Kept data rows: ``file_id, tab, sheet_row, row_idx, m`` plus the tab columns.

        ``m`` maps column number to stored value. A row is kept when any of
        its cells holds a value other than null or ''. ``tabs`` (default: all
        tabs) limits the rows and supplies the per-tab columns.
        """
        tabs = tabs if tabs is not None else self.tabs()
        cells = self._cells().filter(F.col("row_num") >= DATA_START_ROW).withColumn(BLOCK_COL, block_of(F.col("row_num")))
        # Rows are counted by their numbers alone, so that values are shuffled only once.
        filled = cells.filter(F.col("value") != "").select("file_id", "tab", BLOCK_COL, "row_num").distinct()
        data = (
            cells.repartition("file_id", "tab", BLOCK_COL)
            .groupBy("file_id", "tab", BLOCK_COL, F.col("row_num").alias("sheet_row"))
            .agg(
                F.map_from_entries(F.collect_list(F.struct("col_num", "value"))).alias("m"),
                F.max(F.col("value").isNotNull() & (F.col("value") != "")).alias("_keep"),
            )
            .filter("_keep")
            .drop("_keep")
        )
        return dense_index(data, ["file_id", "tab"], "sheet_row", info=tabs, counted=filled)


def cells_array(w: Column, m: Column) -> Column:
    """Values of columns 1..w in order, null for absent cells."""
    return F.transform(F.sequence(F.lit(1), w), lambda c: F.try_element_at(m, c))


def workbook_scan(landing: Landing) -> DataFrame:
    """Data rows of every tab of every delivered workbook, values exactly as stored."""
    wb = Workbooks(landing)
    return wb.rows().select(
        "file_id", "load_id", "source", "tab", F.col("sheet_row").cast("int").alias("sheet_row"), "row_idx",
        cells_array(F.col("w"), F.col("m")).alias("cells"),
    )


def merged_header(landing: Landing) -> DataFrame:
    """The flattened two-row header of every workbook tab that has any cell."""
    return Workbooks(landing).tabs().select("file_id", "load_id", "source", "tab", "header")


def expected_tab(contracts: Contracts) -> Column:
    """True when ``tab`` is one of its workbook source's expected tabs."""
    cond = F.lit(False)
    for s in contracts.of_kind(WORKBOOK):
        cond = F.when(F.col("source") == s.source, F.col("tab").isin(*s.expected_tabs)).otherwise(cond)
    return cond


def expected_columns(contracts: Contracts, kinds: tuple[str, ...]) -> Column:
    """The source's expected column list as an array literal, chosen by ``source``."""
    out = F.lit(None).cast("array<string>")
    for s in contracts.of_kind(*kinds):
        out = F.when(F.col("source") == s.source, F.array(*[F.lit(c) for c in s.expected_columns])).otherwise(out)
    return out


def field_names(contracts: Contracts, kinds: tuple[str, ...]) -> Column:
    """The source's contract field names in position order, chosen by ``source``."""
    out = F.lit(None).cast("array<string>")
    for s in contracts.of_kind(*kinds):
        out = F.when(F.col("source") == s.source, F.array(*[F.lit(c) for c in s.field_names])).otherwise(out)
    return out


def positions_by_name(header: Column, names: Column) -> Column:
    """1-based position of the leftmost header entry equal to each name; 0 if none."""
    return F.transform(names, lambda n: F.array_position(header, n).cast("int"))


def take_positions(m: Column, positions: Column) -> Column:
    """Cell values at the given column numbers; null where the position is 0."""
    return F.transform(positions, lambda p: F.when(p > 0, F.try_element_at(m, p)))


# DuckDB SQL over the same tables stating what workbook_scan returns.
WORKBOOK_ROWS_SQL = """
WITH f AS (SELECT DISTINCT file_id, load_id, source FROM deliveries WHERE file_format = 'xlsx'),
w AS (SELECT file_id, tab, max(col_num) AS w FROM sheet_cells GROUP BY file_id, tab),
r AS (
  SELECT file_id, tab, row_num, map_from_entries(list(struct_pack(k := col_num, v := value))) AS m
  FROM sheet_cells WHERE row_num >= 3
  GROUP BY file_id, tab, row_num
  HAVING bool_or(value IS NOT NULL AND value <> ''))
SELECT r.file_id, f.load_id, f.source, r.tab, r.row_num AS sheet_row,
       row_number() OVER (PARTITION BY r.file_id, r.tab ORDER BY r.row_num) - 1 AS row_idx,
       list_transform(range(1, w.w + 1), lambda i: r.m[i]) AS cells
FROM r JOIN w USING (file_id, tab) JOIN f USING (file_id)
"""


# DuckDB SQL over the same tables stating what merged_header returns.
MERGED_HEADER_SQL = """
WITH f AS (SELECT DISTINCT file_id, load_id, source FROM deliveries WHERE file_format = 'xlsx'),
t AS (
  SELECT file_id, tab, max(col_num) AS w,
         map_from_entries(list(struct_pack(k := col_num, v := value)) FILTER (WHERE row_num = 1)) AS r1,
         map_from_entries(list(struct_pack(k := col_num, v := value)) FILTER (WHERE row_num = 2)) AS r2
  FROM sheet_cells GROUP BY file_id, tab),
m AS (
  SELECT file_id, tab, list(struct_pack(fr := first_row, fc := first_col, lr := last_row, lc := last_col)) AS merges
  FROM sheet_merges GROUP BY file_id, tab),
c AS (
  SELECT t.file_id, t.tab, g.c,
         t.r1[g.c] AS v1, t.r2[g.c] AS v2,
         (SELECT x.v FROM (SELECT k2 AS k, t.r1[k2] AS v FROM range(1, g.c + 1) r(k2)) x WHERE x.v IS NOT NULL ORDER BY x.k DESC LIMIT 1) AS f,
         coalesce(len(list_filter(coalesce(m.merges, []), lambda z: z.fr = 1 AND z.lr >= 2 AND z.fc = g.c AND z.lc = g.c)) > 0, false) AS vertical,
         coalesce(len(list_filter(coalesce(m.merges, []), lambda z: z.fr = 1 AND z.lc > z.fc AND z.fc <= g.c AND z.lc >= g.c)) > 0, false) AS horizontal
  FROM t LEFT JOIN m USING (file_id, tab), range(1, t.w + 1) g(c))
SELECT c.file_id, f.load_id, f.source, c.tab,
       list(CASE WHEN vertical THEN f
                 WHEN horizontal THEN coalesce(f, 'None') || ': ' || coalesce(v2, 'None')
                 ELSE coalesce(v2, f) END ORDER BY c.c) AS header
FROM c JOIN f USING (file_id)
GROUP BY c.file_id, f.load_id, f.source, c.tab
"""
