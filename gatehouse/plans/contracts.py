"""Source contracts: the declarative rules each landed source is checked against.

The three contract tables (one row per source, per field and per unit) are
small and fixed in size. They are read once on the Spark driver into plain
objects, which then generate ``Column`` expressions for the checks, so the
rules run inside whole-stage codegen rather than as joins per value.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

WORKBOOK = "workbook"
CSV = "csv"
REST_API = "rest_api"
FIXED_WIDTH = "fixed_width"
DRIFTING_CSV = "drifting_csv"
KINDS = (WORKBOOK, CSV, REST_API, FIXED_WIDTH, DRIFTING_CSV)


@dataclass(frozen=True)
class FieldRule:
    source: str
    position: int
    name: str
    dtype: str
    nullable: bool
    required: bool
    min_value: float | None
    max_value: float | None
    start_pos: int | None
    width: int | None
    pattern: str | None
    aliases: tuple[str, ...]

    @property
    def numeric(self) -> bool:
        return self.dtype in ("int", "float")

    @property
    def names(self) -> tuple[str, ...]:
        """The field name followed by its aliases, in match order."""
        return (self.name, *self.aliases)

    @property
    def spark_type(self) -> str:
        return {"int": "bigint", "float": "double"}.get(self.dtype, "string")


@dataclass(frozen=True)
class SourceSpec:
    source: str
    kind: str
    watermark_column: str
    natural_key: tuple[str, ...]
    expected_columns: tuple[str, ...]
    expected_tabs: tuple[str, ...]
    unit_field: str | None
    value_field: str | None
    record_length: int | None
    sor_source: str | None
    sor_value_field: str | None
    tolerance_pct: float | None
    page_size: int | None
    refresh_window_hours: int
    late_window_hours: int
    fields: tuple[FieldRule, ...] = ()
    units: dict[str, float] = field(default_factory=dict)
    canonical_unit: str | None = None

    @property
    def field_names(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields)

    def index(self, name: str) -> int:
        """0-based position of a field in the staged value array."""
        return self.field_names.index(name)

    def rule(self, name: str) -> FieldRule:
        return self.fields[self.index(name)]


@dataclass(frozen=True)
class Contracts:
    specs: dict[str, SourceSpec]

    @property
    def sources(self) -> tuple[str, ...]:
        return tuple(sorted(self.specs))

    def of_kind(self, *kinds: str) -> list[SourceSpec]:
        return [self.specs[s] for s in self.sources if self.specs[s].kind in kinds]

    def __getitem__(self, source: str) -> SourceSpec:
        return self.specs[source]

    def reconciled(self) -> list[SourceSpec]:
        return [s for s in self.of_kind(WORKBOOK) if s.sor_source]


def _contract_rows(df: DataFrame) -> list:
    """All rows of a contract table; these are configuration and do not grow with the data."""
    return df.distinct().collect()


def _opt_int(v):
    return None if v is None else int(v)


def _opt_float(v):
    if v is None:
        return None
    v = float(v)
    return None if v != v else v


def _fill_offsets(by_pos: dict[int, FieldRule]) -> dict[int, FieldRule]:
    """Fixed-width fields tile the record: a field without a start begins where the
    previous field ends (the first field at 0)."""
    if not any(f.width is not None for f in by_pos.values()):
        return by_pos
    out: dict[int, FieldRule] = {}
    end = 0
    for pos in sorted(by_pos):
        f = by_pos[pos]
        if f.start_pos is None and f.width is not None and end is not None:
            f = replace(f, start_pos=end)
        out[pos] = f
        end = f.start_pos + f.width if f.start_pos is not None and f.width is not None else None
    return out


def load_contracts(source_specs: DataFrame, field_rules: DataFrame, unit_factors: DataFrame) -> Contracts:
    """Read the contract tables into ``Contracts``; exact copies of a row count once."""
    rules: dict[str, dict[int, FieldRule]] = {}
    for r in _contract_rows(field_rules):
        fr = FieldRule(
            source=r["source"],
            position=int(r["position"]),
            name=r["field"],
            dtype=r["dtype"],
            nullable=bool(r["nullable"]),
            required=bool(r["required"]),
            min_value=_opt_float(r["min_value"]),
            max_value=_opt_float(r["max_value"]),
            start_pos=_opt_int(r["start_pos"]),
            width=_opt_int(r["width"]),
            pattern=r["pattern"],
            aliases=tuple(r["aliases"] or ()),
        )
        rules.setdefault(fr.source, {})[fr.position] = fr
    units: dict[str, dict[str, float]] = {}
    canonical: dict[str, str] = {}
    for r in _contract_rows(unit_factors):
        units.setdefault(r["source"], {})[r["unit"]] = float(r["factor"])
        canonical[r["source"]] = r["canonical_unit"]
    for src, by_pos in rules.items():
        rules[src] = _fill_offsets(by_pos)
    specs = {}
    for r in _contract_rows(source_specs):
        src = r["source"]
        specs[src] = SourceSpec(
            source=src,
            kind=r["kind"],
            watermark_column=r["watermark_column"],
            natural_key=tuple(r["natural_key"]),
            expected_columns=tuple(r["expected_columns"]),
            expected_tabs=tuple(r["expected_tabs"] or ()),
            unit_field=r["unit_field"],
            value_field=r["value_field"],
            record_length=_opt_int(r["record_length"]),
            sor_source=r["sor_source"],
            sor_value_field=r["sor_value_field"],
            tolerance_pct=_opt_float(r["tolerance_pct"]),
            page_size=_opt_int(r["page_size"]),
            refresh_window_hours=int(r["refresh_window_hours"]),
            late_window_hours=int(r["late_window_hours"]),
            fields=tuple(v for _, v in sorted(rules.get(src, {}).items())),
            units=units.get(src, {}),
            canonical_unit=canonical.get(src),
        )
    for s in specs.values():
        if s.kind not in KINDS:
            raise ValueError(f"source {s.source} has unknown kind {s.kind!r}")
    return Contracts(specs)
