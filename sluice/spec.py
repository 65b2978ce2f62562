"""Entity specs and run context.

An entity config describes one dataset: its identity, how it is extracted (full,
incremental from a watermark, or health check), the landing format and layout,
the SQL steps to run, the declared target columns and, for document collections,
the time-slicing settings. Configs arrive as rows of a configs table; a spec is
the typed, frozen form of one row that parameterises the jobs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from typing import Any, Mapping, Sequence

from pyspark.sql import types as T

from sluice.functions.codec import declared_type, normalize_name

EXTRACTION_TYPES = ("incremental", "full", "health_check")
FILE_TYPES = ("csv", "json", "parquet")
WATERMARK_TYPES = ("integer", "datetime")
FREE_PARAMETERS = tuple(f"CONFIG_PARAMETER_0{i}" for i in range(1, 6))
IDENTITY_FIELDS = ("system", "source_server", "source_database", "source_schema", "entity")
DEFAULT_BATCH_SIZE = 100_000
DEFAULT_SLICE_MINUTES = 60
DEFAULT_LAYOUT = (
    "landing/{system}/{source_server}/{source_database}/{source_schema}/{entity}/"
    "{PIPELINE_RUN_ID}/{JOB_RUN_ID}/{iteration}.{output_file_type}"
)


class ConfigError(ValueError):
    """A config that must not run, with the list of problems found."""

    def __init__(self, config_key: str, errors: Sequence[str]):
        self.config_key = config_key
        self.errors = list(errors)
        super().__init__(f"{config_key}: invalid config: {', '.join(self.errors)}")


@dataclass(frozen=True)
class Step:
    """One SQL step: fragments joined with no separator, run in ascending priority."""

    priority: int
    statement: tuple[str, ...]
    enabled: bool | None = None
    flag: bool | None = None  # persist (extraction) or check_rows_loaded (load)

    @property
    def is_enabled(self) -> bool:
        return self.enabled is not False

    @property
    def sql(self) -> str:
        return "".join(self.statement)

    @classmethod
    def from_row(cls, row: Mapping[str, Any], flag_field: str) -> "Step":
        return cls(
            priority=int(row["priority"]),
            statement=tuple(row.get("statement") or ()),
            enabled=row.get("enabled"),
            flag=row.get(flag_field),
        )


def ordered_steps(steps: Sequence[Step]) -> list[Step]:
    """Enabled steps by ascending priority; two enabled steps of one priority are rejected."""
    enabled = [s for s in steps if s.is_enabled]
    seen: set[int] = set()
    for s in enabled:
        if s.priority in seen:
            raise ConfigError("steps", [f"duplicate_priority {s.priority}"])
        seen.add(s.priority)
    return sorted(enabled, key=lambda s: s.priority)


@dataclass(frozen=True)
class Column:
    name: str
    type: str

    @property
    def normalized(self) -> str:
        return normalize_name(self.name)

    @property
    def spark_type(self) -> T.DataType:
        return declared_type(self.type)


@dataclass(frozen=True)
class EntitySpec:
    """Typed form of one entity config row. Null means absent."""

    config_key: str
    system: str | None
    source_server: str | None
    source_database: str | None
    source_schema: str | None
    entity: str | None
    extraction_type: str | None = None
    output_file_type: str | None = None
    output_path_format: str | None = None
    watermark_statement: str | None = None
    watermark_type: str | None = None
    watermark_strptime_format: str | None = None
    watermark_default: str | None = None
    chunk_size: int | None = None
    max_source_watermark_offset: int | None = None
    preparation_steps: tuple[Step, ...] = ()
    extraction_steps: tuple[Step, ...] = ()
    load_steps: tuple[Step, ...] = ()
    target_schema: str | None = None
    target_table: str | None = None
    row_count_table: str | None = None
    target_columns: tuple[Column, ...] = ()
    autocommit: bool | None = None
    incremental: bool | None = None
    date_fields: tuple[str, ...] | None = None
    minutes_interval: int | None = None
    hours_interval: int | None = None
    batch_size: int | None = None
    previous_x_days: int | None = None
    start_date: str | None = None
    end_date: str | None = None
    additional_filter: tuple[str, ...] = ()

    @classmethod
    def from_row(cls, row: Mapping[str, Any]) -> "EntitySpec":
        def steps(name: str, flag: str) -> tuple[Step, ...]:
            return tuple(Step.from_row(s, flag) for s in (row.get(name) or ()))

        names = {f for f in cls.__dataclass_fields__}
        plain = {k: v for k, v in row.items() if k in names}
        plain.update(
            preparation_steps=steps("preparation_steps", "persist"),
            extraction_steps=steps("extraction_steps", "persist"),
            load_steps=steps("load_steps", "check_rows_loaded"),
            target_columns=tuple(Column(c["name"], c["type"]) for c in (row.get("target_columns") or ())),
            date_fields=tuple(row["date_fields"]) if row.get("date_fields") is not None else None,
            additional_filter=tuple(row.get("additional_filter") or ()),
        )
        return cls(**plain)

    @property
    def is_document(self) -> bool:
        return self.date_fields is not None

    @property
    def identity(self) -> dict[str, str | None]:
        return {f: getattr(self, f) for f in IDENTITY_FIELDS}

    @property
    def layout(self) -> str:
        return self.output_path_format or DEFAULT_LAYOUT

    @property
    def slice_minutes(self) -> int:
        if self.hours_interval:
            return int(self.hours_interval) * 60
        return int(self.minutes_interval or DEFAULT_SLICE_MINUTES)

    @property
    def declared_names(self) -> list[str]:
        return [c.normalized for c in self.target_columns]

    def declared_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.normalized, c.spark_type) for c in self.target_columns])

    def parse_watermark(self, text: str | None) -> int | dt.datetime | None:
        """Parse a watermark given as text by the declared watermark type."""
        if text is None:
            return None
        if self.watermark_type == "integer":
            return int(str(text).strip())
        if self.watermark_type == "datetime":
            if isinstance(text, dt.datetime):
                return text
            fmt = self.watermark_strptime_format or "%Y-%m-%d %H:%M:%S"
            return dt.datetime.strptime(str(text), fmt)
        raise ConfigError(self.config_key, ["bad_watermark_type"])


@dataclass(frozen=True)
class RunContext:
    """Identity and clock of one job run, injected so that runs are reproducible."""

    pipeline_run_id: str
    job_run_id: str
    clock: dt.datetime
    parameters: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def new(cls, pipeline_run_id: str, clock: dt.datetime | None = None, **parameters: str) -> "RunContext":
        return cls(pipeline_run_id, str(uuid.uuid4()), clock or dt.datetime.now(dt.UTC).replace(tzinfo=None), parameters)

    @property
    def run_at_text(self) -> str:
        """Run start to the second, as written into the lineage columns."""
        return self.clock.strftime("%Y-%m-%d %H:%M:%S")

    @property
    def today(self) -> dt.date:
        return self.clock.date()

    def parameter(self, name: str) -> str:
        """A free parameter's value; unset parameters render as the empty text."""
        v = self.parameters.get(name)
        return "" if v is None or v == "NOTSET" else str(v)

    def variables(self) -> dict[str, str]:
        out = {p: self.parameter(p) for p in FREE_PARAMETERS}
        out.update(PIPELINE_RUN_ID=self.pipeline_run_id, JOB_RUN_ID=self.job_run_id)
        return out
