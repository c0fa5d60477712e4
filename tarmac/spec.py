"""Declarative record specification that drives parsing, validation and storage."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


class Kind(Enum):
    """A field's logical type, which determines its valid values and parsing precision."""

    TEXT = StringType()
    INT32 = IntegerType()
    INT64 = LongType()
    FLOAT32 = FloatType()
    FLOAT64 = DoubleType()

    @property
    def is_integer(self) -> bool:
        return self in (Kind.INT32, Kind.INT64)

    @property
    def is_float(self) -> bool:
        return self in (Kind.FLOAT32, Kind.FLOAT64)


@dataclass(frozen=True)
class RawField:
    """A source text field, named `label` in headers and messages and `column` in DataFrames."""

    label: str
    column: str


@dataclass(frozen=True)
class Field:
    """A stored column and its validation rules.

    Attributes:
        name: The column name.
        kind: The logical type.
        raw: The raw column it is cleaned from, or None if the feed never supplies it.
        stored_as: The storage type, if wider than `kind`.
        required: Whether a record must have the field.
        nullable: Whether a field that is present may be null.
        may_be_empty: Whether text may be ''.
        width: Maximum text length in code points, excluding trailing spaces.
    """

    name: str
    kind: Kind = Kind.TEXT
    raw: str | None = None
    stored_as: DataType | None = None
    required: bool = False
    nullable: bool = False
    may_be_empty: bool = True
    width: int | None = None

    def __post_init__(self) -> None:
        if not (self.name.isascii() and self.name.isidentifier()):
            raise ValueError(
                f"a field's name must be letters, digits and '_': {self.name!r}"
            )
        if self.kind is not Kind.TEXT and (
            self.width is not None or not self.may_be_empty
        ):
            raise ValueError(f"{self.name} isn't text, and can't have rules for text")

    @property
    def data_type(self) -> DataType:
        return self.stored_as or self.kind.value


@dataclass(frozen=True)
class RecordSpec:
    """A record type, defined by its key, stored fields and raw source fields."""

    key: str
    fields: tuple[Field, ...]
    raw_fields: tuple[RawField, ...] = ()

    def __post_init__(self) -> None:
        names = [name.lower() for name in (*self.columns, *self.raw_columns)]
        if len(set(names)) < len(names):
            raise ValueError(f"the names of fields and raw columns repeat: {names}")
        if self.key not in self.columns:
            raise ValueError(f"the key {self.key!r} is not a field")
        if self.key_field.nullable or not self.key_field.required:
            raise ValueError(f"the key {self.key!r} must be required and not nullable")
        undeclared = {field.raw for field in self.fed_fields} - set(self.raw_columns)
        if undeclared:
            raise ValueError(
                f"raw columns are used but not declared: {sorted(undeclared)}"
            )

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_columns(self) -> list[str]:
        return [raw.column for raw in self.raw_fields]

    @property
    def fed_fields(self) -> list[Field]:
        """The fields populated from raw records."""
        return [field for field in self.fields if field.raw]

    @property
    def fed_values(self) -> list[str]:
        """The names of the non-key fields populated from raw records."""
        return [field.name for field in self.fed_fields if field.name != self.key]

    @property
    def key_field(self) -> Field:
        return self.fields[self.columns.index(self.key)]

    @property
    def key_label(self) -> str:
        """The key field's name in headers and messages."""
        return self.raw_fields[self.raw_columns.index(self.key_field.raw)].label

    @property
    def schema(self) -> StructType:
        """The schema of the stored table."""
        return StructType(
            [StructField(field.name, field.data_type) for field in self.fields]
        )
