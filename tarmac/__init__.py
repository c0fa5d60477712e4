"""Maintain a clean, up-to-date lookup table from files and streams of keyed updates, using Spark."""

from tarmac.airports import AIRPORTS
from tarmac.spec import Field, Kind, RawField, RecordSpec

__all__ = ["AIRPORTS", "Field", "Kind", "RawField", "RecordSpec"]
