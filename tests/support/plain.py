"""Brute-force reference implementations of the library's logic in pure Python."""

import csv
import io
import math
import re
import zipfile

import numpy as np

from tarmac import AIRPORTS


def csv_records(data):
    """Parse CSV bytes into dicts keyed by header name. Return an empty list for invalid UTF-8."""
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError:
        return []
    reader = csv.DictReader(io.StringIO(text, newline=None))
    return [
        {name: value for name, value in row.items() if name is not None}
        for row in reader
    ]


def get_record_key(record):
    return str(record.get("Airport ID", "unknown"))


def unpack_download(data):
    """Return a download's extraction status and a mapping of member name to content."""
    if not data.startswith(b"PK"):
        return "plain", {"": data}
    try:
        archive = zipfile.ZipFile(io.BytesIO(data))
        members = {
            name: archive.read(name) for name in archive.namelist() if name[-1] != "/"
        }
    except zipfile.BadZipFile:
        return "damaged", {}
    return "extracted" if members else "empty", members


def integer(text):
    if text is None or not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d*)\s*", text, re.ASCII
    ):
        return None
    integer_part = text.strip().partition(".")[0]
    value = int(integer_part) if integer_part.strip("+-") else 0
    return value if -(2**31) <= value < 2**31 else None


def float32(text):
    try:
        with np.errstate(over="ignore"):
            return (
                float(np.float32(float(text)))
                if text.isascii() and "_" not in text
                else None
            )
    except (AttributeError, ValueError):
        return None


def stored_row(record):
    """Cast a raw record to its stored values by column. Return None if it fails validation."""
    raw_values = {
        raw_field.column: record.get(raw_field.label)
        for raw_field in AIRPORTS.raw_fields
    }
    row = {}
    for field in AIRPORTS.fed_fields:
        value = raw_values[field.raw]
        if field.width is None:
            value = integer(value) if field.kind.is_integer else float32(value)
        elif value is not None:
            is_valid = len(value.rstrip(" ")) <= field.width and "\0" not in value
            value = value[: field.width] if is_valid else None
        row[field.name] = value
    return row if None not in row.values() and row["name"] else None


def metres_between(origin, destinations):
    (lat1, lon1), (lat2, lon2) = np.radians(origin), np.radians(destinations).T
    half_chord = np.sqrt(
        np.sin((lat2 - lat1) / 2) ** 2
        + math.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6_371_000 * np.arcsin(np.minimum(half_chord, 1))


def groups(ids, edges):
    """Find connected components and return (id, minimum id in component, component size) per id."""
    component_by_node = {node: {node} for node in ids}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(members), len(members))
        for node, members in component_by_node.items()
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        previous_row, row = row, [i]
        for j, target_char in enumerate(target):
            substitution_cost = previous_row[j] + (source_char != target_char)
            row.append(min(substitution_cost, previous_row[j + 1] + 1, row[-1] + 1))
    return row[-1]
