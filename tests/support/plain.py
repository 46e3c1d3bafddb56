"""Simple, unoptimized Python reference implementations of logic that SQL cannot express."""

import io
import re
from datetime import date

import pandas as pd
import pyarrow.parquet as pq

from landfall.sources.delimited import Feed
from landfall.sources.tables import SCHEMAS


def raw_rows(source_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{source_dir}/{table_name}.parquet").to_pylist()


def sas_records(content: bytes) -> list[dict] | None:
    """Decode a SAS file into records, or return None if it is unreadable."""
    try:
        reader = pd.read_sas(
            io.BytesIO(content), format="sas7bdat", encoding="utf-8", iterator=True
        )
        if reader.row_count == 0:
            return []
        rows = (
            reader.read()
            .rename(columns=str.lower)[list(SCHEMAS["arrivals"])]
            .to_dict("records")
        )
    except (ValueError, KeyError):
        return None
    return [
        {name: None if pd.isna(value) else value for name, value in row.items()}
        for row in rows
    ]


def latest_files(source_dir: str) -> dict[str, dict]:
    """Return the latest readable file for each file name, with its decoded ``records``."""
    files = sorted(
        raw_rows(source_dir, "arrival_files"),
        key=lambda file: (file["received_at"], file["file_id"]),
    )
    decoded_files = [file | {"records": sas_records(file["content"])} for file in files]
    return {
        file["file_name"]: file for file in decoded_files if file["records"] is not None
    }


def delivered_records(source_dir: str) -> list[dict]:
    return [
        record
        for file in latest_files(source_dir).values()
        for record in file["records"]
    ]


def _split_fields(line: str, feed: Feed) -> list[str]:
    fields, state = [""], "start"
    for character in line:
        if character == feed.separator and state != "quoted":
            fields.append("")
            state = "start"
        elif character == '"' and feed.quoting and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            raise ValueError("text after a closing quote")
        else:
            fields[-1] += character
            state = "plain" if state == "start" else state
    if state == "quoted":
        raise ValueError("open quote")
    return fields


def _parse_value(text: str, dtype: str):
    pattern, convert = {
        "string": (r"(?s).*", str),
        "double": (r"-?\d+(\.\d+)?", float),
        "bigint": (r"-?\d{1,18}(\.0)?", lambda digits: int(digits.removesuffix(".0"))),
        "index": (r"\d{1,18}", int),
        "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    }[dtype]
    if not text and dtype != "index":
        return None
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    return convert(text)


def numbered_lines(content: bytes, encoding: str = "latin-1") -> dict[int, str]:
    """Return the first line and all later non-empty lines, keyed by 1-based line number."""
    lines = re.split(r"\r?\n", content.decode(encoding, errors="replace"))
    return {
        line_number: line
        for line_number, line in enumerate(lines, start=1)
        if line or line_number == 1
    }


def accepted_lines(content: bytes, feed: Feed) -> dict[int, tuple] | None:
    """Return the typed fields of each valid line, keyed by line number, or None if the header does not match."""
    lines = numbered_lines(content, feed.encoding)
    if lines.pop(1) != feed.header:
        return None
    valid_rows = {}
    for line_number, line in lines.items():
        try:
            fields = zip(_split_fields(line, feed), feed.fields.values(), strict=True)
            valid_rows[line_number] = tuple(
                _parse_value(text, dtype) for text, dtype in fields
            )
        except ValueError:
            continue
    return valid_rows


def feed_rows(source_dir: str, feed: Feed) -> list[dict]:
    return [
        {"file_id": file["file_id"], **dict(zip(feed.fields, values))}
        for file in raw_rows(source_dir, "csv_files")
        if file["feed"] == feed.name
        for values in (accepted_lines(file["content"], feed) or {}).values()
    ]


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        previous_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(
                min(previous_row[j] + 1, row[-1] + 1, previous_row[j - 1] + (a != b))
            )
    return row[-1]


def components(edges) -> list[set]:
    """Find the connected components using breadth-first search."""
    neighbours = {}
    for a, b in edges:
        neighbours.setdefault(a, set()).add(b)
        neighbours.setdefault(b, set()).add(a)
    connected_components = []
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        connected_components.append(component)
    return connected_components
