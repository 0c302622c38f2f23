"""Reading the sites' CSV exports, whose headers differ, into one typed table.

Files arrive whole, as rows of a table. Each is split into records inside the
task that holds it, and a record that can't be read keeps its number and raw text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

COLUMNS = {"RID": "bigint", "PTID": "string", "VISCODE": "string", "SITE": "bigint", "EXAMDATE": "string", "DX": "string",
           "CDRSB": "double", "ADAS13": "double", "MMSE": "double", "REMARK": "string"}
MISSING = frozenset(["", "NA", "<NA>"])
BATCH_RECORDS = 5_000
_FIELD = re.compile(r'"((?:[^"]|"")*+)"(?=,|\r?\n|\Z)|((?!")(?:[^,\r\n]|\r(?!\n))*+)')
_QUOTED = re.compile(r'"(?:[^"]|"")*+"')
_LINE_END = re.compile(r"\r?\n|\Z")
_NUMBERS = {"bigint": re.compile(r"-?[0-9]+"), "double": re.compile(r"-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)")}
_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}


def records(content: str) -> Iterator[tuple[list[str] | None, str]]:
    """(fields, raw text) of every record of a CSV file, the header first; fields is None for a broken one.

    A record is broken if a quote stays open, which takes the rest of the file, or if text follows a
    closing quote; it then ends with that line. Empty lines are no records.
    """
    at = 1 if content.startswith("\ufeff") else 0
    while at < len(content):
        start, fields = at, []
        while True:
            field = _FIELD.match(content, at)
            if field is None:
                quoted = _QUOTED.match(content, at)
                end = _LINE_END.search(content, quoted.end()) if quoted else None
                yield None, content[start: end.start() if end else len(content)]
                at = end.end() if end else len(content)
                break
            fields.append(field[2] if field[1] is None else field[1].replace('""', '"'))
            at = field.end()
            if content[at: at + 1] == ",":
                at += 1
                continue
            if at > start:
                yield fields, content[start:at]
            at = _LINE_END.match(content, at).end()
            break


def _value(text: str, kind: str) -> tuple[object, bool]:
    """The typed value of a field, and whether its text is none of that type."""
    if text in MISSING:
        return None, False
    if kind == "string":
        return text, False
    if not _NUMBERS[kind].fullmatch(text):
        return None, True
    value = float(text) if kind == "double" else int(text)
    return (value, False) if kind == "double" or -2 ** 63 <= value < 2 ** 63 else (None, True)


def read_exports(files: DataFrame, columns: dict[str, str] = COLUMNS) -> DataFrame:
    """One row for each record after the header of every file in ``files`` (file_id, file_name, content).

    Returns file_id, file_name, record (from 1 in each file), ``columns``, problem and raw_text. Columns are found by
    their exact name in the header; absent ones are NULL and unknown ones ignored, as are the
    fields "", NA and <NA>. problem is "fields" if the record is broken or has
    more or fewer fields than the header, and then no value is read; "value" if a number column holds other text,
    which becomes NULL; else NULL. raw_text is given for records with a problem. Empty and NULL contents have none.
    """
    schema = pa.schema([("file_id", pa.int64()), ("file_name", pa.string()), ("record", pa.int64()),
                        *[(name, _TYPES[kind]) for name, kind in columns.items()], ("problem", pa.string()),
                        ("raw_text", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def flush() -> pa.RecordBatch:
            table = list(zip(*rows)) or [()] * len(schema)
            rows.clear()
            return pa.record_batch([pa.array(column, field.type) for column, field in zip(table, schema)], schema=schema)

        for batch in batches:
            for file_id, name, content in zip(*[column.to_pylist() for column in batch.columns]):
                found = records(content or "")
                header = next(found, ([], ""))[0] or []
                places = [(header.index(column) if column in header else None, kind) for column, kind in columns.items()]
                for number, (fields, raw) in enumerate(found, 1):
                    if fields is None or len(fields) != len(header):
                        values, problem = [None] * len(columns), "fields"
                    else:
                        read = [(None, False) if at is None else _value(fields[at], kind) for at, kind in places]
                        values, problem = [value for value, _ in read], "value" if any(wrong for _, wrong in read) else None
                    rows.append((file_id, name, number, *values, problem, problem and raw))
                    if len(rows) == BATCH_RECORDS:
                        yield flush()
        yield flush()

    typed = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return files.select("file_id", "file_name", "content").mapInArrow(
        parse, f"file_id bigint, file_name string, record bigint, {typed}, problem string, raw_text string")
