"""Profile the actual fields and JSON types of raw postings, regardless of the declared schema."""

import json
import sys
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import from_arrow_schema

from skillsift.sources.raw_folder import is_batch_file

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_VALUE_SCHEMA = pa.schema(
    dict.fromkeys(("file_path", "field_path", "json_type", "text_value"), pa.string())
    | {"number_value": pa.float64()}
)


def profile_fields(files: DataFrame) -> DataFrame:
    """Return the value count, file count and first file per ``field_path`` and ``json_type``.

    ``files`` must have ``file_path`` and ``body``. Field paths use dot notation, with ``[]`` for
    array elements. Built-in functions need one pass over the data per nesting level, so tasks
    traverse each file in Python instead and emit only a few dozen counts per file.
    """
    bodies = files.where(is_batch_file(col("file_path"))).select("file_path", "body")
    per_file = bodies.mapInArrow(
        _count_fields_per_file, "file STRING, path STRING, type STRING, n BIGINT"
    )
    fields = per_file.groupBy(
        col("path").alias("field_path"), col("type").alias("json_type")
    )
    return fields.agg(
        F.sum("n").alias("n_values"),
        count("*").alias("n_files"),
        F.min("file").alias("first_file"),
    )


def extract_first_postings(files: DataFrame) -> DataFrame:
    """Return each file's first ``posting``, if any, as indented JSON, including unknown fields."""
    bodies = files.select("file_path", "body")
    return bodies.mapInArrow(
        _format_first_posting_batches, "file_path STRING, posting STRING"
    )


def flatten_first_postings(files: DataFrame) -> DataFrame:
    """Flatten each file's first posting into one row per value, at any nesting depth.

    ``field_path`` is the value's JSON Pointer. Strings and booleans are stored in ``text_value``,
    and numbers in ``number_value``.
    """
    return files.select("file_path", "body").mapInArrow(
        _flatten_first_posting_batches, from_arrow_schema(_VALUE_SCHEMA)
    )


def _format_first_posting_batches(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        for file_path, body in zip(*chunk.columns):
            for posting in _parse_postings(body.as_py(), parse_int=int)[:1]:
                text = json.dumps(posting, indent=2, ensure_ascii=False)
                yield pa.record_batch(
                    {
                        "file_path": [file_path.as_py()],
                        "posting": [_sanitise_surrogates(text)],
                    }
                )


def _flatten_first_posting_batches(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        rows = [
            dict(zip(_VALUE_SCHEMA.names, (file_path.as_py(), *value)))
            for file_path, body in zip(*chunk.columns)
            for posting in _parse_postings(body.as_py())[:1]
            for value in _iter_json_values(posting)
        ]
        yield pa.RecordBatch.from_pylist(rows, _VALUE_SCHEMA)


def _iter_json_values(posting: object) -> Iterator[tuple]:
    stack = [("", posting)]
    while stack:
        path, value = stack.pop()
        value_type = type(value)
        text = (
            _sanitise_surrogates(value)
            if value_type is str
            else json.dumps(value) if value_type is bool else None
        )
        yield _sanitise_surrogates(path), _JSON_TYPES[value_type], text, (
            value if value_type is float else None
        )
        children = (
            value.items()
            if value_type is dict
            else enumerate(value if value_type is list else ())
        )
        for key, child in children:
            stack.append(
                (f"{path}/{str(key).replace('~', '~0').replace('/', '~1')}", child)
            )


def _sanitise_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return text.encode(errors="replace").decode()


def _count_fields_per_file(
    chunks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        rows = [
            {
                "file": file_path,
                "path": path.removeprefix("."),
                "type": _JSON_TYPES[value_type],
                "n": n,
            }
            for file_path, body in zip(chunk["file_path"].to_pylist(), chunk["body"])
            for (path, value_type), n in _count_values(
                _parse_postings(body.as_py())
            ).items()
        ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _parse_postings(body: str, parse_int: type = float) -> list:
    """Parse the postings from a JSON batch, returning an empty list if it is invalid.

    Files nested too deeply to parse here are also far beyond the batch reader's depth limit.
    """
    try:
        # NaN and Infinity are not valid JSON; int() rejects them.
        batch = json.loads(body, parse_int=parse_int, parse_constant=int)
    except (ValueError, RecursionError):
        return []
    postings = batch.get("jobs") if isinstance(batch, dict) else None
    return postings if isinstance(postings, list) else []


def _count_values(postings: list) -> Counter:
    """Count values by (path, type), processing each path's values in bulk for speed."""
    counts, stack = Counter(), [("", postings)]
    while stack:
        path, values = stack.pop()
        type_counts = Counter(map(type, values))
        if path:
            counts.update(
                {(path, value_type): n for value_type, n in type_counts.items()}
            )
        if list in type_counts:
            stack.append(
                (
                    f"{path}[]",
                    [item for value in values if type(value) is list for item in value],
                )
            )
        if dict in type_counts:
            fields = defaultdict(list)
            for key, child in chain.from_iterable(
                v.items() for v in values if type(v) is dict
            ):
                fields[key].append(child)
            stack.extend(
                (f"{path}.{key}", children) for key, children in fields.items()
            )
    return counts
