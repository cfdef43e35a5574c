"""The shape of a JSON object: which paths it has, of which types, and how often.

Built-in functions cannot walk a document to any depth, so this one runs in Python.
"""

import json
import sys
from collections import Counter
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import from_json, pandas_udf, struct, transform

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def json_shape(body: Column | str) -> Column:
    """The shape of a JSON object as text, equal for bodies that differ only in values; null for any other body.

    A body that is nested too deeply to be parsed, by thousands of levels, fails the job instead of being skipped.
    """
    return pandas_udf(_compute_shapes, "string")(body)


def parse_shape_entries(shape: Column | str) -> Column:
    """A shape as an array of `json_path`, `json_type` and `count`."""
    return transform(
        from_json(shape, "ARRAY<ARRAY<STRING>>"),
        lambda entry: struct(
            entry[0].alias("json_path"),
            entry[1].alias("json_type"),
            entry[2].cast("long").alias("count"),
        ),
    )


def _infer_structure(value):
    """A scalar's type, or for a container its type, the steps to its members and their outlines."""
    kind = type(value)
    if kind is list:
        return list, (None,) * len(value), tuple(map(_infer_structure, value))
    return value if kind is tuple else kind


def _serialize_structure(outline) -> str:
    counts, waiting = Counter(), [("", outline, 1)]
    while waiting:
        path, value, copies = waiting.pop()
        kind, steps, members = value if type(value) is tuple else (value, (), ())
        counts[path, _TYPE_NAMES[kind]] += copies
        for (step, member), repeats in Counter(zip(steps, members)).items():
            waiting.append(
                (
                    f"{path}[]" if step is None else f"{path}.{step}",
                    member,
                    copies * repeats,
                )
            )
    return json.dumps(
        [
            [path[1:], json_type, count]
            for (path, json_type), count in counts.items()
            if path
        ]
    )


def _reject_json_constant(constant: str):
    raise ValueError(f"{constant} is not JSON")


def _compute_shapes(bodies: pd.Series) -> pd.Series:
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 10_000))
    decoder = json.JSONDecoder(
        parse_int=float,
        parse_constant=_reject_json_constant,
        object_hook=lambda members: (
            dict,
            tuple(members),
            tuple(map(_infer_structure, members.values())),
        ),
    )
    # Outlines repeat across documents, so each is expanded into paths once per batch.
    spelled = cache(_serialize_structure)

    def shape(body: str) -> str | None:
        try:
            outline = decoder.decode(body)
        except ValueError:
            return None
        return spelled(outline) if type(outline) is tuple else None

    return bodies.map(shape, na_action="ignore")
