"""Parsing of query arguments passed on the command line as `name=value`."""

import datetime
import inspect
from collections.abc import Callable, Sequence
from types import UnionType
from typing import get_args, get_origin


def parse_query_arguments(query: Callable, assignments: Sequence[str]) -> dict:
    """Parse `name=value` strings into keyword arguments using the query's type annotations.

    Commas separate list items and record fields; colons separate the fields of a nested record.
    """
    _session, _dataset, *parameters = inspect.signature(query).parameters.values()
    param_types = {parameter.name: parameter.annotation for parameter in parameters}
    arguments = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in param_types:
            raise ValueError(
                f"{query.__name__} takes the arguments {list(param_types)}, not {name!r}"
            )
        arguments[name] = _parse_value(text, param_types[name])
    return arguments


def _parse_value(text: str, target_type: type, separator: str = ","):
    if isinstance(target_type, UnionType):
        return _parse_value(text, get_args(target_type)[0], separator) if text else None
    if get_origin(target_type) is Sequence:
        return [
            _parse_value(part, *get_args(target_type)) for part in text.split(separator)
        ]
    if target_type is datetime.date:
        return datetime.date.fromisoformat(text)
    if fields := inspect.get_annotations(target_type):
        return target_type(
            *(
                _parse_value(*part, ":")
                for part in zip(text.split(separator), fields.values())
            )
        )
    return target_type(text)
