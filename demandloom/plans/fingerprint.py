"""Fingerprinting to check that a resumed run uses its original settings and models."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Set
from datetime import date
from functools import partial
from numbers import Number
from types import FunctionType

import numpy as np

_SCALAR_TYPES = (type(None), Number, str, bytes, date)
_DATA_TYPES = (*_SCALAR_TYPES, Mapping, Set, list, tuple, np.ndarray)
_MAX_DEPTH = 12


def fingerprint(value: object) -> str:
    """Return a hash of nested settings and objects that is stable across processes.

    Objects are hashed by class and attributes, and functions by name and the plain data they capture.
    """
    return hashlib.sha256(_describe(value, _MAX_DEPTH).encode()).hexdigest()[:16]


def _describe(value: object, depth: int) -> str:
    if isinstance(value, (*_SCALAR_TYPES, type)):
        return repr(value)
    parts = (
        [_describe(part, depth - 1) for part in _get_components(value)] if depth else []
    )
    type_name = "" if isinstance(value, _DATA_TYPES) else type(value).__qualname__
    return f"{type_name}({', '.join(sorted(parts) if isinstance(value, (Mapping, Set)) else parts)})"


def _get_components(value: object) -> list:
    if isinstance(value, Mapping):
        return list(value.items())
    if isinstance(value, (np.ndarray, np.generic)):
        return [value.tolist()]
    if isinstance(value, (Set, list, tuple, range)):
        return list(value)
    if isinstance(value, partial):
        return [value.func, value.args, value.keywords]
    if isinstance(value, FunctionType):
        captured = [
            *value.__code__.co_consts,
            *(cell.cell_contents for cell in value.__closure__ or ()),
        ]
        data = [part for part in captured if isinstance(part, (*_DATA_TYPES, type))]
        return [
            value.__qualname__,
            value.__code__.co_names,
            value.__defaults__,
            value.__kwdefaults__,
            data,
        ]
    slots = {
        name: getattr(value, name, None) for name in getattr(value, "__slots__", ())
    }
    return [getattr(value, "__dict__", None), slots]
