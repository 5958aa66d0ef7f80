"""A straightforward Python statement of the dump-line rules, used as the
brute-force reference in tests: strict JSON with no repeated key, text after
the first complete value ignored, and the typed field readers."""

import json
import math
import re

_INT_TEXT = re.compile(r"^[+-]?[0-9]+\Z")


def _no_repeats(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(object_pairs_hook=_no_repeats, parse_constant=_reject_constant)


def parse(line):
    """``(status, object)``: status ``good``, ``not_object`` or ``not_json``."""
    try:
        obj, _ = _DECODER.raw_decode(line.lstrip(" \t\n\r"))
    except (ValueError, RecursionError):
        return "not_json", None
    return ("good", obj) if isinstance(obj, dict) else ("not_object", None)


def as_int(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v if -2**63 <= v < 2**63 else None
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        t = int(v)
        return t if -2**63 <= t < 2**63 else None
    if isinstance(v, str) and _INT_TEXT.match(v):
        t = int(v)
        return t if -2**63 <= t < 2**63 else None
    return None


def as_str(v):
    return v if isinstance(v, str) else None


def as_bool(v):
    return v if isinstance(v, bool) else None
