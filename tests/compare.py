"""Multiset comparison of a Spark result with rows from another engine.

Rows are grouped by their non-float fields (compared exactly); within a group
the float fields are paired in sorted order and compared with a relative
tolerance, so summation order never decides a test.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import Row


def _is_float(v) -> bool:
    return isinstance(v, float)


def _exact(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, Row):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((k, _exact(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_exact(x) for x in v)
    return v


def _split(row):
    key, floats = [], []
    for v in row:
        if _is_float(v):
            key.append("<f>")
            floats.append(v)
        else:
            key.append(_exact(v))
    return tuple(key), tuple(floats)


def _close(a: float, b: float, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)


def assert_same_rows(spark_rows, other_rows, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same rows with the same multiplicities; floats within tolerance."""
    left, right = defaultdict(list), defaultdict(list)
    for r in spark_rows:
        k, f = _split(tuple(r))
        left[k].append(f)
    for r in other_rows:
        k, f = _split(tuple(r))
        right[k].append(f)
    n_left = sum(len(v) for v in left.values())
    n_right = sum(len(v) for v in right.values())
    problems = []
    for k in set(left) | set(right):
        a = sorted(left.get(k, []), key=lambda t: tuple((x is None, x) for x in t))
        b = sorted(right.get(k, []), key=lambda t: tuple((x is None, x) for x in t))
        if len(a) != len(b):
            problems.append((k, len(a), len(b)))
            continue
        for fa, fb in zip(a, b):
            if not all(_close(x, y, rel, abs_tol) for x, y in zip(fa, fb)):
                problems.append((k, fa, fb))
                break
        if len(problems) > 10:
            break
    if problems:
        raise AssertionError(f"rows differ ({n_left} vs {n_right}): {problems[:10]}")
