"""Comparison helpers: bags of rows with float tolerance, NaN equal to NaN."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd


def write_text(path: str, lines: list[str]) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    return path


def read_text_lines(folder: str) -> list[str]:
    """All lines of the part files of a folder, part files in name order."""
    out: list[str] = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.extend(line.rstrip("\n") for line in f)
    return out


def float_close(a: float, b: float, rel: float = 1e-9, abs_: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if a == b:
        return True
    return abs(a - b) <= (abs_ if abs(b) < 1 else rel * abs(b))


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, exact: bool = False) -> None:
    """Equal as bags of rows: key columns exactly, float columns within tolerance."""
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), (len(got), len(exp))
    floats = [c for c in got.columns if got[c].dtype.kind == "f" or exp[c].dtype.kind == "f"]
    keys = [c for c in got.columns if c not in floats]
    g = got.copy()
    e = exp.copy()
    for c in keys:
        g[c] = g[c].astype(str)
        e[c] = e[c].astype(str)
    signs = []
    for c in floats:
        g[c] = g[c].astype(float)
        e[c] = e[c].astype(float)
        # -0.0 and 0.0 compare equal; order them by sign so exact checks line up
        g["_sign_" + c] = np.signbit(g[c].to_numpy())
        e["_sign_" + c] = np.signbit(e[c].to_numpy())
        signs.append("_sign_" + c)
    g = g.sort_values(keys + floats + signs, na_position="first").reset_index(drop=True)
    e = e.sort_values(keys + floats + signs, na_position="first").reset_index(drop=True)
    for c in keys:
        diff = g[c] != e[c]
        assert not diff.any(), (c, g[diff].head(), e[diff].head())
    for c in floats:
        a, b = g[c].to_numpy(), e[c].to_numpy()
        if exact:
            same = (a == b) | (np.isnan(a) & np.isnan(b))
            same &= np.signbit(a) == np.signbit(b)
        else:
            same = np.array([float_close(x, y) for x, y in zip(a, b)], dtype=bool)
        assert same.all(), (c, g[~same].head(), e[~same].head())
