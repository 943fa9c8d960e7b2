"""Reference SQL: independent statements of what several jobs return.

Each `<job>.sql` file states one job's result in plain SQL over the stored tables
(as DuckDB views named after the tables). They are used as test oracles. A file may
start with `-- with: a, b` to reuse the common table expressions of `a.sql`, `b.sql`;
`@@NAME@@` markers are replaced by quoted message texts and constants, so that the
texts live only in `labqc.messages` and `labqc.profiles`.
"""

from __future__ import annotations

import os
import re

from labqc import messages, profiles

_DIR = os.path.dirname(__file__)


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _constants() -> dict[str, str]:
    out = {k: _quote(v) for k, v in vars(messages).items() if k.isupper() and isinstance(v, str)}
    for k in ("NOT_DETECTED", "BELOW_QUANT", "QUANTIFIED", "FIELD_REPLICATE", "FIELD_BLANK", "ROUTINE"):
        out[k] = _quote(getattr(profiles, k))
    out["LAB_CONTROLS"] = "(" + ", ".join(_quote(c) for c in profiles.LAB_CONTROL_TYPES) + ")"
    out["TOL"] = repr(profiles.CENSOR_TOLERANCE)
    for k, v in dict(BELOW_MDL=messages.BELOW_MDL, BELOW_LQL=messages.BELOW_LQL).items():
        head, tail = v.split("{value}")
        out[k + "_HEAD"], out[k + "_TAIL"] = _quote(head), _quote(tail)
    for k in ("PART_EXCEEDS", "WHOLE_UNQUANTIFIED", "WHOLE_UNDETECTED"):
        a, rest = getattr(messages, k).split("{part}")
        b, c = rest.split("{whole}")
        out[k + "_A"], out[k + "_B"], out[k + "_C"] = _quote(a), _quote(b), _quote(c)
    return out


def names(folder: str = _DIR) -> list[str]:
    """Jobs that have reference SQL (common CTE files start with an underscore)."""
    return sorted(f[:-4] for f in os.listdir(folder) if f.endswith(".sql") and not f.startswith("_"))


def _read(name: str, folder: str = _DIR) -> str:
    path = os.path.join(folder, f"{name}.sql")
    if not os.path.exists(path):
        path = os.path.join(_DIR, f"{name}.sql")
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def load(name: str, folder: str = _DIR) -> str:
    """The complete statement of one job, with shared CTEs and constants filled in.

    Shared CTE files are looked up in `folder` first, then beside this module.
    """
    body = _read(name, folder)
    m = re.match(r"--\s*with:\s*(.+)\n", body)
    ctes = []
    if m:
        for part in m.group(1).split(","):
            ctes.append(_read(part.strip(), folder).strip().rstrip(","))
        body = body[m.end():]
    body = body.strip()
    if ctes:
        if body.upper().startswith("WITH "):
            body = "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
        else:
            body = "WITH " + ",\n".join(ctes) + "\n" + body
    consts = _constants()
    return re.sub(r"@@([A-Z0-9_]+)@@", lambda mm: consts[mm.group(1)], body)
