"""Comparing a Spark result with a DuckDB statement as multisets of rows.

The Spark result is written to Parquet and compared inside DuckDB with EXCEPT ALL in both
directions, so results of millions of rows compare quickly.  Floating-point columns are
rounded to 9 decimals on both sides; the Spark side is cast to the statement's column types.
"""

from __future__ import annotations

import os
import tempfile
import uuid

_FLOAT_TYPES = ("DOUBLE", "FLOAT", "REAL")


def _out_dir() -> str:
    root = os.environ.get("CLICKTIDE_TEST_OUT") or tempfile.mkdtemp(prefix="clicktide-cmp-")
    os.environ["CLICKTIDE_TEST_OUT"] = root
    return root


def _projection(names, types, source_cast: bool) -> str:
    cols = []
    for name, typ in zip(names, types):
        ident = '"' + name.replace('"', '""') + '"'
        expr = f"CAST({ident} AS {typ})" if source_cast else ident
        if typ.upper() in _FLOAT_TYPES:
            expr = f"round({expr}, 9)"
        cols.append(f"{expr} AS {ident}")
    return ", ".join(cols)


def assert_same(df, con, sql: str, columns=None) -> None:
    if columns is not None:
        assert list(df.columns) == list(columns), df.columns
    path = os.path.join(_out_dir(), uuid.uuid4().hex)
    df.write.parquet(path)
    described = con.execute(f"DESCRIBE ({sql})").fetchall()
    names = [r[0] for r in described]
    types = [r[1] for r in described]
    assert list(df.columns) == names, (df.columns, names)
    got = f"SELECT {_projection(names, types, True)} FROM read_parquet('{path}/*.parquet')"
    want = f"SELECT {_projection(names, types, False)} FROM ({sql})"
    counts = con.execute(f"SELECT (SELECT count(*) FROM ({got})), (SELECT count(*) FROM ({want}))"
                         ).fetchone()
    extra = con.execute(f"SELECT * FROM (({got}) EXCEPT ALL ({want})) LIMIT 5").fetchall()
    missing = con.execute(f"SELECT * FROM (({want}) EXCEPT ALL ({got})) LIMIT 5").fetchall()
    if extra or missing or counts[0] != counts[1]:
        raise AssertionError(
            f"rows differ: {counts[0]} vs {counts[1]}; unexpected {extra}; missing {missing}")
