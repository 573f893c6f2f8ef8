"""Compare a Spark result with a DuckDB statement over the same tables."""

import math
import os

import duckdb

TABLES = (
    "finding_vocab", "finding_aliases", "prompt_configs", "scoring_sheets",
    "report_pairs", "scoring_runs", "model_replies",
)


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def same_rows(spark_df, folder, sql):
    cols, expected = duckdb_rows(folder, sql)
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    key = lambda r: repr(r)
    return sorted(got, key=key), sorted(exp, key=key)
