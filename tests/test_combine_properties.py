"""Random small cleaned tables: the Spark wide table and join counts equal plain SQL joins.

The inputs are generated (made up) with NULL keys, NaN and -0.0 coverage, case
variants of ids and repeated rows, to exercise the split joins and their probes.
"""

import datetime as dt
import math
from collections import Counter

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clinark.plans import combine
from clinark.plans import duckdb_sql as sql
from clinark.operators.profiling import distinct_values
from clinark.plans.reports import DISTINCT_VALUE_COLUMNS, distinct_values_of_tables
from clinark.schemas import CLEAN_SCHEMAS

D = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), None]
IDS = ["a", "A", "b", None]
ENC = ["e1", "e2", None]
COVER = [0.5, float("nan"), -0.0, 0.0, None]
RACE = ["white", "asian", None]
ETH = ["h", None]

_ARROW = {"string": pa.string(), "date": pa.date32(), "double": pa.float64(),
          "bigint": pa.int64(), "int": pa.int32()}


def _row(table, draw):
    pick = lambda xs: draw(st.sampled_from(xs))
    if table == "medications":
        return (pick(D), pick(D), pick(IDS), pick(["x", "y"]), pick(ENC), pick([1, 2]), "m", 1.0,
                pick(COVER), 1, 1.0, -1, "r")
    if table == "conditions":
        return (pick(D), pick(IDS), pick(ENC), pick([7, 8]), "c")
    if table == "patient_gender":
        return (pick(IDS), pick(["F", "M", None]))
    if table == "patients":
        return (pick(IDS), D[0], "s", "d", "p", "n", "f", "l", "m", "ms", pick(RACE), pick(ETH),
                "bp", "ad", "c", "st", "co", "01", "02", 1.0, 2.0, 3.0, 4.0, 5.0)
    if table == "symptoms":
        return (pick(IDS), pick(RACE), pick(ETH), 30, "p", 4, "a:40;b:40;c:40;d:40")
    return (pick(ENC), pick(D), pick(D), pick(IDS), "o", "pr", pick(["x", "y"]), "w", 5, "v",
            1.0, 2.0, pick(COVER))


@st.composite
def cleaned_tables(draw):
    out = {}
    for name in CLEAN_SCHEMAS:
        n = draw(st.integers(min_value=0, max_value=6))
        rows = [_row(name, draw) for _ in range(n)]
        if rows and draw(st.booleans()):
            rows.append(rows[0])
        out[name] = rows
    return out


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v + 0.0
    return v


def _duck(tables):
    con = duckdb.connect()
    for name, rows in tables.items():
        schema = CLEAN_SCHEMAS[name]
        arrays = [pa.array([r[i] for r in rows], type=_ARROW[f.dataType.simpleString()])
                  for i, f in enumerate(schema.fields)]
        con.register(f"clean_{name}", pa.Table.from_arrays(arrays, names=schema.names))
    return con


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(tables=cleaned_tables())
def test_wide_table_and_join_counts_match_sql(spark, tables):
    frames = {n: spark.createDataFrame(rows, CLEAN_SCHEMAS[n]) for n, rows in tables.items()}
    con = _duck(tables)
    without_cleaning = sql.CLEANED_TABLES_CTE + ","
    wide_sql = sql.COMBINE_TABLES_SQL.replace(without_cleaning, "")
    counts_sql = sql.JOIN_OUTCOME_COUNTS_SQL.replace(without_cleaning, "")

    wide = combine.combine_cleaned(frames)
    got = Counter(tuple(_norm(v) for v in r) for r in wide.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(wide_sql).fetchall())
    assert got == want

    assert (set(distinct_values_of_tables(frames).collect())
            == set(distinct_values(wide, DISTINCT_VALUE_COLUMNS).collect()))

    got_counts = {r.join_name: tuple(r)[1:] for r in combine.join_outcome_counts(frames).collect()}
    want_counts = {r[0]: tuple(r[1:]) for r in con.execute(counts_sql).fetchall()}
    assert got_counts == want_counts
