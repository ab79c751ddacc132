"""Views of the test tables in DuckDB, and rows in a form that compares."""

import duckdb

TABLES = [
    "nodes", "stakes", "relations", "person_addresses", "stake_changes",
    "enterprise_dump", "investment_dump", "group_parents",
]


def duck_views(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(rows):
    """Rows as sorted tuples, lists turned into tuples, floats rounded for comparison."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, list):
                v = tuple(v)
            elif isinstance(v, float):
                v = "NaN" if v != v else round(v, 12)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)
