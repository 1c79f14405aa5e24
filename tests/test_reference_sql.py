"""Jobs with a SQL statement of their result, compared with DuckDB on the same tables."""

import pytest

from compare import bag, diff, duckdb_rows
from strata.queries import keys, store, text

CASES = [
    (text.trim_text, text.TRIMMED_TEXT_SQL),
    (text.standardize_country, text.STANDARD_COUNTRY_SQL),
    (text.scrub_text, text.SCRUBBED_TEXT_SQL),
    (text.split_name, text.SPLIT_NAME_SQL),
    (text.parse_dates, text.PARSED_DATES_SQL),
    (text.date_parts, text.DATE_PARTS_SQL),
    (text.sales_cast, text.SALES_CAST_SQL),
    (text.missing_values, text.MISSING_VALUES_SQL),
    (keys.row_and_key_counts, keys.ROW_AND_KEY_COUNTS_SQL),
    (keys.dedup_composite, keys.DEDUP_COMPOSITE_SQL),
    (keys.dedup_orders, keys.DEDUP_ORDERS_SQL),
    (keys.latest_per_key, keys.LATEST_PER_KEY_SQL),
    (keys.newest_first, keys.NEWEST_FIRST_SQL),
    (keys.lineage_stamp, keys.LINEAGE_STAMP_SQL),
    (store.webshop_read_validated, store.WEBSHOP_FILES_SQL),
]


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    df = job(spark, data)
    cols, rows = duckdb_rows(data, sql)
    assert sorted(cols) == sorted(df.columns)
    a = bag(df.collect(), df.columns)
    b = bag([dict(zip(cols, r)) for r in rows], df.columns)
    assert a == b, diff(a, b)
