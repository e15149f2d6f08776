"""Every report with reference SQL equals it, on small and on odd tables."""

import pytest

from tagpulse.plans.catalog import reference_sql, reports

from helpers import duckdb_rows, rows_of

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_equals_reference_sql(spark, data_dir, folder, name):
    tables_dir = f"{data_dir}/{folder}"
    df = reports()[name](spark, tables_dir)
    columns, expected = duckdb_rows(tables_dir, reference_sql()[name])
    assert df.columns == columns
    assert rows_of(df) == expected
