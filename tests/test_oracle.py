"""Every job whose result SQL can state matches that SQL run in DuckDB on the stored tables."""

import pytest

from keytally.plans import (
    city_records,
)

from .conftest import assert_same, duck


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return str(data_root / request.param)


def test_sorted_cities_order(spark, data_root):
    tables = str(data_root / "odd")
    expected = duck(tables).execute(city_records.SORTED_CITIES_SQL).df()
    assert_same(city_records.run_sorted_cities(spark, tables), expected, ordered=True)
