"""Test that ad hoc SQL supports analysts' existing syntax and is read-only."""

import pytest
from pyspark.errors import ParseException
from smeltery.reports.adhoc import gold_adhoc_sql


def test_rejects_non_query_statements(spark, empty_extract):
    with pytest.raises(ParseException):
        gold_adhoc_sql(spark, empty_extract, "CREATE VIEW mine AS SELECT 1")
