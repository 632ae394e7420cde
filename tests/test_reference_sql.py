"""Each query against a DuckDB statement of the same result, row for row.

The statements live beside the queries in the library; they state the rules
in plain SQL over the raw tables, independently of the Spark plans.
"""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir
from logfold.plans import access_log, events, words


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_incremental_table_equals_full_rebuild(spark, scale):
    from logfold.plans import incremental

    folder = data_dir(scale)
    df = incremental.sessionize_incremental(spark, folder)
    assert_same_rows(df, access_log.SESSIONIZED_RECORDS_SQL, folder)


def test_json_export_round_trip(spark, scratch):
    folder = data_dir("odd")
    df = access_log.export_session_json(spark, folder, scratch + "/json")
    assert_same_rows(df, access_log.SESSIONIZED_RECORDS_SQL, folder)
