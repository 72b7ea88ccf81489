from __future__ import annotations

import pytest

from tests.support import assert_same_rows, tuples
from tidemark.plans import models


def test_published_table_view_and_functions_persist_across_sessions(
    spark, awkward, tmp_path
):
    first_result = models.catalog_publish(
        spark, awkward, str(tmp_path), "lasting"
    ).toArrow()
    assert_same_rows(
        models.catalog_publish(spark, awkward, str(tmp_path), "lasting"), first_result
    )

    new_session = spark.newSession()
    assert not new_session.catalog.getTable("lasting.yearly_stats").isTemporary
    assert_same_rows(
        new_session.table("lasting.yearly_stats"),
        models.yearly_stats_view(spark, awkward),
        ordered=True,
    )
    greatest_expr = (
        "lasting.greatest_named(array(('a', 1), ('b', 2), ('c', 2), ('d', NULL)))"
    )
    assert tuples(
        new_session.sql(f"SELECT {greatest_expr}, lasting.safe_division(1, 0, 9)")
    ) == [("b", 9.0)]

    new_session.sql(
        "INSERT INTO lasting.daily_history (asset, date) VALUES ('newcomer', DATE '2031-01-01')"
    )
    assert tuples(
        new_session.sql(
            "SELECT asset FROM lasting.yearly_stats WHERE analysis_date = 2031"
        )
    ) == [("newcomer",)]


def test_rejects_invalid_database_name(spark, empty):
    with pytest.raises(ValueError, match="letters"):
        models.catalog_publish(spark, empty, database="two words")
