import pytest
from quarry.plans import prescriptions as PR
from tests.sqlcheck import assert_same


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_reading_arrival_time_parts(spark, request, which):
    from quarry.plans import telemetry as TL
    root = request.getfixturevalue(which)
    assert_same(TL.reading_arrival_time_parts(spark, root), root, TL.READING_ARRIVAL_TIME_PARTS_SQL)


def test_practice_cost_beside_the_calendar_month_before(spark, tmp_path):
    # Made-up costs with a gap, a new year and periods that are no months.
    rows = [("a", "201911", 1.1), ("a", "201912", 2.2), ("a", "201912", None), ("a", "202001", 3.35), ("a", "202003", 4.0),
            ("a", "202013", 5.0), ("a", "2020", 6.0), ("b", "202002", None), ("b", "202003", 1.0)]
    processing, curated = f"{tmp_path}/processing", f"{tmp_path}/curated"
    spark.createDataFrame(rows, "practice string, period string, act_cost double").write.parquet(processing)
    for _ in range(2):
        got = {tuple(r)[:2]: tuple(r)[2:] for r in PR.practice_cost_trend(spark, processing, curated).collect()}
    assert got == {("a", "201911"): (1.1, None, None), ("a", "201912"): (2.2, 1.1, 1.1), ("a", "202001"): (3.35, 2.2, 1.15),
                   ("a", "202003"): (4.0, None, None), ("a", "202013"): (5.0, None, None), ("a", "2020"): (6.0, None, None),
                   ("b", "202002"): (None, None, None), ("b", "202003"): (1.0, None, None)}
