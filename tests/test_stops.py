"""Reported stops: which ticks meet the accounts at all."""

from marketframe.operators import signals as S


def test_ticks_above_the_highest_stop_never_meet_the_accounts(spark):
    """Made-up prices around the stop of the dearest holding, 98.5."""
    ticks = spark.createDataFrame([("X", "kr", 1, p) for p in (90.0, 98.0, 98.5, 99.0, 120.0)] + [("Y", "kr", 1, 1.0)],
                                  "symbol string, venue string, session int, price double")
    holdings = spark.createDataFrame([(f"a{i}", "X", "kr", 1, 100.0 - i) for i in range(5)],
                                     "account string, symbol string, venue string, session int, avg_price double")
    assert sorted(r.price for r in S.ticks_below_a_stop(ticks, holdings, 0.985).collect()) == [90.0, 98.0]
