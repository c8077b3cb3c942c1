"""The monthly backtest: which names are known, which are new, and when a month is fitted again."""

from __future__ import annotations

from datetime import date, datetime

from tagwise.plans import backtest

LISTING = "name string, redemptionAddress_city_name string, redemptionAddress_locality_name string, listed_at timestamp"


def _listings(spark, extra=()):
    rows = [("Pizza Planet", "Delhi", None, datetime(2026, 1, 5)), ("Burger Barn", "Delhi", "Saket", datetime(2026, 1, 31, 23, 59)),
            ("PIZZA  planet", "Agra", "saket ", datetime(2026, 2, 1)), ("Noodle Nest", "Agra", None, datetime(2026, 2, 9)),
            ("noodle nest", None, None, datetime(2026, 2, 9)), ("Noodle Nest", "Pune", "Old Fort", datetime(2026, 3, 1)),
            ("Timeless", "Nowhere", None, None), (None, None, None, datetime(2026, 3, 2))]
    return spark.createDataFrame([*rows, *extra], LISTING)


def _places(spark):
    return spark.createDataFrame([("location", "Agra"), ("mall", "Fort Mall"), ("mall", None)], "list_name string, place string")


def test_new_names_differ_from_all_known_ones_in_their_words(spark):
    new = backtest.new_names(backtest.monthly_names(_places(spark), _listings(spark))).collect()
    assert {(r.month.month, r.category, r.name) for r in new} == {
        (1, "merchant", "Pizza Planet"), (1, "merchant", "Burger Barn"), (1, "location", "Delhi"), (1, "location", "Saket"),
        (2, "merchant", "Noodle Nest"), (2, "merchant", "noodle nest"), (3, "location", "Pune"), (3, "location", "Old Fort")}
    assert len(new) == 8


def test_only_months_with_changed_training_names_are_fitted_again(spark, tmp_path, monkeypatch):
    fitted = []
    fit = backtest.fit_recipe
    monkeypatch.setattr(backtest, "fit_recipe", lambda recipe, train, path, seed: fitted.append(
        (path.rsplit("/", 1)[1][:7], {r.name for r in train.select("name").distinct().collect()})) or fit(recipe, train, path, seed))
    first = backtest.backtest_monthly(_places(spark), _listings(spark), str(tmp_path)).collect()
    # no merchant is known before January, so it is not judged
    assert {(r.month, r.category): r.rows for r in first} == {(date(2026, 2, 1), "merchant"): 4, (date(2026, 3, 1), "location"): 4}
    assert all(r.accuracy == r.correct / r.rows for r in first)
    assert fitted[0] == ("2026-02", {"Agra", "Fort Mall", "Delhi", "Saket", "Pizza Planet", "Burger Barn"})
    assert [month for month, _ in fitted] == ["2026-02", "2026-03"]

    later = [("Soup Shop", None, None, datetime(2026, 2, 20))]
    again = backtest.backtest_monthly(_places(spark), _listings(spark, later), str(tmp_path)).collect()
    assert [month for month, _ in fitted] == ["2026-02", "2026-03", "2026-03"]
    assert {(r.month.month, r.category): r.rows for r in again} == {(2, "merchant"): 6, (3, "location"): 4}
