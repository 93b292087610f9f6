from datetime import date

from rxmart import Scope


def test_last_n_days_spans_n_plus_one_dates():
    assert Scope.last_days(30, date(2025, 8, 24)) == Scope(
        date(2025, 7, 25), date(2025, 8, 24)
    )


def test_scope_is_all_time_only_without_date_bounds():
    assert Scope(state="XA").all_time
    assert not Scope(start=date(1990, 1, 1)).all_time
    assert not Scope(end=date(2990, 1, 1)).all_time


def test_monthly_grain_expands_date_range_to_whole_months():
    scope = Scope(date(2024, 1, 31), date(2024, 2, 1)).at_grain(["month"])
    assert scope == Scope(date(2024, 1, 1), date(2024, 2, 29))


def test_filters_outside_table_grain_are_dropped():
    scope = Scope(date(2024, 1, 31), None, "XA", 6)
    assert scope.at_grain(["day", "state"]) == Scope(date(2024, 1, 31), None, "XA")
    assert scope.at_grain(["type_code"]) == Scope(type_code=6)


def test_empty_state_and_zero_type_code_are_treated_as_filters():
    assert Scope(state="", type_code=0).columns == {"state", "type_code"}
