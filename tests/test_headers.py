"""Header classification and validation of wide tables."""

import datetime as dt

import pytest

from cumulus.sources.headers import HeaderError, classify, day_of, identifier_name, validate


@pytest.mark.parametrize("raw,name", [
    ("Province/State", "province"), ("province_state", "province"), ("PROVINCE.STATE", "province"),
    ("Country/Region", "country"), ("country_region", "country"), ("Lat", "lat"), ("LONG", "lon"),
    ("Longitude", None), ("Country", None),
])
def test_identifier_spellings(raw, name):
    assert identifier_name(raw) == name


@pytest.mark.parametrize("raw,day", [
    ("d_2021_03_01", dt.date(2021, 3, 1)), ("3/1/21", dt.date(2021, 3, 1)),
    ("X3.1.21", dt.date(2021, 3, 1)), ("12/31/99", dt.date(2099, 12, 31)),
    ("03/01/21", dt.date(2021, 3, 1)), ("2/30/21", None), ("d_2021_13_01", None),
    ("d_2021_3_1", None), ("notes", None), ("3/1/2021", None), ("X", None),
])
def test_day_spellings(raw, day):
    assert day_of(raw) == day


def test_classify_positions_and_kinds():
    headers = classify(["Province/State", "Country/Region", "Lat", "Long", "1/22/20", "notes"])
    assert [(h.position, h.kind, h.name) for h in headers] == [
        (1, "id", "province"), (2, "id", "country"), (3, "id", "lat"), (4, "id", "lon"),
        (5, "day", "2020-01-22"), (6, "bad", None)]
    assert headers[4].date == dt.date(2020, 1, 22) and headers[0].date is None


def test_validate_names_the_problem():
    ids = ["province_state", "country_region", "lat", "long"]
    layout = validate(ids + ["d_2021_03_02", "d_2021_03_01"])
    assert layout.first_day == dt.date(2021, 3, 1) and layout.last_day == dt.date(2021, 3, 2)
    with pytest.raises(HeaderError, match="notes"):
        validate(ids + ["d_2021_03_01", "notes"])
    with pytest.raises(HeaderError, match="given twice"):
        validate(ids + ["d_2021_03_01", "3/1/21"])
    with pytest.raises(HeaderError, match="missing identifier"):
        validate(ids[:3] + ["d_2021_03_01"])
