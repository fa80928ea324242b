"""Trips underway at once, and trips that could have shared a taxi, on hand-made times."""

from __future__ import annotations

import datetime

from ridelens.operators import overlap

SCHEMA = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int"


def _at(day: int, hour: int, minute: int = 0, second: int = 0) -> datetime.datetime:
    return datetime.datetime(2025, 3, day, hour, minute, second)


def test_peak_counts_trips_of_earlier_days(spark):
    trips = spark.createDataFrame([
        (_at(1, 22), _at(4, 1), 1, 1),                      # runs over two whole days
        (_at(1, 23), _at(2, 0), 1, 1),                      # ends at midnight: not underway on the 2nd
        (_at(3, 10), _at(3, 11), 1, 1), (_at(3, 11), _at(3, 12), 1, 1),  # one ends as the other begins
        (_at(6, 5), _at(6, 5), 1, 1)], SCHEMA)              # never underway
    got = {r.day.day: (r.peak, r.peak_at) for r in overlap.peak_trips_underway(trips).collect()}
    assert got == {1: (2, _at(1, 23)), 2: (1, _at(2, 0)), 3: (2, _at(3, 10)), 4: (1, _at(4, 0))}


def test_shareable_within_five_minutes_across_the_hour(spark):
    trip = lambda at, zone=1: (at, at + datetime.timedelta(minutes=8), zone, 2)
    trips = spark.createDataFrame([
        trip(_at(1, 8, 58)), trip(_at(1, 9, 3)),            # exactly five minutes apart
        trip(_at(1, 9, 8, 1)),                              # a second too late for the one before
        trip(_at(1, 9, 3), zone=5)], SCHEMA)                # other zones
    got = {tuple(r) for r in overlap.shareable_trips_by_hour(trips).collect()}
    assert got == {(8, 1, 1, 100.0), (9, 3, 1, 33.33)}
    wider = overlap.shareable_trips_by_hour(trips, minutes=7).collect()
    assert {tuple(r)[:3] for r in wider} == {(8, 1, 1), (9, 3, 2)}
