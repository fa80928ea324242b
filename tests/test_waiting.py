"""Taxi shortage against a simulated queue in every zone."""

from __future__ import annotations

import datetime
import random
from collections import Counter, deque

import pytest

from ridelens.operators import waiting
from ridelens.plans import catalog

SCHEMA = "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int"


def simulated(trips, minutes):
    found, wait = Counter(), datetime.timedelta(minutes=minutes)
    events = [(t[0], 0, t[2]) for t in trips] + [(t[1], 1, t[3]) for t in trips]
    free: dict = {}
    for at, freed, zone in sorted(events):  # pickups come first: a taxi freed at the same moment is too late
        queue = free.setdefault(zone, deque())
        if freed:
            queue.append(at)
            found[zone, at.hour, "dropoffs"] += 1
            continue
        while queue and queue[0] < at - wait:
            found[zone, queue.popleft().hour, "unused"] += 1
        found[zone, at.hour, "pickups"] += 1
        if queue:
            queue.popleft()
        else:
            found[zone, at.hour, "short"] += 1
    for zone, queue in free.items():
        for at in queue:
            found[zone, at.hour, "unused"] += 1
    return {(z, h): tuple(found[z, h, c] for c in ("pickups", "short", "dropoffs", "unused")) for z, h, _ in found}


@pytest.mark.parametrize("minutes, busy", [(30, 300), (60, 2), (7, 40)])
def test_equals_a_simulated_queue(spark, minutes, busy):
    rng = random.Random(minutes)
    start, trips = datetime.datetime(2025, 3, 1, 22), []
    for _ in range(3000):
        at = start + datetime.timedelta(seconds=rng.choice([60, 1800, 7200]) * rng.randrange(busy) // 2)
        trips.append((at, at + datetime.timedelta(seconds=60 * rng.randrange(40)), rng.choice([1, 1, 1, 2, 3]), rng.choice([1, 1, 2, 4])))
    found = waiting.taxi_shortage(spark.createDataFrame(trips, SCHEMA), minutes).collect()
    assert {(r.LocationID, r.hour): tuple(r)[2:] for r in found} == simulated(trips, minutes) and len(found) == len(simulated(trips, minutes))


def test_no_trips(spark):
    assert waiting.taxi_shortage(spark.createDataFrame([], SCHEMA)).count() == 0


def test_the_tables_trips(spark, sf0001, odd):
    for folder in (sf0001, odd):
        trips = catalog.clean_trips(spark, folder).distinct().select("tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID")
        found = {(r.LocationID, r.hour): tuple(r)[2:] for r in catalog.taxi_shortage_by_zone(spark, folder).collect()}
        assert found == simulated([tuple(r) for r in trips.collect()], 30)
