"""Speed drops and episodes against plain loops, with one sensor holding a third of the rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from roadpulse.operators import sequences
from tests.builders import UTC, WINDOWS_DDL, readings

START = dt.datetime(2026, 5, 1, tzinfo=UTC)


def test_speed_drops_equal_a_loop(spark):
    rng = random.Random(4)
    # Made up: sensor S0 has a third of the readings, spread over ten days; times and speeds repeat.
    rows = [(f"S{rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6])}", START + dt.timedelta(minutes=rng.randrange(14_400)), rng.randrange(3), rng.choice([5, 9.99, 10, 30])) for _ in range(3000)]
    expected, seen = set(), {}
    once = {}
    for i, row in enumerate(rows, 1):
        once.setdefault(row, i)
    for (sensor, at, count, speed), i in sorted(once.items(), key=lambda r: (r[0][1], r[1])):
        before = seen.get(sensor)
        if before and speed < 10 <= before[1]:
            expected.add((i, sensor, at, count, float(speed), *map(lambda x: x if isinstance(x, dt.datetime) else float(x), before)))
        seen[sensor] = (at, speed)
    out = sequences.sudden_speed_drops(readings(spark, rows)).collect()
    got = {(r.id, r.sensor_id, r.event_time.astimezone(UTC), r.vehicle_count, float(r.avg_speed), r.previous_event_time.astimezone(UTC), float(r.previous_speed)) for r in out}
    assert got == expected and len(out) == len(expected) > 300


def test_episodes_equal_a_loop(spark):
    rng = random.Random(5)
    five = dt.timedelta(minutes=5)
    rows, windows = [], {}
    # Made up: S0 is congested for days on end, the others now and then.
    for sensor, share, n in (("S0", 0.998, 1500), *((f"S{i}", 0.7, 1000) for i in range(1, 4))):
        for k in range(n):
            if sensor == "S0" or rng.random() < 0.98:
                at, total, index, congested = START + k * five, rng.randrange(500), Decimal(rng.randrange(9999)) / 100, rng.random() < share
                windows[sensor, at] = (total, index, congested)
                # An earlier revision says the opposite and must not count.
                for total_then, flag, stored in ((0, not congested, at), (total, congested, at + five)):
                    rows.append((len(rows), sensor, at, at + five, total_then, Decimal("10.00"), index, flag, stored))
    expected = []
    for (sensor, at), (total, index, congested) in sorted(windows.items()):
        if congested:
            last = expected[-1] if expected else None
            if last and last[0] == sensor and last[2] == at:
                last[2:] = [at + five, last[3] + 1, last[4] + total, max(last[5], index)]
            else:
                expected.append([sensor, at, at + five, 1, total, index])
    out = sequences.congestion_episodes(spark.createDataFrame(rows, WINDOWS_DDL)).collect()
    got = sorted([r.sensor_id, r.episode_start.astimezone(UTC), r.episode_end.astimezone(UTC), r.windows, r.total_vehicles, r.max_congestion_index] for r in out)
    assert got == expected
    assert max(r.episode_end - r.episode_start for r in out) > dt.timedelta(hours=24)
    assert sequences.congestion_episodes(spark.createDataFrame([], WINDOWS_DDL)).count() == 0
