"""Double bookings and load delays on made-up rows, against plain loops."""

import datetime as dt
import random

from radarwatch.operators.timing import command_conflicts, load_delays

DAY = dt.datetime(2026, 3, 1)


def test_conflicts_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(400):
        start = DAY + dt.timedelta(minutes=rng.randrange(0, 3000, 7))
        length = dt.timedelta(minutes=rng.choice([0, -5, 7, 20, 90, 14]))
        rows.append((i, f"oid_{i}", start, start + length))
    rows += [(900, "long", DAY - dt.timedelta(days=40), DAY + dt.timedelta(days=1)), (901, "open", DAY, None), (902, None, None, DAY), (-5, "early", DAY, DAY + dt.timedelta(hours=9))]
    got = command_conflicts(spark.createDataFrame(rows, "id long, refobs_id string, cmd_ssar_start_datetime timestamp_ntz, cmd_ssar_end_datetime timestamp_ntz").repartition(5))
    valid = [r for r in rows if r[2] and r[3] and r[3] > r[2]]
    expected = set()
    for r in valid:
        before = [(o[3], -o[0]) for o in valid if (o[2], o[0]) < (r[2], r[0]) and o[3] > r[2]]
        if before:
            expected.add((*r, len(before), max(before)[0], -max(before)[1]))
    found = [tuple(r) for r in got.collect()]
    assert set(found) == expected and len(found) == len(expected) > 200
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert "Cartesian" not in plan and plan.count("Join") == 1


def test_first_load_of_each_change(spark):
    loads = [(1, DAY), (2, DAY + dt.timedelta(hours=5)), (7, DAY + dt.timedelta(days=3)), (5, DAY + dt.timedelta(days=9)), (8, None)]
    runs = [(i, "SUCCESS", "COMPLETE", t, t and t + dt.timedelta(hours=1)) for i, t in loads]
    runs += [(3, "FAILED", "TRANSFORM", DAY + dt.timedelta(days=2), None), (9, "SUCCESS", "COMPLETE", DAY + dt.timedelta(days=9), None)]
    times = [DAY + dt.timedelta(hours=h) for h in (-5000, -1, 0, 4, 5, 30, 71, 72, 80, 216, 300)]
    obs = spark.createDataFrame(list(enumerate(times)), "id long, modified_date timestamp_ntz")
    scenes = spark.createDataFrame([(1, times[3])], "id long, parsed_at timestamp_ntz")
    log = spark.createDataFrame(runs, "id long, status string, phase string, start_time timestamp_ntz, end_time timestamp_ntz")
    got = {(r.source, r.row_id): (r.run_id, r.wait_hours) for r in load_delays(obs, scenes, log).collect()}
    for i, t in enumerate(times):
        later = [r for r in runs if r[1] == "SUCCESS" and r[3] and r[3] > t]
        first = min(later, default=(None,) * 5)
        assert got["cop_observation", i] == (first[0], (first[4] - t).total_seconds() / 3600 if first[4] else None), t
    assert got["scene", 1] == got["cop_observation", 3] and len(got) == len(times) + 1
    none_yet = load_delays(obs, scenes, log.limit(0)).collect()
    assert len(none_yet) == len(times) + 1 and {r.run_id for r in none_yet} == {None}
