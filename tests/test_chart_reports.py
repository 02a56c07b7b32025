"""Chart runs, breakouts, outages, merged profiles, misspelt names and collaboration ranks on made-up rows."""

import datetime as dt
import json
import random

import numpy as np
from builders import artist, day, raw_rows, track

from chartflow.operators.charts import breakout_tracks, chart_runs
from chartflow.operators.collaborations import collaboration_rank
from chartflow.operators.outages import feed_outages
from chartflow.operators.profiles import merged_artist_profiles
from chartflow.operators.spelling import misspelt_artist_names
from chartflow.schemas import API_RESPONSES


def test_chart_runs_with_gaps_and_re_entries(spark):
    # The provider has charts on days 1, 2, 4, 5 and 8.
    listed = {"a": {1: 5, 2: 9, 4: 9, 8: None}, "b": {d: 1 for d in (1, 2, 4, 5, 8)}, "c": {4: None}}
    rows = [(track(t, popularity=p), d, 3) for t, days in listed.items() for d, p in days.items()]
    rows += [(track("a", popularity=99), 2, 4), rows[0], (track("a", source="deezer"), 3, 0), (track(None), 6, 0)]
    found = {(r.source, r.track_id, r.run_number): tuple(r)[2:] for r in chart_runs(raw_rows(spark, rows)).collect()}
    assert found == {
        ("spotify", "a", 1): (day(1), day(4), 3, 1, None, 9, day(2), False),
        ("spotify", "a", 2): (day(8), day(8), 1, 2, 1, None, None, True),
        ("spotify", "b", 1): (day(1), day(8), 5, 1, None, 1, day(1), True),
        ("spotify", "c", 1): (day(4), day(4), 1, 1, None, None, None, False),
        ("deezer", "a", 1): (day(3), day(3), 1, 1, None, 50, day(3), True)}


def test_only_sudden_rises_are_breakouts(spark):
    steady = {n: 1000 + 10 * n for n in range(1, 15)}
    jump = {**steady, 10: 2500, 11: 2510}
    faulty = {**steady, 8: 3}  # a wrong low count, then back to normal
    young = {1: 100, 2: 110, 3: 120, 4: 900}  # only two gains before the rise
    gap = {1: 100, 2: 110, 3: 120, 4: 130, 9: 630}
    histories = {"steady": steady, "jump": jump, "faulty": faulty, "young": young, "gap": gap}
    rows = [(track(name, source="lastfm", popularity=p), d, 0)
            for name, plays in histories.items() for d, p in plays.items()]
    found = [tuple(r) for r in breakout_tracks(raw_rows(spark, rows)).orderBy("track_id").collect()]
    assert found == [("gap", day(9), 130, 100.0, 10.0), ("jump", day(10), 1090, 1410.0, 10.0)]


def test_outages_span_days_without_requests(spark):
    ok, empty = json.dumps({"data": [{"id": 1}]}), json.dumps({"data": []})
    # (day, status, body); the feed is not asked on day 4
    asked = [(1, 200, ok), (2, 200, empty), (3, 200, empty), (3, 500, None), (5, 200, empty), (6, 200, ok), (6, 500, None),
             (7, None, None)]
    rows = [(k, " Deezer", "chart", 1, 1, status, body, day(d), dt.datetime.combine(day(d), dt.time()))
            for k, (d, status, body) in enumerate(asked)]
    found = sorted(tuple(r)[2:] for r in feed_outages(spark.createDataFrame(rows, API_RESPONSES)).collect())
    assert found == [(day(2), day(5), 3, 4, 1, day(6)), (day(7), day(7), 1, 1, 1, None)]


def test_profiles_take_each_attribute_from_its_newest_record(spark):
    rows = [(artist("Nova", 10, 20, ["", None, "pop", "rock"], image_url="old"), 1, 0),
            (artist("NOVA ", 0, 0, [""], image_url=""), 2, 0),
            (artist("nova", 7, 8, source=None), 2, 1), (artist("", 1), 1, 2), (artist("Bare", 0, None), 1, 3)]
    found = {r.artist_name_key: tuple(r)[1:] for r in merged_artist_profiles(raw_rows(spark, rows)).collect()}
    assert found == {"nova": ("NOVA ", "pop, rock", "pop", "old", 10, 20, 7, 8, 2),
                     "bare": ("Bare", None, "Unknown", None, None, None, None, None, 1)}


def changes(one, two):
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def test_misspelt_names_are_all_near_pairs(spark):
    rng = random.Random(6)
    names = {"abc", "abd", "é中文😀", "é中文x", "tab\tname", "tab name"}
    for length in (4, 5, 7, 8, 9, 12, 23, 24, 25, 26, 27, 40, 90):
        for _ in range(3):
            base = [rng.choice("abcd ") for _ in range(length - 2)]
            for _ in range(5):
                name = ["x", *base, "y"]
                for _ in range(rng.randrange(4)):
                    at = rng.randrange(len(name))
                    name[at: at + rng.randrange(2)] = rng.choices("abz", k=rng.randrange(2))
                names.add("".join(name).strip())
    days = {name: rng.randrange(1, 4) for name in sorted(names)}
    rows = [(artist(name.upper() if name.isascii() else name, 1), d + 1, k)
            for k, (name, n) in enumerate(days.items()) for d in range(n)]
    found = [tuple(r) for r in misspelt_artist_names(
        raw_rows(spark, rows + [(artist("", 1), 1, 0)]), raw_rows(spark, [(track("t", artist=None), 1, 0)])).collect()]
    expected = set()
    for one in days:
        for two in days:
            shorter = min(len(one), len(two))
            if (-days[one], one) < (-days[two], two) and abs(len(one) - len(two)) < 3:
                distance = changes(one, two)
                if distance <= 2 and 4 * distance <= shorter:
                    expected.add((two, one, distance, days[two], days[one]))
    assert len(found) == len(expected) and set(found) == expected and len(expected) > 60


def test_collaboration_ranks_solve_their_equation(spark):
    rng = random.Random(9)
    teams = [rng.sample("abcdefgh", k=rng.choice([1, 2, 3])) for _ in range(14)] + [["x", "y"], ["y", "x", "x", None, ""]]
    rows = [(track(f"t{k}", all_artist_ids=team), 1, k) for k, team in enumerate(teams)]
    rows += [(track("t0", all_artist_ids=teams[0]), 2, 0), (track("d", all_artist_ids=["a", "q"], source="deezer"), 1, 99)]
    found = {r.artist_id: r for r in collaboration_rank(raw_rows(spark, rows)).collect()}
    people = sorted({i for team in teams for i in team if i and len({j for j in team if j}) > 1})
    weight = np.zeros((len(people), len(people)))
    for team in teams:
        own = {i for i in team if i}
        for i in own:
            for j in own - {i}:
                weight[people.index(i), people.index(j)] += 1
    solution = np.linalg.solve(np.eye(len(people)) - 0.85 * weight / weight.sum(0), np.full(len(people), 0.15 / len(people)))
    assert sorted(found) == people
    for k, person in enumerate(people):
        assert abs(found[person].rank / solution[k] - 1) < 1e-4
        assert found[person].collaborators == (weight[k] > 0).sum()
        assert found[person].shared_tracks == sum(person in t and len({i for i in t if i}) > 1 for t in teams)
    assert collaboration_rank(raw_rows(spark, [])).count() == 0


def test_name_marks_are_never_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    try:
        found = misspelt_artist_names(raw_rows(spark, [(artist("aurora line", 1), 1, 0), (artist("aurora lime", 1), 1, 1)]),
                                      raw_rows(spark, [(track("t", artist=None), 1, 0)]))
        plan = found._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Join [mark" in plan and "BroadcastHashJoin [mark" not in plan
    assert found.count() == 1
