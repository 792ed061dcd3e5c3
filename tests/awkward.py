"""Small input tables that cover every kind of data quality issue and edge case.

All data is synthetic, including the deliberately malformed text.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from functools import cache

from tests.builders import body, entry, log_line, month

N_PLANTS = 36
MONTHS = range(-3, 56)
FETCHED_AT = datetime(2018, 12, 1)
HUB, SWAPPED = 500, 20
DEAD = 3
NO_NOTICE_NULL = 4
LATE_START = 5
SHORT = 6
REVERSED = 7
SILENT = 8
ONE_MONTH = 9


def code(plant_id):
    return 1000 + plant_id


def _generate_burn(rng):
    base_volume = rng.choice([300, 4_000, 90_000])
    peak_month = rng.randrange(12)
    seasonality = {
        n: 1.3 + math.cos((n - peak_month) * math.pi / 6) * 0.6 for n in MONTHS
    }
    return {
        n: round(base_volume * seasonality[n] * rng.lognormvariate(0, 0.5))
        for n in MONTHS
    }


def _generate_locations():
    names = [
        None,
        "",
        "  padded ",
        'say "hi", twice',
        "two\nlines",
        "cr\r\nlf",
        "Zürich\\",
        "#1",
    ]
    regions = [("North", "Ash"), ("North", "Ash"), ("South", "Ash"), ("North", "Elm")]
    dirty_regions = {
        13: (None, "Ash"),
        14: ("North", None),
        15: ("North", "ASH "),
        16: (None, None),
    }
    return [
        (
            n,
            None if n == 12 else n % 6,
            names[n % 11] if n % 11 < len(names) else f"Meter {n}",
            None if n % 7 == 0 else n % 3 + 1,
            *reversed(dirty_regions.get(n % 100, regions[n % 4])),
        )
        for n in [*range(N_PLANTS), *range(100, 100 + N_PLANTS), HUB]
    ]


def _generate_mapping():
    """Generate the location-to-plant mapping, with deliberate errors.

    In the ground truth, meter n supplies plant n, and meter 100 + n also supplies every third plant.
    """
    swapped = {SWAPPED: [24, 124], 24: [SWAPPED]}
    overrides = swapped | {
        21: [21],
        22: [122, 101],
        25: [25, HUB],
        26: [114, 110],
        28: [132],
    }
    links = [
        (location, plant)
        for plant in range(N_PLANTS)
        for location in overrides.get(
            plant, [plant, 100 + plant] if plant % 3 == 0 else [plant]
        )
    ]
    chained_links = [
        (30, 31),
        (31, 32),
        (32, 33),
        (1, 2),
        (LATE_START, 12),
        (NO_NOTICE_NULL, 12),
    ]
    return (
        links
        + chained_links
        + [(0, 0), (999, 1), (999, 19), (2, 777), (11, 90), (11, 91), (104, 92)]
    )


def _generate_flows(rng, burns):
    rows = []

    def add_flow(role_id, day, scheduled, no_notice=0):
        delay_days = rng.choice([-1, 0, 0, 0, 1, 2, 3, 400])
        posted_at = datetime.combine(
            day + timedelta(delay_days), time(rng.choice([0, 2, 23]), 30)
        )
        rows.append((role_id, day, scheduled, no_notice, posted_at))

    active_months = {
        LATE_START: range(20, 56),
        SHORT: range(50, 56),
        SILENT: [],
        ONE_MONTH: [7],
    }
    for location, burn in burns.items():
        for n in active_months.get(location, MONTHS):
            if location % 10 == 2 and n % 9 == 4:
                continue
            half_volume = 0 if location == DEAD else burn[n] // 2
            no_notice = (
                None
                if location == NO_NOTICE_NULL
                else (half_volume // 3 if location % 5 == 0 else 0)
            )
            add_flow(location * 10, month(n), half_volume, no_notice)
            typo_factor = 10 if rng.random() < 0.01 and location != SWAPPED else 1
            add_flow(
                location * 10,
                month(n + 1) - timedelta(1),
                half_volume * typo_factor,
                no_notice,
            )
    for n in range(150):
        day = date(2015, 12, 1) + timedelta(n)
        if not (60 <= n < 67 or 80 <= n < 86):
            volume = (
                0
                if n < 14
                else 70 if n < 27 else 90 if n < 44 else rng.randrange(80, 99)
            )
            for _ in range(3):
                add_flow(HUB * 10, day, volume * (6 if n in (50, 100, 101) else 1))
    for role_id in (1, 2, 3, 4, 5, 6, 7, None, 123456):
        add_flow(role_id, date(2016, 2, 29), 17)
        add_flow(role_id, date(2016, 3, 8), None, 5)
    rows += [(10, None, 5, 0, FETCHED_AT), (None, None, None, None, FETCHED_AT)] * 2
    rows += [
        (10, date(2014, 3, 9), -40, -1, datetime(year, 1, 1))
        for year in (2015, 2018, 2019)
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _generate_responses(rng, burns):
    inland = [(30.5, -90.25), (30.6, -90.2)]
    date_line = [(0.0, 179.99), (0.01, -179.99)]
    coordinates = [*inland, *date_line, (89.99, 5), (89.99, -170)]
    names = [
        "ZÜRICH 2",
        "Lines two-lines",
        "Meter",
        None,
        7,
        {"padded": 1},
        "Zurich",
        "hi cr",
    ]
    bodies = {}
    for plant in [*range(N_PLANTS), 60]:
        secondary = burns[100 + plant] if plant % 3 == 0 and plant < N_PLANTS else {}
        primary = burns[plant % N_PLANTS]
        values = {
            n: v + secondary.get(n, 0) + rng.randrange(40) / 4
            for n, v in primary.items()
        }
        values = {
            10: dict.fromkeys(values, 0.1),
            13: values | {17: None},
            14: values | {-2: "W", 3: "12.5"},
            15: {n + 2: value for n, value in values.items()},
            16: {n: value for n, value in values.items() if n < 0},
            17: {},
            34: {
                n: value if n < 25 else burns[2][n] * 50 for n, value in values.items()
            },
        }.get(plant, values)
        lat, lon = (91, 0) if plant == 22 else coordinates[plant % len(coordinates)]
        bodies[plant] = body(
            values, lat=lat, lon=str(lon), name=names[plant % len(names)]
        )
    bodies[1] = "\N{ZERO WIDTH NO-BREAK SPACE}" + bodies[1].replace(", ", ",\r\n")
    bodies[2] = bodies[2][:-2] + ', 5, {"data": [1]}]}'
    bodies[18] = bodies[18][:-1]
    del bodies[19]
    malformed_bodies = [
        None,
        "",
        "<html>",
        "[]",
        '{"series": []}',
        '{"series": [7]}',
        body({0: 1}) + "x",
        body({0: 1}, lat=None),
        body({0: 1}, data=[["201401", 1, 2]]),
        body({0: 1}, data=[["201413", 1]]),
        body({0: 1}, data=[["201401", 1], ["20140115", 2]]),
        json.dumps([{"series": [entry({0: 1})]}]),
    ]
    bodies |= dict(enumerate(malformed_bodies, 70))
    primary = [
        (code(p), FETCHED_AT, text, "timeout" if p == 23 else None)
        for p, text in bodies.items()
    ]
    refetched_at = datetime(2019, 2, 1)
    refetched_values = {n: burns[19][n] for n in range(40)}
    refetches = [
        (5, code(13), refetched_at, body({17: 9, 60: 1}), None),
        (6, code(13), refetched_at, body({17: burns[13][17]}), None),
        (6, code(13), refetched_at, body({17: burns[13][17]}), None),
        (9, code(0), datetime(2018, 1, 1), body({0: 1, -9: 2}), None),
        (1, code(0), FETCHED_AT, body({1: None}), None),
        (2, code(19), refetched_at, body(refetched_values), None),
        (3, code(18), refetched_at, body({}), None),
        (4, code(23), refetched_at, body(refetched_values), "HTTP 500"),
        (7, code(1), refetched_at, "{", None),
    ]
    return primary, refetches


def _generate_ledger():
    lines = [
        ("confirmed", log_line("100;0", code(0), "0.9000")),
        ("confirmed", log_line("100;0", code(0), "0.9000")),
        ("issue", log_line(0, code(0), "0.1000", "2018-01-01")),
        ("issue", log_line("3;n/a;3", code(3), "0.5000")),
        ("issue", log_line("n/a;2", code(2), "7.5e-05", "2019-02-30")),
        ("confirmed", log_line("", code(1), "+.75", "")),
        ("undefined", log_line(19, code(19), "undefined")),
        ("undefined", log_line(4, code(4), "nan") + " | note : é, more"),
        ("issue", log_line('5; "6", 7', code(5), "")),
        (
            "issue",
            f" LOC:005|Plant :\t{code(6)}  | R² : 0.2:9\t| day : 2019-03-03 10:00 ",
        ),
        ("issue", log_line(1, 555, "-1E-3")),
        ("issue", log_line(2, 556, "0.3")),
        ("issue", log_line(6, 557, "0.3")),
        ("issue", log_line(11, 558, "0.3")),
        ("confirmed", f"loc_id : 7 | plant_code : {code(7)}"),
        ("confirmed", log_line(11, f"{code(11)}.0", "0.8")),
        ("confirmed", log_line(11, "1" * 19, "0.8")),
        ("confirmed", log_line(11, "١٢", "0.8")),
        ("undefined", ""),
        ("undefined", "   "),
        ("issue", "|||"),
    ]
    return [(10 * n, log_name, line) for n, (log_name, line) in enumerate(lines)]


def _generate_snapshot_lines(burns):
    header = "month,location_id,plant_code,measured"
    plants = (0, 10, 13, 19)
    lines = [
        f"{month(n)},{p},{code(p)},{burns[p][n] / 10}"
        for p in plants
        for n in range(20)
    ]
    lines += [header, "", "  ", f" {header}", lines[3]]
    lines += ["2014-01-15,7,1000,5", "2014-02-30,1,1001,5"]
    lines += [
        "2014-01-01 00:00:00, 1 ,1001,1.5e3",
        "2014-01-01,2,1002,NaN",
        "2014-02-01,2,1002,",
    ]
    lines += ["2014-01-01,,1001,5", "2014-01-01,1,1001,nan", "2014-01-01,1,1001,1,2"]
    lines += [
        "2014-01-01,1",
        "2014-03-02,3,1003,4",
        "2014-1-1,3,1003,4",
        "2014-01-01,3,42,4",
    ]
    return list(enumerate(lines))


@cache
def tables():
    rng = random.Random(11)
    burns = {
        n: _generate_burn(rng) for n in [*range(N_PLANTS), *range(100, 100 + N_PLANTS)]
    }
    payloads, refetches = _generate_responses(rng, burns)
    location_roles = [(n * 10, n, 2 if n == REVERSED else 1) for n in [*burns, HUB]]
    location_roles += [
        (1, 0, 1),
        (2, 0, 2),
        (3, 1, 5),
        (4, 1, 6),
        (5, 1, None),
        (6, 888, 1),
        (7, None, 9),
    ]
    review_checks = [
        (n, code(n), f"{n};{100 + n}", "analyst_1", date(2019, 5 + n % 4, 1), n < 20)
        for n in range(8, 30)
    ]
    return {
        "flows": _generate_flows(rng, burns),
        "location_roles": location_roles,
        "flow_roles": [
            (1, "delivery", -1),
            (2, "receipt", 1),
            (5, "through", 0),
            (6, None, None),
        ],
        "locations": _generate_locations(),
        "location_plants": _generate_mapping(),
        "plants": [(n, code(n)) for n in range(N_PLANTS)]
        + [(90, None), (91, code(11)), (92, code(1)), (93, 2000), (94, None)],
        "pipe_attributes": [
            (0, "owner", "analyst_3"),
            (0, "other", "analyst_1"),
            (0, "owner", "analyst_1"),
            (1, None, "analyst_0"),
            (2, "owner", "analyst_4"),
            (3, "owner", "analyst_2"),
            (4, "owner", "analyst_2"),
            (4, "owner", "Analyst_0"),
            (5, "owner", "analyst_2"),
            (5, "owner", "analyst_0 "),
            (5, "owner", None),
            (6, "owner", "analyst_5"),
        ],
        "series_payloads": payloads,
        "series_refetches": refetches,
        "ledger_lines": _generate_ledger(),
        "snapshot_lines": _generate_snapshot_lines(burns),
        "review_checks": review_checks
        + [
            (50, code(0), "0100;7", None, date(2019, 3, 1), False),
            (51, code(0), "0;x", "analyst_1", date(2019, 8, 1), True),
            (52, code(0), "0", "analyst_1", date(2019, 9, 1), None),
            (53, code(1), None, "analyst_2", date(2019, 4, 1), True),
            (54, 4242, "1", "analyst_2", date(2019, 4, 1), False),
        ],
    }
