"""A small synthetic ride-service dataset covering edge cases and data quality problems.

The keys are skewed: one driver and one rider each have a third of the rides, and one ride has hundreds of
duplicates and reviews.
"""

import math
import random
from datetime import date, datetime, timedelta

from tests.support import Tables

HEADER = "ride_id,rated_at,star_rating,tip,verified,area_code,remark"

# Names that collide case-insensitively, match a column name or the string "null", or need quoting.
MAKES = [
    "Alba",
    "alba",
    "A.B. C",
    "Sévane",
    "null",
    "",
    "star_rating",
    "o`k",
    "𝒵",
    "ﬁat",
    None,
]
COLORS = ["red", "Red", "red ", "crème", "", None]
BIRTH_DATES = [
    date(1990, 5, 1),
    date(1990, 5, 2),
    date(2000, 2, 29),
    date(1901, 1, 1),
    date(2030, 4, 30),
    None,
]
SEXES = ["female", "male", "Female", "male ", "", None]
STOP_WORDS = ["the", "was", "a", "t", "don", "and"]

REVIEWS = [
    "The car was clean, clean!",
    "The driver was RUDE and late",
    "Don't STOP, café a_b 42!",
    "clean\ncar\tfriendly driver",
    "the the the",
    "车里很安静 🚕",
    "null",
    "",
    "   ",
    None,
    "so " * 3000 + "lastword",
    "x" * 3000,
]

# A mix of valid and deliberately malformed CSV records.
UPLOAD_RECORDS = [
    "1,2024-01-31 23:59:59,5,2.5,true,314,fine",
    '2,2024-02-29 00:00:00,4,3,FALSE,n/a,"late, but polite"',
    r'3,2024-03-10 02:30:00,1,0,True,007,"said \"never again\", twice"',
    '"4","2024-01-01 10:00:00","3",".5","false",""," padded "',
    ",,,,,,",
    "",
    "   ",
    "\t",
    "5,2024-01-01 10:00:00,3",
    "6,2024-01-01 10:00:00,3,1,true,1,rude, then sorry",
    "7,2024-01-01 10:00:00,3,1,true,1,,",
    " 8,2024-01-01 10:00:00 ,3 , 1, true, 1, spaces ",
    "9223372036854775808,2023-02-29 10:00:00,2147483648,NaN,yes,x,out of range",
    "-9223372036854775808,2024-1-1 1:00:00,-2147483648,-7.,1,x,#hash",
    "9.0,2024-01-01T10:00:00,4.0,1d,t,x,back\\slash",
    "+10,2024-01-01,+4,Infinity,tRuE,x,reçu",
    "11,2024-01-01 25:00:00,٣,1e999,false,x," + "long " * 20_000,
    '12,2024-01-01 10:00:00,2,1,true,x,"' + r"\"," * 20_000 + '"',
    "13" + "," * 30_000,
    "1,2024-01-31 23:59:59,5,2.5,true,314,fine",
]


def _generate_accounts(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    drivers = [
        (
            driver_id,
            rng.choice(
                [
                    *BIRTH_DATES,
                    *[date(1950 + rng.randrange(50), 1 + driver_id % 12, 9)] * 6,
                ]
            ),
            rng.choice([None, 0, -2500, *[rng.randrange(20_000, 120_000)] * 12]),
            rng.choice(MAKES),
            rng.choice([None, *range(2005, 2024)]),
            rng.choice(COLORS + COLORS[:-1]),
        )
        for driver_id in range(-1, 70)
    ]
    riders = [
        (rider_id, rng.choice([True, True, False, None]), rng.choice(SEXES))
        for rider_id in range(1, 50)
    ]
    drivers[1] = (0, date(1980, 1, 1), 50_000, "Alba", 2015, "red")
    return drivers, [(0, True, "female"), *riders]


def _generate_ride(rng: random.Random, ride_id: int) -> tuple:
    # January has no rides, and timestamps fall on both sides of every time-of-day bucket boundary.
    base_date = rng.choice(
        [date(2023, 12, 1), date(2024, 2, 1), date(2024, 3, 2), date(2024, 4, 1)]
    )
    time_offset = timedelta(
        hours=rng.choice([0, 6, 13, 19]), seconds=rng.choice([0, -1, 9000])
    )
    timestamp = (
        datetime.combine(base_date, datetime.min.time())
        + timedelta(days=rng.randrange(1, 30))
        + time_offset
    )
    return (
        ride_id,
        rng.choice([0] * 6 + [None, 999] + [rng.randrange(-1, 60)] * 10),
        rng.choice([0] * 6 + [None, 999] + [rng.randrange(45)] * 10),
        rng.choice([None, datetime(2024, 4, 1), *[timestamp] * 20]),
        rng.choice([None, 0, -1, *[rng.randrange(30_000)] * 9]),
        rng.choice([None, True, *[False] * 10]),
        rng.choice([None, 0, 7, 1, 2, 3, 3, 4, 4, 4, 5, 5, 5, 5, 5]),
    )


def _generate_wide_row(
    rng: random.Random, ride: tuple, drivers_by_id: dict[int, tuple], review: str | None
) -> tuple:
    ride_id, driver_id, _, timestamp, _, cancelled, rating = ride
    _, birth_date, income, make, year, color = drivers_by_id.get(driver_id, [None] * 6)
    stale_rating = rng.choice([None, *[rating] * 15])
    stale_review = rng.choice([None, "an older text", *[review] * 6])
    return (
        ride_id,
        driver_id,
        timestamp,
        cancelled,
        stale_rating,
        stale_review,
        birth_date,
        income,
        year,
        color,
        make,
    )


def _generate_score(rng: random.Random, ride_id: int, model: str) -> tuple:
    p_low = {"v1": round(rng.random(), 1), "V1": rng.gauss(0, 1e6)}.get(
        model, rng.random()
    )
    edge_case_probs = [
        None,
        [],
        [None, 0.5],
        [math.nan],
        [math.inf],
        [-math.inf],
        [0.0],
        [-0.0],
        [1.0],
        [0.3],
        [0.7],
    ]
    rating = {"only_high": 5, "only_low": 2, "unrated": None}.get(
        model, rng.choice([None, 0, 3, 4, 5, 5, 7])
    )
    return (
        ride_id,
        model,
        datetime(2024, 1, 25) + timedelta(hours=rng.randrange(300)),
        rating,
        rng.choice([None, math.nan, math.inf, -math.inf, *[rng.uniform(0, 7)] * 20]),
        rng.choice([*edge_case_probs, *[[p_low, 1 - p_low]] * 40]),
        0 if model == "only_low" else rng.choice([None, 2, 0, 0, 1, 1, 1]),
    )


def _add_duplicates(
    rng: random.Random, rows: list[tuple], heavy: int = 0
) -> list[tuple]:
    rows_with_duplicates = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * heavy
    rng.shuffle(rows_with_duplicates)
    return rows_with_duplicates


def generate_edge_case_tables(seed: int = 7, n_rides: int = 900) -> Tables:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    drivers, riders = _generate_accounts(rng)
    ride_ids = [-5, 2**62, *range(2, n_rides)]
    rides = [
        (1, 3, 0, datetime(2024, 2, 4, 12, 59), 500, False, 5),
        *[_generate_ride(rng, ride_id) for ride_id in ride_ids],
    ]

    reviewed_ride_ids = [1] * (n_rides // 6) + [
        rng.randrange(n_rides + 50) for _ in range(n_rides // 3)
    ]
    reviews = [(ride_id, rng.choice(REVIEWS)) for ride_id in reviewed_ride_ids]
    drivers_by_id = {driver[0]: driver for driver in drivers}
    review_by_ride_id = dict(reviews)
    extracted_rides = [
        rides[0],
        *rng.sample(rides[1:], n_rides * 9 // 10),
        _generate_ride(rng, n_rides + 100),
    ]
    wide_rows = [
        _generate_wide_row(rng, ride, drivers_by_id, review_by_ride_id.get(ride[0]))
        for ride in extracted_rides
    ]

    step_by_model = {
        "v1": 2,
        "V1": 3,
        "v2": 1,
        "only_high": 40,
        "only_low": 50,
        "unrated": 90,
    }
    scores = [
        _generate_score(rng, ride_id, model)
        for model, step in step_by_model.items()
        for ride_id in range(1, n_rides + 20, step)
    ]

    lines = [("b.csv", 1, "other,header"), ("a.csv", 1, HEADER)]
    lines += [
        ("a.csv", line_number, text)
        for line_number, text in enumerate(UPLOAD_RECORDS, start=2)
    ]
    return {
        "rides": _add_duplicates(rng, rides, heavy=n_rides // 2),
        "drivers": drivers,
        "riders": riders,
        "ride_reviews": _add_duplicates(rng, reviews),
        "joined_all": _add_duplicates(rng, wide_rows, heavy=n_rides // 2),
        "ride_scores": _add_duplicates(rng, scores, heavy=n_rides),
        "upload_lines": [(100 - i, *line) for i, line in enumerate(lines)],
        "stop_words": [(word,) for word in STOP_WORDS],
    }
