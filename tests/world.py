"""Generate a small random test dataset. All values, including the malformed ones, are synthetic."""

import json
import random
from datetime import datetime

from tests.support import to_geojson, ring

METRO = "Metropolitan Statistical Area"
CELL_SIZE_DEGREES = 1 / 128
COUNTY_ORIGINS = {
    "01073": (-87.0, 33.5),
    "01117": (-87.0 + 4 * CELL_SIZE_DEGREES, 33.5),
    "13121": (-84.5, 33.75),
    "48001": (-95.5, 31.75),
}
NAICS_CODES = [
    "722511",
    "445110",
    "621111",
    "611110",
    "713940",
    "449110",
    "812112",
    "522110",
    "722513.0",
]
EDGE_CASE_NAICS_CODES = [None, "", "NA", "72", " 722511", "nan"]
EDGE_CASE_IDS = [
    None,
    "",
    "NULL",
    "CA:35200001",
    "unknown",
    "1234567890123",
    " 107300001",
    "107300001.00",
    "107300001\n",
]
EDGE_CASE_MAP_KEYS = [
    "",
    "NA",
    "CA:35200001",
    "123CA",
    "ca:1",
    "a,b",
    " 7",
    "null",
    "7",
    "990000000001",
    "010730000009",
    "é",
]
EDGE_CASE_MAPS = [
    *(
        None,
        "",
        "None",
        "{}",
        " { } ",
        "[]",
        "withheld",
        '{"1":4',
        '{"1":4,}',
        '{"1":4.0}',
        '{"1":"5"}',
        '{"1":null}',
    ),
    *(
        '{"1":0}',
        '{"1":-4}',
        '{"1":2147483648}',
        '{"1":4} x',
        '{"1":4}{"2":4}',
        '{"1":04}',
        '{"1":{"2":4}}',
    ),
]
PLACE_NAMES = [
    *(
        "Zelo Grill",
        "ZELO GRILL ",
        "Zelo Gril",
        "Zélo\nGrills",
        'Bra "B", Market\\',
        "Bra B Market",
    ),
    *("ab", "x", " ", "NA", None),
]
PATTERN_FILES = [
    *[
        (
            f"Foot-{shard}-{year}-{month:02d}-01.csv.gz",
            datetime(year, month + 1, 7, shard),
        )
        for year in (2019, 2024)
        for month in (1, 2, 3, 5, 6)
        for shard in (0, 1)
    ],
    ("Foot-40-2024-03-01.csv.gz", datetime(2024, 6, 15)),
    ("Foot 50% [late]+2019-01-01.csv.gz", datetime(2019, 3, 1)),
    ("Foot-0-2021-04-01.csv.gz", datetime(2021, 5, 31, 23, 59, 59)),
    ("Foot-60-2019-13-01.csv.gz", datetime(2019, 4, 10)),
    ("Foot-60-undated.csv.gz", datetime(2024, 7, 10)),
    ("foot-60-2024-02-01.csv.gz", datetime(2024, 7, 12)),
    ("Other-60-2019-01-01.csv.gz", datetime(2019, 2, 12)),
]
PLACE_FILES = [
    ("Places-0-2023-12-01.csv.gz", datetime(2023, 12, 5)),
    ("Places-0-2024-01-01.csv.gz", datetime(2024, 1, 5)),
    ("Places-1-2024-01-01.csv.gz", datetime(2024, 1, 5)),
    ("Places-0-2024-04-01.csv", datetime(2024, 4, 4)),
    ("Places-0-2024-03-01.csv.gz", datetime(2024, 4, 21)),
    ("Places-undated.csv", datetime(2024, 8, 1)),
]


def generate_edge_case_tables(seed=7):
    """Return synthetic rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    cell_corners = {
        f"{county}{column:06d}{row + 1}": (
            west + column * CELL_SIZE_DEGREES,
            south + row * CELL_SIZE_DEGREES,
        )
        for county, (west, south) in COUNTY_ORIGINS.items()
        for column in range(4)
        for row in range(4)
    }
    return {
        "patterns": _generate_patterns(rng, list(cell_corners)),
        "places": _generate_places(rng, list(cell_corners.values())),
        "block_groups": _generate_block_groups(cell_corners),
        "crosswalk": [
            (1, "13820", 1, 73, METRO),
            (2, "12060", 1, 117, METRO),
            (3, "13820", 1, 117, METRO),
            (4, "13820", 1, 117, METRO),
            (5, "12060", 13, 121, METRO),
            (6, "12060", None, 5, METRO),
            (7, "99990", 13, 121, METRO),
            (8, "37300", 48, 1, "Micropolitan Statistical Area"),
            (9, "46520", 15, 3, METRO),
            (10, None, 48, 1, METRO),
            (11, "10180", 48, 1, METRO.upper()),
            (12, "10420", 48, 1000, METRO),
        ],
        "msa_pop": [
            ("13820", 500),
            ("13820", 500),
            ("12060", None),
            ("99990", 7),
            ("46520", 9),
            (None, 3),
            ("10420", 1000),
        ],
        "msa_pop_later": [("13820", 900), ("12060", 900), ("37300", 5)],
        "msa_boundaries": [
            ("13820",),
            ("12060",),
            ("37300",),
            ("46520",),
            ("10180",),
            ("10420",),
        ],
    }


def _generate_block_groups(cell_corners):
    rows = [
        (
            geoid,
            x + CELL_SIZE_DEGREES / 3,
            y + CELL_SIZE_DEGREES / 2,
            to_geojson([ring(x, y, x + CELL_SIZE_DEGREES, y + CELL_SIZE_DEGREES)]),
        )
        for geoid, (x, y) in cell_corners.items()
    ]
    geoid, (x, y) = next(iter(cell_corners.items()))
    enclave = ring(
        x + CELL_SIZE_DEGREES / 2,
        y + CELL_SIZE_DEGREES / 2,
        x + CELL_SIZE_DEGREES * 3 / 4,
        y + CELL_SIZE_DEGREES * 3 / 4,
    )
    rows[0] = (
        geoid,
        x + CELL_SIZE_DEGREES / 4,
        y + CELL_SIZE_DEGREES / 4,
        to_geojson(
            [ring(x, y, x + CELL_SIZE_DEGREES, y + CELL_SIZE_DEGREES)[::-1], enclave]
        ),
    )
    rows[5], rows[22] = (*rows[5][:3], None), (*rows[22][:3], rows[22][3][:50])
    return [
        *rows,
        (
            "010730000991",
            x + CELL_SIZE_DEGREES * 5 / 8,
            y + CELL_SIZE_DEGREES * 5 / 8,
            to_geojson([enclave]),
        ),
        (
            "020160000011",
            179.999,
            52.1,
            to_geojson([ring(179.5, 52, 180, 52.5)], [ring(-180, 52, -179.75, 52.5)]),
        ),
        ("020160000012", 170.0, 52.1, '{"type":"MultiPolygon","coordinates":[]}'),
    ]


def _generate_patterns(rng, geoids):
    def randomize_geoid_format(geoid):
        return rng.choice([geoid] * 6 + [geoid.lstrip("0"), f"{geoid}.0"])

    def generate_visitor_map(nearby_geoids):
        if rng.random() < 0.15:
            return rng.choice(EDGE_CASE_MAPS)
        candidate_keys = [
            randomize_geoid_format(geoid)
            for geoid in nearby_geoids * 4 + rng.sample(geoids, 6)
        ] + rng.sample(EDGE_CASE_MAP_KEYS, 4)
        colon, comma = rng.choice([(":", ",")] * 5 + [(": ", ", "), (" :\t", ",\n")])
        entries = [
            f"{json.dumps(key)}{colon}{max(4, rng.randint(1, 20))}"
            for key in rng.choices(candidate_keys, k=rng.randint(1, 8))
        ]
        return ("{" + comma.join(entries) + "}").replace(
            '"', rng.choice(['"'] * 9 + ["'"])
        )

    rows = []
    for source_file, landed_at in PATTERN_FILES:
        for row_seq in rng.sample(range(-5, 10**15, 10**13), 45):
            place_id = rng.randrange(60)
            destination_index = place_id * 3 % len(geoids) if rng.random() < 0.7 else 1
            nearby_geoids = geoids[
                max(0, destination_index - 4) : destination_index + 5
            ]
            naics_code = (
                NAICS_CODES[place_id % len(NAICS_CODES)]
                if rng.random() < 0.9
                else rng.choice(EDGE_CASE_NAICS_CODES + NAICS_CODES)
            )
            poi_cbg = (
                randomize_geoid_format(geoids[destination_index])
                if rng.random() < 0.9
                else rng.choice([*EDGE_CASE_IDS, "990000000002"])
            )
            raw_visitor_count = rng.choice(
                [None, 0, 5, 30, 90, 90, 100, 110, 270, 1000]
            )
            fields = (
                place_id,
                naics_code,
                poi_cbg,
                raw_visitor_count,
                generate_visitor_map(nearby_geoids),
                generate_visitor_map(nearby_geoids),
            )
            rows.append(
                (
                    *(rows[-1][:6] if rows and rng.random() < 0.08 else fields),
                    source_file,
                    row_seq,
                    landed_at,
                )
            )
    rng.shuffle(rows)
    return rows


def _generate_places(rng, corners):
    edge_case_points = [
        (None, 33.5),
        (float("nan"), float("nan")),
        (0.0, 0.0),
        (33.5, -97.0),
        (-179.9995, 52.1),
        (180.0, 52.1003),
    ]

    def generate_point():
        x, y = rng.choice(corners[:3] * 20 + corners)
        if rng.random() < 0.1:
            return rng.choice(
                [
                    *edge_case_points,
                    (x, y),
                    (x + CELL_SIZE_DEGREES / 2, y + CELL_SIZE_DEGREES * 9 / 16),
                ]
            )
        return (
            x + rng.random() * CELL_SIZE_DEGREES,
            y + rng.random() * CELL_SIZE_DEGREES,
        )

    rows, attributes_by_place = [], {}
    for source_file, landed_at in PLACE_FILES:
        for row_seq in range(90):
            place_id = rng.randrange(10, 330)
            if place_id not in attributes_by_place or rng.random() < 0.4:
                naics_code = rng.choice(
                    NAICS_CODES if rng.random() < 0.9 else EDGE_CASE_NAICS_CODES
                )
                attributes_by_place[place_id] = (
                    rng.choice(PLACE_NAMES),
                    naics_code,
                    *generate_point(),
                )
            rows.append(
                (
                    place_id,
                    *attributes_by_place[place_id],
                    source_file,
                    row_seq,
                    landed_at,
                )
            )
    rng.shuffle(rows)
    return rows
