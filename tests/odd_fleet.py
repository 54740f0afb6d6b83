"""A small synthetic fleet dataset of edge-case values for tests.

Timestamps cluster around midnight, month ends and a daylight saving transition. Site names include
values that are problematic in paths and CSV. The register lines are deliberately malformed.
"""

import random
from datetime import date, datetime, timedelta

NAN = float("nan")
BIG_ID = 2**62 + 1

SITES = ["AVO", "Avo", " AVO ", "NA", "", "null", "Žé/ü+%20*", '_a,"b"\n\\c']
FARM_IDS = [1, 2, 0, -3]
TURBINE_IDS = [1, 2, 10, 999, 0, -7, BIG_ID]
DAYS = [
    date(2018, 12, 31),
    date(2019, 1, 1),
    date(2019, 3, 10),
    date(2020, 1, 1),
    date(2020, 2, 29),
    date(2020, 3, 1),
    date(2021, 1, 1),
    date(2021, 3, 14),
]
MINUTES = [0, 10, 20, 30, 40, 70, 110, 120, 130, 150, 180, 1400, 1410, 1420, 1430]


class _RandomDataGenerator(random.Random):
    def among(self, values, gaps=0.05):
        return None if self.random() < gaps else self.choice(values)

    def measure(self, low, high, special=()):
        if self.random() < 0.25:
            return self.choice([None, NAN, 0.0, 999.0, *special, *special])
        return round(self.uniform(low, high), 2)

    def time(self, gaps=0.03):
        jitter = self.choice(
            [timedelta(0)] * 6
            + [timedelta(microseconds=1), timedelta(minutes=4, seconds=59)]
        )
        midnight = datetime.combine(self.choice(DAYS), datetime.min.time())
        return self.among(
            [midnight + timedelta(minutes=self.choice(MINUTES)) + jitter], gaps
        )

    def place(self):
        """Return a random turbine ID with a site and farm ID that usually match it."""
        index = self.randrange(len(TURBINE_IDS))
        use_matching_site = self.random() < 0.85
        return {
            "wtg_id": self.among([TURBINE_IDS[index]], 0.03),
            "site": SITES[index % 5] if use_matching_site else self.choice(SITES),
            "wpp_id": (
                FARM_IDS[index % 3]
                if self.random() < 0.9
                else self.among(FARM_IDS, 0.3)
            ),
        }

    def with_copies(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 10)
        )
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    return {
        "telemetry": rng.with_copies(
            [_generate_reading(rng, row_id) for row_id in range(1500)]
        ),
        "minute_samples": rng.with_copies(
            [_generate_sample(rng, row_id) for row_id in range(400)]
        ),
        "met_readings": rng.with_copies(
            [_generate_mast_reading(rng, row_id) for row_id in range(500)]
        ),
        "inspections": rng.with_copies(
            [_generate_defect(rng, row_id) for row_id in range(500)]
        ),
        "contractor_reports": [
            _generate_contractor_report(rng, row_id) for row_id in range(200)
        ],
        "wear_archive": [_generate_archive_row(rng, row_id) for row_id in range(400)],
        "storm_reports": [_generate_storm_report(rng, row_id) for row_id in range(60)],
        "register_lines": [
            _generate_register_line(rng, row_id) for row_id in range(300)
        ],
        "blade_repairs": [_generate_repair(rng, row_id) for row_id in range(90)],
        "power_prices": [_generate_price(rng, row_id) for row_id in range(70)],
        "turbines": [
            {
                "wtg_id": 1,
                "wpp_id": 1,
                "oem_id": 1,
                "wtg_model_id": 2,
                "cod_date": date(2019, 1, 1),
            },
            {
                "wtg_id": 2,
                "wpp_id": 2,
                "oem_id": None,
                "wtg_model_id": 10,
                "cod_date": None,
            },
            {
                "wtg_id": 10,
                "wpp_id": None,
                "oem_id": 2,
                "wtg_model_id": 777,
                "cod_date": date(2018, 6, 1),
            },
            {
                "wtg_id": 999,
                "wpp_id": 1,
                "oem_id": 2,
                "wtg_model_id": None,
                "cod_date": date(2020, 3, 1),
            },
            {
                "wtg_id": 0,
                "wpp_id": 2,
                "oem_id": 3,
                "wtg_model_id": 40,
                "cod_date": date(2025, 1, 1),
            },
            {
                "wtg_id": BIG_ID,
                "wpp_id": 0,
                "oem_id": BIG_ID,
                "wtg_model_id": 10,
                "cod_date": date(2018, 12, 31),
            },
            {
                "wtg_id": 55,
                "wpp_id": 8,
                "oem_id": 1,
                "wtg_model_id": 41,
                "cod_date": date(2018, 1, 1),
            },
        ],
        "turbine_models": [
            {"wtg_model_id": model, "rotor_diameter_m": diameter}
            for model, diameter in [(2, 80.0), (10, 101.5), (40, NAN), (41, None)]
        ],
        "farms": [
            {"wpp_id": farm, "site": site, "elevation_m": elevation}
            for farm, site, elevation in [
                (1, "AVO", 1572.3),
                (2, "NA", -23.6),
                (0, "AVO", NAN),
                (5, None, None),
            ]
        ],
        "score_map": [
            {
                "map_id": row_id,
                "contractor": contractor,
                "raw_score": score,
                "severity": severity,
            }
            for row_id, (contractor, score, severity) in enumerate(
                [
                    ("aérial", "1", 5),
                    ("aérial", "sévère", 4),
                    ("aérial", "3", 2),
                    ("b", "1", 1),
                    ("b", "3", 4),
                ]
            )
        ],
    }


def _generate_reading(rng: _RandomDataGenerator, row_id: int) -> dict:
    pitch_columns = [
        "blade_angle_ref",
        "blade1_position",
        "blade2_position",
        "blade3_position",
    ]
    return {
        "reading_id": row_id,
        **rng.place(),
        "reading_ts": rng.time(),
        "tem_out": rng.measure(-20, 35, [-273.15, -300.0]),
        "wind_speed": rng.choice([rng.measure(0, 28, [3.0, 25.0]), 12.0]),
        "wind_speed_std": rng.measure(0, 4, [2.4]),
        "rotor_spd": rng.measure(0, 20, [-0.02]),
        "gen_spd": rng.measure(0, 2000),
        "rainfall": rng.measure(0, 5, [999999.0, -1.0]),
        "power_kw": rng.measure(
            1500, 1510, [round(1500 + 1.8 ** rng.randrange(25), 1)]
        ),
        "wind_dir": rng.measure(0, 360, [90.0, 180.0, 360.0]),
        **{name: rng.measure(-3, 90) for name in pitch_columns},
        "tem_gea_oil": rng.measure(30, 80),
        "fault_code": rng.among([0, 0, 0, 0, 7, 7, 2001, -1]),
        "received_ts": datetime.combine(rng.choice(DAYS), datetime.min.time()),
    }


def _generate_sample(rng: _RandomDataGenerator, row_id: int) -> dict:
    sample_ts = datetime(2023, 3, 12, 1, 40) + timedelta(minutes=rng.randrange(100))
    return {
        "sample_id": row_id,
        "wtg_id": rng.among(TURBINE_IDS),
        "sample_ts": rng.among([sample_ts]),
        "tem_out": rng.among([0.1, 0.2, -0.3, NAN]),
        "wind_speed": rng.choice([7.1, 7.1, rng.measure(0, 20)]),
        "rotor_spd": rng.measure(0, 20),
        "gen_spd": rng.among([NAN, 1200.0], 0.6),
        "received_ts": sample_ts,
    }


def _generate_mast_reading(rng: _RandomDataGenerator, row_id: int) -> dict:
    return {
        "met_id": row_id,
        "tower_id": rng.among([501, 502]),
        "wpp_id": rng.among(FARM_IDS[:3]),
        "reading_ts": rng.time(),
        "air_tc_3m_avg": rng.measure(-10, 6, [3.0]),
        "ws_icefree_avg": rng.measure(0, 15, [6.0]),
        "ws_80m_avg": rng.measure(0, 15, [5.0, -1.0]),
        "ws_80m_std": rng.measure(0, 3),
        "ws_40m_avg": rng.measure(0, 15, [-1.0]),
        "precip": rng.measure(0, 4, [1e15]),
    }


def _generate_defect(rng: _RandomDataGenerator, row_id: int) -> dict:
    location = rng.place()
    return {
        "defect_id": row_id,
        **location,
        "site": rng.among([location["site"]] * 15 + ["GT2"]),
        "inspect_date": rng.among(DAYS),
        "severity": rng.among([1, 2, 2, 3, 3, 4, 5, 6, 0, -1]),
        "defect_distance": rng.measure(10, 55, [20.0, 40.0, -2.6]),
        "blade": rng.among("ABC"),
        "blade_edge": rng.among(
            ["leading", "leading", " Leading ", "trailing", "\tleading", ""]
        ),
        "defect_type": rng.among(
            [
                "erosion",
                "EROSION ",
                "cosmetic",
                " Lightning",
                "érosion",
                "～",
                "\U0001f32a",
            ]
        ),
        "contractor": rng.among(["aérial", "b"]),
        "review_note": rng.among(['tape "peeled",\nsee photo'], 0.9),
    }


def _generate_contractor_report(rng: _RandomDataGenerator, row_id: int) -> dict:
    return {
        "report_id": row_id,
        "defect_id": rng.among(range(470, 520)),
        "contractor": rng.among(["aérial", " AÉRIAL", "b", "B  ", "aerial", ""]),
        "wtg_id": rng.among(TURBINE_IDS),
        "inspect_date": rng.among(DAYS),
        "raw_score": rng.among(["1", "1 ", "3", " 3", "SÉVÈRE", "severe", "3.0", ""]),
        "defect_distance": rng.measure(0, 50),
        "delivered_ts": datetime(2023, 3, rng.randrange(1, 4)),
    }


def _generate_archive_row(rng: _RandomDataGenerator, row_id: int) -> dict:
    wear = rng.lognormvariate(12, 1.5)
    return {
        "archive_id": row_id if row_id else BIG_ID,
        "site": rng.among(SITES),
        "wpp_id": rng.among(FARM_IDS),
        "wtg_id": rng.among([*range(2, 40), BIG_ID, BIG_ID + 1]),
        "turbulence_turbine": rng.among(
            [rng.lognormvariate(3, 1)] * 12 + [NAN, -1.0, 0.0]
        ),
        "rain_wind": rng.among([wear] * 20 + [NAN, 0.0, -0.5, -1.0, -20.0, 5e8, 1e12]),
        "severity": rng.among(
            [2 + wear / (wear + 3e5) * 2 + rng.random() / 4] * 12 + [2.8, 3.3, NAN]
        ),
        "inspect_date": rng.choice(
            [date(2014, 5, 1), date(2015, 12, 31), date(2016, 1, 1), date(2017, 1, 1)]
        ),
        "oem_id": rng.among([1, 2]),
        "wtg_model_id": rng.among([2, 10, 100, 777]),
        "cod_date": rng.among([date(2010, 1, 1)]),
        "turbine_age": rng.among(range(-50, 3000), 0.15),
    }


def _generate_storm_report(rng: _RandomDataGenerator, row_id: int) -> dict:
    start = rng.time(gaps=0)
    duration = timedelta(minutes=rng.choice([-10, 0, 10, 30, 30, 120, 3000]))
    if row_id == 0:
        start = datetime(2021, 1, 1, 0, 20)
        duration = timedelta(days=2_000_000)
    return {
        "storm_report_id": row_id,
        "wpp_id": rng.among(FARM_IDS[:3]),
        "hazard": (
            rng.among(["hail", " Hail", "DUST ", "dust", "gale"]) if row_id else "hail"
        ),
        "start_ts": rng.among([start]),
        "end_ts": rng.among([start + duration]),
    }


def _generate_register_line(rng: _RandomDataGenerator, row_id: int) -> dict:
    invalid_ids = [
        "",
        " ",
        '""',
        "-1",
        "+1",
        "1.0",
        "T-1",
        "٣",
        "9223372036854775808",
        '1"',
        ' "1"',
    ]
    ids = [
        *["1", "2", "10", "77", " 55 ", '" 78"', "0" * 30 + "2", "9223372036854775807"]
        * 4,
        *invalid_ids,
    ]
    dates = [
        "2019-01-01",
        " 2020-02-29",
        '"2018-06-01"',
        "",
        "2019-02-29",
        "2019-5-1",
        "2019-01-01T0",
        "0000-01-01",
    ]
    remarks = [
        "",
        " ",
        '""',
        "señal ",
        '"a, ""b"""',
        '""""',
        "back\\slash",
        '"open',
        'a"b',
        f'"{"long, " * 3000}"',
    ]
    fields = [*rng.choices(ids, k=4), rng.choice(dates), rng.choice(remarks)]
    text = rng.among(
        [",".join(fields)] * 12
        + [",".join(fields[:3]), ",".join([*fields, "x"]), "", "   ", "\t"]
    )
    header = "WTG_ID,WPP_ID,OEM_ID,WTG_Model_ID,COD_Date,Remark"
    return {
        "line_id": row_id,
        "file_name": f"{row_id // 100}.csv",
        "line_text": text if row_id % 100 else header,
    }


def _generate_repair(rng: _RandomDataGenerator, row_id: int) -> dict:
    return {
        "repair_id": row_id,
        "wtg_id": rng.among(TURBINE_IDS),
        "blade": rng.among(["A", " a", "B ", "C", "D"]),
        "repair_date": rng.among([*DAYS, date(2020, 3, 14), date(2020, 12, 31)]),
        "repair_kind": rng.among(["erosion", " Erosion", "REPLACEMENT ", "crack"]),
        "cost": rng.measure(100, 9000, special=[-50.0]),
    }


def _generate_price(rng: _RandomDataGenerator, row_id: int) -> dict:
    price = rng.measure(-20, 90)
    return {
        "price_id": row_id,
        "site": rng.among(SITES[:-1]),
        "valid_from": rng.among(DAYS),
        "price_per_mwh": price,
    }
