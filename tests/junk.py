"""Generator for a test archive of synthetic, deliberately malformed rows."""

import random
from datetime import datetime
from pathlib import Path

from tests.builders import HOUR, make_dam_row, make_gauge_row, write_archive


def write_dirty_archive(folder: Path) -> str:
    """Write an archive with few distinct keys and many value formats, so nearly all rows tie."""
    choice = random.Random(5).choice
    dirty_values = [
        None,
        "",
        " ",
        "-",
        "0",
        "-0.5",
        "2",
        " 2 ",
        "1,000",
        "1000",
        "1e3",
        "NaN",
        "2,x",
    ]
    base_time = datetime(2023, 12, 31, 18)

    def random_fields(*fields):
        return {field: choice(dirty_values) for field in fields}

    def random_dam_row():
        time_text = choice(
            [
                "12-31 20시",
                "12-31 23시",
                "12-31 24시",
                "01-01 00시",
                "01-01 3시",
                "",
                None,
            ]
        )
        year = "2023" if time_text and time_text.startswith("12") else "2024"
        fields = random_fields(
            "inflowqy", "totdcwtrqy", "rsvwtqy", "rsvwtrt", "lowlevel", "rf", "prcptqy"
        )
        date_text = choice(["2023-12-31", " 2023-12-31", "2023-02-30", None])
        row = make_dam_row(
            base_time,
            choice(["01", "1", ""]),
            choice([1, 2]),
            obsrdt=time_text,
            obsryymtde=date_text,
        )
        return row | fields | {"q_from": choice([year, f"{year}-01-01", "junk"])}

    def random_gauge_row():
        time_text = choice(
            ["2023-12-31 24:00", "2024-01-01 00:00", "2023-12-31 21:30", "-", None]
        )
        row = make_gauge_row(
            base_time,
            choice("789"),
            choice(["01", "1"]),
            choice([1, 2]),
            obsrdt=time_text,
            tm=time_text,
        )
        fields = random_fields(
            "hourrf", "acmtlrf", "hourwal", "flux", "rn", "ta", "hm", "ws", "dsnw", "ts"
        )
        return row | fields | {"rnqcflg": choice([None, "", "9", "0"])}

    def random_catalog_entries(code_field):
        entries = [
            {
                code_field: choice(["8", "6", None]),
                "obsrvtnm": choice(["시험", "가", None]),
            },
            None,
        ]
        return choice([None, [], entries])

    def random_log_row(log_no):
        return {
            "log_no": log_no,
            "logged_at": choice([base_time, base_time + HOUR]),
            "dataset": choice(["rain_hourly", "dam_daily", "meta"]),
            "file_name": choice(["01_2023", "01_8_2023", *map(str, range(12))]),
            "n_rows": choice([None, None, 0, 5]),
            "n_pages": choice([None, 3]),
            "is_complete": choice([None, True, False]),
            "edge_added": choice([None, 0, 1, 2]),
        }

    catalog_pages = [
        {
            "q_damcode": choice(["01", "2"]),
            "rain_gauges": random_catalog_entries("excllncobsrvtcode"),
            "level_gauges": random_catalog_entries("walobsrvtcode"),
        }
        for _ in range(30)
    ]
    return write_archive(
        folder,
        **{
            f"raw_dam_{grain}": [random_dam_row() for _ in range(400)]
            for grain in ("hourly", "daily")
        },
        **{
            f"raw_{kind}_hourly": [random_gauge_row() for _ in range(90)]
            for kind in ("rain", "level", "weather")
        },
        gauge_catalog=catalog_pages,
        ingest_log=[random_log_row(log_no) for log_no in range(150)],
        dam_codes=[{"damcode": "01", "damnm": "가 댐"}, {"damcode": "2"}],
        dam_specs=[
            {"spec_no": n, "damnm": name}
            for n, name in enumerate(["가", "가(나)", None])
        ],
    )
