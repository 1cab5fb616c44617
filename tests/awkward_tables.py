"""Edge-case line tables, as ``{table: {path: lines}}``.

All names and addresses are synthetic, and the malformed lines are intentional.
"""

from datetime import datetime, timedelta

from tests.support import make_weather_line

_INT_MAX = 2**31 - 1
_INT_MIN = -(2**31)
_LONG_MAX = 2**63 - 1
_LONG_MIN = -(2**63)

_MALFORMED_LINES = [
    None,
    "",
    "",
    " ",
    " \t\x0b\f",
    "　",
    "\\N",
    "a\\tb \\N \\",
    "\"quoted\" 'and' , ;",
    "😀 ～ é é",
    "x\x00y \x01 z",
    "long " * 500,
]


def _make_hourly_lines(start: datetime, temperatures: list[int | None]) -> list[str]:
    """Build one weather line per hour from ``start``, skipping ``None`` temperatures."""
    hourly_temperatures = enumerate(temperatures)
    return [
        make_weather_line(start + timedelta(hours=n), t)
        for n, t in hourly_temperatures
        if t is not None
    ]


_NOON = datetime(2020, 6, 1, 12)

_WEATHER_FILES = {
    "w/archive/hrly_00001.txt": [
        *_make_hourly_lines(
            datetime(1999, 12, 31, 20),
            [-1, -2, -3, -9, -4, -5, -6, 0, -1, -1, -1, -1, -1],
        ),
        *_make_hourly_lines(
            datetime(1969, 12, 31, 21), [-7] * 6 + [None] * 6 + [8] + [None] * 7 + [1]
        ),
        # Daylight saving time starts on this date, so 02:00 does not exist in New York.
        *_make_hourly_lines(
            datetime(2021, 3, 14, 0),
            [10, 111, 10, 110, 10, -91, 10, None, 300, 10, -9999],
        ),
        *_make_hourly_lines(datetime(1582, 10, 4, 22), [5, None, None, -6]),
        make_weather_line(datetime(1, 1, 1, 0), 99999),
        make_weather_line(datetime(9999, 12, 31, 23), -9998),
    ],
    "w/archive/hrly_00002.txt": [
        make_weather_line(_NOON, -3),
        make_weather_line(_NOON, -4),
        make_weather_line(_NOON, -9999),
        make_weather_line(_NOON, 200)[:18],
        make_weather_line(_NOON + timedelta(hours=1), 7)[:19],
        make_weather_line(_NOON + timedelta(hours=2), 7)[:60],
        make_weather_line(_NOON + timedelta(hours=3), 7) + " remark",
        *(
            make_weather_line(_NOON, text)
            for text in ("+12", "1 2", "1.5", "\t12", "--1", "", "١٢")
        ),
        *(
            hour + make_weather_line(_NOON, 50)[13:]
            for hour in (
                "2023 02 29 00",
                "2020 01 01 24",
                "0000 01 01 00",
                "2020-01-01 00",
            )
        ),
    ],
    "w/archive/hrly_00003.txt": [make_weather_line(_NOON, -9999)],
    "w/archive/hrly_0 \t%4.txt": _make_hourly_lines(_NOON, [30, 30]),
    "w/archive/short.txt": [make_weather_line(_NOON, 400)],
    "w/mobile/hrly_99999.txt": [make_weather_line(_NOON, n) for n in range(40)],
    "w/corrections/hrly_00001.txt": _make_hourly_lines(
        datetime(2021, 3, 14, 6), [-9999, 20]
    ),
    "w/late/hrly_00001.txt": _make_hourly_lines(datetime(2021, 3, 14, 6), [12]),
}

_READING_LINES = [
    *(
        f"00001 2024031{time} 5"
        for time in ("00130", "00230", "00359", "00529", "02359", "10128")
    ),
    "00001\t202403100230   +05 ",
    "00001 202403100230 6",
    "00001 202403100600 -9999",
    "1 202401010000 1",
    " 202401010000 2",
    "00002 202402300000 1",
    "00002 202401012460 1",
    "00002 20240101000 1",
    "00002 202401010000 1.0",
    f"00002 202401010000 {_INT_MAX}",
    f"00002 202401010559 {_INT_MAX}",
    f"00002 196912312359 {_INT_MIN}",
    "00002 202401010000",
    "00002 202401010000 1 extra",
    "77777 202401010000 3",
    *(f"99999 2024010100{minute % 20:02} {minute % 3}" for minute in range(60)),
]

_CITATION_LINES = [
    *(f"{citing},1" for citing in range(100, 130)),
    *(f"200,{cited}" for cited in range(100, 130)),
    *(f"201,{cited}" for cited in range(120, 135)),
    *(f"{n + 1},{n}" for n in range(300, 313)),
    *("300,1", "2,1", "2,1", "1,2", "3,3", "7,8", "8,9", "9,7", f"{'9' * 18},9"),
    *(
        f"{'9' * 19},9",
        "02,1",
        "4, 1",
        "4,1,5",
        ",1",
        "4,",
        "4",
        '"CITING","CITED"',
        "a\tb,c\td",
    ),
]

_NUMERIC_FILES = {
    "n/ratings/r.txt": [
        *(
            "a 7",
            "a 7.",
            "a .5",
            "a 1.5E-4 extra",
            "neg -3",
            "neg -0",
            " 4",
            "zero 0",
            "alone",
        ),
        *(
            "b NaN",
            "b Infinity",
            "b 1e999",
            "b 7,5",
            "b 1d",
            "b 0x10",
            "b .",
            "tiny 4.9e-324",
        ),
    ],
    "n/hits/h1.txt": [
        "a 5",
        "b 9",
        "c 009",
        "d\t7 extra",
        "e -1",
        f"f {_INT_MAX + 1}",
        "g",
        " 9",
    ],
    "n/hits/h2.txt": [f"a {_INT_MAX}", f"a {_INT_MAX}", "z 0", "y 0", *["hot 1"] * 20],
    "n/payroll/p.txt": [
        *(
            f"big {_LONG_MAX}",
            f"big {_LONG_MAX - 1}",
            f"big {_LONG_MAX}",
            f"big {_LONG_MAX + 1}",
        ),
        *(f"low {_LONG_MIN}", "neg -5", "neg -2", "bad 1.5"),
    ],
    "n/pairs/p.txt": [
        *("2 5", "2", "  -1 3 extra", "1 1", "1 x", "x 1", "3\x0b4", f"{_INT_MIN} 0"),
        *(f"5 {_INT_MIN}", f"5 {_INT_MAX}"),
        *(f"4 {n * n % 37}" for n in range(50)),
    ],
    "n/serials/s.txt": [
        "10",
        "007",
        "+7",
        "7",
        "-1",
        "7 ",
        " 7",
        "-0",
        str(_INT_MIN),
        *["0"] * 30,
    ],
    "n/other/o.txt": ["anything"],
}

_TABLES = {
    "weather_lines": _WEATHER_FILES,
    "station_lines": {
        "s/Station.txt": [
            *(
                "00001 Alba NORTH",
                "00001 Alba NORTH",
                "00001\tBelmo\tSOUTH ",
                "00002 Cora NORTH",
            ),
            *(
                " Nameless EAST",
                "00004 Silent EAST",
                "00005 Two Words EAST",
                "00006 Short",
            ),
            *(f"99999 Mobile_{n % 3} unregistered" for n in range(8)),
        ]
    },
    "reading_lines": {"r/Temperature.txt": _READING_LINES},
    "text_lines": {
        "t/one/notes.txt": [
            "Velmar TOSKIN velmar\ttoskin velmar toskin.",
            "a A  a, a:b ... ?",
        ],
        "t/two/notes.txt": ["toskin ruvane", "no\xa0break wide　space vertical\x0btab"],
        "t/two/a b+c%20.txt": [*["the tea the ÉTÉ"] * 12, "velmar", "toskin"],
        "t/two/plain_txt": ["tae: eta?! Listen"],
        "t/two/UPPER.TXT": ["only-here the"],
        "t/two/unreadable.txt": [None],
        **{f"t/three/file{n}.txt": [f"the word{n}"] for n in range(12)},
    },
    "word_lines": {
        "l/words.txt": [
            *["eat"] * 9,
            "tea",
            "Tea",
            "tea ",
            " silent",
            "a,b",
            "b,a",
            "😀～",
            "～😀",
        ]
    },
    "citation_lines": {"c/citations.txt": _CITATION_LINES},
    "salary_lines": {
        "a/adverts.txt": [
            *(
                "dev mid 15-30k",
                "dev mid 8k-12k Firm",
                "dev new 1.5-2k",
                "dev odd 9-3-1",
            ),
            *(
                "dev mid 20k",
                "dev mid -5",
                "dev mid 1--2",
                "dev mid open-ended",
                " mid 4-6",
            ),
            *(f"dev top {_INT_MAX}-{_INT_MAX}", f"dev top 1-{_INT_MAX + 1}"),
            *(f"ops mid {n % 7 + 1}-{n + 8}k" for n in range(30)),
        ]
    },
    "mail_lines": {
        "m/mail.txt": [
            *["hot@x.test"] * 9,
            *(
                "a.b@x.test",
                "A.b@X.test ",
                "www.x.test",
                "a@host",
                "a@@x.test",
                "a@.test",
                ".a",
            ),
            *(
                "a@007.test",
                "a@x/y=z%41+ *.test",
                "a@_x.test",
                "a@~.test",
                "a\tb@\t.test",
            ),
            *(
                "a@__HIVE_DEFAULT_PARTITION__.test",
                f"a@{'é' * 200}.test",
                "a@NULL.test",
            ),
        ]
    },
    "profile_lines": {
        "p/profiles.txt": [
            *(
                "ann @a 10 2 3",
                "ann @a 007 1.2M -1",
                "ann @a 5 +9 4 extra",
                "bob @b 5 2 3",
            ),
            *(
                "cy @c 1 2",
                " @d 1 2 3",
                f"dee @d {_LONG_MAX} 0 0",
                "eve @e 9 9 9",
                "fay @f 80 1 1",
            ),
        ]
    },
    "search_lines": {
        "q/searches.txt": [
            *(
                "bob male 9",
                "ann male 9",
                "ann female 3",
                "dee female 0 extra",
                "eve Female 1",
            ),
            *(
                f"fay female {_INT_MAX}",
                f"gus other {_INT_MIN}",
                "cy male 1.5",
                " male 2",
                "hal",
            ),
        ]
    },
    "score_lines": {
        "e/scores.txt": [
            "<tab>".join(fields)
            for fields in [
                *(("Ann", age, "f", "7") for age in ("-1", "20", "21", "50", "51")),
                *(("Bo", "30", "m", str(n % 4)) for n in range(20)),
                ("", "30", "", str(_INT_MIN)),
                (' a\t"b", ', "30", "\\N", "1", "", ""),
                ("\\134\\t", "x", "f", " 1"),
                ("Cy", "30", "m", ""),
                ("Cy", "30", "m", "9", "extra"),
                ("Cy\t30\tm\t9",),
            ]
        ]
    },
}


def _add_malformed_files(files: dict[str, list]) -> dict[str, list]:
    folders = dict.fromkeys(path.rpartition("/")[0] for path in files)
    return files | {f"{folder}/junk_00000.txt": _MALFORMED_LINES for folder in folders}


EDGE_CASE_TABLES = {
    table: _add_malformed_files(files) for table, files in _TABLES.items()
}
