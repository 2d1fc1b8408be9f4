"""Edge-case rows for every standard input table. All data is synthetic, including the malformed values."""

from datetime import datetime

NAN = float("nan")
NBSP = "\N{NO-BREAK SPACE}"
COMPOSED = "Jos\N{LATIN SMALL LETTER E WITH ACUTE}"
DECOMPOSED = "Jose\N{COMBINING ACUTE ACCENT}"
# LIGATURE sorts before ASTRAL by code point, but after it by UTF-16 code unit.
LIGATURE = "\N{LATIN SMALL LIGATURE FI}"
ASTRAL = "\N{MATHEMATICAL BOLD CAPITAL A}"
# This local time does not exist in New York: it falls in the gap when daylight saving time begins.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def _build_numbered_rows(id_column, defaults, rows):
    """Assign widely spaced IDs, starting below zero, and fill missing columns from ``defaults``."""
    return [
        {id_column: (index - 2) * 10**15 + 10**14, **defaults, **row}
        for index, row in enumerate(rows)
    ]


_TITLE_DEFAULTS = {
    "show_type": "Movie",
    "title": "Odd",
    "release_year": 2020,
    "rating": "G",
    "duration": "90 min",
}

RAW_TITLES = _build_numbered_rows(
    "row_no",
    _TITLE_DEFAULTS,
    [
        {
            "show_id": "x1",
            "cast_names": "A,,B,A,C",
            "director": "A",
            "country": ", X, Y, X",
            "listed_in": "UVR",
        },
        {"show_id": None, "cast_names": "Only Unkeyed", "show_type": "Unkeyed Type"},
        {
            "show_id": f" x1{NBSP}",
            "cast_names": "D, C",
            "country": "Y, Z",
            "listed_in": "Union",
            "title": None,
        },
        {
            "show_id": "x2",
            "show_type": " Padded",
            "rating": " PAD",
            "title": " ",
            "director": "\t",
        },
        {
            "show_id": "x3",
            "show_type": " Movie\x1f",
            "rating": "G\x85",
            "description": 'a "b",\n\\c\r\nd',
        },
        {
            "show_id": " ",
            "cast_names": f"{ASTRAL}, {LIGATURE}, Ana \t {NBSP}María",
            "date_added": "SEP  5, 2021",
        },
        {
            "show_id": "",
            "show_type": None,
            "date_added": "February 30, 2021",
            "duration": "90min",
        },
        {
            "show_id": "x4",
            "cast_names": f"{COMPOSED}, {DECOMPOSED}, JOSE, JOSE",
            "date_added": "2021-9-5",
        },
        {
            "show_id": "x5",
            "release_year": None,
            "duration": "3 SEASONS extra",
            "rating": "74 min",
        },
        {
            "show_id": "x6",
            "release_year": 40000,
            "duration": "-7 HOURS",
            "rating": "",
            "date_added": "soon",
        },
        {
            "show_id": "x7",
            "duration": "99999999999 min",
            "cast_names": "P, Q, R, S",
            "description": "NA",
        },
        {
            "show_id": "x8",
            "duration": "40000 Minutes",
            "cast_names": "S, R, Q, P, P",
            "show_type": "",
        },
        {
            "show_id": "x9",
            "duration": "+0 min",
            "cast_names": "P, Q, R, S, T",
            "rating": None,
        },
        {
            "show_id": "y" * 21,
            "title": "t" * 301,
            "director": "d" * 201,
            "country": "c" * 101,
        },
        {
            "show_id": "x10",
            "rating": " ",
            "title": ASTRAL * 300,
            "listed_in": "g" * 100 + " , h",
        },
    ],
)

_INVOICE_LINE_DEFAULTS = {
    "invoice_no": "9",
    "stock_code": "K",
    "description": "SAILOR'S KITE",
    "quantity": "2",
    "invoice_date": "2024-03-10 02:30",
    "unit_price": "2.675",
    "customer_id": "7",
    "country": "USA",
}

RAW_INVOICE_LINES = _build_numbered_rows(
    "row_no",
    _INVOICE_LINE_DEFAULTS,
    [
        {"invoice_date": "2/30/2024 8:05", "country": None},
        {},
        {},
        {
            "invoice_no": " C9",
            "quantity": "-1.5",
            "customer_id": "7.9",
            "invoice_date": "3/10/2024 3:30:01",
        },
        {"invoice_no": "C8", "customer_id": " 7.0", "country": "United"},
        {"invoice_no": "C7", "invoice_date": None},
        {"invoice_no": "C6", "stock_code": None},
        {
            "invoice_no": None,
            "stock_code": None,
            "quantity": "1e2",
            "unit_price": ".75",
            "customer_id": "8",
        },
        {
            "invoice_no": " ",
            "stock_code": "",
            "description": "",
            "country": "",
            "customer_id": "9",
        },
        {"stock_code": "L", "quantity": "1d", "unit_price": "NaN", "description": None},
        {"stock_code": "M", "quantity": "3000000000", "unit_price": "1e-5"},
        {
            "stock_code": "M",
            "description": "KITE",
            "unit_price": "99999999.995",
            "invoice_no": "10",
        },
        {
            "stock_code": "N",
            "description": "KITE",
            "unit_price": "2e23",
            "quantity": "1e30",
        },
        {
            "invoice_no": "11",
            "customer_id": "9223372036854775807",
            "unit_price": "-0.005",
        },
        {"invoice_no": "12", "customer_id": "9223372036854775808"},
        {
            "invoice_no": "13",
            "customer_id": "10",
            "country": "c" * 101,
            "unit_price": "1e999",
        },
        {
            "invoice_no": "i" * 21,
            "stock_code": "s" * 21,
            "description": "d" * 256,
            "customer_id": "8",
        },
        {"customer_id": "", "country": "Nobody's"},
        dict.fromkeys(_INVOICE_LINE_DEFAULTS),
    ],
)

_ENCOUNTER_DEFAULTS = {
    "encounter_id": 1,
    "patient_id": 1,
    "hospital_id": 1,
    "age": 85.0,
    "gender": "F",
    "icu_id": 1,
}

RAW_ENCOUNTERS = _build_numbered_rows(
    "row_no",
    _ENCOUNTER_DEFAULTS,
    [
        {"risk_prob": 0.25, "pre_icu_los_days": 0.0},
        {"risk_prob": 0.5, "pre_icu_los_days": -0.0},
        {
            "patient_id": None,
            "hospital_id": None,
            "age": NAN,
            "gender": "f",
            "icu_id": None,
            "risk_prob": NAN,
        },
        {
            "patient_id": 2,
            "hospital_id": 2,
            "age": -0.9,
            "icu_id": 999,
            "apache_3j_bodysystem": "",
        },
        {
            "patient_id": 3,
            "hospital_id": 3,
            "age": 1e30,
            "apache_3j_bodysystem": " ",
            "risk_prob": 1.0,
        },
        {
            "patient_id": 4,
            "age": 2025.5,
            "icu_admit_source": "",
            "apache_3j_bodysystem": 'a,"b"\nc',
        },
        {
            "patient_id": 5,
            "age": 84.9,
            "icu_admit_source": "Particular",
            "weight_kg": float("inf"),
        },
        {
            "patient_id": 5,
            "age": NAN,
            "apache_3j_bodysystem": "Medicina General",
            "risk_prob": 0.75,
        },
        {"patient_id": 5, "age": None, "encounter_id": None, "risk_prob": -1.0},
    ],
)

_UPDATES = _build_numbered_rows(
    "update_no",
    {**_TITLE_DEFAULTS, "exported_at": datetime(2025, 2, 1)},
    [
        {
            "show_id": "x1",
            "cast_names": "C, New Face, C",
            "exported_at": datetime(2025, 3, 9, 2, 30),
        },
        {
            "show_id": "z2",
            "title": "Superseded",
            "director": "Never Credited",
            "listed_in": "Gone",
        },
        {"show_id": " x1", "title": "Stale", "cast_names": "D"},
        {
            "show_id": "z1",
            "rating": "NEW",
            "show_type": "Short",
            "listed_in": "b, a, b",
        },
        {"show_id": "z2 ", "title": None, "release_year": None, "duration": None},
        {"show_id": None, "cast_names": "Only Unkeyed"},
    ],
)

TITLE_LINKS = _build_numbered_rows(
    "link_no",
    {"show_id": "x1", "link_kind": "cast", "credit_order": 9},
    [
        {"link_name": "B"},
        {"link_name": "P"},
        {"link_name": "P", "credit_order": 1},
        {"link_name": "B", "link_kind": "director"},
        {"link_name": "X", "link_kind": "country", "show_id": ""},
        {"link_name": "X", "link_kind": "genre"},
        {"link_name": "A", "link_kind": None},
        {"link_name": None, "show_id": " x1"},
    ],
)

CATALOG_EDITS = _build_numbered_rows(
    "edit_no",
    {},
    [
        dict(zip(("edit_kind", "entity", "old_name", "new_name", "new_id"), edit))
        for edit in [
            ("delete", "title", "x1"),
            ("delete", "title", None),
            ("delete", "person", "Q"),
            ("delete", "genre", "h"),
            ("delete", "type", " Padded"),
            ("delete", "type", "Padded"),
            ("delete", "rating", "G"),
            ("delete", "rating", "G"),
            ("renumber", "title", "x1", None, 1),
            ("renumber", "title", "x1", None, -5),
            ("renumber", "title", "x7", None, 1),
            ("renumber", "title", "x8", None, 2),
            ("renumber", "person", "A", None, -5),
            ("renumber", "person", "Unknown", None, -5),
            ("renumber", "person", "B", None, -6),
            ("renumber", "person", "C", None, -6),
            ("rename", "person", "A", "B"),
            ("rename", "person", "B", "C"),
            ("rename", "person", "C", "D"),
            ("rename", "person", "C", "C"),
            ("rename", "person", "P", "Q"),
            ("rename", "person", "Q", "P"),
            ("rename", "person", "R", "P"),
            ("rename", "person", "S", "Brand New"),
            ("rename", "person", "T", "Brand New"),
            ("rename", "person", "T", None),
        ]
    ],
)

_STAYS = _build_numbered_rows(
    "stay_id",
    {"patient_id": 1, "room_number": "Single", "admitted_at": DST_GAP_TIMESTAMP},
    [
        {"discharged_at": datetime(2024, 3, 12, 23, 59)},
        {
            "admitted_at": datetime(2024, 3, 12, 23, 30),
            "discharged_at": datetime(2030, 1, 1),
        },
        {
            "admitted_at": datetime(2020, 1, 1),
            "discharged_at": datetime(2023, 1, 2),
            "patient_id": None,
        },
        {
            "admitted_at": datetime(2020, 1, 1),
            "discharged_at": datetime(2020, 1, 2),
            "patient_id": -1,
        },
        {"admitted_at": datetime(2025, 1, 1)},
        {"admitted_at": None, "reason": ""},
        {"discharged_at": datetime(2024, 3, 10, 1)},
        {"room_number": "Shared"},
        {"room_number": None},
    ],
)

_ORDERS = _build_numbered_rows(
    "order_no",
    {
        "stay_id": _STAYS[0]["stay_id"],
        "ordered_at": DST_GAP_TIMESTAMP,
        "brand_name": "Once",
        "duration_days": 1,
    },
    [
        {},
        {"brand_name": "Twice", "ordered_at": datetime(2024, 3, 13)},
        {"brand_name": " Once", "duration_days": 0},
        {"brand_name": None, "ordered_at": None, "duration_days": None},
        {"stay_id": None},
        {"stay_id": -1},
    ],
)

CSV_FILES = _build_numbered_rows(
    "file_no",
    {"file_name": "odd.csv"},
    [
        {"feed": feed, "file_bytes": content}
        for feed, content in [
            (
                "titles",
                b'\xef\xbb\xbf"title",show_id,release_year\r\n\r\n"a ""b"",\r\n\nc\\",NA,2e3\r\n \r\n"NA",,3e9',
            ),
            ("titles", b'show_id,title\n1,2,3\n""\n,\ns9,9" PLATTER\ns10,"x"\n'),
            ("titles", b"show_id"),
            (
                "invoices",
                b"a,b,c,d,e,f,g,h\n9,M,\xa3 KITE,1,N/A,1,7,Fresh\n,M,\xa3 KITE,,,,11.0\n1,2,3,4,5,6,7,8,9\n",
            ),
            (
                "invoices",
                b"a,b,c,d,e,f,g,h\r\n20,NEW,,1,,1,12,Fresh\r\n20,L,named,1,,1,12,Other",
            ),
            (
                "encounters",
                b"flag,huge,never,odd.name\nTRUE,9223372036854775808,NA, 7\nfalse,1\nx,x,x,x,x\n",
            ),
            ("encounters", b"header_only\n"),
            ("stays", b'reason,patient_id\n,+5\nNA,\n" x ", 6\n'),
            ("stays", b"admitted_at\n2024-03-10 02:30:00\n"),
            ("stays", b"admitted_at\n2024-03-10 02:30:00\n2023-02-29 00:00:00\n"),
            ("stays", b"patient_id\n1.0\n"),
            ("stays", b"patient_id,stay_id\n1,1\n"),
            ("stays", b"patient_id,reason\n1\n"),
            ("stays", b'patient_id,reason\n1,"open\n'),
            ("stays", b"patient_id,reason\n1,\xff\n"),
        ]
    ],
)

TABLES = {
    "raw_titles": RAW_TITLES,
    "raw_invoice_lines": RAW_INVOICE_LINES,
    "raw_encounters": RAW_ENCOUNTERS,
    "csv_files": CSV_FILES,
    "title_updates": [*_UPDATES, _UPDATES[0]],
    "title_links": TITLE_LINKS,
    "catalog_edits": CATALOG_EDITS,
    "ward_stays": [*_STAYS, _STAYS[0]],
    "medication_orders": [*_ORDERS, _ORDERS[0], _ORDERS[-1]],
    "ward_rooms": [
        {"icu_id": icu_id, "room_number": room}
        for icu_id, room in enumerate(["Single", "Shared", "Shared", None], 1)
    ],
    "formulary": [
        {"medication_id": -index, "brand_name": brand}
        for index, brand in enumerate(["Once", "Twice", "Twice", None])
    ],
}
