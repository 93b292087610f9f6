"""Source tables with as many edge cases as their key constraints allow.

All names, tax ids and clinical texts are synthetic test data, and the malformed values are
intentional.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

SECRET_REPORT = "made-up clinical note"
SECRET_TAX_PREFIX = "made-up-tax-"

_FLAGS = ["S"] * 6 + ["N", "", None, "s", " S"]
_STATES = ["XA"] * 5 + ["XB", "XB", "XC", "QQ", "ZZ", "", "xa", "BR", None]
_CODES = [
    None,
    None,
    "",
    "111",
    "111",
    "222",
    " 111",
    "0",
    "free text",
    "UNIDADE:3",
    "ÁB",
    "😀",
]
_NAMES = [None, "", " ", "Ana", " Ana", "ana", "Ézio", "Zoe", "😀", "￮ wide"]
_TYPES = [6] * 30 + [5] * 12 + [1] * 10 + [2, 3, 4, 4, 7, 8, 18, 19, 22, 23]
_PLATFORMS = [
    None,
    "",
    " ",
    "WEB",
    "WEB",
    "web",
    "IOS",
    "IOS ",
    "ANDROID",
    "NAO_INFORMADO",
]
_VERSIONS = [
    None,
    "",
    "  ",
    "1.0",
    " 1.0 ",
    "\t1.0",
    "2.0",
    "2.0b",
    "2.0B",
    " NAO_INFORMADO",
]
_SPECIALTIES = [None, "", " ", "Heart", " Heart ", "heart", "\tSkin"] + list(
    "ABCDEFGHIJKLMNOP"
)
_MEDICATIONS = [
    None,
    "",
    " \t\r\n",
    "\x0b",
    "nao_informado",
    "alfa",
    " ALFA  10mg",
    "alfa\t10mg",
    "alfa\xa010mg",
    "alffa 5 mg",
    "beta",
    "gama",
    "ácido délta",
    "ácido delta 1g - note",
    "loop-a",
    "self",
    "💊",
    "x" * 254 + " tail",
    "💊" * 300,
]

_LOOKUPS = [
    ("state", "XA", "First", "North", 2_000_000),
    ("state", "XB", "Second", None, 0),
    ("state", "XC", None, None, None),
    ("state", "XD", "Unused", None, -5),
    ("state", "BR", "Whole country"),
    ("type", "1", "Note", None, None, "S"),
    ("type", "2", "Note", None, None, "N"),
    ("type", "3", None),
    ("type", "4", None),
    ("type", "5", "Outros"),
    ("type", "6", "Script"),
    ("type", "06", "Padded code"),
    ("type", "7", "Écho"),
    ("type", "8", "Rare"),
    ("type", "18", "Amber"),
    ("type", "22", "Slate"),
    ("type", "many", "Not a number"),
    ("synonym", "ALFA 10MG", "ALFA"),
    ("synonym", "BETA", "GAMA"),
    ("synonym", "GAMA", "ALFA 10MG"),
    ("synonym", "LOOP-A", "LOOP-B"),
    ("synonym", "LOOP-B", "LOOP-A"),
    ("synonym", "INTO LOOP", "LOOP-A"),
    ("synonym", "SELF", "SELF"),
    ("synonym", "TO SELF", "SELF"),
    ("synonym", "💊", None),
    ("category", "ALFA", "Pain"),
    ("category", "GAMA", "Sleep"),
    ("category", "ÁCIDO DÉLTA", None),
    ("new_synonym", "BETA", "ALFA"),
    ("new_synonym", "beta", "ALFA"),
    ("new_synonym", "💊", "ALFA"),
    ("new_synonym", "NOTHING", None),
    ("new_category", "ÁCIDO DÉLTA", "Skin"),
]

REGISTRY_RECORDS = [
    "DRUG;alfa;5/3/2024;COPY;007;032027;P1;PAIN;ACME;VALID;alfa + beta",
    'DRUG;" Alfa\t";31/02/2024;"a;b";"say ""hi""";32027;"two\nlines";back\\slash;"c\\";;other',
    "DRUG;beta;03/2027;;;13/2027;;;;;gama;extra;more",
    '\xa0DRUG\xa0;ácido  délta;" 1/1/0999 ";;;012019;"crlf\r\ninside"',
    "DRUG;gama;2024-03-05;;;1/1/24",
    "#DRUG;self;1/1/0000;;;02019",
    "#DRUG;self;1/1/0000;;;02019",
    ";;29/2/2024;;;29/2/2023",
    "only one field",
    "",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    """Generate tables with nulls, blanks, orphaned foreign keys, ties and duplicates.

    The data is skewed: a third of the visits share one link.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    def random_timestamp() -> datetime:
        days_back = choice(
            [0, 30, 31, 60, 61, 90, 91, 120, 121, 365, 366, rng.randrange(-3, 500)]
        )
        micros_of_day = choice([0, 86_399_999_999, rng.randrange(86_400_000_000)])
        return datetime(2025, 8, 24) + timedelta(
            days=-days_back, microseconds=micros_of_day
        )

    def make_document_row(document_id: int, visit_id, issued_at: datetime) -> tuple:
        flags = (choice(_FLAGS), choice(["N"] * 8 + _FLAGS[5:]))
        details = (
            choice(_PLATFORMS),
            choice(_VERSIONS),
            choice([None, "", " ", f"qr{document_id}"]),
        )
        return (document_id, visit_id, choice(_TYPES), issued_at, *flags, *details)

    boundary_ids = [
        -7,
        0,
        1,
        2_000_000,
        2_000_001,
        20_000_000,
        39_999_999,
        40_000_000,
        44_000_001,
    ]
    ids = boundary_ids + [
        n for n in rng.sample(range(2, 45_000_000), 900) if n not in boundary_ids
    ]
    documents = [
        make_document_row(n, maybe_null(rng.randrange(420)), random_timestamp())
        for n in ids[:700]
    ]
    # Add bursts of documents that span midnight and the daylight saving time gap.
    for offset, issued_at in (
        (700, datetime(2025, 5, 1, 23, 59)),
        (800, datetime(2025, 3, 9, 2, 58)),
    ):
        for n in ids[offset : offset + 100]:
            issued_at += timedelta(
                microseconds=choice([0, 1, 5_000_000] * 8 + [5_000_001, 60_000_000])
            )
            documents.append(make_document_row(n, rng.randrange(0, 120, 3), issued_at))

    changes = []
    for change_id in range(1, 160):
        document_id = choice(
            ids[:60] + [n for n in ids if n > 40_000_000] + [46_000_000, 61_000_000]
        )
        updated_row = make_document_row(
            document_id, maybe_null(rng.randrange(420)), random_timestamp()
        )
        changes += [(change_id, random_timestamp(), *updated_row)] * choice(
            [1, 1, 1, 2]
        )
    rng.shuffle(changes)

    texts = _MEDICATIONS * 8 + [f"rare {n}" for n in range(130)]
    return {
        "issued_documents": [
            (*row, choice([None, SECRET_REPORT])) for row in documents
        ],
        "document_changes": changes,
        "visits": [
            (
                n,
                0 if n % 3 == 0 else maybe_null(rng.randrange(95)),
                maybe_null(rng.randrange(1000, 1060)),
                None,
                choice([None, [], [None], [1, 1], [1, None, 999], list(range(12))]),
            )
            for n in range(400)
        ],
        "prescription_lines": [
            (n, maybe_null(choice(ids + [-1] * 50)), choice(texts)) for n in range(900)
        ],
        "unit_links": [(0, 1, 1, "S", None)]
        + [
            (
                n,
                rng.randrange(1, 45),
                rng.randrange(1, 45),
                choice(_FLAGS),
                maybe_null(random_timestamp().date()),
            )
            for n in range(1, 88)
        ]
        + [
            (88, 1, 1, "N", date(2020, 1, 1)),
            (89, 2, 2, "", None),
            (90, 2, 2, "S", None),
        ],
        "doctors": [(1, 1, "001", "XA", "A", "P")]
        + [
            (
                n,
                maybe_null(rng.randrange(1, 40)),
                maybe_null(f"0{n % 30}"),
                choice(["XA", "XA", "XB", "BR"]),
            )
            for n in range(2, 40)
        ],
        "care_units": [(1, "XA", "111")]
        + [(n, choice(_STATES), choice(_CODES)) for n in range(2, 40)],
        "persons": [
            (
                n,
                choice(_NAMES),
                maybe_null(f"{SECRET_TAX_PREFIX}{n % 20}"),
                maybe_null(random_timestamp().date()),
            )
            for n in range(1, 34)
        ],
        "doctor_specialties": [
            (
                n,
                maybe_null(rng.randrange(1, 45)),
                choice(_SPECIALTIES),
                maybe_null(f"c{n}"),
                choice(_FLAGS),
            )
            for n in range(90)
        ],
        "reserved_numbers": [
            (
                maybe_null(rng.randrange(1, 45)),
                choice([5, 6, 6, 18, 19, 1]),
                choice([*"DDUUCd", None]),
            )
            for _ in range(260)
        ],
        "drug_registry_records": [
            (n, record.encode("latin-1")) for n, record in enumerate(REGISTRY_RECORDS)
        ],
        "lookups": _LOOKUPS,
        "visit_corrections": [
            (n, maybe_null(rng.randrange(95)), maybe_null(rng.randrange(-5, 1060, 5)))
            for n in (4, 7, 11, 200, 405, 999)
        ],
        "link_corrections": [
            (5, 3, 41, "S"),
            (88, 1, 1, "S"),
            (92, 2, 1, None),
            (999, 1, 1, "S"),
        ],
        "register_corrections": [
            (3, 7, None, "111"),
            (1, 7, "XB", "333"),
            (2, 42, "XC", None, 4, 9, "Moved", None, "S"),
            (4, None, None, None, 5, None, None, None, "S"),
            (6, None, None, None, 999, 12, "Added", None, "S"),
            (5, None, None, None, 999, 1, "Overruled", None, "S"),
            (7,),
        ],
        "line_corrections": [
            (n, maybe_null(choice([*ids, 46_000_000])), choice(texts))
            for n in range(894, 906)
        ],
    }
