"""Small synthetic tables sampled from edge-case values: nulls, blanks, duplicates, orphaned keys and very large ids."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

TEXTS = [
    "",
    " ",
    "\t",
    "Oru",
    "oru",
    " ORU\n",
    "NULL",
    "É/b (c)",
    "ज़ो 🙂",
    "～",
    "a,b|c",
    'q"\\',
    "x" * 301,
]
MOTHER_TONGUES = [
    None,
    "",
    "Hindi",
    " hindi\v",
    "URDU",
    "Other",
    "others",
    "Not known",
    "English and Hindi",
    "Tamil",
    "Oriya",
]
COORDINATES = [
    "70 28",
    "70.01 28",
    "70.025 28.0",
    "28 70",
    "0 0",
    "-0 0.0",
    "180 60",
    "-179.99 60",
    "15 90",
    "-80 89.999",
]
VISIT_DATES = [
    None,
    "",
    " ",
    "1/2/23",
    " 1-2-23",
    "01/02/2023",
    "31/4/23",
    "1/1/0001",
    "5/10/1582",
    "9/9/9999",
    "soon" * 13,
]
PACKED_ANSWERS = [
    "a|yes",
    "a|YES|x",
    "a|no",
    "b|",
    "b|Available and functional",
    "c|12",
    "c|१",
    "d|yes",
    "|yes",
] * 3
PACKED_ANSWERS += ["a", "", "z|1"]
LITERALS = [
    "1",
    "2",
    "'3'",
    "-0",
    "1.0",
    "NULL",
    "'NULL'",
    "'it''s, (x);'",
    "''",
    "99999999999",
    "'Boys'",
    "10",
]
DUMPS = {
    "tb_boundary": {"id": "1", "parent": "0", "name": "'B'", "hid": "9", "type": "1"},
    "tb_address": {"id": "1", "area": "'Oru'", "pincode": "12"},
    "tb_school": {
        "id": "1",
        "aid": "1",
        "bid": "1",
        "name": "'Oru'",
        "status": "1",
        "sex": "'Girls'",
        "moi": "NULL",
    },
    "inst_coord": {"instid": "1", "coord": "GeomFromText('POINT(1 2)')"},
    "boundary_coord": {
        "id_bndry": "1",
        "type": "'Block'",
        "coord": "'SRID=1;POINT(-1.5 2)'",
    },
}


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables that satisfy only the source constraints: required values are present and keys are unique."""
    rng = random.Random(seed)

    def make_ids(count):
        return [*range(-1, count - 2), 2**63 - 1]

    def make_rows(key_column, keys, **column_values):
        return [
            {key_column: key}
            | {name: rng.choice(values) for name, values in column_values.items()}
            for key in keys
        ]

    def sample_arrays(values, max_length):
        return [
            None,
            *(rng.choices(values, k=rng.randint(0, max_length)) for _ in range(40)),
        ]

    def make_insert_statement(table):
        values = [
            (name, rng.choice(LITERALS) if rng.random() < 0.2 else value)
            for name, value in DUMPS[table].items()
        ]
        values = (
            rng.sample(values, len(values) - (rng.random() < 0.2))
            + values[: rng.random() < 0.1]
        )
        line = f"INSERT INTO {table} ({', '.join(n for n, _ in values)}) VALUES ({','.join(v for _, v in values)});"
        return rng.choice(
            [line] * 6 + [f"\t{line}\r", line[:-9], f"--{line}", line.lower()]
        )

    texts = [None, *TEXTS]
    dates = [
        None,
        date(2015, 1, 1),
        date(2012, 6, 1),
        date(2022, 1, 1),
        date(1900, 1, 1),
    ]
    coords = [
        None,
        "",
        "POINT EMPTY",
        "POINT(0 91)",
        *(f"POINT({lon_lat})" for lon_lat in COORDINATES),
    ]
    constituencies = [None, *make_rows("constituency", texts, rep=texts, party=texts)]
    marks = [None, *map(Decimal, ["0", "-1", "0.01", "2", "6", "7.5", "999.99"])]
    uploads = [
        None,
        *make_rows(
            "name",
            [None, "", "a.JPG", "b.pdf"] * 5,
            content=[None, b"", b"1", b"2"],
            verified="YYyN",
        ),
    ]

    grades = [None, " ", "A ", "a", "B+", "🙂", "～"]
    layers = [None, "District", "Cluster", "Circle", "block"]
    boundary_types = [1, 1, 1, 2, 3]

    boundaries = make_rows(
        "bid",
        make_ids(14),
        name=TEXTS,
        hid=range(8, 16),
        btype=boundary_types,
        coord=coords,
        coord_type=layers,
    )
    for index, boundary in enumerate(boundaries):
        boundary["parent"] = rng.choice(
            [None, 0, 77, *make_ids(14)]
            if index < 4
            else make_ids(14)[index - 3 : index]
        )
    stories = make_rows(
        "story_id",
        make_ids(120),
        sid=[None, 77, *make_ids(6)],
        name=texts,
        telephone=texts[:4],
        comments=[*texts, "a\n" * 300],
        email=[None, " ", "a@example.org", "A@example.org", "a@example.org\n"],
        dateofvisit=VISIT_DATES,
        chkboxes=[
            None if answers is None else ",".join(answers)
            for answers in sample_arrays(PACKED_ANSWERS, 4)
        ],
        files=sample_arrays(uploads, 7),
        received_at=[datetime(2023, 1, 1), datetime(2023, 2, 1), datetime(2024, 1, 1)],
    )
    downloads = ("", "MP_é", "a/b", "a.zip")
    site_files = {
        f"{folder}/{name}": None
        for folder in ("rawdata", "reports/English")
        for name in downloads
    }
    site_files |= {
        "feeds/1": json.dumps({"entry": [None, {"link": []}]}),
        "feeds/2": "null",
        "load/0/tb_school.sql": None,
    }
    for delivery in ("1", "é"):
        for name in ("tb_boundary", "tb_address", "tb_school", "coords"):
            site_files[f"load/{delivery}/{name}.sql"] = "\n".join(
                make_insert_statement(rng.choice(list(DUMPS))) for _ in range(40)
            )

    return {
        "boundaries": boundaries,
        "schools": make_rows(
            "sid",
            make_ids(30),
            bid=[77, *make_ids(14)],
            name=TEXTS,
            status=[0, 1, 2],
            coord=coords,
            mla=constituencies,
            mp=constituencies,
            moi=MOTHER_TONGUES,
            cat=[None, "Primary", "primary"],
            dise_code=texts,
            area=texts,
            pincode=texts,
        ),
        "classes": make_rows(
            "clid",
            make_ids(40),
            sid=[None, 77, *make_ids(12)],
            name=["1", "1 ", "\t1", "2", "", "KG"],
        ),
        "students": make_rows(
            "stuid",
            make_ids(80),
            cid=make_ids(60),
            status=[0, 1, 1],
            sex=["male", "female", "Male"],
            mt=MOTHER_TONGUES,
            dob=dates,
        ),
        "enrolments": make_rows(
            "stuid",
            make_ids(85) * 7,
            clid=[77, *make_ids(40)],
            ayid=[101, 102, 102, 103],
            status=[0, 1, 1, 1, 2],
        ),
        "programmes": make_rows(
            "pid",
            [*make_ids(6), 10],
            name=TEXTS,
            start_date=dates,
            btype=boundary_types,
            ayid=[None, 101, 102, 102, 102],
            partner=texts[:6],
            kind=["grade", "mark", "mark", "mark", "Mark", None],
        ),
        "assessments": make_rows(
            "assid",
            make_ids(24),
            pid=[None, 77, *make_ids(6), 10],
            name=TEXTS,
            start_date=dates,
            baseline=[True, False],
        ),
        "questions": make_rows(
            "qid",
            make_ids(60),
            assid=[None, 77, *make_ids(24)],
            maxmarks=marks,
            minmarks=marks,
        ),
        "evaluations": [
            row | {"qid": qid}
            for qid in make_ids(62)
            for row in make_rows(
                "stuid",
                rng.sample(make_ids(85), rng.randint(0, 70)),
                mark=marks,
                grade=grades,
            )
        ],
        "stories": stories + stories[::7],
        "story_questions": make_rows(
            "sqid",
            make_ids(24),
            display=[False, False, True],
            hiertype=[None, 1, 2, 3],
            qtext=texts[:5],
            qfield=[None, "", *"abcd"],
            qtype=[None, "checkbox", "numeric"],
            choices=sample_arrays(sample_arrays([None, "a", "b"], 2), 3),
        ),
        "site_files": [
            {"file_path": path, "body": body} for path, body in site_files.items()
        ],
    }
