"""A generated study with edge-case values and data skew: one hot key of each kind holds a third of the rows.

All people, responses and malformed strings are synthetic test data.
"""

from datetime import UTC, date, datetime, timedelta
from itertools import count
from random import Random

TEXT_VALUES = [
    *(
        None,
        "",
        " ",
        "  a ",
        "a",
        "A",
        "\u00a0",
        "NULL",
        r"\N",
        "FIN",
        "#a",
        '"a"',
        "a'b",
        "a|b",
        "a;b;",
        "\ufeffa",
    ),
    *(
        "a\tb",
        "a\nb",
        "a\r\nb",
        "a\\",
        r"a\nb",
        "a\x00b",
        "a\x85",
        "a\u2028b",
        "a:\n",
        "12:30",
        "a : ",
        "a::",
        ":",
    ),
    *(
        "Autre (Précisez) :",
        "a (pr",
        "a (PR) (pr(pr) b)",
        "(pr;\n)",
        " (pr)  (pr) ",
        "a (pr (pr",
    ),
    *(
        "été",
        "e\u0301te\u0301",
        "cœur…",
        "“d’un” – €",
        "漢字",
        "😀?",
        "\uff5e",
        "\u2033",
        "x" * 40_000 + "é (précisez)",
    ),
]
NUMBER_VALUES = [
    *(
        "70",
        "70,5",
        " 71.25 ",
        "069",
        "-0",
        "-3",
        "72",
        "73,0",
        "68.5",
        "999",
        "0.000000000000001",
    ),
    *(
        "1e3",
        "NaN",
        "<5",
        "+4",
        "5.",
        ".5",
        "1234567890123456",
        "７０",
        "70\n",
        "",
        None,
    ),
]
DATE_VALUES = [
    *(
        "2020-02-29",
        " 2021-03-01 ",
        "2021-03-02",
        "2021-03-05",
        "2021-03-06",
        "2021-06-30",
        "1583-01-01",
    ),
    *(
        "9999-12-31",
        "1582-12-31",
        "2021-02-29",
        "0000-00-00",
        "2020",
        "2020-3-7",
        "2021-03-01 10:00",
        "2021-03-01\n",
    ),
    *("", " ", None),
]
DETAIL_VALUES = [
    None,
    "",
    " ",
    "Vélo",
    " VELO ",
    "ve\u0301lo",
    "velos",
    "vlo",
    "à pieds",
    "a pie",
    "\u0301",
    "v😀lo",
    "a;b",
]
AILMENTS = [
    "rhume",
    "Rhume ",
    "rhumes",
    "rhumés",
    "rume",
    "grippe",
    "gripe",
    "gripes",
    "otite",
    "😀tite",
    *TEXT_VALUES[:9],
]
CARD_NUMBERS = ["K1", " k1", "K2", "K3", "É4", "é4", "E4", "900003", "", None]
SUBJECT_IDS = [
    "000000",
    "900001 ",
    "",
    None,
    "DÉP-01",
    "dep-01 ",
    " 900002",
    "90\t0\\",
    "900\n001",
    "９００００１",
]

HOT_FORM = -7
HOT_HISTORY_FORM = 2**40
HOT_PATIENT = 5
SKEWED_FILE_NAME = "extr_home_2023-05-27_08~13~20.csv"

_LONG_NAME_PREFIX = "observations_recueillies_pendant_la_periode_d_essai_sur_le_"
_SHARED_QUESTIONS = [
    ("r", [("scolarite", code, f"niveau {code}") for code in (1, 2, 10)]),
    (
        "r",
        [
            ("sommeil_qualite", 1, "Bonne; très"),
            ("sommeil_qualite", -1, None),
            ("sommeil_qualite", None, " "),
        ],
    ),
    ("r", [("budget_loisirs", 0, "0 €"), ("budget_loisirs", 1, "(précisez)")]),
    (
        "cb",
        [
            ("trajet", 1, "Vélo"),
            ("trajet", 2, "À pied"),
            ("trajet", 3, "Vélos"),
            ("trajet", 888, "Autre :"),
        ],
    ),
    (
        "cb",
        [
            ("trajet_NOM", 1, "Nom"),
            ("sans_rien", None, None),
            ("date_choisie", 1, "Oui"),
        ],
    ),
    (
        "t",
        [
            ("poids_kg", None, None),
            ("poids_kg", 4, None),
            ("taille", None, None),
            ("code_carte", None, None),
        ],
    ),
    (
        "ta",
        [
            ("Date_Signature", None, None),
            ("profil_update", None, None),
            ("note.v2", 888, None),
        ],
    ),
    (None, [("titre", None, None)]),
]
_EDGE_CASE_NAMES = [
    "fin",
    "IDSUBJ",
    "form_id",
    "cells",
    "a`b",
    "a;b :",
    "a\\b%",
    "cœur",
    "",
    None,
    "trajet__888_pr",
]
_QUESTIONS = {
    1: [
        *_SHARED_QUESTIONS,
        (
            "t",
            [
                (name, None, None)
                for name in [
                    *_EDGE_CASE_NAMES,
                    _LONG_NAME_PREFIX + "pis",
                    _LONG_NAME_PREFIX + "pas",
                    _LONG_NAME_PREFIX * 2,
                ]
            ],
        ),
    ],
    3: [
        *_SHARED_QUESTIONS,
        (
            "R",
            [
                ("comportement_avec_partenaires_statut_" + "a" * size, 1, "Oui")
                for size in (19, 20)
            ],
        ),
    ],
    5: [
        ("t", [("labo_fer", None, None), ("date_prelevement", None, None)]),
        ("c", [("a_jeun", 1, "À jeun")]),
    ],
    11: [
        (
            "t",
            [
                (f"epi_{name}", None, None)
                for name in "name NAME signe date_debut date_fin soin soin_nom".split()
            ],
        )
    ],
    12: [("t", [("seule", None, None)])],
    40: [("t", [("sans_type", None, None)])],
    None: [("t", [("orpheline", None, None)])],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    definition_tables, inputs_by_type = _generate_form_definitions(rng)
    forms = _forms(rng)
    return {
        **definition_tables,
        **_generate_subjects(rng),
        "forms": forms,
        "form_responses": _generate_responses(rng, forms, inputs_by_type),
        "archive_lines": _generate_archive_lines(rng),
    }


def _generate_form_definitions(
    rng: Random,
) -> tuple[dict[str, list[tuple]], dict[int | None, list[tuple]]]:
    ids = count(1)
    parts = []
    elements = [(999, 998, 1, "t")]
    inputs_by_type = {}
    for form_type, questions in _QUESTIONS.items():
        sections = [(next(ids), form_type, position) for position in (2, None, 2)]
        parts += sections
        for question_type, options in questions:
            elements.append(
                (
                    next(ids),
                    rng.choice(sections)[0],
                    rng.choice([1, 2, None]),
                    question_type,
                )
            )
            for name, code, label in options:
                stored_name = rng.choice(
                    [None, "q1", (name or "").upper().replace("_", ".")]
                )
                position, details = rng.choice([1, 2, 3, None]), (
                    "" if code == 888 else None
                )
                row = (
                    next(ids),
                    elements[-1][0],
                    name,
                    position,
                    code,
                    label,
                    details,
                    stored_name,
                )
                inputs_by_type.setdefault(form_type, []).append(row)
    slot_counts = {
        "epi_name": 3,
        "Epi_Signe": 2,
        "epi_date_debut": 2,
        "epi_date_fin": 1,
        "epi_soin": 1,
        "inconnue": 1,
    }
    slot_specs = [
        (name, episode, n_slots)
        for name, n_slots in slot_counts.items()
        for episode in (1, 2, 10)
    ]
    slot_specs = [
        ("epi_soin", 1, 0),
        ("EPI_NAME", 2, 1),
        *slot_specs,
        ("epi_name", 1, 9),
        ("epi_soin_nom", 1, 1),
    ]
    renames = [
        ("long_a", "a\r"),
        (" long_a", "a"),
        ("long", "l"),
        ("a", "b"),
        ("x", "y"),
        ("x", "z"),
        ("FIN", "f"),
    ]
    return {
        "form_types": [
            (1, "base"),
            (3, "é/t:é *"),
            (5, "base"),
            (9, "diary"),
            (11, ""),
            (12, None),
        ],
        "form_parts": parts,
        "form_part_elems": elements,
        "form_part_elem_inputs": [
            row for input_rows in inputs_by_type.values() for row in input_rows
        ],
        "idxs": [(index, *row) for index, row in enumerate(slot_specs)],
        "std_vars": [
            (prefix,)
            for prefix in (
                "p_ids",
                "POIDS",
                "poids",
                "poids",
                "%date",
                "traj",
                "note\\",
                None,
            )
        ],
        "rename_vars": [*renames, (None, "n"), ("note", ""), ("idsubj", "id")],
    }, inputs_by_type


def _generate_subjects(rng: Random) -> dict[str, list[tuple]]:
    subject_ids = (
        [f"9000{number:02d}" for number in range(14)] + ["900005"] * 10 + SUBJECT_IDS
    )
    cohort_entries = [
        rng.choice(["{}", " {}", "{}\r", "\t{} "]).format(f"9000{number:02d}")
        for number in range(2, 17)
    ]
    cohort_entries += ["900005"] * 8 + [
        *SUBJECT_IDS,
        "9000011",
        "90000",
        "900001 900002",
        "900000\n",
        "# dep-01",
        "Dep-01",
    ]
    rng.shuffle(cohort_entries)
    lines = [(3 * index, line) for index, line in enumerate(cohort_entries)]
    return {"patients": list(enumerate(subject_ids)), "cohort_lines": lines}


def _forms(rng: Random) -> list[tuple]:
    dates = [
        None,
        date(1400, 1, 1),
        date(2021, 12, 31),
        date(2022, 1, 1),
        date(2022, 12, 31),
        date(2023, 1, 1),
    ]
    dates += [date(2021, 3, day) for day in range(1, 8)]
    forms = [
        (HOT_FORM, HOT_PATIENT, 1, dates[2], 0, _random_boundary_timestamp(rng)),
        (HOT_HISTORY_FORM, 3, 11, dates[3], None, None),
    ]
    for patient_id in range(9):
        forms += [
            (2 * patient_id + 1, patient_id, 1, dates[6], 0, None),
            (2 * patient_id + 2, patient_id, 3, dates[4], 24, None),
        ]
    for index in range(150):
        patient_id = rng.choices(
            [HOT_PATIENT, rng.randrange(16), None, 99], [7, 12, 1, 1]
        )[0]
        form_type = rng.choice([1, 1, 1, 3, 3, 3, 3, 3, 5, 5, 11, 11, 11, 12, 40, None])
        month = rng.choice(
            [0, 0, 0, 3, None]
            if form_type == 1
            else [-1, 0, 3, 3, 3, 4, 6, 9, 24, 36, 40, None]
        )
        forms.append(
            (
                index * 20_000,
                patient_id,
                form_type,
                rng.choice(dates),
                month,
                _random_boundary_timestamp(rng),
            )
        )
    return forms


def _random_boundary_timestamp(rng: Random) -> datetime | None:
    """Return a random timestamp on or next to a day, session, data freeze or batch boundary, or None."""
    start = rng.choice(
        [datetime(2022, 7, 1), datetime(2023, 1, 1), datetime(2024, 1, 1), None]
    )
    offset = timedelta(
        minutes=rng.choice([0, 0, 30, 60, 100, 24 * 60]),
        microseconds=rng.choice([-1, 0, 0, 1]),
    )
    return start and start.replace(tzinfo=UTC) + offset


def _random_input_value(rng: Random, name: str | None) -> str | None:
    if "date" in (name or "").lower():
        return rng.choice(DATE_VALUES[:7] if rng.random() < 0.7 else DATE_VALUES)
    values_by_name = {
        "poids_kg": NUMBER_VALUES,
        "taille": NUMBER_VALUES,
        "code_carte": CARD_NUMBERS,
        "epi_name": AILMENTS,
        "epi_signe": AILMENTS,
    }
    return rng.choice(values_by_name.get(name, TEXT_VALUES))


def _generate_responses(
    rng: Random, forms: list[tuple], inputs_by_type: dict[int | None, list[tuple]]
) -> list[tuple]:
    mismatched_inputs = [
        inputs_by_type[1][0],
        inputs_by_type[3][0],
        (None, None, None),
        (77_777, None, None),
    ]
    records = []
    for form_id, _, form_type, *_ in [
        *forms,
        (None, None, 1),
        (None, None, 11),
        (404, None, 3),
        (405, None, 11),
    ]:
        n_responses = {HOT_FORM: 1_500, HOT_HISTORY_FORM: 400}.get(
            form_id, rng.choice([0, 3, 25, 25, 40])
        )
        for _ in range(n_responses):
            input_id, _, name, *_ = rng.choice(
                inputs_by_type[form_type] if rng.random() < 0.95 else mismatched_inputs
            )
            episode_suffix = rng.choice(
                ["_1", "_1", "_1", "_2", "_2", "_10", "_11", "_01", "_1 ", "", "_1000"]
            )
            var_name = (
                f"{name}{episode_suffix}"
                if name and (form_type == 11 or rng.random() < 0.02)
                else None
            )
            use_repeated_value = form_id == HOT_FORM and rng.random() < 0.7
            value_and_detail = (
                ("1", None)
                if use_repeated_value
                else (_random_input_value(rng, name), rng.choice(DETAIL_VALUES))
            )
            records.append(
                (
                    form_id,
                    input_id,
                    var_name,
                    *value_and_detail,
                    _random_boundary_timestamp(rng),
                )
            )
    rng.shuffle(records)
    responses = [(50 * index - 1_000, *record) for index, record in enumerate(records)]
    responses += rng.sample(responses, 200) + [responses[0]] * 300
    rng.shuffle(responses)
    return responses


def _generate_archive_lines(rng: Random) -> list[tuple]:
    header = "idsubj;date_formulaire;long_a__12_pr;long_a_pr__1;long;x__1;note;;FIN;FIN"
    headers_by_file = {
        SKEWED_FILE_NAME: header,
        "extr_home_2024-01-01_00~00~00.csv": header + "\r",
        "extr_a_b_2023-12-31_23~59~59.csv": "idsubj;a;Long;FIN",
        "extr_a_b_2020-02-29_01~02~03.csv": "idsubj;FIN",
        "extr_home_2023-02-29_10~00~00.csv": header,
        "extr_home_2023-02-28_24~00~00.csv": header,
        "extr__2023-02-28_10~00~00.csv": "IDSUBJ;a;FIN",
        "é/../extr: (copie)*.csv": header,
        "": header + ";",
    }
    lines = [
        ("only_empty.csv", 1, "\r"),
        ("extr_diary_2022-01-01_00~00~00.csv", 1, header),
    ]
    for file_name, file_header in headers_by_file.items():
        lines += [(file_name, 0, ""), (file_name, 1, file_header)]
        for index in range(1, 80 if file_name == SKEWED_FILE_NAME else 16):
            n_fields = file_header.count(";") - 1 + rng.choice([0, 0, 0, 0, 1])
            fields = rng.choices(["", "", " ", "NULL", '"a', "b\\", "é😀"], k=n_fields)
            end_marker = rng.choice(["FIN", "FIN", "FIN", "FIN\r", "FIN\r\r", "fin"])
            record = ";".join(
                [
                    rng.choice(["900001", "900001", "900002", "", "idsubj"]),
                    *fields,
                    end_marker,
                ]
            )
            lines.append(
                (
                    file_name,
                    1 + index // 2,
                    rng.choices([record, file_header, "", "FIN"], [12, 1, 1, 1])[0],
                )
            )
    return [(line_id, *line) for line_id, line in enumerate(lines)]
