"""An example study small enough to verify by hand. All people and responses are synthetic test data."""

from datetime import UTC, date, datetime


def form(
    form_id: int,
    patient_id: int | None,
    form_type: int,
    form_date: date | None = None,
    month: int | None = 0,
) -> tuple:
    return (form_id, patient_id, form_type, form_date, month, None)


def make_response(
    response_id: int,
    form_id: int | None,
    input_id: int | None,
    val: str | None = "1",
    detail: str | None = None,
    saved_at: datetime | None = None,
) -> tuple:
    return (response_id, form_id, input_id, None, val, detail, saved_at)


def make_history_response(
    response_id: int, form_id: int, var_name: str, val: str | None
) -> tuple:
    return (response_id, form_id, None, var_name, val, None, None)


def make_timestamp(day: int, hour: int, minute: int = 0, second: int = 0) -> datetime:
    return datetime(2021, 3, day, hour, minute, second, tzinfo=UTC)


LONG_NAME = "satisfaction_avec_fournisseurs_pour_livraison_des_commandes"
SHORTENED_NAME = "stsfcton_avc_furnssurs_pur_lvrisn_ds_cmmnds__0"

EXAMPLE_TABLES = {
    "form_types": [(1, "base"), (3, "follow"), (11, "hist")],
    "form_parts": [(12, 1, 2), (11, 1, 1), (31, 3, 1), (111, 11, 1)],
    "form_part_elems": [
        (101, 11, 1, None),
        (102, 11, 2, "r"),
        (103, 11, 3, "cb"),
        (104, 12, 1, "t"),
        (105, 12, 2, "c"),
        (301, 31, 1, "t"),
        (1101, 111, 1, "t"),
    ],
    "form_part_elem_inputs": [
        (101, 102, "niveau", 1, 1, "Élevé", None, None),
        (102, 102, "niveau", 2, 2, "Moyen; faible", None, "q102"),
        (111, 102, "niveau", 2, 10, "Nul", None, None),
        (103, 103, "canal", 1, 1, None, None, "canal__1"),
        (104, 103, "canal", 2, 888, "Autre (précisez) :", "t", None),
        (105, 103, "canal_nom", 3, None, "Nom", None, None),
        (106, 104, "date_envoi", 1, None, None, None, None),
        (107, 104, "quantite", 2, None, None, None, None),
        (108, 105, "date_dernier_achat", 1, 1, "Moins d’un an", None, None),
        (109, 105, "accord", 2, None, "Oui", None, None),
        (110, 105, LONG_NAME, 3, 0, "Non", None, None),
        (112, 101, "titre", 1, None, None, None, "kept"),
        (301, 301, "poids_kg", 1, None, None, None, None),
        (302, 301, "Date_rdv", 2, None, None, None, None),
        (303, 301, "note", 3, None, None, None, None),
        (1101, 1101, "epi_name", 1, None, None, None, None),
        (1102, 1101, "epi_date_debut", 2, None, None, None, None),
    ],
    "idxs": [(1, "epi_name", 1, 2), (2, "epi_date_debut", 1, 1), (3, "epi_name", 2, 2)],
    "std_vars": [("p_ids",), ("poids",), ("DATE_",)],
    "patients": [
        (0, "000000"),
        (1, "900001"),
        (2, "900002"),
        (3, "000903"),
        (4, "900004"),
    ],
    "cohort_lines": [
        (1, "000000"),
        (2, "900002\r"),
        (3, " 000903"),
        (4, "900001"),
        (5, "900002"),
        (6, "9000041"),
    ],
    "forms": [
        form(10, 1, 1, date(2020, 3, 7)),
        form(20, 2, 1, month=3),
        form(40, 4, 1, date(2020, 5, 1)),
        form(13, 1, 3, date(2020, 6, 7), 3),
        form(11, 1, 11, date(2020, 3, 7)),
    ],
    "form_responses": [
        make_response(1, 10, 102),
        make_response(2, 10, 103),
        make_response(3, 10, 104, detail="radio;web"),
        make_response(4, 10, 106, "2020-02-01"),
        make_response(5, 10, 107, "12"),
        make_response(6, 10, 108),
        make_response(7, 10, 109),
        make_response(8, 40, 101),
        make_response(9, 13, 301, "70,5"),
        make_response(10, 13, 303, "non exportée"),
        make_history_response(11, 11, "epi_name_1", "rhume"),
        make_history_response(12, 11, "EPI_NAME_1", "otite"),
        make_history_response(13, 11, "epi_date_debut_1", "2019-05-01"),
    ],
}


def extend_example_tables(**extra_rows: list[tuple]) -> dict[str, list[tuple]]:
    """Return the example tables with extra rows appended to the named tables."""
    return EXAMPLE_TABLES | {
        name: [*EXAMPLE_TABLES.get(name, []), *rows]
        for name, rows in extra_rows.items()
    }
