"""Tests for recoding, typing and labelling."""

import pytest
from formwide.operators import codes
from formwide.plans.analysis import saved_codes
from formwide.scale.small import create_local_df
from formwide.sources.store import Store
from tests.example_study import extend_example_tables, form, make_history_response
from tests.support import rows, make_study


@pytest.mark.parametrize("embedded", [True, False])
@pytest.mark.parametrize(
    ("code_blanks", "expected"),
    [(False, [3, None, 2, None, 1]), (True, [4, 1, 3, 1, 2])],
)
def test_codes_are_assigned_in_sorted_value_order(
    spark, monkeypatch, embedded, code_blanks, expected
):
    if not embedded:
        monkeypatch.setattr(codes, "MAX_EMBEDDED_CODES", 0)
    texts = ["b", "", "a", "  ", "B"]
    records_df = create_local_df(
        spark,
        [(i, ["free", text]) for i, text in enumerate(texts)],
        "at int, cells array<string>",
    )
    code_table = codes.CodeTable(codes.fit_codes(records_df, [2], code_blanks))
    recoded_df = codes.apply_codes(records_df, code_table, [2], width=2)
    assert rows(recoded_df, "at", "codes") == [
        (i, [None, code]) for i, code in enumerate(expected)
    ]


def test_saved_codes_are_stable_when_slots_change(spark, example, tmp_path):
    saved_codes.extend_saved_codes(spark, example, tmp_path, starts=[])
    responses = [
        make_history_response(20 + i, 12, "epi_name_1", text)
        for i, text in enumerate(["asthme", "otite", "toux"])
    ]
    extra_slots = [(-1, "epi_name", 0, 1), (0, "epi_name", 1, 3)]
    updated_study = make_study(
        spark,
        extend_example_tables(
            idxs=extra_slots, forms=[form(12, 2, 11)], form_responses=responses
        ),
    )
    for _ in range(2):
        extended_df = saved_codes.extend_saved_codes(
            spark, updated_study, tmp_path, starts=[]
        )
        assert rows(extended_df, "column_name", "code", "value") == [
            ("epi_name_1_1", 1, "rhume"),
            ("epi_name_1_1", 2, "asthme"),
            ("epi_name_1_2", 1, "otite"),
            ("epi_name_1_3", 1, "toux"),
        ]
    assert Store(spark, str(tmp_path)).version == 2
