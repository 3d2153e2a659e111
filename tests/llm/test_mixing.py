"""Tests that source mixing meets its targets, interleaves sources and is independent of input partitioning."""

import itertools
from collections import Counter

import pytest

from formwide.llm.mixing import MixConfig, mix_sources, plan_mix
from tests.llm.corpora import documents, generate_text
from tests.support import settings

MAX_DOC_WORDS = 9
SOURCES = ["B"] * 300 + ["a"] * 200 + ["z"] * 400 + ["é"] * 10 + [None] * 90
ROWS = [
    (n, generate_text(n, n % (MAX_DOC_WORDS + 1)) or None, source)
    for n, source in enumerate(SOURCES)
]


def collect_mix_plan(spark, config, rows=ROWS):
    return (
        plan_mix(documents(spark, rows, "source string"), config)
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(scope="module")
def planned(spark):
    return collect_mix_plan(spark, MixConfig((5, 2, 1)))


def test_excess_budget_of_capped_source_is_redistributed_by_weight(planned):
    words_per_weight = (4_500 - 3 * 45) / (5 + 2 + 1 + 2)
    targets = {
        "B": 5 * words_per_weight,
        "a": 2 * words_per_weight,
        "z": words_per_weight,
        "é": 3 * 45,
        None: 2 * words_per_weight,
    }
    assert {row.source: row.target for row in planned} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(
            row.taken for row in planned if row.source == source
        ) == pytest.approx(target, abs=2 * MAX_DOC_WORDS)


def test_documents_repeat_only_after_source_is_exhausted(planned):
    repeats = {
        name: {
            len(row.mix_offsets) for row in planned if row.source == name and row.size
        }
        for name in SOURCES
    }
    assert (repeats["B"], repeats["z"], repeats["é"]) == ({1, 2}, {0, 1}, {3})
    assert all(row.taken == row.size * len(row.mix_offsets) for row in planned)


def test_samples_fill_budget_contiguously_and_every_prefix_is_proportional(planned):
    samples = sorted(
        (offset, row.size, row.source, row.target)
        for row in planned
        for offset in row.mix_offsets
    )
    *starts, total = itertools.accumulate(
        (size for _, size, _, _ in samples), initial=0
    )
    assert (
        starts == [offset for offset, *_ in samples]
        and 4_500 - MAX_DOC_WORDS < total <= 4_500
    )
    words_by_source = Counter()
    for offset, size, source, target in samples:
        words_by_source[source] += size
        assert words_by_source[source] == pytest.approx(
            offset * target / 4_500, abs=3 * MAX_DOC_WORDS
        )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(spark, planned, large):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert collect_mix_plan(spark, MixConfig((5, 2, 1)), ROWS[::-1]) == planned
    assert collect_mix_plan(spark, MixConfig((5, 2, 1), seed=1)) != planned


def test_named_weights_exclude_unlisted_sources_and_budget_may_be_unreachable(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "a b", "y"),
        (None, "c", None),
        (3, "", "x"),
    ]
    mixed_df = mix_sources(
        documents(spark, rows, "source string"),
        MixConfig({"x": 1, None: 4}, budget=9, max_repeats=2),
    )
    assert Counter((row.doc_id, row.source) for row in mixed_df.collect()) == {
        (1, "x"): 4,
        (None, None): 2,
    }


@pytest.mark.parametrize(
    "options",
    [{"weights": ()}, {"weights": {"x": -1}}, {"weights": (1,), "max_repeats": 0}],
)
def test_invalid_config_raises_value_error(options):
    with pytest.raises(ValueError):
        MixConfig(**options)
