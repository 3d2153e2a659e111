"""Pack checkbox responses into one bitmask per form.

About 90% of responses are checkboxes, for which only presence matters. Bitwise OR is idempotent and
order-independent, so each scan task pre-aggregates a form's checkboxes into a few integers, and only those
are shuffled, once.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwide.scale.small import (
    broadcast_if_small,
    nested_literal,
    isin_integers,
    create_local_df,
)

# Every response updates every word of a mask, so a longer mask would cost more than it saves.
MAX_MASK_BITS = 4_096

_WORD_BITS = 64


def build_checkbox_masks(responses: DataFrame, input_ids: Sequence[int]) -> DataFrame:
    """Return ``form_id`` and the ``ticks`` bitmask, with bit n set if the form has a response to ``input_ids[n]``."""
    if not input_ids:
        return create_local_df(
            responses.sparkSession, [], "form_id bigint, ticks array<bigint>"
        )
    bit_positions = [
        (input_id, *divmod(bit_no, _WORD_BITS))
        for bit_no, input_id in enumerate(input_ids)
    ]
    bit_lookup = create_local_df(
        responses.sparkSession, bit_positions, "input_id bigint, word int, bit int"
    )
    word_exprs = (
        f"bit_or(if(word = {word}, shiftleft(1L, bit), 0L))"
        for word in range(math.ceil(len(bit_positions) / _WORD_BITS))
    )
    checkbox_responses = responses.where(
        isin_integers("input_id", input_ids) & F.col("form_id").isNotNull()
    )
    mask = F.expr(f"array({', '.join(word_exprs)})")
    return (
        checkbox_responses.join(broadcast_if_small(bit_lookup), "input_id")
        .groupBy("form_id")
        .agg(mask.alias("ticks"))
    )


def is_bit_set(bit_no: Column) -> Column:
    """Return whether the given bit of ``ticks`` is set, or null if the mask is null."""
    word = F.get("ticks", F.shiftright(bit_no, 6))
    return F.bit_get(word, bit_no.bitwiseAND(_WORD_BITS - 1)) == 1


def explode_checkbox_masks(masks: DataFrame, input_ids: Sequence[int]) -> DataFrame:
    """Explode ``ticks`` into one row per set bit, with the corresponding ``input_id``."""
    nonzero_words = masks.selectExpr(
        "*", "posexplode(ticks) AS (_word_no, _word)"
    ).where("_word <> 0")
    set_bits = nonzero_words.selectExpr(
        "*", f"explode(sequence(0, {_WORD_BITS - 1})) AS _bit"
    ).where("bit_get(_word, _bit) = 1")
    input_id = F.get(
        nested_literal(list(input_ids), "array<bigint>"),
        F.col("_word_no") * _WORD_BITS + F.col("_bit"),
    )
    return set_bits.withColumn("input_id", input_id).drop(
        "ticks", "_word_no", "_word", "_bit"
    )
