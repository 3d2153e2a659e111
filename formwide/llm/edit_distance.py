"""Bounded Levenshtein distance using built-in column expressions. Characters are code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formwide.functions.binding import let

# The band of 2 * max_distance + 1 diagonals, plus a carry bit, must fit in a positive 64-bit integer.
MAX_BOUND = 30

_N_COUNTERS = 31
_LOW_BITS = sum(4**counter for counter in range(_N_COUNTERS))


def within_edit_distance(left: Column, right: Column, max_distance: int) -> Column:
    """Check whether two non-null strings differ by at most ``max_distance`` insertions, deletions and substitutions."""
    if not 0 <= max_distance <= MAX_BOUND:
        raise ValueError(f"the bound must be between 0 and {MAX_BOUND}")
    # Reversing both strings or removing a common prefix or suffix preserves the distance, so compare only the rest.
    stripped = let(
        let(F.array(left, right), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    char_arrays = F.transform(
        stripped, lambda text: F.regexp_extract_all(text, F.lit("(?s)."), 0)
    )
    distance = let(
        char_arrays, lambda pair: _banded_distance(pair[0], pair[1], max_distance)
    )
    return F.when(
        F.abs(F.length(left) - F.length(right)) > max_distance, False
    ).otherwise(distance <= max_distance)


def char_count_signature(text: Column) -> Column:
    """Compute a 62-bit signature in which an insertion or deletion flips one bit, and a substitution at most two.

    Each character bucket has a two-bit Gray code counter. The Hamming distance between two signatures therefore
    rules out most pairs of strings with a single instruction.
    """

    def increment_counter(counters: Column, char: Column) -> Column:
        increment = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.ascii(char) % _N_COUNTERS * 2
        )
        return (counters.bitwiseAND(_LOW_BITS) + increment).bitwiseXOR(
            counters.bitwiseAND(~_LOW_BITS)
        )

    def to_gray_code(counters: Column) -> Column:
        return counters.bitwiseXOR(F.shiftright(counters, 1).bitwiseAND(_LOW_BITS))

    zero = F.lit(0).cast("bigint")
    return F.when(text == "", zero).otherwise(
        F.aggregate(F.split(text, ""), zero, increment_counter, to_gray_code)
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, using binary search."""

    def binary_search(max_length: Column) -> Column:
        def extend_prefix(length: Column, step: Column) -> Column:
            next_length = length + step
            prefixes_match = (next_length <= max_length) & (
                F.left(left, next_length) == F.left(right, next_length)
            )
            return F.when(prefixes_match, next_length).otherwise(length)

        return F.aggregate(
            F.lit([2**bit for bit in reversed(range(31))]), F.lit(0), extend_prefix
        )

    return let(F.least(F.length(left), F.length(right)), binary_search)


def _strip_prefix_and_reverse(pair: Column) -> Column:
    prefix_length = common_prefix_length(pair[0], pair[1])
    return let(
        prefix_length,
        lambda n: F.transform(pair, lambda text: F.reverse(F.substr(text, n + 1))),
    )


def _banded_distance(pattern: Column, text: Column, max_distance: int) -> Column:
    """Return the edit distance between two arrays if it is at most ``max_distance``, otherwise some larger value.

    The array lengths must differ by at most ``max_distance``.

    Uses the bit-vector algorithm of Myers (1999) on a diagonal band (Hyyro, 2003). In the matrix column for
    ``text[j]``, bit ``b`` corresponds to ``pattern[j - max_distance + b]``. The ``rises`` and ``falls`` fields mark
    cells with a vertical delta of +1 and -1. The distance is tracked along the diagonal of the last cell.
    """
    band_mask = 2 ** (2 * max_distance + 1) - 1
    last_diagonal = F.size(pattern) - F.size(text) + max_distance

    def make_state(
        vertical_pos: Column, vertical_neg: Column, distance: Column
    ) -> Column:
        values = {"rises": vertical_pos, "falls": vertical_neg, "distance": distance}
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    def advance(state: Column, j: Column) -> Column:
        vertical_pos = state["rises"]
        vertical_neg = state["falls"]
        match_bits = (
            F.when(F.get(pattern, j - max_distance + b) == text[j], 2**b).otherwise(0)
            for b in range(2 * max_distance + 1)
        )

        def compute_diagonal_zero(match_mask: Column) -> Column:
            carry = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
                vertical_pos
            )
            return (
                carry.bitwiseOR(match_mask)
                .bitwiseOR(vertical_neg)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(diagonal_zero: Column) -> Column:
            horizontal_pos = vertical_neg.bitwiseOR(
                F.bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
            )
            shifted = F.shiftright(diagonal_zero, 1)
            next_vertical_pos = (
                diagonal_zero.bitwiseAND(vertical_pos)
                .bitwiseOR(F.bitwise_not(shifted.bitwiseOR(horizontal_pos)))
                .bitwiseAND(band_mask)
            )
            return make_state(
                next_vertical_pos,
                shifted.bitwiseAND(horizontal_pos),
                state["distance"] + 1 - F.getbit(diagonal_zero, last_diagonal),
            )

        next_state = let(
            let(sum(match_bits), compute_diagonal_zero), compute_next_state
        )
        return F.when(state["distance"] > max_distance, state).otherwise(next_state)

    padding_mask = 2**max_distance - 1
    initial_state = make_state(
        F.lit(band_mask - padding_mask),
        F.lit(padding_mask),
        F.abs(last_diagonal - max_distance),
    )
    return F.aggregate(F.transform(text, lambda _, j: j), initial_state, advance)[
        "distance"
    ]
