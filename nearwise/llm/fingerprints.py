"""Homomorphic fingerprints of a text's multiset of paragraphs, using only built-in expressions.

Each paragraph is hashed to a vector of ``LANES`` integers. A fingerprint is the hex-encoded sum of
these vectors modulo 2^32 (Bellare and Micciancio, "A new paradigm for collision-free hashing",
1997). It therefore depends on paragraph counts but not on their order, paragraphs can be added or
removed incrementally, and a corpus fingerprint is the sum of its document fingerprints.

Each lane of a paragraph is a random multiple of 2^16, plus or minus 1. The upper 16 bits of the sums
distinguish multisets. The lower 16 bits are a random projection of the paragraph counts, used to
estimate the similarity of two texts. The hashes are not designed to resist adversarial input.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANES = 64
LINE_BREAKS = r"\r?\n"

_MODULUS, _HALF = 1 << 32, 1 << 16


def fingerprint_documents(docs: DataFrame, separator: str = LINE_BREAKS) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's full ``text``.

    Null and empty texts get an all-zero fingerprint. Rows are processed independently, regardless
    of id. Other columns are preserved, but an existing ``fingerprint`` column is overwritten. Empty
    input produces empty output.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text"), separator))


def fingerprint(text: Column, separator: str = LINE_BREAKS) -> Column:
    """Split ``text`` on the ``separator`` regex and fingerprint the non-empty paragraphs."""
    paragraphs = F.split(F.coalesce(text.cast("string"), F.lit("")), separator)
    seeds = F.transform(
        F.array_remove(paragraphs, ""), lambda paragraph: F.unhex(F.md5(paragraph))
    )

    def add_paragraph(acc: Column, seed: Column) -> Column:
        # Bit 1 of the hash contributes 0 or 2, so subtracting 1 gives a sign of -1 or +1.
        bit_mask = _MODULUS - _HALF + 2
        return F.transform(
            acc,
            lambda lane_sum, lane_idx: lane_sum
            + F.xxhash64(lane_idx, seed).bitwiseAND(bit_mask)
            - 1,
        )

    return F.aggregate(
        seeds, F.array_repeat(F.lit(0).cast("long"), LANES), add_paragraph, _to_hex
    )


def add_to_fingerprint(base: Column, delta: Column) -> Column:
    """Return the ``base`` fingerprint after adding the paragraphs with fingerprint ``delta``."""
    return _combine_lanes(base, delta, lambda left, right: left + right)


def delete(base: Column, delta: Column) -> Column:
    """Return the ``base`` fingerprint after removing the paragraphs with fingerprint ``delta``."""
    return _combine_lanes(base, delta, lambda left, right: left - right)


def total(fingerprints: Column) -> Column:
    """Aggregate a group's fingerprints into the combined fingerprint of all its texts."""
    lane_sums = (
        F.sum(_parse_lane(fingerprints, F.lit(lane_idx)).cast("decimal(28)"))
        for lane_idx in range(LANES)
    )
    return _to_hex(
        F.array(*(F.coalesce(s % _MODULUS, F.lit(0)).cast("long") for s in lane_sums))
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs that two texts share, from 0 to 1.

    Equal fingerprints return 1. Otherwise the estimate has a standard error of about 0.07.
    """

    def accumulate_products(acc: Column, pair: Column) -> Column:
        x, y = pair[0], pair[1]
        return F.array(acc[0] + x * y, acc[1] + x * x + y * y - x * y)

    def compute_tanimoto(acc: Column) -> Column:
        return F.greatest(F.lit(0.0), F.try_divide(acc[0], acc[1]))

    pairs = F.zip_with(
        _projection(left), _projection(right), lambda a, b: F.array(a, b)
    )
    estimate = F.aggregate(
        pairs,
        F.array_repeat(F.lit(0).cast("long"), 2),
        accumulate_products,
        compute_tanimoto,
    )
    return F.when(left == right, 1.0).when(left != right, estimate)


def _parse_lane(hex_digits: Column, lane_idx: Column) -> Column:
    return F.conv(F.substring(hex_digits, lane_idx * 8 + 1, 8), 16, 10).cast("long")


def _lanes(hex_digits: Column) -> Column:
    hex_lanes = F.regexp_extract_all(hex_digits, F.lit(".{8}"), 0)
    return F.transform(
        hex_lanes, lambda hex_lane: F.conv(hex_lane, 16, 10).cast("long")
    )


def _projection(hex_digits: Column) -> Column:
    """Return the lower 16 bits of each lane as a signed integer."""
    return F.transform(
        _lanes(hex_digits), lambda lane: (lane + _HALF // 2) % _HALF - _HALF // 2
    )


def _combine_lanes(
    left: Column, right: Column, operation: Callable[[Column, Column], Column]
) -> Column:
    return _to_hex(F.zip_with(_lanes(left), _lanes(right), operation))


def _to_hex(lanes: Column) -> Column:
    hex_lanes = F.transform(
        lanes, lambda lane: F.lpad(F.hex(lane.bitwiseAND(_MODULUS - 1)), 8, "0")
    )
    return F.lower(F.array_join(hex_lanes, ""))
