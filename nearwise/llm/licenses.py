"""Detect license texts and notices in documents using patience alignment against templates."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from nearwise.kernels.arrays import to_numpy
from nearwise.llm.documents import repartition_if_small, apply_text_udf
from nearwise.llm.license_templates import TEMPLATES, Template
from nearwise.llm.patience import Pair, align
from nearwise.llm.text import (
    Characters,
    Words,
    fold_alphanumeric,
    lengths_to_offsets,
    lengths_to_run_ids,
)

_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: long, end: long>>"
)
# Maximum word count of the one inserted phrase allowed in any notice, e.g. "terms of the".
_PHRASE_WORDS = 5


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add a ``licenses`` column of ``(license, coverage, start, end)`` matches in text order.

    Matching ignores case and punctuation. ``coverage`` is the fraction of a template's words that
    align with the character range from ``start`` to ``end``. Both the coverage and the fraction of
    aligned words within that range must be at least ``min_coverage``; the latter excludes one
    inserted phrase of up to five words. When matches overlap, the one with the most aligned and
    fewest unaligned words is reported, with ties broken by template order.

    Null and empty texts have no matches. Rows are scanned independently, including those with null
    or duplicate ids. Other columns are preserved, but an existing ``licenses`` column is
    overwritten. Empty input produces empty output.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError(
            f"min_coverage must be above 0 and at most 1, not {min_coverage}"
        )
    scanner = LicenseScanner(templates, min_coverage)
    arrow_type = to_arrow_type(DataType.fromDDL(_MATCHES_SCHEMA))
    matches = apply_text_udf(
        lambda texts: pa.array(scanner.scan(texts), arrow_type), _MATCHES_SCHEMA
    )
    return repartition_if_small(docs).withColumn("licenses", matches)


class _Match(NamedTuple):
    """A template match spanning word indices ``first`` to ``last``. Better matches sort first."""

    flaws: int
    template: int
    first: int
    last: int
    coverage: float


class LicenseScanner:
    """Aligns texts against license templates that are pre-encoded as word ids."""

    def __init__(self, templates: Sequence[Template], min_coverage: float):
        template_hashes = [_hash_words(template.text) for template in templates]
        if not template_hashes or not all(map(len, template_hashes)):
            raise ValueError("there must be templates, each with at least one word")
        self._names = [t.license for t in templates]
        self._min_coverage = min_coverage
        self._vocabulary = pa.array(np.unique(np.concatenate(template_hashes)))
        self._words = [self._number(hashes).tolist() for hashes in template_hashes]
        self._essential = [
            set(self._number(_hash_words(t.essential)).tolist()) for t in templates
        ]
        self._needed = np.array(
            [ceil(min_coverage * len(words) - 1e-9) for words in self._words]
        )
        vocab_size = len(self._vocabulary) + 1
        self._uses = np.array(
            [np.bincount(w, minlength=vocab_size) for w in self._words], np.float32
        )

    def scan(self, texts: list[str]) -> list[list[tuple]]:
        """Return each text's matches, skipping templates that share too few words with it."""
        characters = Characters(texts)
        words = Words(characters, fold_alphanumeric)
        word_ids = self._number(words.hashes)
        offsets = lengths_to_offsets(words.per_text)
        word_presence = np.zeros((len(texts), self._uses.shape[1]), np.float32)
        word_presence[lengths_to_run_ids(words.per_text), word_ids] = 1
        is_candidate = word_presence @ self._uses.T >= self._needed
        matches_per_text: list[list[tuple]] = [[] for _ in texts]
        for text_idx in np.flatnonzero(is_candidate.any(axis=1)).tolist():
            text_word_ids, has_word = (
                word_ids[offsets[text_idx] : offsets[text_idx + 1]],
                word_presence[text_idx],
            )
            candidates = np.flatnonzero(is_candidate[text_idx]).tolist()
            candidates = [
                t
                for t in candidates
                if all(has_word[word_id] for word_id in self._essential[t])
            ]
            for match in _remove_overlaps(
                [m for t in candidates for m in self._matches(text_word_ids, t)]
            ):
                start = (
                    words.starts[offsets[text_idx] + match.first]
                    - characters.offsets[text_idx]
                )
                end = (
                    words.ends[offsets[text_idx] + match.last]
                    - characters.offsets[text_idx]
                )
                matches_per_text[text_idx].append(
                    (self._names[match.template], match.coverage, start, end)
                )
        return matches_per_text

    def _number(self, hashes: np.ndarray) -> np.ndarray:
        """Map word hashes to vocabulary ids. Out-of-vocabulary words share the id after the last."""
        word_ids = pc.index_in(pa.array(hashes), self._vocabulary)
        return to_numpy(word_ids.fill_null(len(self._vocabulary)))

    def _matches(self, word_ids: np.ndarray, template_idx: int) -> Iterator[_Match]:
        """Align the template with every window that contains enough of its words, densest first.

        Anchors must be unique, and in a long text they are only unique within such a window.
        """
        template_words = self._words[template_idx]
        min_aligned = self._needed[template_idx]
        window_size = int(len(template_words) / self._min_coverage)
        starts = np.flatnonzero(self._uses[template_idx].take(word_ids))
        window_indices = np.arange(len(starts))
        density = np.searchsorted(starts, starts + len(template_words)) - window_indices
        is_candidate = (
            np.searchsorted(starts, starts + window_size + _PHRASE_WORDS)
            - window_indices
            >= min_aligned
        )
        for window_idx in window_indices[is_candidate][
            np.argsort(-density[is_candidate], kind="stable")
        ].tolist():
            if not is_candidate[window_idx]:
                continue
            start, matches = int(starts[window_idx]), []
            # The wider window may repeat words that are unique anchors in the narrower one.
            for width in (window_size, window_size + _PHRASE_WORDS):
                pairs = align(word_ids[start : start + width].tolist(), template_words)
                matches += (
                    self._accepted(pairs, start, template_idx)
                    if len(pairs) >= min_aligned
                    else ()
                )
            if matches:
                yield (best_match := min(matches))
                is_candidate[
                    slice(
                        *np.searchsorted(
                            starts, [best_match.first, best_match.last + 1]
                        )
                    )
                ] = False

    def _accepted(
        self, pairs: list[Pair], start: int, template_idx: int
    ) -> Iterator[_Match]:
        """Yield an alignment's valid matches, trying no inserted phrase and then each short gap."""
        template_words = self._words[template_idx]
        min_aligned = self._needed[template_idx]
        gaps = [
            (next_pos, next_pos - prev_pos - 1)
            for (prev_pos, _), (next_pos, _) in pairwise(pairs)
        ]
        for ignored_gap in [
            {},
            *({gap_end: size} for gap_end, size in gaps if 0 < size <= _PHRASE_WORDS),
        ]:
            segment = self._dense_part(pairs, ignored_gap)
            aligned_words = {template_words[position] for _, position in segment}
            if (
                len(segment) >= min_aligned
                and self._essential[template_idx] <= aligned_words
            ):
                first = start + segment[0][0]
                last = start + segment[-1][0]
                num_ignored = sum(
                    ignored_gap.get(position, 0) for position, _ in segment[1:]
                )
                if len(segment) >= self._min_coverage * (
                    last - first + 1 - num_ignored
                ):
                    num_unaligned = (
                        len(template_words) + last - first + 1 - 2 * len(segment)
                    )
                    coverage = len(segment) / len(template_words)
                    yield _Match(
                        num_unaligned - len(segment),
                        template_idx,
                        first,
                        last,
                        coverage,
                    )

    @staticmethod
    def _dense_part(pairs: list[Pair], ignored_gap: dict[int, int]) -> list[Pair]:
        """Return the best contiguous segment, scoring +1 per pair and -0.5 per inserted word.

        ``ignored_gap`` maps a position to the number of preceding words exempt from the penalty.
        """
        best_slice = slice(0)
        best_score = 0.0
        segment_start = 0
        score = 0.0
        for i, (position, _) in enumerate(pairs):
            if i:
                score -= (
                    position - pairs[i - 1][0] - 1 - ignored_gap.get(position, 0)
                ) / 2
            if score < 0:
                segment_start, score = i, 0.0
            score += 1
            if score > best_score:
                best_slice = slice(segment_start, i + 1)
                best_score = score
        return pairs[best_slice]


def _hash_words(text: str) -> np.ndarray:
    return Words(Characters([text]), fold_alphanumeric).hashes


def _remove_overlaps(matches: list[_Match]) -> list[_Match]:
    covered_positions, selected = set(), []
    for match in sorted(matches):
        match_positions = range(match.first, match.last + 1)
        if covered_positions.isdisjoint(match_positions):
            covered_positions.update(match_positions)
            selected.append(match)
    return sorted(selected, key=lambda match: match.first)
