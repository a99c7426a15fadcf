"""Restore words obfuscated with look-alike characters, spacing or repetition.

Obfuscation is modelled as a noisy channel. Each run of identical characters has a few candidate
decodings, each with a penalty: the run itself, one or two copies of a letter that it equals or
resembles, or the empty string. The Viterbi algorithm finds the path through this lattice that
minimizes the sum of the penalties and the character model costs.

Spans with explicit signs of obfuscation are decoded first. Doubled letters and spaces within words
do not count as such signs, so a second pass scores them with the model and decodes the unlikely ones.
"""

from collections.abc import Callable
from itertools import groupby, pairwise
from math import inf, log

import numpy as np

from nearwise.kernels.arrays import iter_group_indices
from nearwise.llm.character_model import (
    NUM_CONTEXTS,
    GAP,
    NGRAM_ORDER,
    SYMBOLS,
    SpanFinder,
    encode_symbol_ngrams,
    char_to_symbol,
)
from nearwise.llm.text import Characters

# Maps digits and symbols to the letters they can stand for.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "bg",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}
# Maps Cyrillic and Greek letters to their Latin look-alikes.
HOMOGLYPHS = dict(zip("аеіјорсѕухαιονρ", "aeijopcsyxaiovp"))
# Characters inserted between letters to split a word, including invisible ones.
SEPARATORS = " .-_*~/\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH JOINER}"

# Penalties use the same unit as the character model: natural log-odds.
_SUBSTITUTED = 2.0
_DROPPED = 1.0
_DOUBLED = 3.0
_STRETCHED = 1.0
# Look-alikes among letters and spaces between single letters are rarely meant literally.
_ODD_LITERAL, _JOINED = 4.0, -2.0
# Penalty for dropping a space or collapsing a doubled letter with no other sign of obfuscation.
_UNHINTED_PENALTY = 6.0
# Prune paths whose cost exceeds the best path's by more than this.
_BEAM_THRESHOLD = 16.0
_MAX_CACHE_ENTRIES = 200_000

_SPACE, _LATIN, _LETTER, _LEET, _ENDS_WORDS, _HOMOGLYPH, _SEPARATOR = (
    1 << n for n in range(7)
)
_LINE_BREAK = 1 << 7

LatticeCandidate = tuple[str, list[int], float]


class Decoder:
    """Deobfuscates texts using character model costs, and caches recently decoded spans."""

    def __init__(self, costs: np.ndarray):
        self._costs = costs
        self._marked: dict[str, str] = {}
        self._unmarked: dict[str, str] = {}

    def restore(self, texts: list[str]) -> list[str]:
        """Replace each suspicious or unlikely span in the texts with its most likely decoding."""
        texts = self._rewrite(texts, find_suspicious_spans, self.decode, self._marked)
        return self._rewrite(
            texts, self._unlikely_stretches, self._mend, self._unmarked
        )

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a span that starts and ends on word boundaries."""
        return "".join(
            output for _, output in self._best_path(span, get_lattice_candidates)
        )

    def _mend(self, span: str) -> str:
        """Decode a span of plain letters, accepting only changes that produce a plausible word."""
        path = self._best_path(span, _get_literal_candidates)
        decoded_parts = []
        for _, steps in groupby(path, lambda step: step[1].isspace()):
            original, output = map("".join, zip(*steps))
            decoded_parts.append(
                output if output == original or self._is_wordlike(output) else original
            )
        return "".join(decoded_parts)

    def _is_wordlike(self, word: str) -> bool:
        """Return whether a word is more likely under the model than under a uniform distribution."""
        ngrams = encode_symbol_ngrams(np.array([*map(char_to_symbol, word), GAP]))
        return self._costs[ngrams].mean() < log(SYMBOLS)

    def _unlikely_stretches(
        self, characters: Characters
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find spans of words whose cost drops sharply when a doubled letter or space is removed.

        The threshold is half the penalty, because one obfuscation in a word masks part of the cost
        of another.
        """
        symbols = characters.translate(char_to_symbol)
        codes = characters.translate(_lower, np.uint32)
        ngrams = encode_symbol_ngrams(symbols)
        boundaries = np.flatnonzero(np.diff(symbols != GAP, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        doubled = np.flatnonzero((codes[:-1] == codes[1:]) & (symbols[1:] != GAP)) + 1
        doubled = doubled[
            self._savings(symbols, ngrams, doubled, doubled + 1) > _UNHINTED_PENALTY / 2
        ]
        is_unlikely = np.zeros(len(starts), bool)
        is_joined = np.zeros(len(starts) + 1, bool)
        is_unlikely[np.searchsorted(starts, doubled, "right") - 1] = True
        is_blank_gap = np.logical_and.reduceat(
            characters.translate(_is_blank, bool), boundaries
        )[1:-1:2]
        is_joined[1:-1] = is_blank_gap & (
            self._savings(symbols, ngrams, ends[:-1], starts[1:])
            > _UNHINTED_PENALTY / 2
        )
        is_unlikely |= is_joined[:-1] | is_joined[1:]
        return starts[is_unlikely & ~is_joined[:-1]], ends[is_unlikely & ~is_joined[1:]]

    def _savings(
        self,
        symbols: np.ndarray,
        ngrams: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return the cost reduction from deleting each range of letters or gaps after a letter."""
        ngram = ngrams.take(starts)
        within_word = np.ones(len(starts), bool)
        savings = self._costs.take(ngram)
        context = ngram // SYMBOLS
        for offset in range(NGRAM_ORDER - 1):
            symbol = symbols.take(stops + offset, mode="clip")
            ngram = context * SYMBOLS + symbol
            original_ngram = ngrams.take(stops + offset, mode="clip")
            savings += (
                self._costs.take(original_ngram) - self._costs.take(ngram)
            ) * within_word
            context = ngram % NUM_CONTEXTS
            within_word = within_word & (symbol != GAP)
        return savings

    @staticmethod
    def _rewrite(
        texts: list[str],
        find_spans: SpanFinder,
        decode_span: Callable[[str], str],
        cache: dict[str, str],
    ) -> list[str]:
        def decode_cached(span: str) -> str:
            if span not in cache:
                if len(cache) >= _MAX_CACHE_ENTRIES:
                    cache.clear()
                if len(span) > 64:
                    return decode_span(span)
                cache[span] = decode_span(span)
            return cache[span]

        characters = Characters(texts)
        starts, ends = find_spans(characters)
        text_indices = characters.text_of(starts)
        bounds = (
            np.column_stack([starts, ends]) - characters.offsets[text_indices, None]
        )
        restored = list(texts)
        for text_idx, span_indices in iter_group_indices(text_indices):
            split_points = [0, *bounds[span_indices].ravel().tolist(), None]
            parts = [
                texts[text_idx][start:stop] for start, stop in pairwise(split_points)
            ]
            parts[1::2] = map(decode_cached, parts[1::2])
            restored[text_idx] = "".join(parts)
        return restored

    def _best_path(
        self, span: str, get_candidates: Callable[[str], list[LatticeCandidate]]
    ) -> list[tuple[str, str]]:
        """Return ``(character run, output)`` pairs along the lowest-cost path."""
        cost_at = self._costs.item
        char_runs = ["".join(x) for _, x in groupby(span, str.lower)]
        # Lowest-cost path to each context, with its output stored as a linked list of backpointers.
        paths: dict[int, tuple] = {0: (0.0, None)}
        beam_cutoff = _BEAM_THRESHOLD
        for char_run in char_runs:
            next_paths = {}
            min_cost = inf
            candidates = get_candidates(char_run)
            for context, (cost, backpointer) in paths.items():
                for output, symbols, penalty in (
                    candidates if cost <= beam_cutoff else ()
                ):
                    next_context, total_cost = context, cost + penalty
                    for symbol in symbols:
                        if ngram := next_context * SYMBOLS + symbol:
                            next_context = symbol and ngram % NUM_CONTEXTS
                            total_cost = total_cost + cost_at(ngram)
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (backpointer, output)
                        min_cost = min(min_cost, total_cost)
            paths, beam_cutoff = next_paths, min_cost + _BEAM_THRESHOLD
        best_context = min(
            paths,
            key=lambda ctx: paths[ctx][0] + (ctx and cost_at(ctx * SYMBOLS + GAP)),
        )
        outputs, backpointer = [], paths[best_context][1]
        while backpointer:
            backpointer, output = backpointer
            outputs.append(output)
        return list(zip(char_runs, reversed(outputs)))


def _get_literal_candidates(written: str) -> list[LatticeCandidate]:
    """Return candidates for a run of one letter or space in a span with no sign of obfuscation."""
    symbol = char_to_symbol(written[0])
    penalties = {written[:copies].strip(): _UNHINTED_PENALTY for copies in (1, 2)} | {
        written: 0.0
    }
    return [
        (output, [symbol] * len(output), penalty)
        for output, penalty in penalties.items()
    ]


def get_lattice_candidates(written: str) -> list[LatticeCandidate]:
    """Return the ``(output, symbols, penalty)`` candidates for a run of identical characters."""
    first_char, run_length = written[0], len(written)
    substitutes = LEETSPEAK.get(first_char) or HOMOGLYPHS.get(first_char.lower(), "")
    is_suspicious = substitutes and (run_length == 1 or first_char.isalpha())
    candidates = [
        (
            written,
            [char_to_symbol(first_char)] * run_length,
            _ODD_LITERAL if is_suspicious else 0,
        )
    ]
    if first_char in SEPARATORS or _is_blank(first_char):
        candidates.append(
            ("", [], _JOINED if first_char.isspace() else _DROPPED * run_length)
        )
    for letter in (first_char if first_char.isalpha() else "") + substitutes:
        for copies in range(1, min(run_length, 2) + 1):
            penalty = (
                0
                if run_length == copies
                else _DOUBLED if run_length == 2 else _STRETCHED
            )
            penalty += 0 if letter == first_char else _SUBSTITUTED * min(run_length, 3)
            candidates.append(
                (letter * copies, [char_to_symbol(letter)] * copies, penalty)
            )
    return candidates


def find_suspicious_spans(characters: Characters) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of spans that may be obfuscated.

    A word is flagged if it has leetspeak, a homoglyph or a separator among its letters, a tripled
    letter, or three consecutive doubled letters. Sequences of three or more single-letter words are
    also flagged.
    """
    flags = characters.translate(_char_flags)
    codes = characters.codes
    boundaries = np.flatnonzero(np.diff((flags & _SPACE) == 0, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]

    def has_flag(positions: np.ndarray, mask: int) -> np.ndarray:
        return (flags[positions] & mask) != 0

    candidates = np.flatnonzero((flags & (_LEET | _HOMOGLYPH | _SEPARATOR)) != 0)
    prev_is_letter = has_flag(candidates - 1, _LETTER)
    next_is_letter = has_flag(candidates + 1, _LETTER)
    is_obfuscated = (
        has_flag(candidates, _LEET) & next_is_letter
        | has_flag(candidates, _ENDS_WORDS) & prev_is_letter
    )
    is_obfuscated |= (
        has_flag(candidates, _SEPARATOR)
        & prev_is_letter
        & has_flag(candidates + 1, _LETTER | _ENDS_WORDS)
    )
    is_obfuscated |= has_flag(candidates, _HOMOGLYPH) & (
        has_flag(candidates - 1, _LATIN) | has_flag(candidates + 1, _LATIN)
    )
    doubled = np.flatnonzero(codes[:-1] == codes[1:])
    doubled = doubled[has_flag(doubled, _LETTER)]
    elongated = (
        doubled[1:][np.diff(doubled) == 1],
        doubled[2:][doubled[2:] - doubled[:-2] == 4],
    )
    suspicious_positions = np.concatenate([candidates[is_obfuscated], *elongated])
    is_suspicious = np.zeros(len(starts), bool)
    is_suspicious[np.searchsorted(starts, suspicious_positions, "right") - 1] = True

    is_letter_like = (flags & (_LETTER | _ENDS_WORDS)) != 0
    is_single_letter = np.add.reduceat(is_letter_like, starts, dtype=np.int32) == 1
    line_numbers = np.searchsorted(np.flatnonzero(flags & _LINE_BREAK), starts)
    is_spaced_pair = (
        is_single_letter[:-1]
        & is_single_letter[1:]
        & (line_numbers[:-1] == line_numbers[1:])
    )
    is_spaced_pair = np.pad(is_spaced_pair, 1)[: len(starts) + 1]
    is_joined = is_spaced_pair & (
        np.roll(is_spaced_pair, 1) | np.roll(is_spaced_pair, -1)
    )
    is_suspicious |= is_joined[:-1] | is_joined[1:]
    return starts[is_suspicious & ~is_joined[:-1]], ends[is_suspicious & ~is_joined[1:]]


def _lower(character: str) -> int:
    return ord(character.lower()[0])


def _is_blank(character: str) -> bool:
    """Return whether a character is whitespace other than a line break."""
    return character.isspace() and character.splitlines() == [character]


def _char_flags(character: str) -> int:
    if character.isspace():
        return _SPACE if _is_blank(character) else _SPACE | _LINE_BREAK
    return (
        _LETTER * character.isalpha()
        | _LATIN * (character.isalpha() and character.isascii())
        | _LEET * (character in LEETSPEAK)
        | _ENDS_WORDS * (character in LEETSPEAK and character not in "!*|")
        | _HOMOGLYPH * (character.lower() in HOMOGLYPHS)
        | _SEPARATOR * (character in SEPARATORS)
    )
