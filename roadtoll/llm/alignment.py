"""Smith-Waterman (1981) local sequence alignment, computed one row of the scoring matrix at a time."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell packs the score into the high bits and the start offset into the low bits, so one max propagates both.
_SCORE_UNIT = 1 << 32


class Alignment(NamedTuple):
    """The best alignment score and the span ``passage[start:stop]`` that achieves it."""

    score: int
    start: int
    stop: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Find the best local alignment of ``query`` in ``passage``, using memory linear in the passage length."""
    zero_score_row = np.arange(len(passage) + 1)
    gap_penalties = zero_score_row * (GAP * _SCORE_UNIT)
    row, best = zero_score_row, Alignment(0, 0, 0)
    for symbol in query:
        diagonal_scores = row[:-1] + np.where(
            passage == symbol, MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        row = np.maximum(zero_score_row, row + GAP * _SCORE_UNIT)
        np.maximum(row[1:], diagonal_scores, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        stop = int((row // _SCORE_UNIT).argmax())
        score, start = divmod(int(row[stop]), _SCORE_UNIT)
        if score > best.score:
            best = Alignment(score, start, stop)
    return best
