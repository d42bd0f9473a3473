"""Streaming Viterbi segmentation of a character sequence into vocabulary pieces."""

from collections.abc import Callable, Collection, Hashable, Iterable, Iterator
from sys import intern

# Maps (previous piece, piece) to a score of at most 0. The previous piece is "" at the start.
TransitionScorer = Callable[[str, str], float]

_TRANSITION_CACHE_SIZE = 2**20


class Memo(dict):
    """A dict that memoizes a function, computing each value on first access."""

    __slots__ = ("_compute",)

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: Hashable):
        value = self[key] = self._compute(key)
        return value


class StreamingViterbi:
    """Segments text into `pieces` or fallback single characters, maximizing the total score.

    Only boundaries within the maximum piece length of the latest character can still be extended.
    Once their best paths converge on one boundary, everything before it is final and is emitted
    and discarded, so a text of any length needs a window of only a few pieces.
    """

    def __init__(self, pieces: Collection[str], transition: TransitionScorer) -> None:
        self._pieces = pieces
        self._transition = transition
        self._longest = max(map(len, pieces), default=1)
        self._prefixes = {
            piece[:n] for piece in pieces for n in range(1, len(piece) + 1)
        }
        self._forget()

    def split(self, characters: Iterable[str]) -> Iterator[str]:
        if self._steps > _TRANSITION_CACHE_SIZE:
            self._forget()
        max_piece_len = self._longest
        # The best score and last piece for each boundary since the last convergence point.
        window = [(0.0, "")]
        state = self._states[""]
        next_check = 2 * max_piece_len
        for character in characters:
            state, candidates = state[character]
            best = None
            for offset, piece, scores in candidates:
                score, prev_piece = window[offset]
                score += scores[prev_piece]
                if best is None or score > best[0]:
                    best = score, piece
                    if score == 0:
                        break
            window.append(best)
            if len(window) > next_check:
                convergence_point = _find_convergence_point(window, max_piece_len)
                yield from _backtrack_path(window, convergence_point)
                del window[:convergence_point]
                next_check = len(window) + max(max_piece_len, len(window) // 2)
        yield from _backtrack_path(window, len(window) - 1)

    def _forget(self) -> None:
        self._states, self._scores, self._steps = (
            Memo(self._state),
            Memo(self._scores_of),
            0,
        )

    def _scores_of(self, piece: str) -> Memo:
        def score_transition(prev_piece: str) -> float:
            self._steps += 1
            return self._transition(prev_piece, piece)

        return Memo(score_transition)

    def _state(self, suffix: str) -> Memo:
        """Return a lazy map from each character to the next state and the pieces ending there.

        A state represents the longest `suffix` of the text that is a prefix of some piece.
        """

        def advance(character: str) -> tuple[Memo, list[tuple[int, str, Memo]]]:
            self._steps += 1
            suffixes = [(suffix + character)[n:] for n in range(len(suffix) + 1)]
            pieces = [intern(s) for s in suffixes if s in self._pieces or len(s) == 1]
            next_state = self._states[
                next((s for s in suffixes if s in self._prefixes), "")
            ]
            return next_state, [
                (-len(piece), piece, self._scores[piece]) for piece in pieces
            ]

        return Memo(advance)


def _find_convergence_point(window: list[tuple[float, str]], max_piece_len: int) -> int:
    """Return the latest boundary shared by the best paths to all still-extendable boundaries."""
    heads = set(range(len(window) - max_piece_len, len(window)))
    while len(heads) > 1:
        latest = max(heads)
        heads.remove(latest)
        heads.add(latest - len(window[latest][1]))
    return heads.pop()


def _backtrack_path(window: list[tuple[float, str]], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(window[boundary][1])
        boundary -= len(path[-1])
    return path[::-1]
