"""Finding the pre-tokens of a byte-level BPE split pattern without a regular expression.

The pattern is the common one for 50k byte-level vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each code point has a class, and each class is a transition function on the states of a small automaton
that tells what kind of token is open.  Composing such functions is associative, and only few different
functions come out of it, so they are numbered and composed by table lookups.  A prefix scan over the
numbers gives the state after every character of a whole batch of texts at once.  Where a token starts
follows from the states and classes beside it.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import tiktoken

# Classes of code points.  Letters that can follow an apostrophe in a contraction have their own.
RESET, SPACE, BLANK, LETTER, NUMBER, OTHER, QUOTE, STMD, R, V, L, E = range(12)
_LETTERS = (LETTER, STMD, R, V, L, E)

# States: what is open after a character.
#   ROOM      nothing, or white space other than a space: a quote here opens a token of its own
#   GAP       a space: it joins the visible character that follows
#   WORD, DIGITS, SIGNS   a run of letters, numbers or other characters
#   TICK      a quote that opened a token, so that a contraction may follow
#   TICK_R, TICK_V, TICK_L   such a quote and one letter of 're, 've or 'll
#   SHORT     a whole contraction: whatever follows starts a token
ROOM, GAP, WORD, DIGITS, SIGNS, TICK, TICK_R, TICK_V, TICK_L, SHORT = range(10)
SEPARATOR = "\ud800"  # a lone surrogate, which no valid text holds, stands between texts
BLOCK = 128


def _next_state(state: int, kind: int) -> int:
    if kind in (RESET, BLANK):
        return ROOM
    if kind == SPACE:
        return GAP
    if kind == NUMBER:
        return DIGITS
    if kind == OTHER:
        return SIGNS
    if kind == QUOTE:
        return SIGNS if state in (GAP, SIGNS, TICK) else TICK
    if state == TICK:
        return {STMD: SHORT, R: TICK_R, V: TICK_V, L: TICK_L}.get(kind, WORD)
    if (state, kind) in ((TICK_R, E), (TICK_V, E), (TICK_L, L)):
        return SHORT
    return WORD


@cache
def _functions() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the classes' functions, the composition table, and each function's values."""
    known = {tuple(range(10)): 0}
    of_class = []
    for kind in range(12):
        f = tuple(_next_state(s, kind) for s in range(10))
        of_class.append(known.setdefault(f, len(known)))
    generators = [list(known)[i] for i in sorted(set(of_class))]
    queue = list(known)
    while queue:
        f = queue.pop()
        for g in generators:
            h = tuple(g[x] for x in f)
            if h not in known:
                known[h] = len(known)
                queue.append(h)
    values = np.array(list(known), np.uint8)
    composed = np.array([[known[tuple(g[x] for x in f)] for g in known] for f in known], np.uint8)
    return np.array(of_class, np.uint8), composed, values


def _members(unicode_class: str) -> np.ndarray:
    """Code points of a Unicode class by tiktoken's tables, which are newer than Python's."""
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    matcher = tiktoken.Encoding("classes", pat_str=unicode_class, special_tokens={},
                                mergeable_ranks={bytes([b]): b for b in range(256)})
    return np.frombuffer(bytes(matcher.encode_ordinary(every)).decode().encode("utf-32-le"), np.uint32)


@cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110000, OTHER, np.uint8)
    table[_members(r"\p{L}")], table[_members(r"\p{N}")] = LETTER, NUMBER
    blanks = [*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    table[blanks] = BLANK
    for characters, kind in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("r", R), ("v", V), ("l", L), ("e", E)):
        table[[ord(c) for c in characters]] = kind
    table[ord(SEPARATOR)] = RESET
    return table


def _starts_token(before: int, kind: int, after: int) -> bool:
    """Whether a token starts at a character, by the state before it and the class after it."""
    if kind in (SPACE, BLANK):  # a run is one token, but its last character stands apart before a visible one
        return before not in (ROOM, GAP) or after not in (RESET, SPACE, BLANK)
    if before == GAP:
        return False
    if kind in _LETTERS:
        if before == TICK:  # goes on with a contraction, or else leaves the quote alone
            return not (kind == STMD or (kind, after) in ((R, E), (V, E), (L, L)))
        return before not in (WORD, TICK_R, TICK_V, TICK_L)
    if kind == NUMBER:
        return before != DIGITS
    return before not in (SIGNS, TICK)


@cache
def _starts() -> np.ndarray:
    """``_starts_token`` for every case; class 0 after the last character stands for the end."""
    return np.array([_starts_token(s, k, a) for s in range(10) for k in range(12) for a in range(12)])


def _scan(codes: np.ndarray, composed: np.ndarray) -> np.ndarray:
    """Numbers of the functions composed from the start up to each place."""
    if len(codes) <= BLOCK:
        out = codes.copy()
        for i in range(1, len(out)):
            out[i] = composed[out[i - 1], out[i]]
        return out
    rows = -(-len(codes) // BLOCK)
    padded = np.zeros(rows * BLOCK, codes.dtype)  # number 0 is the identity
    padded[:len(codes)] = codes
    grid = np.ascontiguousarray(padded.reshape(rows, BLOCK).T)  # a block is a column, a step is a row
    for i in range(1, BLOCK):
        grid[i] = composed[grid[i - 1], grid[i]]
    before = np.zeros(rows, codes.dtype)
    before[1:] = _scan(grid[-1], composed)[:-1]
    return composed[before, grid].T.reshape(-1)[:len(codes)]


def token_starts(texts: str) -> np.ndarray:
    """Places in ``texts`` (several texts joined by ``SEPARATOR``) where a pre-token starts.

    A separator counts as a token of its own.
    """
    points = np.frombuffer(texts.encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(points):
        return np.zeros(0, np.int64)
    kind = _classes()[points]
    of_class, composed, values = _functions()
    state = values[_scan(of_class[kind], composed), ROOM]

    place = np.zeros(len(kind), np.uint16)
    place[1:] = state[:-1]
    place *= 12
    place += kind
    place *= 12
    place[:-1] += kind[1:]
    start = _starts()[place]
    reset = np.flatnonzero(kind == RESET)
    start[0] = True
    start[reset] = True
    start[reset[reset + 1 < len(kind)] + 1] = True
    return np.flatnonzero(start)
