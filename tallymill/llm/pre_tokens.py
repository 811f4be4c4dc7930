r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of the standard split pattern:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each character is classified using two characters of lookahead, and each class defines a transition
function of a small finite-state machine. Function composition is associative, so a parallel prefix
scan computes the state at every character at once. The states determine the piece boundaries.
"""

from enum import IntEnum
from functools import cache

import numpy as np
import tiktoken

from tallymill.llm.arrays import Ragged, all_characters

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Characters of context needed before and after a position to decide whether a piece starts there.
LOOK_BEHIND, LOOK_AHEAD = 4, 2

# FINAL_SPACE and FINAL_BLANK are whitespace followed by non-whitespace; only a space attaches to the next piece.
CharKind = IntEnum(
    "Kind",
    "OTHER LETTER NUMBER BLANK FINAL_SPACE FINAL_BLANK SHORT_CONTRACTION LONG_CONTRACTION",
    start=0,
)
State = IntEnum(
    "State",
    "OTHERS LETTERS NUMBERS BLANKS AFTER_SPACE CLOSED ONE_TO_GO TWO_TO_GO",
    start=0,
)


def _next_state(state: State, kind: CharKind) -> tuple[State, bool]:
    """Return the next state and whether the character starts a piece.

    Relies on corresponding ``CharKind`` and ``State`` members having the same value.
    """
    if state in (State.ONE_TO_GO, State.TWO_TO_GO) and kind == CharKind.LETTER:
        return State(state - 1), False
    base_kind = (
        CharKind.OTHER
        if kind in (CharKind.SHORT_CONTRACTION, CharKind.LONG_CONTRACTION)
        else kind
    )
    continues_piece = base_kind == state <= CharKind.BLANK or (
        state == State.AFTER_SPACE and base_kind <= CharKind.NUMBER
    )
    return (State(base_kind), False) if continues_piece else (State(kind), True)


@cache
def _build_transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables for the transition functions of all character sequences.

    A single character's transition id is its ``CharKind`` value. The tables give the composition of two
    transitions at ``256 * first + second``, whether a transition is constant (ignores its input state),
    and whether a kind starts a piece at ``256 * transition + kind``.
    """
    transitions = [
        tuple(_next_state(state, kind)[0] for state in State) for kind in CharKind
    ] + [(State.CLOSED,) * len(State)]
    generators = list(transitions)
    for transition in transitions:
        candidates = dict.fromkeys(
            tuple(generator[state] for state in transition) for generator in generators
        )
        transitions += [
            candidate for candidate in candidates if candidate not in transitions
        ]
    transition_ids = {transition: index for index, transition in enumerate(transitions)}
    composed = np.zeros((256, 256), np.uint8)
    starts_piece = np.zeros((256, 256), bool)
    for index, first in enumerate(transitions):
        composed[index, : len(transitions)] = [
            transition_ids[tuple(second[state] for state in first)]
            for second in transitions
        ]
        starts_piece[index, : len(CharKind)] = [
            _next_state(first[0], kind)[1] for kind in CharKind
        ]
    return (
        composed.ravel(),
        np.array([len(set(transition)) == 1 for transition in transitions]),
        starts_piece.ravel(),
    )


@cache
def character_kinds() -> np.ndarray:
    """Return the base ``CharKind`` of every code point.

    tiktoken's Unicode version may differ from Python's, so the classes are derived by having tiktoken
    match each one against a string of all characters.
    """
    code_points = all_characters().view("<u4")
    all_chars = (
        code_points[(code_points < 0xD800) | (code_points > 0xDFFF)]
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    kinds = np.full(len(code_points), CharKind.OTHER, np.uint8)
    for kind, pattern in {
        CharKind.LETTER: r"\p{L}",
        CharKind.NUMBER: r"\p{N}",
        CharKind.BLANK: r"\s",
    }.items():
        encoding = tiktoken.Encoding(
            kind.name, pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        kinds[
            np.frombuffer(
                bytes(encoding.encode_ordinary(all_chars)).decode().encode("utf-32-le"),
                "<u4",
            )
        ] = kind
    return kinds


def find_piece_starts(code_points: Ragged, kind_lookup: np.ndarray) -> Ragged:
    """Return the start offsets of each text's pieces in the flattened code point array."""
    composed, is_constant, starts_piece = _build_transition_tables()
    kinds = _classify_chars(code_points, kind_lookup)
    text_starts = code_points.bounds[:-1][code_points.lengths > 0]
    scanned = kinds.copy()
    scanned[text_starts] = composed[256 * len(CharKind) :].take(kinds[text_starts])
    stride = 1
    while not is_constant.take(scanned).all():
        scanned[stride:] = composed.take(
            _flat_table_indices(scanned[:-stride], scanned[stride:])
        )
        stride *= 2
    is_start = np.ones(len(kinds), bool)
    is_start[1:] = starts_piece.take(_flat_table_indices(scanned[:-1], kinds[1:]))
    is_start[text_starts] = True
    starts = np.flatnonzero(is_start)
    return Ragged(starts, np.searchsorted(starts, code_points.bounds))


def _flat_table_indices(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return rows.astype(np.uint16) << 8 | columns


def _classify_chars(code_points: Ragged, kind_lookup: np.ndarray) -> np.ndarray:
    kinds = kind_lookup.take(code_points.values)
    is_blank = kinds == CharKind.BLANK.value
    is_final = is_blank & ~np.roll(is_blank, -1)
    is_final[code_points.bounds[1:][code_points.lengths > 0] - 1] = False
    kinds += is_final
    kinds += is_final & (code_points.values != ord(" "))

    apostrophes = np.flatnonzero(code_points.values == ord("'"))
    remaining_chars = (
        code_points.bounds[code_points.row_of(apostrophes) + 1] - apostrophes
    )
    for suffix in CONTRACTIONS:
        matches = apostrophes[remaining_chars > len(suffix)]
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points.values[matches + offset] == ord(letter)]
        kinds[matches] = (
            CharKind.SHORT_CONTRACTION
            if len(suffix) == 1
            else CharKind.LONG_CONTRACTION
        )
    return kinds
