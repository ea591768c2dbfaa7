"""Alignments between two tokenizations, and a monoid for merging them across byte ranges.

An alignment is encoded as a *tape*: an array of little-endian 32-bit entries, ``2 * id`` for a token from tokenizer A
and ``2 * id + 1`` for one from B. A *cut* is a token boundary shared by both. The tape lists the groups between cuts
in order, each with its A tokens first, so a group ends at any B token that is not followed by another B token.

Each token is assigned to the byte range it ends in. A range alone cannot determine where its first group starts
or its last group ends, so those two groups are left open.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rollbook.session import register_module_by_value

register_module_by_value(__name__)

ENTRY_DTYPE = np.dtype("<i4")


class Fragment(NamedTuple):
    """A byte range's partial alignment: the tapes before its first cut, between its first and last, and after its last.

    If the range has no cut, all its tokens are in ``prefix`` and ``closed`` is None.
    """

    prefix: bytes | None
    closed: bytes | None
    suffix: bytes | None


EMPTY_FRAGMENT = Fragment(b"", None, b"")
# Sentinel for bytes that do not round-trip through a tokenizer. It is the absorbing element of ``compose``.
UNALIGNED_FRAGMENT = Fragment(None, None, None)


def decode_tape(tape: bytes) -> np.ndarray:
    return np.frombuffer(tape, ENTRY_DTYPE)


def is_b_token(tokens: np.ndarray) -> np.ndarray:
    return (tokens & 1).astype(bool)


def group_end_mask(tokens: np.ndarray) -> np.ndarray:
    """Return a mask of each tokenizer's last token in each group. ``tokens`` must consist of complete groups."""
    return np.diff(is_b_token(tokens), append=False)


def extract_fragment(
    tape: bytes | None, lengths: np.ndarray, start: int, end: int
) -> Fragment:
    """Extract the fragment for bytes ``start`` to ``end`` from a tape of complete groups, given each entry's byte length."""
    if tape is None:
        return UNALIGNED_FRAGMENT
    tokens = decode_tape(tape)
    is_b = is_b_token(tokens)
    sizes = lengths.take(tokens)
    b_ends = np.cumsum(sizes * is_b)
    ends = np.where(is_b, b_ends, np.cumsum(sizes) - b_ends)
    in_range = (start < ends) & (ends <= end)
    range_tape = tokens[in_range].tobytes()
    boundaries = (
        np.flatnonzero((is_b & group_end_mask(tokens))[in_range]) + 1
    ) * ENTRY_DTYPE.itemsize
    if not len(boundaries):
        return Fragment(range_tape, None, b"")
    return Fragment(
        range_tape[: boundaries[0]],
        range_tape[boundaries[0] : boundaries[-1]],
        range_tape[boundaries[-1] :],
    )


def compose(left: Fragment, right: Fragment) -> Fragment:
    """Merge the fragments of two adjacent ranges. This is associative, with ``EMPTY_FRAGMENT`` as the identity."""
    if UNALIGNED_FRAGMENT in (left, right):
        return UNALIGNED_FRAGMENT
    if left.closed is None:
        return right._replace(prefix=_merge_into_group(left.prefix + right.prefix))
    boundary_group = _merge_into_group(left.suffix + right.prefix)
    if right.closed is None:
        return left._replace(suffix=boundary_group)
    return Fragment(
        left.prefix, b"".join((left.closed, boundary_group, right.closed)), right.suffix
    )


def compose_fragments(fragments: list[Fragment]) -> Fragment:
    """Compose fragments by tree reduction, so that each tape is copied only O(log n) times."""
    if len(fragments) < 2:
        return fragments[0] if fragments else EMPTY_FRAGMENT
    mid = len(fragments) // 2
    return compose(
        compose_fragments(fragments[:mid]), compose_fragments(fragments[mid:])
    )


def _merge_into_group(tape: bytes) -> bytes:
    tokens = decode_tape(tape)
    return tokens[np.argsort(is_b_token(tokens), kind="stable")].tobytes()


def finalize_tape(fragment: Fragment) -> np.ndarray:
    """Return a complete text's alignment, or an empty array if it has none. The text boundaries close any open groups."""
    return decode_tape(b"".join(filter(None, fragment)))
