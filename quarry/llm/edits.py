"""Edit distances by Myers' bit-parallel method: one column of the table per step, held in one integer."""

from __future__ import annotations

from os.path import commonprefix


def _masks(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for k, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << k
    return masks


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements that turn ``a`` into ``b``."""
    if not a or not b:
        return len(a) + len(b)
    return _columns(a, b, anywhere=False)[0]


def within(a: str, b: str, most: float) -> bool:
    """Whether at most ``most`` edits turn ``a`` into ``b``; unlike texts are given up early."""
    if abs(len(a) - len(b)) > most:
        return False
    # Equal ends need no edits.
    head = len(commonprefix([a, b]))
    a, b = a[head:], b[head:]
    tail = len(commonprefix([a[::-1], b[::-1]]))
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    if not a or not b:
        return len(a) + len(b) <= most
    full, top, masks = (1 << len(a)) - 1, 1 << (len(a) - 1), _masks(a)
    up, down = full, 0
    # The distance of all of ``a`` to the part of ``b`` so far, less what the rest of ``b`` can take off it.
    least = len(a) - len(b)
    for char in b:
        same = masks.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise = down | (full & ~(diagonal | up))
        fall = up & diagonal
        least += 2 if rise & top else 0 if fall & top else 1
        if least > most:
            return False
        rise = (rise << 1 | 1) & full
        fall = fall << 1 & full
        up = fall | (full & ~(diagonal | rise))
        down = rise & diagonal
    return True


def find_close(pattern: str, text: str) -> tuple[int, int]:
    """The least distance of ``pattern`` to any substring of ``text``, and where that substring ends."""
    return _columns(pattern, text, anywhere=True)


def _columns(pattern: str, text: str, anywhere: bool) -> tuple[int, int]:
    size = len(pattern)
    full, top, masks = (1 << size) - 1, 1 << (size - 1), _masks(pattern)
    up, down, now = full, 0, size  # rising and falling steps of the column, and its last value
    best, end = size, 0
    carry = 0 if anywhere else 1
    for k, char in enumerate(text, 1):
        same = masks.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise = down | (full & ~(diagonal | up))
        fall = up & diagonal
        if rise & top:
            now += 1
        elif fall & top:
            now -= 1
        rise = (rise << 1 | carry) & full
        fall = fall << 1 & full
        up = fall | (full & ~(diagonal | rise))
        down = rise & diagonal
        if now < best:
            best, end = now, k
    return (best, end) if anywhere else (now, len(text))
