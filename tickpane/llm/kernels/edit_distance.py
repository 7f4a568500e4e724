"""Approximate substring matching by Levenshtein distance."""


def find_best_match(
    pattern: str, text: str, max_edits: int
) -> tuple[int, int, int] | None:
    """Return ``(edits, start, end)`` for the best match, or None if it exceeds ``max_edits``.

    Ties are broken by earliest end position, then by shortest length.
    """
    start = text.find(pattern)
    if start >= 0:
        return 0, start, start + len(pattern)
    edits, end = _find_best_match_end(pattern, text)
    if edits > max_edits:
        return None
    _, length = _find_best_match_end(
        pattern[::-1], text[max(end - len(pattern) - edits, 0) : end][::-1]
    )
    return edits, end - length, end


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum distance and its earliest end, by Myers' bit-vector algorithm (1999)."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, character in enumerate(text, 1):
        match_mask = char_masks.get(character, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) & full_mask
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_bit) - (horiz_neg >> last_bit)
        if distance < best[0]:
            best = distance, end
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return best
