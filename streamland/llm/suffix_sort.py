"""Sort strings with long common prefixes: shallow quicksort, then blind tries."""

from __future__ import annotations

WORD = 8
SHALLOW_DEPTH = 64


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes that two strings share."""
    length = min(len(a), len(b))
    differing = int.from_bytes(a[:length], "big") ^ int.from_bytes(b[:length], "big")
    return length - (differing.bit_length() + 7) // 8


def _byte(text: bytes, depth: int) -> int:
    """The byte at a depth, or -1 behind the end, so a prefix sorts first."""
    return text[depth] if depth < len(text) else -1


def trie_order(texts: list[bytes], rows: list[int]) -> list[int]:
    """Order rows by a blind trie, whose nodes keep only a depth and one byte per branch.

    A string first follows branches without looking at the bytes between them,
    ends at some leaf, and one comparison with that leaf tells where it leaves
    the trie.
    """
    leaf, node = (lambda row: ("leaf", [row])), (lambda depth, branches: ("node", depth, branches))
    root = leaf(rows[0])
    for row in rows[1:]:
        text, at = texts[row], root
        while at[0] == "node":
            at = at[2].get(_byte(text, at[1])) or next(iter(at[2].values()))
        other = texts[at[1][0]]
        if text == other:
            at[1].append(row)
            continue
        shared = common_prefix(text, other)
        parent, branch, at = None, None, root
        while at[0] == "node" and at[1] < shared:
            parent, branch = at, _byte(text, at[1])
            at = at[2][branch]
        if at[0] == "node" and at[1] == shared:
            at[2][_byte(text, shared)] = leaf(row)
            continue
        split = node(shared, {_byte(other, shared): at, _byte(text, shared): leaf(row)})
        if parent is None:
            root = split
        else:
            parent[2][branch] = split
    order: list[int] = []
    waiting = [root]
    while waiting:
        at = waiting.pop()
        if at[0] == "leaf":
            order.extend(at[1])
        else:
            waiting.extend(at[2][byte] for byte in sorted(at[2], reverse=True))
    return order


def sorted_order(texts: list[bytes]) -> list[int]:
    """Row numbers of the texts in byte order.

    Multikey quicksort compares eight bytes at a time down to a shallow depth;
    groups that still agree there are ordered by a blind trie.
    """
    order: list[int] = []
    waiting = [(list(range(len(texts))), 0)]
    while waiting:
        rows, depth = waiting.pop()
        if len(rows) < 2:
            order.extend(rows)
            continue
        if depth >= SHALLOW_DEPTH:
            order.extend(trie_order(texts, rows))
            continue
        words = [texts[row][depth : depth + WORD] for row in rows]
        pivot = words[len(words) // 2]
        same = [row for row, word in zip(rows, words) if word == pivot]
        # A word cut short by the end of its text has nothing behind it.
        waiting.append(([row for row, word in zip(rows, words) if word > pivot], depth))
        waiting.append((same, depth + WORD if len(pivot) == WORD else SHALLOW_DEPTH))
        waiting.append(([row for row, word in zip(rows, words) if word < pivot], depth))
    return order
