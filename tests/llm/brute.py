"""Plain Python statements of what the corpus operators compute."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(text or "")


def roots(n, links):
    """Smallest index that each of n items reaches."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def prose(seed, n):
    """Made-up text of n words for tests."""
    import random

    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghijklm") for _ in range(pick.randint(2, 7))) for _ in range(n))
