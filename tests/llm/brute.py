"""Plain single-machine versions of the corpus operators, for comparison."""

from __future__ import annotations

import hashlib


def repeats_removed(documents: list[tuple[int, str | None]], window: int, words: bool) -> dict[int, tuple]:
    """id -> (units, removed, digest of what is left)."""
    seen: dict = {}
    out = {}
    for key, text in sorted(documents, key=lambda d: d[0]):
        content = (text or "").encode()
        units = content.split() if words else content
        gone = bytearray(len(units))
        for i in range(len(units) - window + 1):
            part = tuple(units[i:i + window]) if words else units[i:i + window]
            if seen.setdefault(part, (key, i)) != (key, i):
                gone[i:i + window] = b"\1" * window
        left = [units[i] if words else units[i:i + 1] for i in range(len(units)) if not gone[i]]
        digest = hashlib.sha256((b" " if words else b"").join(left)).hexdigest()
        out[key] = (len(units), sum(gone), digest)
    return out
