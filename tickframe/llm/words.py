"""Word and shingle hashes of whole texts, computed for a batch of documents at once."""

from __future__ import annotations

import numpy as np
import xxhash

#: Lower-cases A-Z and turns ASCII punctuation into spaces, so that copies differing in those still agree.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else 32 if c < 128 and not chr(c).isalnum() else c for c in range(256))
_STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and the number of words of each text.

    Words are separated by ASCII white space. A null text has no words.
    """
    found = [np.empty(0, np.uint64)]
    for text in texts:  # one by one, since a word takes several times its bytes as an object
        words = text.split() if text else []
        found.append(np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64))
    return np.concatenate(found), np.array([len(hashes) for hashes in found[1:]], np.int64)


def shingle_hashes(hashes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside one text, and their number in each text."""
    if len(hashes) < width:
        return np.empty(0, np.uint64), np.zeros(len(counts), np.int64)
    last = len(hashes) - width + 1
    mixed = np.zeros(last, np.uint64)
    for k in range(width):
        mixed = (mixed ^ hashes[k : k + last]) * _STEP
        mixed ^= mixed >> np.uint64(29)
    left = np.repeat(np.cumsum(counts), counts)[:last] - np.arange(last)  # words from here to the end of the text
    return mixed[left >= width], np.maximum(counts - width + 1, 0)
