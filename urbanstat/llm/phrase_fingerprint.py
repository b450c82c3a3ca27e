"""Lempel-Ziv phrase fingerprints: how much would one text help to compress another?

A text is parsed as by a dictionary compressor: each phrase is the shortest run of bytes that
isn't in the dictionary yet, and then joins it. Texts that share long passages share many
phrases. The phrases are hashed, and the smallest hashes are the fingerprint. The share of equal
values among the smallest of two fingerprints estimates the Jaccard similarity of the phrase sets.

A fingerprint is a text of fixed greatest length, so it can be stored, joined and compared
without the document. Equal texts have equal fingerprints.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

# Hashes kept of a document; the estimate's standard error is at most 0.5 / sqrt(SIZE).
SIZE = 128
# Bytes in a phrase of an ordinary text, about.
USUAL_LENGTH = 3


def phrases(text: bytes) -> set[bytes]:
    """The dictionary that a Lempel-Ziv parse of the text builds; a known rest at the end adds nothing."""
    known: set[bytes] = set()
    start, n = 0, len(text)
    while start < n:
        # All beginnings of a known phrase are known, so the search can start at the usual length.
        end = min(start + USUAL_LENGTH, n)
        if text[start:end] in known:
            while text[start:end] in known:
                if end == n:
                    return known
                end += 1
        else:
            while end > start + 1 and text[start : end - 1] not in known:
                end -= 1
        known.add(text[start:end])
        start = end
    return known


def fingerprint(text: str) -> str:
    """The ``SIZE`` smallest hashes of a text's phrases, each as eight hexadecimal digits."""
    found = phrases(text.encode("utf-8"))
    h = np.fromiter(map(zlib.crc32, found), np.uint32, len(found))
    # A checksum of short phrases is not spread evenly: mix its bits, one to one.
    h ^= h >> np.uint32(16)
    h *= np.uint32(0x85EBCA6B)
    h ^= h >> np.uint32(13)
    h *= np.uint32(0xC2B2AE35)
    h ^= h >> np.uint32(16)
    if len(h) > 4 * SIZE:
        h = np.partition(h, 2 * SIZE)[: 2 * SIZE]
    return np.unique(h)[:SIZE].astype(">u4").tobytes().hex()


@F.pandas_udf(StringType())
def phrase_fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint of each whole text; a null text counts as empty, whose fingerprint is empty."""
    return text.fillna("").map(fingerprint)


def likeness(one: str, other: str) -> float:
    """Estimated similarity of two texts' phrase sets from their fingerprints, 0 to 1."""
    a, b = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (one, other))
    union = np.union1d(a, b)[:SIZE]
    return float(np.isin(union, np.intersect1d(a, b)).mean()) if len(union) else 1.0


@F.pandas_udf(DoubleType())
def fingerprint_likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """:func:`likeness` of two columns of fingerprints.

    Two empty texts are alike (1), an empty one and another aren't (0). Null counts as empty.
    """
    return pd.Series([likeness(a or "", b or "") for a, b in zip(one, other)], dtype="float64")
