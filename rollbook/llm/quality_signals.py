"""Heuristic labelling functions and hashed features for the quality classifier.

Neither depends on a language's vocabulary. Most use *word shapes*, in which a run of uppercase
letters is ``A``, a run of other letters ``a`` and a run of digits ``0``: "Hello," is ``Aa,``.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from enum import Flag, auto
from functools import cached_property
from itertools import pairwise
from math import sqrt
from operator import eq
from string import ascii_lowercase, ascii_uppercase, digits
from zlib import crc32

import numpy as np

GOOD, ABSTAIN, JUNK = 1, 0, -1
FEATURE_BUCKETS = 1 << 12
FREQUENT_WORDS = 8

# Non-ASCII characters are treated as lowercase letters.
_LOWERCASE_BYTES = ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_CHAR_CLASS_TABLE = bytes.maketrans(
    ascii_uppercase.encode() + digits.encode() + _LOWERCASE_BYTES,
    b"A" * len(ascii_uppercase) + b"0" * len(digits) + b"a" * len(_LOWERCASE_BYTES),
)
_KEEP_REPEATS_MASK = ~np.isin(np.arange(256), list(b"Aa0"))


class TextProfile:
    """Word and shape statistics of a full text, used to compute its votes and features."""

    def __init__(self, text: str):
        self._bytes = text.encode()
        self.words = self._bytes.split()

    @cached_property
    def shapes(self) -> list[bytes]:
        """The shape of each word."""
        char_classes = np.frombuffer(
            b" " + self._bytes.translate(_CHAR_CLASS_TABLE), np.uint8
        )
        current = char_classes[1:]
        previous = char_classes[:-1]
        return (
            current[(current != previous) | _KEEP_REPEATS_MASK.take(current)]
            .tobytes()
            .split()
        )

    @cached_property
    def shape_counts(self) -> Counter:
        """The number of words with each shape."""
        return Counter(self.shapes)

    @cached_property
    def word_counts(self) -> Counter:
        """The number of occurrences of each word."""
        return Counter(self.words)

    def echoes(self) -> float:
        """Return the fraction of words that repeat the previous word."""
        return sum(map(eq, self.words, self.words[1:])) / len(self.words)

    def dominance(self) -> float:
        """Return the relative frequency of the most common word."""
        return max(self.word_counts.values()) / len(self.words)

    def monotony(self) -> float:
        """Return the fraction of word bigrams that duplicate an earlier bigram."""
        return 1 - (len(set(pairwise(self.words))) + 1) / len(self.words)

    def features(self) -> dict[int, float]:
        """Return hashed features for shapes, shape bigrams, frequent words and repetition.

        Each value is the square root of the summed relative frequencies in its bucket.
        """
        frequencies = {
            b"echoes": self.echoes(),
            b"dominance": self.dominance() - 1 / len(self.words),
        }
        counts = [
            *((b"shape " + shape, n) for shape, n in self.shape_counts.items()),
            *(
                (b"pair %b %b" % bigram, n)
                for bigram, n in Counter(pairwise(self.shapes)).items()
            ),
            *(
                (b"word " + word, n - 1)
                for word, n in self.word_counts.most_common(FREQUENT_WORDS)
            ),
        ]
        frequencies |= {name: count / len(self.words) for name, count in counts}
        buckets: Counter = Counter()
        for name, frequency in frequencies.items():
            buckets[crc32(name) % FEATURE_BUCKETS] += frequency
        return {
            bucket: sqrt(frequency)
            for bucket, frequency in buckets.items()
            if frequency > 0
        }


class JunkType(Flag):
    """Categories of low-quality text."""

    DECORATION = auto()
    SHOUTING = auto()
    MENU = auto()
    REPETITION = auto()


@dataclass(frozen=True)
class Labeller:
    """A labelling function that thresholds a ``measure`` expected to be high for junk of ``kinds``.

    It abstains between its two thresholds, and on texts with fewer than ``min_words`` words.
    """

    measure: Callable[[TextProfile], float]
    good_below: float
    junk_from: float
    min_words: int
    kinds: JunkType

    def vote(self, profile: TextProfile) -> int:
        """Return :data:`GOOD`, :data:`JUNK` or :data:`ABSTAIN` for a text."""
        if len(profile.words) < self.min_words:
            return ABSTAIN
        value = self.measure(profile)
        return (
            JUNK
            if value >= self.junk_from
            else GOOD if value < self.good_below else ABSTAIN
        )


def shape_share(
    pattern: bytes, matching: bool = True
) -> Callable[[TextProfile], float]:
    """Build a measure of the fraction of words whose shape contains a match for ``pattern``.

    If ``matching`` is false, it counts the words without a match instead.
    """
    search = re.compile(pattern).search

    def compute_fraction(profile: TextProfile) -> float:
        counts = profile.shape_counts.items()
        return sum(n for shape, n in counts if bool(search(shape)) == matching) / len(
            profile.words
        )

    return compute_fraction


_PLAIN_WORD_PATTERN = (
    rb"""^["'(]?(Aa?|a|0)(['.,-][Aa0]{1,2}){0,3}["')]?[.,;:!?]?["')]?$"""
)

irregular_word_share = shape_share(_PLAIN_WORD_PATTERN, matching=False)
symbol_share = shape_share(rb"[#$%&*+<=>\\^_{|}~]")
repeated_punctuation_share = shape_share(rb"([^Aa0.])\1")
uppercase_share = shape_share(rb"^[^Aa]*A[^a]*$|aA")
non_alphabetic_share = shape_share(rb"[Aa]", matching=False)
unpunctuated_share = shape_share(rb"a[.,;?!]$", matching=False)

LABELLERS = (
    Labeller(
        irregular_word_share,
        0.2,
        0.35,
        2,
        JunkType.DECORATION | JunkType.SHOUTING | JunkType.MENU,
    ),
    Labeller(symbol_share, 0.1, 0.25, 2, JunkType.DECORATION | JunkType.MENU),
    Labeller(
        repeated_punctuation_share,
        0.1,
        0.25,
        2,
        JunkType.DECORATION | JunkType.SHOUTING,
    ),
    Labeller(uppercase_share, 0.25, 0.5, 4, JunkType.SHOUTING),
    Labeller(non_alphabetic_share, 0.2, 0.35, 20, JunkType.MENU),
    Labeller(
        unpunctuated_share,
        0.97,
        0.99,
        100,
        JunkType.DECORATION | JunkType.SHOUTING | JunkType.MENU,
    ),
    Labeller(TextProfile.echoes, 0.1, 0.3, 8, JunkType.REPETITION),
    Labeller(TextProfile.monotony, 0.5, 0.7, 20, JunkType.REPETITION),
    Labeller(
        TextProfile.dominance, 0.25, 0.35, 20, JunkType.MENU | JunkType.REPETITION
    ),
)
