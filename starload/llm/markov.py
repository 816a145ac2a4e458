"""Two character-level Markov models that distinguish random strings from ordinary identifiers."""

from __future__ import annotations

import random
import re
import string
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from starload.llm.batches import count_features
from starload.llm.ragged import Ragged

# The character classes used in keys. Code 0 is any other byte, and the start-of-string padding.
_CLASSES = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_-")
ALPHABET = "".join(_CLASSES)
CODES = np.array([ALPHABET.find(chr(byte)) + 1 for byte in range(256)])

# Common encodings of random bytes: hex, base32, base36, base62, and standard and URL-safe base64.
_ENCODINGS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)

# Words commonly used in source code identifiers and config keys.
PROGRAMMING_WORDS = """
abstract access account action adapter address application argument array attribute authentication
backup batch binary block browser buffer builder button cache callback change channel check child
class click client close column command component config connection container content context
control convert count create current customer database date default delete description dialog
directory disable display document download element enable encoding engine entry environment error
event exception execute export extension factory field file filter find format frame function
generate get global group handler header height helper http image implementation import index
information initial input instance interface internal invalid item java json key language layout
length library limit list listener load local lock logger main manager mapping maximum memory
message method minimum model module name network node number object offset open option order
output override package page parameter parent parse path payment pixel policy pool position
process product profile project property provider proxy public query queue range read record
register remove render repository request resource response result retry return runtime schema
search security select server service session set settings size socket source start state static
status storage stream string style system table target task template test text thread timeout
transaction type update upload url user utility validate value variable version view widget width
window worker wrapper write xml zone
"""

_SYMBOLS = len(ALPHABET) + 1
# The smoothing weight of the next lower-order context, in observations.
_BACKOFF = 32
# The interpolation weight of the character-class model. It prevents words from an unseen
# language from being scored as random.
_BY_CLASS = 0.25
_PLAIN_WORD = re.compile(r"\b(?:[A-Z]?[a-z]+|[A-Z]+)\b", re.ASCII)


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary) of each character given the previous two."""

    log_ratios: np.ndarray

    def score(self, strings: Ragged) -> np.ndarray:
        """Return the log-likelihood ratio of each byte string, in nats per character."""
        return (
            strings.holding(self.log_ratios[_trigram_ids(strings)]).sums(float)
            / strings.sizes
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both models on the ``sample`` and ``is_secret`` columns, ignoring null labels."""
    labelled = samples.select("is_secret", "sample").where("is_secret IS NOT NULL")
    counts = count_features(
        labelled, lambda texts: _trigram_ids(Ragged.from_bytes(texts)), 2, _SYMBOLS**3
    )
    ordinary_probs, secret_probs = (
        _transition_probabilities(table) for table in counts
    )
    return RandomnessModel(
        np.log(secret_probs / ordinary_probs).astype(np.float32).ravel()
    )


def _trigram_ids(strings: Ragged) -> np.ndarray:
    """Return the id of the trigram ending at each character."""
    codes = CODES[strings.values]
    positions = strings.places
    context = np.roll(codes, 2) * (positions > 1) * _SYMBOLS + np.roll(codes, 1) * (
        positions > 0
    )
    return context * _SYMBOLS + codes


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Estimate P(character | previous two), smoothed with lower-order contexts."""
    trigrams = counts.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for observed in (trigrams.sum(axis=(0, 1)), trigrams.sum(axis=0), trigrams):
        probs = (observed + _BACKOFF * probs) / (
            observed.sum(axis=-1, keepdims=True) + _BACKOFF
        )

    sizes = np.array([1, *map(len, _CLASSES)])
    one_hot = np.repeat(np.eye(len(sizes)), sizes, axis=0)
    observed = one_hot.T @ trigrams.sum(axis=0) @ one_hot + 1
    class_probs = (
        one_hot @ (observed / observed.sum(axis=1, keepdims=True) / sizes) @ one_hot.T
    )
    return (1 - _BY_CLASS) * probs + _BY_CLASS * class_probs


def random_key(rng: random.Random) -> str:
    """Generate a synthetic secret key: a UUID or a random string in a common encoding."""
    if rng.random() < 0.1:
        return str(uuid.UUID(int=rng.getrandbits(128), version=4))
    return "".join(rng.choices(rng.choice(_ENCODINGS), k=rng.randint(16, 48)))


def generate_identifiers(text: str, count: int, rng: random.Random) -> list[str]:
    """Generate code-style identifiers from a text's words, some with a number or date suffix."""
    words = _PLAIN_WORD.findall(text)
    identifiers = []
    for _ in range(count if words else 0):
        case_fn = rng.choice(
            (str.lower, str.lower, str.capitalize, str.capitalize, str.upper)
        )
        parts = [case_fn(word) for word in rng.choices(words, k=rng.randint(2, 6))]
        if case_fn is str.capitalize:
            parts[0] = rng.choice((str.lower, str.capitalize, str.upper))(parts[0])
        for _ in range(rng.choice((0, 0, 0, 1, 3))):
            parts.append(str(rng.randrange(10 ** rng.choice((1, 2, 4, 8)))))
        identifiers.append(rng.choice(("", "", "_", "-", "/")).join(parts))
    return identifiers
