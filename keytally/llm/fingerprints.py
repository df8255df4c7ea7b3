"""Document fingerprints by consistent weighted sampling.

A text is the weighted set of its words, each word weighing as often as it
occurs. For every sample, each word draws two gamma values and a uniform one
from hashes of the word alone; together with its weight they rank the words,
and the winner, with the weight step it stands on, is the sample. Two texts
agree on a sample with a probability equal to their generalised Jaccard
similarity: shared occurrences divided by the larger counts summed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keytally.llm.words import Texts, mix, texts, words

SAMPLES = 96
# Hex digits of a sample; different winners look alike once in 65,536 times.
SAMPLE_DIGITS = 4
_TABLE_BITS = 16


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2 and scale 1, at the middle of each step."""
    wanted = (np.arange(1 << _TABLE_BITS) + 0.5) / (1 << _TABLE_BITS)
    x = np.sqrt(2 * wanted) + wanted
    for _ in range(60):
        x = np.maximum(x - (1 - np.exp(-x) * (1 + x) - wanted) / np.maximum(x * np.exp(-x), 1e-12), x / 4)
    return x.astype(np.float32)


_GAMMA = _gamma_quantiles()
_LOG_GAMMA = np.log(_GAMMA)
_SALT = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))


def _samples(t: Texts) -> np.ndarray:
    """The samples of each text as 16-bit numbers (text, sample); all zero without words."""
    w = words(t)
    out = np.zeros((len(t.offsets) - 1, SAMPLES), ">u2")
    if not len(w.hash):
        return out
    order = np.lexsort((w.hash, w.text))
    text, word = w.text[order], w.hash[order]
    first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1])))
    count = np.diff(np.append(first, len(word)))
    text, word = text[first], word[first]
    # A word with the same count has the same ranks in any text.
    entries, where = np.unique(mix(word) + count.astype(np.uint64), return_index=True, return_inverse=True)[1:]
    ranks = np.empty((len(entries), SAMPLES), np.float32)
    for lo in range(0, len(entries), 1024):
        at = entries[lo : lo + 1024]
        ranks[lo : lo + 1024] = _draw(word[at], count[at])[0]
    begin = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    winner = np.empty((len(begin), SAMPLES), np.int64)
    for k, (lo, hi) in enumerate(zip(begin.tolist(), np.append(begin[1:], len(text)).tolist(), strict=True)):
        winner[k] = lo + ranks[where[lo:hi]].argmin(axis=0)
    for k in range(0, len(begin), 1024):
        won = winner[k : k + 1024]
        bits, step = _draw(word[won], count[won])[1:]
        out[text[begin[k : k + 1024]]] = mix(bits + step.astype(np.uint64)) >> np.uint64(48)
    return out


def _draw(word: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rank (the smallest wins), hash and weight step of words for each sample.

    ``word`` and ``count`` hold one word for all samples, or one for each.
    """
    if word.ndim == 1:
        word, count = word[:, None], count[:, None]
    bits = (word ^ _SALT) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    r = _GAMMA[bits >> np.uint64(48)]
    height = _LOG_GAMMA[bits >> np.uint64(32) & np.uint64(0xFFFF)]
    shift = (bits >> np.uint64(16) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(1 / 65536)
    step = np.floor(np.log(count).astype(np.float32) / r + shift)
    return height - r * (step - shift + 1), bits, step


@F.arrow_udf(T.StringType())
def fingerprint(column: pa.Array) -> pa.Array:
    """Fingerprint of a text column, as a string of hex digits.

    Equal texts have equal fingerprints. A NULL text counts as empty, and all
    texts without words share the fingerprint of zeros.
    """
    return pa.array([x.tobytes().hex() for t in texts(column) for x in _samples(t)], pa.string())


@F.arrow_udf(T.DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated generalised Jaccard similarity: the share of samples on which two fingerprints agree.

    Two texts without words are alike (1); one of them and any other text are
    not (0). NULL where either fingerprint is NULL.
    """
    missing = pa.compute.or_(a.is_null(), b.is_null()).to_numpy(zero_copy_only=False)
    none = "0" * SAMPLES * SAMPLE_DIGITS
    a, b = (np.array(x.fill_null(none).to_pylist(), "S").view(f"S{SAMPLE_DIGITS}").reshape(len(x), -1) for x in (a, b))
    return pa.array((a == b).mean(axis=1), pa.float64(), mask=missing)
