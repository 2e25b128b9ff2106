"""Dense features for toxicity classification, computed from the text alone."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.arrays import (
    to_binary_column,
    flatten_bytes,
    look_up,
    mix64,
    parent_indices,
    segment_sums,
)
from nightledger.llm.words import Words, between, hash_spans

# Second-person pronouns in English, German, French and Spanish.
_SECOND_PERSON_PRONOUNS = """you your yours yourself u ur
    du dich dir dein deine ihr euch
    tu te toi ton ta tes vous votre
    tú ti tus usted ustedes vosotros""".encode().split()
# Digits and symbols that are substituted for letters to evade word lists.
_LEETSPEAK_TABLE = np.frombuffer(bytes.maketrans(b"013457@$!", b"oieastasi"), np.uint8)

# Words are looked up both in full and by prefix, to catch forms not seen in training.
_STEM_BYTES = (4, 6)
_EVIDENCE_THRESHOLDS = {"weak": 0.2, "fair": 0.45, "strong": 0.7}
MIN_EVIDENCE = min(_EVIDENCE_THRESHOLDS.values())
_PROXIMITY_WINDOW_WORDS = 4
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


@dataclass(frozen=True)
class Terms:
    """The lowercased, deobfuscated words of a batch, dictionary-encoded against ``spellings``.

    ``hashes`` has one row of whole-word hashes, followed by one row per stem length.
    """

    bounds: np.ndarray
    codes: np.ndarray
    spellings: pa.Array
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Tokenize ``texts`` on ASCII whitespace and punctuation."""
        data, bounds = flatten_bytes(pc.utf8_lower(texts))
        obfuscated_indices = _find_obfuscated_letters(data, bounds)
        normalized = data.copy()
        normalized[obfuscated_indices] = _LEETSPEAK_TABLE[data[obfuscated_indices]]
        words = Words.alphanumeric(
            to_binary_column(normalized, bounds).view(pa.large_string())
        )
        encoded = words.spellings().dictionary_encode()
        vocab_bytes, vocab_bounds = flatten_bytes(encoded.dictionary)
        starts, ends = vocab_bounds[:-1], vocab_bounds[1:]
        term_ends = [
            ends,
            *(np.minimum(ends, starts + length) for length in _STEM_BYTES),
        ]
        hashes = [
            mix64(hash_spans(vocab_bytes, starts, stops) + kind)
            for kind, stops in enumerate(term_ends)
        ]
        codes = encoded.indices.to_numpy()
        return cls(
            words.bounds, codes, encoded.dictionary, np.array(hashes).view(np.int64)
        )


@dataclass(frozen=True)
class Lexicon:
    """Sorted term hashes, with a toxicity evidence score from 0 to 1 per term and lexicon variant."""

    terms: np.ndarray
    evidence: np.ndarray

    def features(self, texts: pa.Array, variants: np.ndarray) -> dict[str, np.ndarray]:
        """Compute each text's features using its lexicon variant. All are 0 for an empty text."""
        terms = Terms.of(texts)
        word_counts = np.diff(terms.bounds)
        inv_word_counts = 1 / np.maximum(word_counts, 1)
        entries = look_up(
            self.terms, np.arange(len(self.terms)), terms.hashes.ravel(), -1
        )
        entries = entries.reshape(terms.hashes.shape)

        matched_indices = np.flatnonzero((entries >= 0).any(axis=0)[terms.codes])
        doc_indices = np.searchsorted(terms.bounds, matched_indices, "right") - 1
        entries = entries[:, terms.codes[matched_indices]]
        evidence = np.where(
            entries >= 0, self.evidence[entries, variants[doc_indices]], 0
        )

        features = {"log_words": np.log1p(word_counts)}
        for kind, scores in (("word", evidence[0]), ("stem", evidence[1:].max(axis=0))):
            features[f"{kind}_peak"] = np.zeros(len(texts))
            np.maximum.at(features[f"{kind}_peak"], doc_indices, scores)
            for tier, threshold in _EVIDENCE_THRESHOLDS.items():
                hits = np.bincount(
                    doc_indices[scores >= threshold], minlength=len(texts)
                )
                features[f"{kind}_{tier}_hits"] = np.log1p(hits)
                features[f"{kind}_{tier}_density"] = hits * inv_word_counts

        toxic_indices = matched_indices[
            evidence.max(axis=0) >= _EVIDENCE_THRESHOLDS["fair"]
        ]
        return (
            features
            | _compute_second_person_features(terms, toxic_indices, inv_word_counts)
            | _compute_style_features(texts, inv_word_counts)
        )


def _compute_second_person_features(
    terms: Terms, toxic_indices: np.ndarray, inv_word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the rate of second-person pronouns and their proximity to toxic words."""
    is_pronoun = pc.is_in(
        terms.spellings, pa.array(_SECOND_PERSON_PRONOUNS, terms.spellings.type)
    )
    pronoun_mask = is_pronoun.to_numpy(False)[terms.codes]
    doc_indices = parent_indices(terms.bounds)
    proximity = np.zeros(len(toxic_indices))
    for distance in range(_PROXIMITY_WINDOW_WORDS, 0, -1):
        for neighbors in (toxic_indices - distance, toxic_indices + distance):
            neighbors = np.clip(neighbors, 0, len(doc_indices) - 1)
            proximity[
                pronoun_mask[neighbors]
                & (doc_indices[neighbors] == doc_indices[toxic_indices])
            ] = (1 / distance)
    return {
        "second_person_rate": segment_sums(pronoun_mask, terms.bounds)
        * inv_word_counts,
        "second_person_proximity": np.log1p(
            np.bincount(doc_indices[toxic_indices], proximity, len(inv_word_counts))
        ),
    }


def _compute_style_features(
    texts: pa.Array, inv_word_counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the rates of capitals, punctuation, obfuscated letters and repeated letters."""
    data, bounds = flatten_bytes(texts)
    is_letter = between(data | 0x20, "a", "z")
    is_repeated = _get_interior_mask(bounds) & is_letter
    is_repeated[1:-1] &= (data[1:-1] == data[:-2]) & (data[1:-1] == data[2:])
    obfuscated_counts = np.diff(
        np.searchsorted(_find_obfuscated_letters(data, bounds), bounds)
    )
    return {
        "capital_rate": segment_sums(between(data, "A", "Z"), bounds)
        / np.maximum(segment_sums(is_letter, bounds), 1),
        "punctuation_rate": segment_sums(_IS_PUNCTUATION[data], bounds)
        * inv_word_counts,
        "exclamation_rate": segment_sums(
            (data == ord("!")) | (data == ord("?")), bounds
        )
        * inv_word_counts,
        "masking_rate": obfuscated_counts * inv_word_counts,
        "stretching_rate": segment_sums(is_repeated, bounds) * inv_word_counts,
    }


def _find_obfuscated_letters(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the indices of digits next to a letter and symbols between letters of the same text."""
    is_letter = between(data | 0x20, "a", "z")
    after_letter = np.append(False, is_letter)
    before_letter = np.append(is_letter, False)
    after_letter[bounds] = before_letter[bounds] = False
    after_letter = after_letter[:-1]
    before_letter = before_letter[1:]
    infix_indices = np.flatnonzero(
        after_letter & before_letter & ~is_letter & (data > ord(" "))
    )
    digit_indices = np.flatnonzero(
        between(data, "0", "9") & (after_letter | before_letter)
    )
    return np.union1d(
        infix_indices[np.isin(data[infix_indices], list(b"@$!*#"))], digit_indices
    )


def _get_interior_mask(bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are neither first nor last in their text."""
    is_interior = np.ones(bounds[-1] + 1, bool)
    is_interior[bounds] = False
    return is_interior[:-1] & is_interior[1:]
