"""Dense feature extraction and lexicon lookup for the toxicity classifier."""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustlake.llm.texts import (
    EncodedWords,
    to_object_array,
    flatten_bytes,
    build_list_array,
    counts_to_offsets,
    lookup_indices,
    split_words,
    count_by_key,
)

# Common English insults. Other words and other languages are learnt from labels.
INSULTS = """
    asshole bastard bitch clown coward creep cretin degenerate dimwit disgusting dumb dumbass filth
    fool freak fuck fucking garbage halfwit idiot idiots imbecile jerk loser losers lowlife moron
    morons pathetic prick scum scumbag shit stupid trash ugly useless vermin vile worthless
""".split()

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre
    tú usted ustedes vosotros
""".split()

# Stem lengths. Lexicons also store word prefixes, such as "idio*", to match inflected forms.
STEM_CHARS = (4, 6)

# Minimum weights for a term to count as a hit and as a strong hit, respectively.
HIT_WEIGHTS = (2.0, 3.0)

# A hit within this many words of a second-person pronoun counts as directed at the reader.
PROXIMITY_WINDOW_WORDS = 4

_LEXICON_FEATURES = ("top", "mass", "hits", "density", "strong_hits", "strong_density")
FEATURES = (
    "insult_hits",
    "insult_density",
    *(
        f"{term_type}_{name}"
        for term_type in ("word", "stem")
        for name in _LEXICON_FEATURES
    ),
    "second_person_rate",
    "aimed_hits",
    "second_person_closeness",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
)

# Maps leetspeak digits and symbols to letters, and removes separators inserted between letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".-_*")
_REPEATED_LETTER_PATTERN = re.compile(r"([a-z])\1{2,}")
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))


@dataclass(frozen=True)
class Lexicon:
    """Words and stems, each weighted by its contribution to the log odds of toxicity."""

    terms: pa.Array
    weights: np.ndarray

    def weigh(self, terms: pa.Array) -> np.ndarray:
        return np.append(self.weights, 0)[lookup_indices(terms, self.terms)]


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return the distinct candidate lexicon terms (words and stems) of each text."""
    words = split_words(texts)
    forms = _extract_terms(normalize_spellings(words.vocabulary)[0])
    terms = pa.concat_arrays(forms).dictionary_encode()
    codes = terms.indices.to_numpy().reshape(len(forms), len(words.vocabulary))[
        :, words.codes
    ]
    text_term_keys, _ = count_by_key(words.owners() << 32 | codes)
    flat_terms = terms.dictionary.take(text_term_keys & 0xFFFFFFFF).cast(pa.string())
    return build_list_array(
        np.bincount(text_term_keys >> 32, minlength=len(texts)), flat_terms
    )


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of `FEATURES` per text.

    Densities and rates are normalized by word count. Empty text produces all zeros.
    """
    words = split_words(texts)
    aggregator = _WordAggregator(words)
    normalized, is_obfuscated = normalize_spellings(words.vocabulary)
    word_weights, *stem_weights = map(lexicon.weigh, _extract_terms(normalized))
    is_insult = lookup_indices(normalized, pa.array(INSULTS)) >= 0
    is_pronoun = lookup_indices(normalized, pa.array(SECOND_PERSON)) >= 0
    data, offsets = flatten_bytes(words.vocabulary)
    is_all_caps = to_object_array(pc.utf8_is_upper(words.vocabulary)) & (
        np.diff(offsets) > 1
    )

    features = {
        "insult_hits": aggregator.total(is_insult),
        "insult_density": aggregator.rate(is_insult),
        "second_person_rate": aggregator.rate(is_pronoun),
        "capitals_rate": aggregator.rate(is_all_caps),
        "punctuation_rate": aggregator.rate(
            np.diff(counts_to_offsets(_IS_PUNCTUATION[data])[offsets])
        ),
        "exclamation_rate": aggregator.rate(
            np.diff(counts_to_offsets(data == ord("!"))[offsets])
        ),
        "obfuscation_rate": aggregator.rate(is_obfuscated),
        **aggregator.proximity(
            is_insult | (word_weights >= HIT_WEIGHTS[0]), is_pronoun
        ),
    }
    for term_type, weights in (
        ("word", word_weights),
        ("stem", np.max(stem_weights, axis=0)),
    ):
        names = (f"{term_type}_{name}" for name in _LEXICON_FEATURES)
        features.update(zip(names, aggregator.lexicon_figures(weights), strict=True))
    return np.column_stack([features[name] for name in FEATURES]).astype(float)


def normalize_spellings(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase words, strip surrounding punctuation and undo obfuscation.

    Return the normalized words and a mask of those that were obfuscated. For example, "1d10t",
    "i.d.i.o.t" and "idiooot" all normalize to "idiot".
    """
    trimmed = pc.ascii_trim(pc.utf8_lower(vocabulary), string.punctuation)
    data, offsets = flatten_bytes(trimmed)
    is_candidate = ~to_object_array(pc.utf8_is_alpha(trimmed))
    repeat_starts = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    is_candidate[np.searchsorted(offsets, repeat_starts, side="right") - 1] = True
    deobfuscated = pa.array(
        map(_deobfuscate, to_object_array(trimmed.filter(is_candidate))), trimmed.type
    )
    normalized = pc.replace_with_mask(trimmed, pa.array(is_candidate), deobfuscated)
    return normalized, to_object_array(pc.not_equal(normalized, trimmed))


class _WordAggregator:
    """Aggregates values computed per vocabulary word into per-text features."""

    def __init__(self, words: EncodedWords):
        self._codes = words.codes
        self._owners = words.owners()
        self._lengths = np.maximum(words.counts(), 1)

    def total(self, values: np.ndarray) -> np.ndarray:
        positions = self._places(values)
        return self._sum(positions, values[self._codes[positions]])

    def rate(self, values: np.ndarray) -> np.ndarray:
        return self.total(values) / self._lengths

    def lexicon_figures(self, weights: np.ndarray) -> list[np.ndarray]:
        positions = self._places(weights)
        match_weights = weights[self._codes[positions]]
        features = [
            self._highest(positions, match_weights),
            self._sum(positions, match_weights) / self._lengths,
        ]
        for min_weight in HIT_WEIGHTS:
            hits = self._sum(positions, match_weights >= min_weight)
            features += [hits, hits / self._lengths]
        return features

    def proximity(
        self, is_hit: np.ndarray, is_pronoun: np.ndarray
    ) -> dict[str, np.ndarray]:
        hit_positions = self._places(is_hit)
        pronoun_positions = self._places(is_pronoun)
        distances = np.full(len(hit_positions), np.inf)
        next_indices = np.searchsorted(pronoun_positions, hit_positions)
        for indices in (
            (next_indices - 1, next_indices) if len(pronoun_positions) else ()
        ):
            nearest = pronoun_positions.take(indices, mode="clip")
            in_same_text = self._owners[nearest] == self._owners[hit_positions]
            np.minimum(
                distances,
                np.abs(nearest - hit_positions),
                out=distances,
                where=in_same_text,
            )
        return {
            "aimed_hits": self._sum(hit_positions, distances <= PROXIMITY_WINDOW_WORDS),
            "second_person_closeness": self._highest(
                hit_positions, 1 / np.maximum(distances, 1)
            ),
        }

    def _places(self, values: np.ndarray) -> np.ndarray:
        return np.flatnonzero((values != 0).take(self._codes))

    def _sum(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._owners[positions], values, len(self._lengths))

    def _highest(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(len(self._lengths))
        np.maximum.at(max_values, self._owners[positions], values)
        return max_values


def _deobfuscate(word: str) -> str:
    if not any(map(str.isalpha, word)):
        return word
    deobfuscated = _REPEATED_LETTER_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TABLE))
    return deobfuscated if deobfuscated.isalpha() else word


def _extract_terms(words: pa.Array) -> list[pa.Array]:
    """Return the words, followed by one array of stems for each length in `STEM_CHARS`."""
    slice_end = int(pc.max(pc.binary_length(words)).as_py() or 0) + max(STEM_CHARS)
    return [
        words,
        *(pc.utf8_replace_slice(words, size, slice_end, "*") for size in STEM_CHARS),
    ]
