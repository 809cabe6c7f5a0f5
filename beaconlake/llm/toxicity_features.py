"""Dense features for toxicity classification. Each distinct word is processed once per batch."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beaconlake.llm.arrays import from_raw_bytes, offsets_to_run_ids
from beaconlake.llm.shingles import find_words

# Common insults and profanity in English, German, French and Spanish. Other terms are learned.
INSULTS = """
    asshole bastard bitch crap damn dumb fool fuck fucking idiot jerk moron shit stupid
    arschloch depp dummkopf scheiße trottel
    abruti connard connasse crétin merde salaud
    cabrón estúpido gilipollas idiota imbécil mierda
""".split()
# Second-person pronouns in the same languages.
SECOND_PERSON = """
    you your yours yourself you're u ur
    du dich dir dein deine euch
    tu toi vous votre
    tú usted ustedes vosotros
""".split()
# Leetspeak characters that replace letters in obfuscated words.
LEET_SUBSTITUTIONS = {"a": "4@", "e": "3", "i": "1!", "o": "0", "s": "5$", "t": "7"}

STEM_LENGTHS = (3, 4, 5, 6)
STEM_SUFFIX = " *"
MAX_MENTIONS = 3
PROXIMITY_WINDOW_WORDS = 5
STRONG_WEIGHT = 0.7

FEATURES = (
    "words",
    "insult_density",
    "insults",
    *(
        f"{lexicon}_{measure}"
        for lexicon in ("word", "stem")
        for measure in ("density", "strong_density", "variety", "peak")
    ),
    "second_person_density",
    "aimed_density",
    "aimed_closeness",
    "capitals_rate",
    "exclamation_rate",
    "punctuation_rate",
    "disguised_rate",
    "stretched_rate",
)

_OUTER_PUNCTUATION = "!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~¡¿«»“”„‘’…"
_OBFUSCATED_PATTERN = r"\pL[0-9@$!*#]+\pL|^(\pL[.*_-]){2,}\pL"
_ELONGATED_PATTERN = "|".join(letter * 3 for letter in "abcdefghijklmnopqrstuvwxyz")


class Lexicon:
    """Weights from 0 to 1 for words and stems. Stems end with ``STEM_SUFFIX``."""

    def __init__(self, weights: Mapping[str, float]):
        self.terms = pa.array(list(weights), pa.string())
        self.weights = np.array([*weights.values(), 0.0])

    def weights_of(self, terms: pa.Array) -> np.ndarray:
        """Return the weight of each term, or 0 for terms not in the lexicon."""
        return self.weights[
            pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
        ]


class WordBatch:
    """The words in a batch of texts, dictionary-encoded as indices into ``distinct``."""

    def __init__(self, texts: pa.Array):
        words = find_words(texts)
        byte_offsets = np.append(words.starts, len(words.data))
        encoded = from_raw_bytes(
            words.data, byte_offsets, pa.string()
        ).dictionary_encode()
        self.distinct = pc.ascii_rtrim_whitespace(encoded.dictionary)
        self.spelling = encoded.indices.to_numpy()
        self.text_of = offsets_to_run_ids(words.offsets)
        self.n_words = np.diff(words.offsets)

    @cached_property
    def disguised(self) -> pa.Array:
        """Whether each distinct word is obfuscated with embedded digits, symbols or separators."""
        return pc.match_substring_regex(self.distinct, _OBFUSCATED_PATTERN)

    @cached_property
    def plain(self) -> pa.Array:
        """Each distinct word, lowercased, stripped of surrounding punctuation and deobfuscated."""
        words = pc.utf8_trim(pc.utf8_lower(self.distinct), _OUTER_PUNCTUATION)
        deobfuscated = pc.replace_substring_regex(
            words.filter(self.disguised), "[.*_-]", ""
        )
        for letter, substitutes in LEET_SUBSTITUTIONS.items():
            deobfuscated = pc.replace_substring_regex(
                deobfuscated, f"[{substitutes}]", letter
            )
        return pc.ascii_trim(
            pc.replace_with_mask(words, self.disguised, deobfuscated), "@$"
        )

    def stems(self) -> Iterator[pa.Array]:
        """Yield the distinct words' stems for each stem length, or null where a word is shorter."""
        lengths = pc.utf8_length(self.plain)
        for stem_length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self.plain, 0, stem_length)
            suffixes = pc.if_else(
                pc.greater_equal(lengths, stem_length), STEM_SUFFIX, None
            )
            yield pc.binary_join_element_wise(stems, suffixes, "")

    def mentions(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield terms, term ids, text ids and distinct-word counts for words and each stem length.

        A stem shared by several words in a text is a stronger signal, capped at ``MAX_MENTIONS``.
        """

        def pack_pairs(
            encoded: pa.DictionaryArray, positions: np.ndarray | slice
        ) -> np.ndarray:
            term_ids = encoded.indices.to_numpy().astype(np.int64)[
                self.spelling[positions]
            ]
            return term_ids << 32 | self.text_of[positions]

        word_text_pairs = pack_pairs(self.plain.dictionary_encode(), slice(None))
        _, first_positions = np.unique(word_text_pairs, return_index=True)
        for terms in (self.plain, *self.stems()):
            encoded = terms.dictionary_encode(null_encoding="encode")
            pairs, counts = np.unique(
                pack_pairs(encoded, first_positions), return_counts=True
            )
            yield encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF, np.minimum(
                counts, MAX_MENTIONS
            )

    def features(self, lexicon: Lexicon) -> np.ndarray:
        """Return a feature matrix with one row per text and the columns listed in ``FEATURES``."""
        is_insult = self._flags(pc.is_in(self.plain, pa.array(INSULTS)))
        is_second_person = self._flags(pc.is_in(self.plain, pa.array(SECOND_PERSON)))
        word_weights = lexicon.weights_of(self.plain)
        stem_weights = np.max(
            [lexicon.weights_of(stems) for stems in self.stems()], axis=0
        )
        lengths = pc.utf8_length(self.plain)
        style_masks = (
            pc.and_(pc.utf8_is_upper(self.distinct), pc.greater(lengths, 1)),
            pc.match_substring(self.distinct, "!"),
            pc.less(lengths, pc.utf8_length(self.distinct)),
            self.disguised,
            pc.match_substring_regex(self.plain, _ELONGATED_PATTERN),
        )
        columns = [
            self.n_words,
            self._density(is_insult),
            self._density(is_insult) * self.n_words,
            *self._lexicon_measures(word_weights),
            *self._lexicon_measures(stem_weights),
            self._density(is_second_person),
            *self._proximity(
                is_insult | (word_weights >= STRONG_WEIGHT), is_second_person
            ),
            *(self._density(self._flags(mask)) for mask in style_masks),
        ]
        return np.column_stack(columns).astype(np.float32)

    @staticmethod
    def _flags(mask: pa.Array) -> np.ndarray:
        return mask.to_numpy(zero_copy_only=False)

    def _places(self, values: np.ndarray) -> np.ndarray:
        return np.flatnonzero((values > 0)[self.spelling])

    def _per_word(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        totals = np.bincount(self.text_of[positions], values, len(self.n_words))
        return totals / np.maximum(self.n_words, 1)

    def _density(self, values: np.ndarray) -> np.ndarray:
        positions = self._places(values)
        return self._per_word(positions, values[self.spelling[positions]])

    def _peak(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        max_values = np.zeros(len(self.n_words))
        np.maximum.at(max_values, self.text_of[positions], values)
        return max_values

    def _lexicon_measures(self, weights: np.ndarray) -> list[np.ndarray]:
        positions = self._places(weights)
        match_weights = weights[self.spelling[positions]]
        pairs = (
            self.spelling[positions].astype(np.int64) << 32 | self.text_of[positions]
        )
        _, first_indices = np.unique(pairs, return_index=True)
        variety = np.bincount(
            self.text_of[positions[first_indices]],
            match_weights[first_indices] ** 2,
            len(self.n_words),
        )
        is_strong = weights >= STRONG_WEIGHT
        return [
            self._density(weights),
            self._density(is_strong),
            variety,
            self._peak(positions, match_weights),
        ]

    def _proximity(
        self, is_offensive: np.ndarray, is_second_person: np.ndarray
    ) -> list[np.ndarray]:
        """Return density and max inverse distance of offensive words near second-person pronouns."""
        positions = self._places(is_offensive)
        pronoun_positions = self._places(is_second_person)
        distances = np.full(len(positions), np.inf)
        next_indices = np.searchsorted(pronoun_positions, positions)
        for neighbor_indices in (
            (next_indices - 1, next_indices) if len(pronoun_positions) else ()
        ):
            neighbors = pronoun_positions.take(neighbor_indices, mode="clip")
            same_text = self.text_of[neighbors] == self.text_of[positions]
            distances = np.minimum(
                distances, np.where(same_text, abs(neighbors - positions), np.inf)
            )
        inverse_distances = 1 / np.maximum(distances, 1)
        return [
            self._per_word(positions, distances <= PROXIMITY_WINDOW_WORDS),
            self._peak(positions, inverse_distances),
        ]
