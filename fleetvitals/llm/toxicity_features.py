"""Batched extraction of dense features for the toxicity model."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetvitals.llm.tokens import Tokens, build_byte_lookup, to_utf8_buffers

# Common English insults, profanity and violent terms.
LEXICONS = {
    "insult": """
        clown coward creep cretin disgusting dumb fool freak idiot idiots imbecile jerk liar loser
        losers moron morons pathetic scum scumbag stupid trash ugly useless vermin worthless
    """.split(),
    "profanity": """
        ass asshole bastard bitch bullshit crap damn dick fuck fucked fucking piss prick shit
    """.split(),
    "threat": "beat burn destroy die hang hate hurt kill murder punch shoot stab strangle".split(),
}

# English second-person words, plus unambiguous French, German and Spanish ones.
SECOND_PERSON = """
    you your yours yourself yourselves ur toi vous votre dich dein deine euch tú usted ustedes
""".split()

# A learned term is either a whole word or a fixed-length prefix, which groups inflected forms.
STEM_LENGTHS = (4, 6)

_TOP_K_STRENGTHS = 3
_PROXIMITY_WINDOW = 8

FEATURES = (
    "log_words",
    *(f"{name}_density" for name in LEXICONS),
    *(
        f"learned_{kind}_{measure}"
        for kind in ("word", "stem")
        for measure in (
            "density",
            *(f"top{rank + 1}" for rank in range(_TOP_K_STRENGTHS)),
        )
    ),
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_offence_rate",
)

_MASK_CHARS = "@$*!#"
_WORD_BYTES = build_byte_lookup(
    (string.ascii_letters + string.digits + _MASK_CHARS).encode()
)
_WORD_BYTES[128:] = True
_PUNCTUATION = build_byte_lookup(string.punctuation.encode())
_UNICODE_PUNCTUATION = "«»“”„‘’…¡¿–—\u00a0"
_OBFUSCATION_PATTERN = r"\pL[0-9@$*!#]+\pL|^[015$]\pL{3}"
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")


@dataclass(frozen=True)
class Words:
    """A tokenized batch with each distinct token's normalized form and obfuscation flag."""

    tokens: Tokens
    plain: pa.Array
    obfuscated: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize on whitespace and punctuation, lowercase, and decode leetspeak like "1d!ot"."""
        tokens = Tokens.words(texts, _WORD_BYTES)
        trimmed = pc.utf8_ltrim(
            pc.utf8_rtrim(tokens.distinct, _UNICODE_PUNCTUATION + _MASK_CHARS),
            _UNICODE_PUNCTUATION + "*!#",
        )
        lowercased = pc.utf8_lower(trimmed)
        is_obfuscated = pc.match_substring_regex(lowercased, _OBFUSCATION_PATTERN)
        decoded = [
            word.translate(_LEETSPEAK_TABLE)
            for word in lowercased.filter(is_obfuscated).to_pylist()
        ]
        normalized = pc.replace_with_mask(
            lowercased, is_obfuscated, pa.array(decoded, lowercased.type)
        )
        return cls(tokens, normalized, is_obfuscated.to_numpy(zero_copy_only=False))

    def terms(self) -> list[pa.Array]:
        """Return the normalized words, then one array per stem length (null if too short)."""
        length = pc.utf8_length(self.plain)
        stems = (
            pc.if_else(
                pc.greater(length, size),
                pc.utf8_replace_slice(self.plain, size, 2**31, "-"),
                None,
            )
            for size in STEM_LENGTHS
        )
        return [self.plain, *stems]

    def among(self, words: list[str]) -> np.ndarray:
        """Return a boolean mask of the distinct tokens whose normalized form is in ``words``."""
        return pc.is_in(self.plain, pa.array(words, self.plain.type)).to_numpy(
            zero_copy_only=False
        )


@dataclass(frozen=True)
class LearnedLexicon:
    """Terms associated with toxic labels, with one column of ``strengths`` (0 to 1) per fold.

    Each fold's column is learned without that fold's examples; the last column uses all examples.
    """

    terms: pa.Array
    strengths: np.ndarray

    def lookup(self, terms: pa.Array) -> np.ndarray:
        """Return one row of strengths per term, with zeros for out-of-vocabulary terms."""
        indices = (
            pc.index_in(terms, self.terms.cast(terms.type)).fill_null(-1).to_numpy()
        )
        return np.pad(self.strengths, ((0, 1), (0, 0)))[indices]


def _compute_lexicon_features(
    tokens: Tokens, doc_indices: np.ndarray, strengths: np.ndarray, folds: np.ndarray
) -> list[np.ndarray]:
    """Return each text's mean strength per word, followed by its top-k match strengths."""
    matches = np.flatnonzero(strengths.any(axis=1)[tokens.codes])
    match_docs = doc_indices[matches]
    strength = strengths[tokens.codes[matches], folds[match_docs]]
    strength = strength[np.lexsort((-strength, match_docs))]
    ranks = np.arange(len(matches)) - np.searchsorted(match_docs, match_docs)
    total, *top_strengths = (
        np.bincount(match_docs, weights, len(folds))
        for weights in (
            strength,
            *(strength * (ranks == rank) for rank in range(_TOP_K_STRENGTHS)),
        )
    )
    return [total / np.maximum(tokens.counts, 1), *top_strengths]


def _compute_proximity(
    doc_indices: np.ndarray,
    is_offensive: np.ndarray,
    is_second_person: np.ndarray,
    num_docs: int,
):
    """Return each text's inverse minimum distance between an offensive and a second-person word.

    The result is 0 if no such pair is within ``_PROXIMITY_WINDOW`` words.
    """
    proximity = np.zeros(num_docs)
    positions = np.flatnonzero(is_offensive)
    for distance in range(_PROXIMITY_WINDOW, 0, -1):
        for neighbours in (positions - distance, positions + distance):
            in_bounds = (neighbours >= 0) & (neighbours < len(doc_indices))
            docs = doc_indices[positions[in_bounds]]
            neighbours = neighbours[in_bounds]
            proximity[
                docs[is_second_person[neighbours] & (doc_indices[neighbours] == docs)]
            ] = (1 / distance)
    return proximity


def extract_features(
    texts: pa.Array, lexicon: LearnedLexicon, folds: np.ndarray
) -> np.ndarray:
    """Return one row of ``FEATURES`` per text, using the lexicon strengths for that text's fold."""
    words = Words.of(texts)
    tokens = words.tokens
    doc_indices = words.tokens.owners()
    data, offsets = to_utf8_buffers(texts)

    def rate_per_word(mask: np.ndarray) -> np.ndarray:
        match_counts = np.bincount(
            doc_indices[mask[tokens.codes]], minlength=len(texts)
        )
        return match_counts / np.maximum(tokens.counts, 1)

    def rate_per_byte(mask: np.ndarray) -> np.ndarray:
        match_counts = np.diff(np.flatnonzero(mask).searchsorted(offsets))
        return match_counts / np.maximum(np.diff(offsets), 1)

    lexicon_masks = [words.among(terms) for terms in LEXICONS.values()]
    word_strengths, *stem_strengths = map(lexicon.lookup, words.terms())
    in_fixed_lexicon = np.any(lexicon_masks, axis=0)
    is_second_person = words.among(SECOND_PERSON)
    is_offensive = in_fixed_lexicon[tokens.codes] | (
        word_strengths[tokens.codes, folds[doc_indices]] > 0
    )
    return np.column_stack(
        [
            np.log1p(tokens.counts),
            *map(rate_per_word, lexicon_masks),
            *_compute_lexicon_features(tokens, doc_indices, word_strengths, folds),
            *_compute_lexicon_features(
                tokens,
                doc_indices,
                np.max([word_strengths, *stem_strengths], axis=0),
                folds,
            ),
            rate_per_word(is_second_person),
            _compute_proximity(
                doc_indices, is_offensive, is_second_person[tokens.codes], len(texts)
            ),
            rate_per_word(
                pc.utf8_is_upper(tokens.distinct).to_numpy(zero_copy_only=False)
            ),
            rate_per_byte(_PUNCTUATION[data]),
            rate_per_byte(data == ord("!")),
            rate_per_word(words.obfuscated),
            rate_per_word(words.obfuscated & in_fixed_lexicon),
        ]
    )
