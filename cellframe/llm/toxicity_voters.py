"""Lexicon and regex voters (labelling functions) for toxicity, and the term extraction shared with the classifier."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellframe.llm.words import Words, split_alphanumeric_words

# Common abusive English words, by category.
LEXICONS = {
    "name_calling": "clown clowns cretin fool fools idiot idiots imbecile jerk loser losers moron morons".split(),
    "belittling": "brainless dumb idiotic moronic pathetic retarded stupid ugly useless worthless".split(),
    "disgust": "disgusting filth garbage parasites repulsive scum scumbag subhuman trash vermin vile".split(),
    "profanity": "asshole bastard bitch bullshit cunt dickhead fuck fucker fucking motherfucker shit whore".split(),
}
# Common abusive English phrases, as RE2 patterns matched case-insensitively.
PATTERNS = {
    "direct_insult": r"you(?:'re| are)? (?:such |so )?(?:an? )?(?:dumb|idiot|loser|moron|pathetic|stupid|worthless)",
    "dismissal": r"shut (?:the \w+ )?up\b|go to hell|screw you|piss off|nobody likes you",
    "threat": r"(?:kill|hang) yourself|i(?:'ll| will) (?:kill|hurt|beat) you|deserves? to die|hope you die",
    "masked_profanity": r"f[*#@]+c?k|sh[*#!1]t\b|b[*#!1]tch|a[$*]{2}hole",
}
STEM_LENGTHS = (5, 7)
STEM_MARK = "-"
# A lexicon fires on a single match in a short text; a long text needs about one match per this many words.
WORDS_PER_HIT = 200
# Two distinct abusive words within a window of this many words mark a passage as abusive, regardless of text length.
PASSAGE_WORDS = 20


@dataclass(frozen=True)
class Terms:
    """The words in a block of texts, plus their prefix stems, which generalize across inflected forms."""

    words: Words
    spellings: list[pa.Array]
    """The vocabulary, followed by one copy truncated to each stem length (null where a word is shorter)."""

    @classmethod
    def of(cls, texts: pa.Array) -> Terms:
        words = split_alphanumeric_words(texts)
        word_lengths = pc.utf8_length(words.vocabulary)
        spellings = [words.vocabulary]
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(words.vocabulary, 0, length), STEM_MARK, ""
            )
            spellings.append(
                pc.if_else(pc.greater_equal(word_lengths, length), stems, None)
            )
        return cls(words, spellings)

    def occurrences(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and ``vocabulary`` index of every occurrence of a term in ``vocabulary``."""
        text_ids, term_ids = [], []
        for spelling in self.spellings:
            vocab_indices = (
                pc.index_in(spelling, vocabulary)
                .fill_null(-1)
                .to_numpy()[self.words.ids]
            )
            match_positions = np.flatnonzero(vocab_indices >= 0)
            text_ids.append(
                np.searchsorted(self.words.bounds, match_positions, side="right") - 1
            )
            term_ids.append(vocab_indices[match_positions])
        return np.concatenate(text_ids), np.concatenate(term_ids)

    def presence(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct terms, and the text index and term index of every distinct (text, term) pair."""
        distinct_terms = pc.unique(pa.concat_arrays(self.spellings)).drop_null()
        text_ids, term_ids = self.occurrences(distinct_terms)
        pair_keys = pc.unique(
            pa.array(text_ids * len(distinct_terms) + term_ids)
        ).to_numpy()
        return distinct_terms, *np.divmod(pair_keys, max(len(distinct_terms), 1))


class Voters:
    """A set of labelling functions, each of which either votes toxic or abstains."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.names = [*lexicons, *patterns]
        self.patterns = list(patterns.values())
        self.terms = sorted(set().union(*lexicons.values()))
        self.membership = np.array(
            [np.isin(self.terms, list(lexicon)) for lexicon in lexicons.values()], bool
        )

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask of votes for each text, with the first voter in the least significant bit."""
        terms = Terms.of(texts)
        text_ids, term_ids = terms.occurrences(pa.array(self.terms, pa.string()))
        min_hits = 0.5 + terms.words.lengths / WORDS_PER_HIT
        votes = [
            np.bincount(text_ids, in_lexicon[term_ids], len(texts)) >= min_hits
            for in_lexicon in self.membership
        ]
        votes += [_has_pattern(texts, pattern) for pattern in self.patterns]
        return pa.array((1 << np.arange(len(votes))) @ np.array(votes))

    def unpack(self, bitmasks: np.ndarray) -> np.ndarray:
        return (bitmasks[:, None] >> np.arange(len(self.names)) & 1).astype(bool)


class LocalSignals:
    """Binary features that are not diluted by text length: pattern matches and abusive passages."""

    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], patterns: Mapping[str, str]
    ):
        self.names = [*patterns, "abusive_passage"]
        self.patterns = list(patterns.values())
        self.words = sorted(set().union(*lexicons.values()))

    def shown(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Return a boolean matrix with one row per text and one column per signal."""
        in_lexicon = pc.is_in(
            words.vocabulary, pa.array(self.words, pa.string())
        ).to_numpy(zero_copy_only=False)
        positions = np.flatnonzero(in_lexicon[words.ids])
        text_ids = np.searchsorted(words.bounds, positions, side="right") - 1
        is_nearby_pair = (
            (np.diff(positions) < PASSAGE_WORDS)
            & (np.diff(text_ids) == 0)
            & (np.diff(words.ids[positions]) != 0)
        )
        has_abusive_passage = (
            np.bincount(text_ids[1:][is_nearby_pair], minlength=len(texts)) > 0
        )
        return np.column_stack(
            [
                *(_has_pattern(texts, pattern) for pattern in self.patterns),
                has_abusive_passage,
            ]
        )


def _has_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern, ignore_case=True).to_numpy(
        zero_copy_only=False
    )
