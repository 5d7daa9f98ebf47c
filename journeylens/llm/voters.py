"""Cheap, noisy labelling functions (voters) for toxicity. Each either votes toxic or abstains."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from journeylens.llm.tasks import to_numpy_array
from journeylens.llm.terms import Terms, hash_words, is_stem

# Common abusive English terms, by category.
WORD_LISTS = {
    "name_calling": (
        "clown",
        "clowns",
        "cretin",
        "dimwit",
        "fool",
        "fools",
        "idiot",
        "idiots",
        "imbecile",
        "jerk",
        "loser",
        "losers",
        "moron",
        "morons",
    ),
    "contempt": (
        "brainless",
        "disgusting",
        "dumb",
        "filth",
        "idiotic",
        "pathetic",
        "repulsive",
        "scum",
        "stupid",
        "trash",
        "vermin",
        "vile",
        "worthless",
    ),
    "profanity": ("asshole", "bastard", "bitch", "bullshit", "fuck", "fucking", "shit"),
}

# Case-insensitive RE2 patterns for abusive phrases.
PATTERNS = {
    "direct_insult": r"\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:\w+ )?(?:idiot|moron|loser|fool|stupid|useless)",
    "threat": r"\b(?:i(?:'ll| will)|gonna|going to) (?:kill|hurt|beat|destroy) you\b",
    "dismissal": r"\b(?:shut up|drop dead|go to hell|kill yourself|nobody likes you)\b",
    "masked_profanity": r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
}

_MINED_LISTS_PER_KIND = 2
_FREQUENT_USE_THRESHOLD = 0.17


@dataclass(frozen=True)
class Panel:
    """A set of labelling functions built from lexicons and regex patterns.

    Each lexicon (a sorted array of term hashes) votes twice: on any match and on frequent use. A pattern votes once.
    """

    lexicons: Mapping[str, np.ndarray]
    patterns: Mapping[str, str]

    @classmethod
    def standard(cls, mined_terms: np.ndarray) -> "Panel":
        """Combine the built-in lists and patterns with mined words and stems, each split round-robin into lexicons."""
        terms_by_kind = {
            "words": mined_terms[~is_stem(mined_terms)],
            "stems": mined_terms[is_stem(mined_terms)],
        }
        mined_lexicons = {
            f"mined_{kind}_{index + 1}": np.sort(terms[index::_MINED_LISTS_PER_KIND])
            for kind, terms in terms_by_kind.items()
            for index in range(_MINED_LISTS_PER_KIND)
        }
        return cls(
            {name: hash_words(words) for name, words in WORD_LISTS.items()}
            | mined_lexicons,
            PATTERNS,
        )

    @property
    def names(self) -> list[str]:
        return [
            *[
                f"{name}_{suffix}"
                for name in self.lexicons
                for suffix in ("any", "habitual")
            ],
            *self.patterns,
        ]

    @cached_property
    def terms(self) -> np.ndarray:
        """The sorted, distinct term hashes across all lexicons."""
        return np.unique(
            np.concatenate([np.zeros(0, np.int64), *self.lexicons.values()])
        )

    def vote(self, texts: pa.Array) -> np.ndarray:
        """Return a vote bitmask for each text, with one bit per labelling function in ``names`` order."""
        terms, votes = Terms.of(texts), []
        text_indices, term_indices = terms.find(self.terms)
        for lexicon in self.lexicons.values():
            match_counts = np.bincount(
                text_indices[np.isin(self.terms[term_indices], lexicon)],
                minlength=len(texts),
            )
            votes += [
                match_counts > 0,
                match_counts * terms.occurrence_weights >= _FREQUENT_USE_THRESHOLD,
            ]
        for pattern in self.patterns.values():
            votes.append(
                to_numpy_array(
                    pc.match_substring_regex(
                        texts, pattern, ignore_case=True
                    ).fill_null(False)
                )
            )
        return np.column_stack(votes) @ (1 << np.arange(len(votes)))

    def unpack(self, bitmasks: np.ndarray) -> np.ndarray:
        """Decode votes into a boolean matrix with one row per bitmask and one column per labelling function."""
        return bitmasks[:, None] >> np.arange(len(self.names)) & 1 == 1
