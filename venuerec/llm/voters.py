"""Lexicon and regex labeling functions (LFs): cheap, noisy heuristics for labeling toxic text."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from venuerec.llm.batches import iter_utf8_bytes

# Prefix lengths used as stems to group related words.
STEM_LENGTHS = (5, 7)
STEM_MARKER = "*"

# Common abusive words, grouped by category or language.
ABUSIVE_WORDS = {
    "stupidity": "cretin dimwit dumb dumbass fool halfwit idiot idiotic idiots imbecile moron moronic morons stupid",
    "contempt": "clown coward creep freak jerk loser losers pathetic useless weirdo worthless",
    "disgust": "degenerate disgusting filth filthy garbage parasite repulsive scum scumbag trash vermin vile",
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucked fucker fucking prick shit shitty wanker",
    "French": "abruti abrutie connard connasse crétin débile enfoiré imbécile merde ordure salaud salope",
    "German": "abschaum arschloch depp drecksau dummkopf mistkerl scheiße schwachkopf trottel vollidiot",
    "Spanish": "cabrón escoria estúpida estúpido gilipollas idiota imbécil mierda pendejo",
}

# Polite words that suggest a text is non-toxic.
COURTEOUS_WORDS = "appreciate bitte danke gracias grateful kindly merci please regards sincerely thank thanks welcome"

# Patterns for hostile language, in RE2 syntax.
HOSTILE_PATTERNS = {
    "name-calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|so)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill yourself|drop dead|hope you die|i(?:'ll| will) (?:kill|hurt|destroy) you)\b",
    "masked profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#1!]t|b[*#1!]tch|a[*$]{2}hole)",
    "shouting": r"\p{Lu}{3,}[ ,.!]+\p{Lu}{3,}[ ,.!]+\p{Lu}{3,}",
    "exclaiming": r"[!?]{3,}",
}

# Legal boilerplate that suggests a text is non-toxic.
FORMAL_PATTERN = (
    r"(?i)\b(?:all rights reserved|licensed under|terms of (?:use|service))\b"
)


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that votes toxic or non-toxic, as set by `toxic`.

    Votes when `pattern` matches or `terms` occur at least `min_hits` times, and abstains otherwise.
    """

    name: str
    toxic: bool = True
    terms: frozenset[str] = frozenset()
    min_hits: int = 1
    pattern: str | None = None


def default_labeling_functions() -> list[LabelingFunction]:
    lexicons = {name: frozenset(words.split()) for name, words in ABUSIVE_WORDS.items()}
    return [
        *(LabelingFunction(name, terms=terms) for name, terms in lexicons.items()),
        LabelingFunction(
            "repeated abuse", terms=frozenset().union(*lexicons.values()), min_hits=2
        ),
        *(
            LabelingFunction(name, pattern=pattern)
            for name, pattern in HOSTILE_PATTERNS.items()
        ),
        LabelingFunction(
            "courtesy", toxic=False, terms=frozenset(COURTEOUS_WORDS.split())
        ),
        LabelingFunction("formality", toxic=False, pattern=FORMAL_PATTERN),
    ]


def count_terms(text: bytes) -> Counter[str]:
    """Count a text's lowercased words, adding one entry for each stem shared by multiple distinct words."""
    term_counts = Counter(re.findall(r"\w+", text.decode(errors="replace").lower()))
    stem_counts = Counter(
        [
            word[:length]
            for length in STEM_LENGTHS
            for word in term_counts
            if len(word) > length
        ]
    )
    term_counts.update(
        [stem + STEM_MARKER for stem, count in stem_counts.items() if count > 1]
    )
    return term_counts


def apply_labeling_functions(
    lfs: Sequence[LabelingFunction], texts: pa.Array
) -> Iterator[tuple[int, Counter[str]]]:
    """Yield a vote bitmask and term counts for each full text. Bit i is set if `lfs[i]` votes."""
    vote_masks = np.zeros(len(texts), np.int64)
    for bit, lf in enumerate(lfs):
        if lf.pattern:
            is_match = pc.match_substring_regex(texts, lf.pattern).fill_null(False)
            vote_masks |= is_match.cast(pa.int64()).to_numpy() << bit
    lexicon_lfs = [(1 << bit, lf) for bit, lf in enumerate(lfs) if lf.terms]
    vocabulary = frozenset().union(*(lf.terms for lf in lfs))
    for vote_mask, text in zip(vote_masks.tolist(), iter_utf8_bytes(texts)):
        term_counts = count_terms(text)
        if matched_terms := vocabulary.intersection(term_counts):
            for lf_mask, lf in lexicon_lfs:
                vote_mask |= lf_mask * (
                    sum(term_counts[term] for term in matched_terms & lf.terms)
                    >= lf.min_hits
                )
        yield vote_mask, term_counts
