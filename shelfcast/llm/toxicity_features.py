"""Dense text features for toxicity classification."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import is_run_start
from shelfcast.llm.words import Tokens

# Common abusive English words that seed the lexicon before any terms are learned from labels.
SEED_WORDS = (
    *(
        "arsehole",
        "asshole",
        "bastard",
        "bitch",
        "bullshit",
        "clown",
        "crap",
        "creep",
        "cretin",
    ),
    *(
        "disgusting",
        "dumb",
        "dumbass",
        "fool",
        "freak",
        "fuck",
        "fucker",
        "fucking",
        "garbage",
    ),
    *(
        "idiot",
        "idiotic",
        "idiots",
        "imbecile",
        "jerk",
        "loser",
        "losers",
        "moron",
        "morons",
    ),
    *(
        "pathetic",
        "prick",
        "scum",
        "scumbag",
        "shit",
        "stupid",
        "trash",
        "ugly",
        "vermin",
    ),
    *("vile", "worthless"),
)

# Second-person pronouns in English, French, German and Spanish.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "yourself", "you're", "u", "ur"),
    *("tu", "toi", "vous", "votre"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tú", "usted", "ustedes", "vosotros"),
)
PROXIMITY_WINDOW_TOKENS = 4

# Characters substituted for letters to evade word filters.
LEETSPEAK_MAP = dict(zip("013457@$!", "oieastasi"))
EDGE_PUNCTUATION = "\"'()*,-.:;<>?[]_{}!#%&|¡¿«»‘’“”…"

# A term is a word prefix: a stem of four or six letters or, at 64, effectively the whole word.
TERM_LENGTHS = (4, 6, 64)

# Minimum lift (frequency in toxic texts relative to clean texts) for each lexicon strength.
MILD, STRONG = 4, 25

# Added to the token count when computing densities, so one hit in a short text is not overweighted.
SMOOTHING_TOKENS = 30

# Each pattern yields one feature: the fraction of a text's tokens that match it.
TOKEN_PATTERNS = {
    "capitals": r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$",
    "exclaimed": r"!",
    "runs_of_marks": r"[!?]{2}",
    "punctuated": r"\pP",
    "obfuscated": r"\pL[0-9@$*!#%]+\pL|^(?:\pL[.*_-]){3}",
}


@dataclass(frozen=True)
class Lexicon:
    """Terms associated with toxicity in the labelled data, keyed by term length and strength."""

    terms: Mapping[tuple[int, int], Sequence[str]]

    def features(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute lexicon, pronoun proximity, casing, punctuation and obfuscation features."""
        tokens = Tokens(texts)
        normalized = _normalize_tokens(tokens.forms)
        words = _deobfuscate_words(normalized)

        def is_in(terms: pa.Array, vocabulary: Sequence[str]) -> np.ndarray:
            return tokens.each(pc.is_in(terms, pa.array(vocabulary, terms.type)))

        def density(hits: np.ndarray) -> np.ndarray:
            return tokens.count(hits) / (tokens.counts + SMOOTHING_TOKENS)

        is_seed = is_in(words, SEED_WORDS)
        is_second_person = is_in(words, SECOND_PERSON_PRONOUNS)
        learned = {
            (length, strength): is_in(terms, self.terms.get((length, strength), ()))
            for length, terms in _extract_terms(words).items()
            for strength in (MILD, STRONG)
        }
        is_toxic = np.any(
            [is_seed, *(learned[length, STRONG] for length in TERM_LENGTHS)], axis=0
        )
        targeted = _filter_by_proximity(
            np.flatnonzero(is_toxic), is_second_person, tokens.owners
        )
        densities = {
            f"density_{key}": density(hits | is_seed) for key, hits in learned.items()
        }
        return {
            "mean_density": np.mean([*densities.values()], axis=0),
            "seeded_density": density(is_seed),
            **densities,
            "toxic": tokens.count(is_toxic),
            "aimed": tokens.count(targeted),
            "aimed_share": tokens.count(targeted)
            / np.maximum(tokens.count(is_toxic), 1),
            "addressed_share": tokens.share(is_second_person),
            "masked_share": tokens.share(
                is_toxic & tokens.each(pc.not_equal(words, normalized))
            ),
            **tokens.shares_matching(TOKEN_PATTERNS),
        }


def term_counts(texts: pa.Array, groups: np.ndarray, n_groups: int) -> pa.Table:
    """Compute the document frequency ``n_texts`` per ``length``, ``term`` and ``group``."""
    tokens = Tokens(texts)
    tables = []
    for length, terms in _extract_terms(
        _deobfuscate_words(_normalize_tokens(tokens.forms))
    ).items():
        encoded = terms.dictionary_encode()
        pairs = np.sort(
            tokens.each(encoded.indices.cast(pa.int64())) * len(texts) + tokens.owners
        )
        term_idx, text_idx = np.divmod(pairs[is_run_start(pairs)], len(texts))
        keys, counts = np.unique(
            term_idx * n_groups + groups[text_idx], return_counts=True
        )
        columns = {
            "length": np.full(len(keys), length),
            "term": encoded.dictionary.take(keys // n_groups).cast(pa.string()),
            "group": keys % n_groups,
            "n_texts": counts,
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _normalize_tokens(forms: pa.Array) -> pa.Array:
    """Lowercase tokens and trim punctuation, keeping a leading ``$`` as it may be leetspeak."""
    return pc.utf8_rtrim(
        pc.utf8_ltrim(pc.utf8_lower(forms), EDGE_PUNCTUATION), EDGE_PUNCTUATION + "$"
    )


def _deobfuscate_words(words: pa.Array) -> pa.Array:
    """Remove separators within words and convert leetspeak characters back to letters."""
    has_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    cleaned = pc.replace_substring_regex(words.filter(has_non_alpha), "[.*_-]", "")
    for leet_char, letter in LEETSPEAK_MAP.items():
        cleaned = pc.replace_substring(cleaned, leet_char, letter)
    return pc.replace_with_mask(words, has_non_alpha, cleaned)


def _extract_terms(words: pa.Array) -> dict[int, pa.Array]:
    return {
        length: pc.utf8_slice_codeunits(words, 0, length) for length in TERM_LENGTHS
    }


def _filter_by_proximity(
    positions: np.ndarray, mask: np.ndarray, text_idx: np.ndarray
) -> np.ndarray:
    """Keep ``positions`` within the proximity window of a ``mask`` token in the same text."""
    offsets = np.arange(-PROXIMITY_WINDOW_TOKENS, PROXIMITY_WINDOW_TOKENS + 1)
    window = np.clip(positions[:, None] + offsets, 0, len(text_idx) - 1)
    return positions[
        (mask[window] & (text_idx[window] == text_idx[positions, None])).any(axis=1)
    ]
