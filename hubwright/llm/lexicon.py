"""Weighted lexicon matching in a single Aho-Corasick pass over deobfuscated text."""

import unicodedata
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from math import expm1

from ahocorasick import Automaton

STEM_WILDCARD = "*"

# Match counts are normalised to this many words. Shorter texts are not scaled.
REFERENCE_WORD_COUNT = 50

# Substitutes for Latin letters: leetspeak digits and symbols, then Cyrillic and Greek homoglyphs.
CHAR_SUBSTITUTIONS = {
    **dict(zip("0134578@$", "oieastbas")),
    **dict(zip("авеікмнорстухѕјһԁԛԝ", "abeikmhopctyxsjhdqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαβεικνορτυχω", "abezhikmnoptyxabeikvoptuxw")),
}

# Common English insults, personal attacks and threats, with their weight per match.
ABUSE_TERM_WEIGHTS = {
    **dict.fromkeys(
        ("dumb", "fool", "jerk", "loser", "pathetic", "stupid", "shut up"), 0.5
    ),
    **dict.fromkeys(
        ("cretin*", "idiot*", "imbecile*", "moron*", "scum", "scumbag*"), 0.8
    ),
    **dict.fromkeys(("asshole*", "bastard*", "bitch*", "fuck*", "piece of shit"), 1.3),
    **dict.fromkeys(("go die", "i will kill you", "kill yourself"), 2.5),
}

# Allowlist of harmless phrases containing a word that is also used as an insult.
HARMLESS_PHRASES = (
    "april fool",
    "bastard sword",
    "clown fish",
    "dumb waiter",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag*",
    "trash can*",
)


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first use."""

    def __init__(self, form: str, replace: Callable[[str], str]):
        self._form, self._replace = form, replace

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(
            map(self._replace, unicodedata.normalize(self._form, chr(code_point)))
        )
        return self[code_point]


def _deobfuscate_char(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    replacement = CHAR_SUBSTITUTIONS.get(character) or CHAR_SUBSTITUTIONS.get(
        character.lower()
    )
    replacement = replacement or (character.casefold() if category[0] in "LMN" else " ")
    # "1" and "I" can represent either "l" or "i", so both letters are mapped to "i".
    return replacement.replace("l", "i")


def _strip_accent(character: str) -> str:
    return "" if unicodedata.combining(character) else _deobfuscate_char(character)


_DEOBFUSCATION_TABLE = _LazyTranslationTable("NFKC", _deobfuscate_char)
_ACCENT_STRIPPING_TABLE = _LazyTranslationTable("NFD", _strip_accent)


def normalize_words(text: str) -> list[str]:
    """Split text into words, normalising case, invisible characters, homoglyphs and leetspeak."""
    return unicodedata.normalize("NFC", text).translate(_DEOBFUSCATION_TABLE).split()


def length_factor(n_words: int) -> float:
    return REFERENCE_WORD_COUNT / max(n_words, REFERENCE_WORD_COUNT)


def canonicalize_term(term: str) -> str:
    """Return the canonical spelling shared by all equivalent terms."""
    return " ".join(normalize_words(term)) + STEM_WILDCARD * term.endswith(
        STEM_WILDCARD
    )


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with non-negative weights. A trailing `*` matches any suffix.

    Matches inside one of the `exceptions` are ignored. `background` is the baseline weight
    applied to every text, even one with no matches.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    background: float = 0.0

    def score(self, term_counts: Mapping[str, int], n_words: int) -> float:
        """Return the probability that the text is toxic, given its matches and the baseline."""
        weight = sum(self.weights[term] * count for term, count in term_counts.items())
        return -expm1(-self.background - weight * length_factor(n_words))

    def hits(self, words: list[str]) -> Counter[str]:
        """Count the occurrences of each term in the output of `normalize_words`.

        Accents distinguish words but are also used for obfuscation. Unaccented terms therefore
        match regardless of accents, while accented terms require the same accents.
        """
        if not len(self._automaton):
            return Counter()
        text = f" {' '.join(words)} "
        term_counts = self._scan(text)
        return (
            term_counts
            if text.isascii()
            else term_counts | self._scan(text.translate(_ACCENT_STRIPPING_TABLE))
        )

    def _scan(self, text: str) -> Counter[str]:
        term_counts = Counter()
        matches = [
            (end - size, -end, term) for end, (size, term) in self._automaton.iter(text)
        ]
        exception_end = -1
        for _, negated_end, term in sorted(matches, key=lambda match: match[:2]):
            if term is None:
                exception_end = max(exception_end, text.index(" ", -negated_end))
            elif -negated_end > exception_end:
                term_counts[term] += 1
        return term_counts

    @cached_property
    def _automaton(self) -> Automaton:
        automaton = Automaton()
        entries = {
            **{term: term for term in self.weights},
            **dict.fromkeys(self.exceptions),
        }
        for phrase, term in entries.items():
            if words := normalize_words(phrase):
                pattern = (
                    " "
                    + " ".join(words)
                    + ("" if phrase.endswith(STEM_WILDCARD) else " ")
                )
                automaton.add_word(pattern, (len(pattern), term))
        automaton.make_automaton()
        return automaton


ENGLISH_LEXICON = Lexicon(ABUSE_TERM_WEIGHTS, HARMLESS_PHRASES)
