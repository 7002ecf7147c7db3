"""Weighted lexicon matching for text that may be obfuscated with homoglyphs, leetspeak or accents."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Mapping
from typing import NamedTuple

import ahocorasick

# Maps Cyrillic and Greek homoglyphs to their Latin equivalents.
_HOMOGLYPHS = {
    **dict(
        zip(
            "АВЕКМНОРСТУХЅІЈавекмнорстухѕіјԁһԛԝ",
            "abekmhopctyxsijabekmhopctyxsijdhqw",
            strict=True,
        )
    ),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαεικνορτυχ", "abezhikmnoptyxaeikvoptux", strict=True)),
}
# Maps leetspeak digits and symbols to letters. "1" can mean "i" or "l", so both normalise to "i".
_SUBSTITUTIONS = dict(zip("0134578@$l", "oieastbasi", strict=True))
_DECORATION = re.compile(r"\${3,}|@(?![^ ])|(?<![^ ])@")


class _CharacterMap(dict):
    """A `str.translate` table that computes and caches each character's mapping on first use."""

    def __init__(self, convert: Callable[[str], str]) -> None:
        self._convert = convert

    def __missing__(self, code: int) -> str:
        self[code] = self._convert(chr(code))
        return self[code]


def _plain(character: str) -> str:
    """Lowercase a character, mapping homoglyphs to Latin letters and non-word characters to spaces."""
    if unicodedata.category(character) == "Cf" or "\u0300" <= character <= "\u036f":
        return ""
    parts = (
        _HOMOGLYPHS.get(part) or part.lower()[0]
        for part in unicodedata.normalize("NFKC", character)
    )
    return "".join(
        part if part in "@$" or unicodedata.category(part)[0] in "LMN" else " "
        for part in parts
    )


def _strip_accents(character: str) -> str:
    return unicodedata.normalize("NFD", character)[0]


def _bare(character: str) -> str:
    return _SUBSTITUTIONS.get(_strip_accents(character), _strip_accents(character))


class TextNormaliser:
    """Normalises text in two steps: tokenise it into `words`, then map those to a `skeleton` of the same length."""

    def __init__(self) -> None:
        self._plain = _CharacterMap(_plain)
        self._bare = _CharacterMap(_bare)

    def words(self, text: str) -> list[str]:
        """Split text into lowercase words, replacing homoglyphs and removing invisible characters."""
        normalised = unicodedata.normalize("NFC", text).translate(self._plain)
        return (
            _DECORATION.sub(" ", normalised)
            if "$" in normalised or "@" in normalised
            else normalised
        ).split()

    def skeleton(self, normalised: str) -> str:
        """Strip accents from normalised text and replace leetspeak digits and symbols with letters."""
        return normalised.translate(self._bare)


class LexiconMatches(NamedTuple):
    """Match result for one text: word count, total weight of the matches, and distinct matched terms."""

    n_words: int
    weight: float
    terms: list[str]


class LexiconMatcher:
    """Finds whole-word terms and phrases in one Aho-Corasick pass, ignoring terms inside an exception phrase."""

    def __init__(
        self,
        weights: Mapping[str, float],
        exceptions: Iterable[str],
        accent_blind: Iterable[str],
    ) -> None:
        """Only `accent_blind` terms match with added accents, because accents distinguish words in many languages."""
        self._folder = TextNormaliser()
        self._weights = {
            self._spelling(term): weight for term, weight in weights.items()
        }
        self._exceptions = set(map(self._spelling, exceptions))
        self._accent_blind = set(map(self._spelling, accent_blind))
        self._automaton = ahocorasick.Automaton()
        for phrase in sorted({*self._weights, *self._exceptions} - {""}):
            key = f" {self._folder.skeleton(phrase)} "
            self._automaton.add_word(key, [*self._automaton.get(key, []), phrase])
        self._automaton.make_automaton()

    def match(self, text: str) -> LexiconMatches:
        """Match the lexicon against `text`, counting every occurrence, including terms nested in longer ones."""
        words = self._folder.words(text)
        padded, matches = f" {' '.join(words)} ", []
        for end, phrases in (
            self._automaton.iter(self._folder.skeleton(padded))
            if len(self._automaton)
            else ()
        ):
            start = end - len(phrases[0])
            if phrase := next(
                (
                    phrase
                    for phrase in phrases
                    if self._spells(padded[start:end], phrase)
                ),
                None,
            ):
                matches.append((start, phrase not in self._exceptions, end, phrase))
        terms, exception_end = [], 0
        for _, is_term, end, phrase in sorted(matches):
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                terms.append(phrase)
        return LexiconMatches(
            len(words), sum(self._weights[term] for term in terms), sorted(set(terms))
        )

    def _spelling(self, phrase: str) -> str:
        return " ".join(self._folder.words(phrase))

    def _spells(self, candidate: str, phrase: str) -> bool:
        """Check that a skeleton match really is `phrase`, rather than a number or a different word."""
        if candidate == phrase:
            return True
        if phrase in self._accent_blind:
            candidate = "".join(map(_strip_accents, candidate))
        letters = [
            (actual, expected)
            for actual, expected in zip(candidate, phrase, strict=True)
            if actual.isalpha()
        ]
        return bool(letters) and all(actual == expected for actual, expected in letters)
