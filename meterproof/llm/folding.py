"""Normalization of obfuscated spellings, such as homoglyphs and leetspeak, that evade filters."""

import re
import unicodedata

# Maps each Latin letter to its lowercase Cyrillic, Greek and Latin lookalikes.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһħ",
    "i": "іιılłӏ",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "пη",
    "o": "оοσø",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}

# Greek capitals that resemble a different Latin letter than their lowercase forms do.
CAPITAL_HOMOGLYPHS = {"Ζ": "z", "Η": "h", "Μ": "m", "Ν": "n", "Υ": "y"}

# Maps leetspeak digits and symbols to letters. Since 1 can mean i or l, l is also normalized to i.
LEET_SUBSTITUTIONS = str.maketrans("01345789@$!|", "oieastbgasii")

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_PATTERN = re.compile(r"[0-9@$!|][0-9@$!|]*")


class TextNormalizer(dict):
    """Normalize text to plain lowercase words, separated and surrounded by single spaces.

    The instance is also a ``str.translate`` table that caches each character's mapping on first use.
    """

    def __call__(self, text: str) -> str:
        words = _LEET_PATTERN.sub(_decode_leetspeak, text.translate(self)).split()
        return " ".join(["", *words, ""])

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize("NFKD", chr(code_point))
        casefolded = "".join(
            CAPITAL_HOMOGLYPHS.get(char, char) for char in decomposed
        ).casefold()
        self[code_point] = "".join(map(_normalize_character, casefolded))
        return self[code_point]


def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] == "M" or category == "Cf":
        return ""
    if character.isalnum() or ord(character) in LEET_SUBSTITUTIONS:
        return _HOMOGLYPH_TO_LETTER.get(character, character)
    return " "


def _decode_leetspeak(match: re.Match) -> str:
    """Decode digits adjacent to a letter, symbols inside a word, and $ at the start of a word."""
    text, (start, end), run = match.string, match.span(), match[0]
    follows_letter = text[start - 1 : start].isalpha()
    precedes_letter = text[end : end + 1].isalpha()
    if not follows_letter and not precedes_letter:
        return re.sub(r"\D", " ", run)
    run = run if follows_letter else run.lstrip("@!|")
    run = run if precedes_letter else run.rstrip("@$!|")
    return run.translate(LEET_SUBSTITUTIONS)
