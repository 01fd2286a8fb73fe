"""Normalise obfuscated spellings used to evade toxicity filters."""

import re
import unicodedata

# Maps Cyrillic and Greek letters to their Latin homoglyphs.
_HOMOGLYPHS = {
    **dict(zip("АВЕЅІЈКМНОРСТУХ", "abesijkmhopctyx")),
    **dict(zip("авеѕіјкмнорстухԁһӏԛԝ", "abesijkmhopctyxdhlqw")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "abezhikmnoptyx")),
    **dict(zip("αβεικνορτυχ", "abeikvoptux")),
}
# Maps leetspeak digits and symbols to letters.
_LEET_TABLE = str.maketrans("01345789@$!|", "oieastbgasii")

_LEET_SYMBOLS = "@$!|"
_HAS_LEET_CHAR = re.compile(f"[0-9{_LEET_SYMBOLS}]")
_HAS_LETTER = re.compile(r"[^\W\d]")


class _CharFoldingTable(dict):
    """A translation table that computes and caches each character's folded form on first lookup."""

    def __missing__(self, code_point: int) -> str:
        folded = ""
        for character in unicodedata.normalize("NFKD", chr(code_point)):
            if character.isalnum() or character in _LEET_SYMBOLS:
                folded += _HOMOGLYPHS.get(character) or character.casefold()
            elif unicodedata.category(character) not in ("Mn", "Mc", "Me", "Cf"):
                folded += " "
        self[code_point] = folded
        return folded


_CHAR_FOLDING_TABLE = _CharFoldingTable()


def _decode_leetspeak(word: str) -> str:
    """Decode leetspeak, stripping trailing symbols as punctuation and leaving numbers unchanged."""
    if word.isalpha():
        return word
    word = word.rstrip(_LEET_SYMBOLS).lstrip("!|")
    return word.translate(_LEET_TABLE) if _HAS_LETTER.search(word) else word


def folded_words(text: str) -> list[str]:
    """Split a text into normalised lower-case words.

    Accents and invisible characters are removed. Homoglyphs, styled and full-width letters, and
    leetspeak digits or symbols within a word are mapped to the letters they represent.
    """
    folded = text.translate(_CHAR_FOLDING_TABLE)
    if not _HAS_LEET_CHAR.search(folded):
        return folded.split()
    return [word for word in map(_decode_leetspeak, folded.split()) if word]
