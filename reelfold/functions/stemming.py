"""English and Russian stemming for lowercase tokens.

The English stemmer follows M. F. Porter, "An algorithm for suffix stripping" (1980), with the standard later
amendments. The Russian stemmer follows the Snowball project's Russian algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Collection

# Suffix replacements for Porter steps 2 and 3, and the suffixes removed in step 4.
_COMPOUND_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "bli": "ble",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
    "logi": "log",
}
_DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_FINAL_SUFFIXES = tuple(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()
)

# Russian suffix classes. Suffixes after the lookbehind "(?<=[ая])" match only after one of those two letters.
_VOWELS = "аеиоуыэюя"
_GERUND = "(?<=[ая])(?:в|вши|вшись)|ив|ивши|ившись|ыв|ывши|ывшись"
_REFLEXIVE = ("ся", "сь")
_ADJECTIVE = "ее|ие|ые|ое|ими|ыми|ей|ий|ый|ой|ем|им|ым|ом|его|ого|ему|ому|их|ых|ую|юю|ая|яя|ою|ею"
_PARTICIPLE = "(?<=[ая])(?:ем|нн|вш|ющ|щ)|ивш|ывш|ующ"
_VERB = (
    "(?<=[ая])(?:ла|на|ете|йте|ли|й|л|ем|н|ло|но|ет|ют|ны|ть|ешь|нно)|"
    "ила|ыла|ена|ейте|уйте|ите|или|ыли|ей|уй|ил|ыл|им|ым|ен|ило|ыло|ено|ят|ует|уют|ит|ыт|ены|ить|ыть|ишь|ую|ю"
)
_NOUN = "а|ев|ов|ие|ье|е|иями|ями|ами|еи|ии|и|ией|ей|ой|ий|й|иям|ям|ием|ем|ам|ом|о|у|ах|иях|ях|ы|ь|ию|ью|ю|ия|ья|я"

_FIRST_VOWEL = re.compile(f"[{_VOWELS}]")
_SYLLABLE_END = re.compile(f"[{_VOWELS}][^{_VOWELS}]")
_GERUND_ENDING = re.compile(f"(?:{_GERUND})$")
_INFLECTIONS = [
    re.compile(f"(?:{endings})$")
    for endings in (f"(?:{_PARTICIPLE})?(?:{_ADJECTIVE})", _VERB, _NOUN)
]
_ABSTRACT_NOUN = re.compile("ость?$")
_RESIDUAL_ENDING = re.compile("(?:(?<=н)н(?:ейше?)?|ейше?|ь)$")


def stem(token: str) -> str:
    """Apply English stemming, strip any possessive suffix, then apply Russian stemming."""
    word = english_stem(token)
    return russian_stem(word[:-2] if word.endswith(("'s", "’s")) else word)


def english_stem(word: str) -> str:
    """Apply the Porter stemmer. Characters outside a-z count as consonants; words under three characters are unchanged."""
    if len(word) < 3 or not word[-1].isascii():
        return word
    word = _strip_inflection(word)
    for replacements in (_COMPOUND_SUFFIXES, _DERIVATIONAL_SUFFIXES):
        base, suffix = _split_suffix(word, replacements)
        if suffix and _measure(base) > 0:
            word = base + replacements[suffix]
    base, suffix = _split_suffix(word, _FINAL_SUFFIXES)
    if suffix and _measure(base) > 1 and (suffix != "ion" or base.endswith(("s", "t"))):
        word = base
    if word.endswith("e") and _measure(word) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    return word[:-1] if word.endswith("ll") and _measure(word) > 1 else word


def russian_stem(word: str) -> str:
    """Apply the Snowball Russian stemmer to the region after the first vowel.

    The letter ё is left unchanged and is not treated as a vowel.
    """
    vowel = _FIRST_VOWEL.search(word)
    if not vowel:
        return word
    head, tail = word[: vowel.end()], word[vowel.end() :]
    ending = _GERUND_ENDING.search(tail)
    if not ending:
        tail = tail[:-2] if tail.endswith(_REFLEXIVE) else tail
        ending = next(
            filter(None, (inflection.search(tail) for inflection in _INFLECTIONS)), None
        )
    tail = (tail[: ending.start()] if ending else tail).removesuffix("и")
    stripped_tail = _ABSTRACT_NOUN.sub("", tail)
    if stripped_tail != tail and len(_SYLLABLE_END.findall(head + stripped_tail)) >= 2:
        tail = stripped_tail
    return head + _RESIDUAL_ENDING.sub("", tail)


def _strip_inflection(word: str) -> str:
    """Apply Porter step 1: strip plural, -ed and -ing suffixes, and replace a final y with i."""
    if word.endswith(("sses", "ies")):
        word = word[:-2]
    elif not word.endswith("ss"):
        word = word.removesuffix("s")

    base, suffix = _split_suffix(word, ("eed", "ed", "ing"))
    if suffix == "eed":
        word = word[:-1] if _measure(base) > 0 else word
    elif suffix and "v" in _consonant_vowel_pattern(base):
        has_double_consonant = (
            base[-2:] == base[-1] * 2
            and _consonant_vowel_pattern(base).endswith("c")
            and base[-1] not in "lsz"
        )
        if base.endswith(("at", "bl", "iz")) or _is_short(base):
            word = base + "e"
        else:
            word = base[:-1] if has_double_consonant else base
    return (
        word[:-1] + "i"
        if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1])
        else word
    )


def _split_suffix(word: str, suffixes: Collection[str]) -> tuple[str, str]:
    """Return ``(base, suffix)`` for the longest matching suffix. The suffix is empty if none matches."""
    if not word.endswith(tuple(suffixes)):
        return word, ""
    suffix = max(filter(word.endswith, suffixes), key=len)
    return word.removesuffix(suffix), suffix


def _consonant_vowel_pattern(word: str) -> str:
    """Map each vowel to ``v`` and each consonant to ``c``. The letter y counts as a vowel after a consonant."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _measure(word: str) -> int:
    return _consonant_vowel_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    """Return whether the word is a single closed syllable, such as "hop", after which a final e is kept."""
    pattern = _consonant_vowel_pattern(word)
    return (
        pattern.count("vc") == 1 and pattern.endswith("cvc") and word[-1] not in "wxy"
    )
