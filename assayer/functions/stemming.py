"""English stemming with the Porter2 algorithm."""

import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# Word lists and suffix tables, in the order they appear in the Porter2 specification.
_EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
_STEP_1A_INVARIANTS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)
_DOUBLE_CONSONANTS = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_STEP_4 = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
_VALID_PRECEDING_LETTERS = {
    "ogi": tuple("l"),
    "li": tuple("cdeghkmnrt"),
    "ion": tuple("st"),
}

_VOWEL = re.compile("[aeiouy]")
_R1_PATTERN = re.compile(r"\A(?:gener|commun|arsen)|[aeiouy][^aeiouy]|\Z")
_R2_PATTERN = re.compile(r"[aeiouy][^aeiouy]|\Z")
_SHORT_ENDING = re.compile(r"(?:[^aeiouy][aeiouy][^aeiouywxY]|\A[aeiouy][^aeiouy])\Z")


def stem_word(word: str) -> str:
    """Return the stem of a lowercase token. Characters outside a-z are treated as consonants."""
    if len(word) <= 2 or word in _INVARIANT or word in _EXCEPTIONS:
        return _EXCEPTIONS.get(word, word)
    word = re.sub(r"(\A|[aeiouy])y", r"\1Y", word.removeprefix("'"))
    r1 = _R1_PATTERN.search(word).end()
    r2 = _R2_PATTERN.search(word, r1).end()

    word = _strip_plural_suffix(re.sub(r"'(?:s'?)?\Z", "", word, count=1))
    if word in _STEP_1A_INVARIANTS:
        return word
    word = re.sub(r"(?<=.[^aeiouy])[yY]\Z", "i", _strip_tense_suffix(word, r1))
    word = _replace_suffix(word, _STEP_2, r1)
    word = _replace_suffix(word, _STEP_3, r2 if word.endswith("ative") else r1)
    word = _replace_suffix(word, _STEP_4, r2)

    base = word[:-1]
    drop_final_e = word.endswith("e") and (
        len(base) >= r2 or (len(base) >= r1 and not _SHORT_ENDING.search(base))
    )
    drop_final_l = word.endswith("ll") and len(base) >= r2
    return (base if drop_final_e or drop_final_l else word).replace("Y", "y")


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_tense_suffix(word: str, r1: int) -> str:
    suffix_match = re.search(r"(eed|ed|ing)(?:ly)?\Z", word)
    if not suffix_match:
        return word
    base = word[: suffix_match.start()]
    if suffix_match[1] == "eed":
        return base + "ee" if len(base) >= r1 else word
    if not _VOWEL.search(base):
        return word
    if base.endswith(_DOUBLE_CONSONANTS):
        return base[:-1]
    is_short = len(base) == r1 and _SHORT_ENDING.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(word: str, replacements: dict[str, str], region_start: int) -> str:
    """Replace the longest matching suffix if it starts at or after `region_start` and follows a valid letter."""
    suffix = max(filter(word.endswith, replacements), key=len, default="")
    base = word.removesuffix(suffix)
    should_replace = (
        suffix
        and len(base) >= region_start
        and base.endswith(_VALID_PRECEDING_LETTERS.get(suffix, ""))
    )
    return base + replacements[suffix] if should_replace else word


def stem(token: Column) -> Column:
    """Stem a column of lowercase tokens. This runs as a Python UDF, so apply it to a vocabulary, not a full corpus."""

    def stem_batch(tokens: pd.Series) -> pd.Series:
        return tokens.map(stem_word, na_action="ignore")

    # Mark the UDF nondeterministic so Spark can't push a filter on the stem, and the UDF with it, below an aggregation.
    return pandas_udf(stem_batch, "string").asNondeterministic()(token)
