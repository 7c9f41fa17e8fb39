"""Porter stemmer, based on "An algorithm for suffix stripping" (Porter, 1980)."""

import pyarrow as pa

# Suffix rules for steps 1a, 2, 3 and 4 of the paper, with the two standard revisions to step 2:
# "bli" replaces "abli", and "logi" is added.
PLURAL_SUFFIXES = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
COMPOUND_SUFFIXES = {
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
DERIVATIONAL_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
FINAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_STEM_CACHE_SIZE = 500_000


def _cv_pattern(word: str) -> str:
    """Map each letter to ``c`` (consonant) or ``v`` (vowel); "y" after a consonant is a vowel."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def _porter_measure(word: str) -> int:
    return _cv_pattern(word).count("vc")


def _is_short(word: str) -> bool:
    """Check whether a word has measure 1 and a CVC ending other than w, x or y, as in "hop"."""
    return (
        _porter_measure(word) == 1
        and _cv_pattern(word).endswith("cvc")
        and word[-1] not in "wxy"
    )


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Replace the longest matching suffix if the stem's measure is at least ``min_measure``."""
    suffix = max(filter(word.endswith, rules), key=len, default="")
    base = word.removesuffix(suffix)
    if not suffix or (suffix == "ion" and not base.endswith(("s", "t"))):
        return word
    return base + rules[suffix] if _porter_measure(base) >= min_measure else word


def _strip_participle_suffix(word: str) -> str:
    if word.endswith("eed"):
        return _replace_suffix(word, {"eed": "ee"}, 1)
    base = _replace_suffix(word, {"ed": "", "ing": ""}, 0)
    if base == word or "v" not in _cv_pattern(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base.endswith(base[-1] * 2) and _cv_pattern(base).endswith("c"):
        return base if base[-1] in "lsz" else base[:-1]
    return base + "e" if _is_short(base) else base


def stem(word: str) -> str:
    """Return the stem of a lowercase word. Words of one or two letters are left unchanged."""
    if len(word) <= 2:
        return word
    word = _strip_participle_suffix(_replace_suffix(word, PLURAL_SUFFIXES, 0))
    if word.endswith("y") and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"
    for rules, min_measure in (
        (COMPOUND_SUFFIXES, 1),
        (DERIVATIONAL_SUFFIXES, 1),
        (FINAL_SUFFIXES, 2),
    ):
        word = _replace_suffix(word, rules, min_measure)
    if word.endswith("e") and not _is_short(word[:-1]):
        word = _replace_suffix(word, {"e": ""}, 1)
    return word[:-1] if word.endswith("ll") and _porter_measure(word) > 1 else word


def stem_words(words: pa.Array, cache: dict[str, str]) -> pa.DictionaryArray:
    """Stem a batch of words, calling :func:`stem` only for words missing from the task's cache."""
    if len(cache) > _STEM_CACHE_SIZE:
        cache.clear()
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.to_pylist()
    cache.update((word, stem(word)) for word in distinct_words if word not in cache)
    stems = pa.array([cache[word] for word in distinct_words], words.type)
    return pa.DictionaryArray.from_arrays(encoded.indices, stems)
