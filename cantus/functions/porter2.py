"""Porter2 (English Snowball) stemmer, written from the published algorithm.

This is the per-token helper behind the stemming job in
``cantus.operators.tokens.stem_dictionary``: Spark collects the distinct
tokens, and a pandas UDF applies :func:`stem` to each of them once.

The input is expected in lower case, as the tokenizer produces it. A stem is
never stemmed again by the pipeline.
"""

from __future__ import annotations

# Letters counted as vowels by the algorithm.
VOWELS = frozenset("aeiouy")
# Double consonants removed at the end of step 1b.
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
# Letters that may precede a removable "li" in step 2.
LI_ENDINGS = frozenset("cdeghkmnrt")
# Prefixes after which region R1 starts, whatever the letters.
R1_PREFIXES = ("gener", "commun", "arsen")

# Whole words with a fixed stem, checked before anything else.
EXCEPTIONS_BEFORE = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli",
    "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe",
    "atlas": "atlas", "cosmos": "cosmos", "bias": "bias", "andes": "andes",
}
# Words left unchanged once step 1a has run.
EXCEPTIONS_AFTER_1A = frozenset(
    ["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"]
)

# Step 2 suffixes and their replacements; "ogi" and "li" have extra conditions.
STEP2 = {
    "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent",
    "izer": "ize", "ization": "ize",
    "ational": "ate", "ation": "ate", "ator": "ate",
    "alism": "al", "aliti": "al", "alli": "al",
    "fulness": "ful",
    "ousli": "ous", "ousness": "ous",
    "iveness": "ive", "iviti": "ive",
    "biliti": "ble", "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
# Step 3 suffixes and their replacements; "ative" must also lie in R2.
STEP3 = {
    "tional": "tion", "ational": "ate", "alize": "al",
    "icate": "ic", "iciti": "ic", "ical": "ic",
    "ful": "", "ness": "", "ative": "",
}
# Step 4 suffixes deleted when in R2; "ion" only after "s" or "t".
STEP4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
    "ism", "ate", "iti", "ous", "ive", "ize", "ion",
)

_STEP2_ORDER = sorted(STEP2, key=len, reverse=True)
_STEP3_ORDER = sorted(STEP3, key=len, reverse=True)
_STEP4_ORDER = sorted(STEP4, key=len, reverse=True)


def _regions(word: str) -> tuple[int, int]:
    """Start offsets of R1 and R2."""
    n = len(word)
    r1 = n
    for prefix in R1_PREFIXES:
        if word.startswith(prefix):
            r1 = len(prefix)
            break
    else:
        for i in range(1, n):
            if word[i] not in VOWELS and word[i - 1] in VOWELS:
                r1 = i + 1
                break
    r2 = n
    for i in range(r1 + 1, n):
        if word[i] not in VOWELS and word[i - 1] in VOWELS:
            r2 = i + 1
            break
    return r1, r2


def _ends_short_syllable(word: str) -> bool:
    n = len(word)
    if n >= 3:
        return (
            word[-3] not in VOWELS
            and word[-2] in VOWELS
            and word[-1] not in VOWELS
            and word[-1] not in "wxY"
        )
    return n == 2 and word[0] in VOWELS and word[1] not in VOWELS


def _longest(word: str, suffixes) -> str | None:
    for suffix in suffixes:
        if word.endswith(suffix):
            return suffix
    return None


def _step1a(w: str) -> str:
    for suffix in ("'s'", "'s", "'"):
        if w.endswith(suffix):
            w = w[: -len(suffix)]
            break
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ied") or w.endswith("ies"):
        return w[:-3] + ("i" if len(w) > 4 else "ie")
    if w.endswith("us") or w.endswith("ss"):
        return w
    if w.endswith("s") and any(c in VOWELS for c in w[:-2]):
        return w[:-1]
    return w


def _step1b(w: str, r1: int) -> str:
    suffix = _longest(w, ("eedly", "ingly", "edly", "eed", "ing", "ed"))
    if suffix is None:
        return w
    start = len(w) - len(suffix)
    if suffix in ("eed", "eedly"):
        return w[:start] + "ee" if start >= r1 else w
    head = w[:start]
    if not any(c in VOWELS for c in head):
        return w
    if head.endswith(("at", "bl", "iz")):
        return head + "e"
    if head.endswith(DOUBLES):
        return head[:-1]
    if r1 >= len(head) and _ends_short_syllable(head):
        return head + "e"
    return head


def _step1c(w: str) -> str:
    if len(w) > 2 and w[-1] in "yY" and w[-2] not in VOWELS:
        return w[:-1] + "i"
    return w


def _step2(w: str, r1: int) -> str:
    suffix = _longest(w, _STEP2_ORDER)
    if suffix is None:
        return w
    start = len(w) - len(suffix)
    if start < r1:
        return w
    if suffix == "ogi" and not (start > 0 and w[start - 1] == "l"):
        return w
    if suffix == "li" and not (start > 0 and w[start - 1] in LI_ENDINGS):
        return w
    return w[:start] + STEP2[suffix]


def _step3(w: str, r1: int, r2: int) -> str:
    suffix = _longest(w, _STEP3_ORDER)
    if suffix is None:
        return w
    start = len(w) - len(suffix)
    if start < r1 or (suffix == "ative" and start < r2):
        return w
    return w[:start] + STEP3[suffix]


def _step4(w: str, r2: int) -> str:
    suffix = _longest(w, _STEP4_ORDER)
    if suffix is None:
        return w
    start = len(w) - len(suffix)
    if start < r2:
        return w
    if suffix == "ion" and not (start > 0 and w[start - 1] in "st"):
        return w
    return w[:start]


def _step5(w: str, r1: int, r2: int) -> str:
    if w.endswith("e"):
        start = len(w) - 1
        if start >= r2 or (start >= r1 and not _ends_short_syllable(w[:start])):
            return w[:start]
        return w
    if w.endswith("l"):
        start = len(w) - 1
        if start >= r2 and start > 0 and w[start - 1] == "l":
            return w[:start]
    return w


def stem(word: str) -> str:
    """Return the Porter2 stem of one lower-case word."""
    if word in EXCEPTIONS_BEFORE:
        return EXCEPTIONS_BEFORE[word]
    if len(word) <= 2:
        return word
    if word.startswith("'"):
        word = word[1:]
    chars = list(word)
    y_found = False
    for i, c in enumerate(chars):
        if c == "y" and (i == 0 or chars[i - 1] in VOWELS):
            chars[i] = "Y"
            y_found = True
    w = "".join(chars)
    r1, r2 = _regions(w)
    w = _step1a(w)
    if w not in EXCEPTIONS_AFTER_1A:
        w = _step1b(w, r1)
        w = _step1c(w)
        w = _step2(w, r1)
        w = _step3(w, r1, r2)
        w = _step4(w, r2)
        w = _step5(w, r1, r2)
    return w.replace("Y", "y") if y_found else w
