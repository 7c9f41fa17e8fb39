"""Column expressions for tokenizing and normalizing text. All run natively in the JVM."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters for documents.
DOCUMENT_DELIMITERS = " \t,;.?!:@[](){}_*/-|"

# Token delimiters for prose: ASCII whitespace, digits and punctuation, except the hyphen and the
# vertical bar.
PROSE_DELIMITERS = "".join(
    char
    for char in string.whitespace + string.digits + string.punctuation
    if char not in "-|"
)

# Token delimiters for email.
MAIL_DELIMITERS = " \n\r@$/#.-:&*+=[]?!(){},'\">_<;%"

# English stop words for streaming text.
STOP_WORDS = """
    the be a an and of to in am is are at not that have i it for on with he she as you do this but
    his by from they we her or will my one all s if any our may your these d me so what him
""".split()

# (pattern, placeholder) pairs for email normalization, applied in order. The lookbehind keeps
# address matching linear-time on long strings without whitespace.
MAIL_PLACEHOLDERS = (
    (r"<[^<>]+>", " "),
    (r"[0-9]+", "number"),
    (r"https?://\S*", "httpaddr"),
    (r"(?<!\S)\S+@\S+", "emailaddr"),
    (r"[$]+", "dollar"),
)


def char_class(characters: str) -> str:
    """Build a regex character class that matches exactly the given characters.

    Escaping each as a code point makes metacharacters literal. It also lets Java match the class
    with one table lookup, which is many times faster than a class that includes ranges.
    """
    escaped = "".join(
        f"\\x{{{ord(character):x}}}" for character in sorted(set(characters))
    )
    return f"[{escaped}]"


def negated_char_class(characters: str) -> str:
    """Build a regex character class that matches anything except the given characters."""
    return f"[^{char_class(characters)[1:]}"


def tokens(text: Column | str, delimiters: str) -> Column:
    """Split text into non-empty tokens on the given delimiters and on line breaks."""
    return F.regexp_extract_all(
        text, F.lit(negated_char_class(delimiters + "\r\n") + "+"), 0
    )


def tokenize_prose(text: Column, keep_empty: bool = False) -> Column:
    """Tokenize a line of prose, preserving case and hyphens.

    With ``keep_empty``, an empty line or a delimiter before the first word adds an empty token.
    """
    words = tokens(text, PROSE_DELIMITERS)
    if not keep_empty:
        return words
    starts_empty = text.rlike(
        rf"\A(?:\z|{char_class(PROSE_DELIMITERS)}++{negated_char_class(PROSE_DELIMITERS)})"
    )
    return F.when(starts_empty, F.array_prepend(words, "")).otherwise(words)


def normalize_text(text: Column | str) -> Column:
    """Lowercase text, strip HTML tags, and mask numbers, URLs, email addresses and dollar signs."""
    normalized = F.lower(text)
    for pattern, placeholder in MAIL_PLACEHOLDERS:
        normalized = F.regexp_replace(normalized, pattern, placeholder)
    return normalized


def clean_tokens(text: Column | str) -> Column:
    """Tokenize a message, keeping only ASCII letters and digits in each token."""
    allowed_chars = string.ascii_letters + string.digits
    cleaned = F.regexp_replace(
        text, negated_char_class(allowed_chars + MAIL_DELIMITERS) + "+", ""
    )
    return tokens(cleaned, MAIL_DELIMITERS)
