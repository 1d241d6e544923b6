"""Transducers that deobfuscate identifiers and track character offsets in the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

# Maps Cyrillic and Greek homoglyphs to the Latin letters they resemble.
_HOMOGLYPH_TABLE = str.maketrans(
    "аеіјорсѕухАВЕКМНОРСТХ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeijopcsyxABEKMHOPCTX" "aikvopuABEZHIKMNOPTYX",
)

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# Spelled-out forms of "@" and "." in the same languages.
AT_WORDS = "at|ät|arobase|arroba"
DOT_WORDS = "dot|punkt|point|punto"
DIGIT_WORDS = "|".join(_WORD_TO_DIGIT)

# Common top-level domains, excluding those that are also ordinary words.
_COMMON_TLDS = frozenset(
    "com org net edu gov info biz io co eu uk de fr es ch nl ca au br mx ru cn jp".split()
)

_MIN_DIGITS = 4


class OffsetMap:
    """Maps offsets in a rewritten text back to the source text."""

    def __init__(self):
        self._starts, self._edits = [0], [(0, 0, 0)]

    def record(self, start: int, end: int, source_start: int, source_end: int) -> None:
        """Record the source span of a rewritten span. Spans must be recorded in text order."""
        self._starts.append(start)
        self._edits.append((end, source_start, source_end))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span for a non-empty span of the rewritten text."""
        return self._origin(start)[0], self._origin(end - 1)[1]

    def _origin(self, position: int) -> tuple[int, int]:
        end, source_start, source_end = self._edits[
            bisect_right(self._starts, position) - 1
        ]
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1


class Transducer(NamedTuple):
    """A rewrite rule that replaces each ``pattern`` match with its ``output`` and copies the rest.

    If ``context`` is set, the rule applies only within context matches that satisfy the ``accepts``
    predicate.
    """

    pattern: re.Pattern
    output: Callable[[re.Match], str]
    context: re.Pattern = re.compile(r"(?s).+")
    accepts: Callable[[re.Match], bool] = bool

    def apply(self, text: str) -> tuple[str, OffsetMap]:
        """Return the rewritten text and an offset map back to the input."""
        parts = []
        offset_map = OffsetMap()
        source_pos = 0
        output_pos = 0
        for context_match in filter(self.accepts, self.context.finditer(text)):
            for match in self.pattern.finditer(text, *context_match.span()):
                replacement = self.output(match)
                if replacement != match[0]:
                    output_pos += match.start() - source_pos + len(replacement)
                    offset_map.record(
                        output_pos - len(replacement), output_pos, *match.span()
                    )
                    parts += (text[source_pos : match.start()], replacement)
                    source_pos = match.end()
        return "".join([*parts, text[source_pos:]]), offset_map


def deobfuscate(text: str) -> tuple[str, Callable[[int, int], tuple[int, int]]]:
    """Apply all rules. Return the plain text and a function that maps its spans to source spans."""
    offset_maps = []
    for transducer in DEOBFUSCATION_RULES:
        text, offset_map = transducer.apply(text)
        offset_maps.append(offset_map)

    def to_source_span(start: int, end: int) -> tuple[int, int]:
        for offset_map in reversed(offset_maps):
            start, end = offset_map.source(start, end)
        return start, end

    return text, to_source_span


@lru_cache(maxsize=1 << 16)
def _normalize_character(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Nd":
        return str(unicodedata.decimal(character))
    if category in ("Cf", "Pd"):
        return "" if category == "Cf" else "-"
    normalized = (
        unicodedata.normalize("NFKC", character)
        .translate(_HOMOGLYPH_TABLE)
        .replace("。", ".")
    )
    return normalized if normalized.isascii() and len(normalized) == 1 else character


def _replace_email_separator(found: re.Match) -> str:
    return "@" if found["at"] else "."


def _replace_number_token(found: re.Match) -> str:
    if found["digit"]:
        return _WORD_TO_DIGIT.get(found["digit"].casefold(), found[0])
    return "+" if found["plus"] else "." if found["dot"] else ""


def _is_obfuscated_number(run: re.Match) -> bool:
    """Return True if the match looks like a spelled-out numeric identifier.

    A single digit word next to a number, or a sequence too short for an identifier, is treated as
    ordinary prose.
    """
    remainder, num_digit_words = _DIGIT_WORD_PATTERN.subn("", run[0])
    is_spelled_out = num_digit_words > 1 or any(map(str.isalpha, remainder))
    return (
        is_spelled_out
        and num_digit_words + sum(map(str.isdigit, remainder)) >= _MIN_DIGITS
    )


def _is_obfuscated_email(found: re.Match) -> bool:
    """Return True if the match is likely an email address, not prose like "look at example.com"."""
    local_part = found["name"]
    separator = found["at"].strip()
    domain = found["domain"]
    if separator == "@" and " " not in domain:
        return True
    username_match = re.search("[A-Za-z][0-9_]|[A-Za-z][.][A-Za-z0-9]", local_part)
    has_common_tld = re.split("[ .]", domain)[-1].lower() in _COMMON_TLDS
    return has_common_tld and bool(" " in domain or separator == "AT" or username_match)


_DIGIT_WORD_PATTERN = re.compile(rf"(?i)\b(?:{DIGIT_WORDS})\b")
_NUMBER_PART_PATTERN = rf"(?:\b(?:{DIGIT_WORDS})\b|[0-9]+(?![0-9]))"
_SPELLED_DOT_PATTERN = rf" (?:{DOT_WORDS}) "
_LOCAL_PART_CHAR_PATTERN = r"[a-z0-9._%+-]"

HOMOGLYPHS = Transducer(
    re.compile(r"[^\x00-\x7f\xc0-\xff]"), lambda found: _normalize_character(found[0])
)
BRACKETED_SEPARATORS = Transducer(
    re.compile(rf"(?i) ?[\[({{<] ?(?:(?P<at>@|{AT_WORDS})|\.|{DOT_WORDS}) ?[\])}}>] ?"),
    _replace_email_separator,
)
SPELLED_DIGITS = Transducer(
    re.compile(
        rf"(?i)\b(?P<digit>{DIGIT_WORDS})\b|(?P<plus>plus )|(?P<dot>{_SPELLED_DOT_PATTERN})|,? "
    ),
    _replace_number_token,
    re.compile(
        rf"(?i)(?:\bplus )?{_NUMBER_PART_PATTERN}(?:(?:{_SPELLED_DOT_PATTERN}|[ ,.()-]{{1,2}}){_NUMBER_PART_PATTERN})*"
    ),
    _is_obfuscated_number,
)
SPELLED_EMAILS = Transducer(
    re.compile(rf"(?i) (?P<at>@|{AT_WORDS}) |{_SPELLED_DOT_PATTERN}"),
    _replace_email_separator,
    re.compile(
        rf"(?i)(?<!{_LOCAL_PART_CHAR_PATTERN})(?P<name>{_LOCAL_PART_CHAR_PATTERN}{{1,64}}(?:{_SPELLED_DOT_PATTERN}{_LOCAL_PART_CHAR_PATTERN}{{1,64}}){{0,8}})"
        rf"(?P<at>@| (?:@|{AT_WORDS}) )"
        rf"(?P<domain>(?:[a-z0-9-]{{1,63}}(?:\.|{_SPELLED_DOT_PATTERN})){{1,8}}[a-z]{{2,24}})(?![\w@-])"
    ),
    _is_obfuscated_email,
)
DEOBFUSCATION_RULES = (HOMOGLYPHS, BRACKETED_SEPARATORS, SPELLED_DIGITS, SPELLED_EMAILS)
