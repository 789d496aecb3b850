"""Detect personally identifiable information (PII) and secrets in text.

Each mention has a normalised `value` that does not depend on formatting, such as the case of an
email address, the separators in a number, or whether a family name appears with its given name.
"""

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from dbvitals.llm.arrays import sizes_to_offsets
from dbvitals.llm.person_names import (
    GENDER_OF_NAME,
    GENDER_OF_TITLE,
    GENDERED_FAMILY_ENDINGS,
)


class Mention(NamedTuple):
    """An entity mention: its span in code points, entity type and normalised value."""

    start: int
    end: int
    kind: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_KEY_PREFIX = r"AKIA|ASIA|gh[pousr]_|xox[bp]-|sk_live_|sk-"
_SECRET_LABEL = (
    r"pass(?:word|wd|wort|phrase)|pwd|secret|token|(?:api|access|secret)[_-]?key"
)

# Each named group captures only the sensitive value, so labels and prefixes are left unchanged.
_STRUCTURED_PII_PATTERN = regex.compile(
    rf"""(?<![^\W_])(?:
        (?<![_.+%-])(?P<email>[\w.+%-]++@(?:[\w-]++\.)+\p{{L}}{{2,}})
      | (?=[A-Z0-9]{{20}}\b|[a-z])(?:{_KEY_PREFIX})(?P<secret>[A-Za-z0-9_-]{{16,}})
      | (?i:{_SECRET_LABEL})["']?[ \t]*(?:=|:(?=[ \t]*(?:["']|\S*[0-9])))[ \t]*["']?
        (?P<secret>[^\s"']{{5,}}[^\s"'.,;)])
      | (?P<iban>[A-Z]{{2}}[0-9]{{2}}(?:\ ?[A-Z0-9]{{4}}){{2,7}}(?:\ ?[A-Z0-9]{{1,3}})?)\b
      | (?P<card>[2-6][0-9]{{3}}(?:(?:[ -]?[0-9]{{4}}){{3}}|[ -]?[0-9]{{6}}[ -]?[0-9]{{4,5}}))\b
      | (?P<ssn>[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}})\b
      | (?<![0-9]\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})\b(?!\.[0-9])
      | (?<!:)(?P<ipv6>[0-9A-Fa-f]{{4}}:(?:[0-9A-Fa-f]{{0,4}}:){{1,6}}[0-9A-Fa-f]{{1,4}})\b
      | (?:\+?1[ .-]?)?(?P<phone>(?:\([0-9]{{3}}\)\ ?|[0-9]{{3}}[.-])[0-9]{{3}}[.-][0-9]{{4}})\b
      | \+(?:[17]|[0-9]{{2}}(?:[0-9](?=[ .-]))?)[ .-]?
        (?P<phone>\(?[0-9](?:\)?[ .-]?[0-9]){{6,11}})\b
    )""",
    regex.VERBOSE,
)

_TITLE = "|".join(GENDER_OF_TITLE)
_GIVEN = "|".join(name.capitalize() for name in GENDER_OF_NAME)
_NAME_PART = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_PERSON_NAME_PATTERN = regex.compile(
    rf"""\b(?:
        (?:(?P<title>{_TITLE})\.?\ ){{1,3}}+(?:(?P<given>{_NAME_PART})\ )?
      | (?:(?P<given>{_GIVEN})\ ){{1,3}}(?:\p{{Lu}}\.\ )?
    )(?P<family>{_NAME_PART})\b""",
    regex.VERBOSE,
)
_CAPITALISED = regex.compile(rf"\b(?:{_NAME_PART}|\p{{Lu}}{{2,}})\b")

# Prefilter with Arrow's regex engine to find the few lines that could match the patterns above.
_PREFILTER_PATTERNS = (
    rf"[0-9@=:]|{_KEY_PREFIX}",
    rf"(?:(?:{_TITLE})\.?|{_GIVEN}) [^a-z]",
)


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum of a card number, which is 0 if the number is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN, which is 1 if the IBAN is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield the index, text and sorted, non-overlapping mentions of each text that has any."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    offsets = sizes_to_offsets(lines_per_text.value_lengths().to_numpy())
    structured_mask, name_mask = (
        pc.match_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
        for pattern in _PREFILTER_PATTERNS
    )
    candidate_lines = np.flatnonzero(structured_mask | name_mask)
    for text_idx in np.unique(
        np.searchsorted(offsets, candidate_lines, side="right") - 1
    ).tolist():
        text = texts[text_idx].as_py()
        line_slice = slice(offsets[text_idx], offsets[text_idx + 1])
        mentions, start = [], 0
        for line, is_candidate in zip(
            text.split("\n"), structured_mask[line_slice].tolist(), strict=True
        ):
            if is_candidate:
                mentions += _find_structured_mentions(text, start, start + len(line))
            start += len(line) + 1
        if name_mask[line_slice].any():
            covered = {
                pos for mention in mentions for pos in range(mention.start, mention.end)
            }
            names = _find_name_mentions(text)
            mentions += [
                name
                for name in names
                if covered.isdisjoint(range(name.start, name.end))
            ]
        if mentions:
            yield text_idx, text, sorted(mentions)


def _find_structured_mentions(text: str, start: int, end: int) -> Iterator[Mention]:
    for match in _STRUCTURED_PII_PATTERN.finditer(text, start, end):
        kind = match.lastgroup
        if value := _value(kind, match[kind]):
            yield Mention(*match.span(kind), kind, value)


def _value(kind: str, raw_value: str) -> str | None:
    """Return the normalised value of a match, or None if it fails validation."""
    alphanumeric = "".join(filter(str.isalnum, raw_value))
    match kind:
        case "email":
            return "".join(char.lower()[0] for char in raw_value)
        case "secret":
            return raw_value if len(alphanumeric) >= 4 else None
        case "card":
            return alphanumeric if luhn_checksum(alphanumeric) == 0 else None
        case "iban":
            return alphanumeric if iban_remainder(alphanumeric) == 1 else None
        case "ipv4":
            return ".".join(str(int(octet)) for octet in raw_value.split("."))
        case "ipv6":
            try:
                return ipaddress.IPv6Address(raw_value).compressed
            except ValueError:
                return None
    return alphanumeric


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Yield each part of a full or titled name, including standalone uses anywhere in the text."""
    kind_by_name: dict[str, str] = {}
    for name_match in _PERSON_NAME_PATTERN.finditer(text):
        title = next(iter(name_match.captures("title")), None)
        for given_name in name_match.captures("given"):
            gender = GENDER_OF_NAME.get(given_name.lower()) or GENDER_OF_TITLE[title]
            kind = "family_name" if gender == "unknown" else f"{gender}_name"
            kind_by_name.setdefault(given_name.lower(), kind)
        family_name = _normalise_family_name(name_match["family"].lower())
        kind_by_name.setdefault(
            family_name, f"{GENDER_OF_NAME.get(family_name, 'family')}_name"
        )
    for word_match in _CAPITALISED.finditer(text) if kind_by_name else ():
        value = word_match[0].lower()
        value = value if value in kind_by_name else _normalise_family_name(value)
        if value in kind_by_name:
            yield Mention(*word_match.span(), kind_by_name[value], value)


def _normalise_family_name(name: str) -> str:
    is_female_form = name.endswith("а") and name[:-1].endswith(GENDERED_FAMILY_ENDINGS)
    return name[:-1] if is_female_form and name not in GENDER_OF_NAME else name
