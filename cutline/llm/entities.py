"""Detect personally identifiable information (PII) and secrets in text.

Each entity kind has a prefilter regex, which Arrow evaluates over a whole batch, and a full
pattern, which Python runs only on the texts that pass the prefilter.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from cutline.llm.names import FAMILY_NAMES, GIVEN_NAMES, TITLES
from cutline.llm.surrogates import luhn_remainder


class Mention(NamedTuple):
    """A code point span ``[start, end)``. Mentions of the same entity share all other fields."""

    start: int
    end: int
    kind: str
    style: str
    identity: str


_GENDER_OF_TITLE = {
    title: gender for gender, titles in TITLES.items() for title in titles
}
_GENDER_OF_NAME = {
    name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}
_GIVEN = "|".join(name for name in _GENDER_OF_NAME if len(name) > 1)
_TITLE = "|".join(_GENDER_OF_TITLE)
_NAME = r"\p{Lu}['’]?\p{L}*\p{Ll}(?:-\p{Lu}\p{Ll}+)?"
_HAN_FAMILY = f"(?P<family>[{''.join(FAMILY_NAMES['han'])}])"
_SECRET_NAME = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:]"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEX = "[0-9A-Fa-f]{1,4}"
_START = "(?<![0-9A-Za-z_])"
_END = "(?![0-9A-Za-z_])"

# (kind, prefilter, pattern). For matches with the same start, the earlier entry takes precedence.
_DETECTORS = [
    (
        "secret",
        _SECRET_NAME,
        rf"{_SECRET_NAME} ?[\"']?\K(?=[^\s\"']*[0-9])[^\s\"',;]{{5,}}[\w=]",
    ),
    (
        "secret",
        "AKIA|ghp_|sk-",
        rf"{_START}(?:AKIA[0-9A-Z]{{16}}|(?:ghp_|sk-)[0-9A-Za-z]{{20,}})",
    ),
    (
        "email",
        "@",
        r"(?<![A-Za-z0-9_.%+-])[A-Za-z0-9_.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    ),
    (
        "resident_id",
        "[0-9]{17}",
        rf"{_START}[1-8][0-9]{{5}}(?:19|20)[0-9]{{9}}[0-9Xx]{_END}",
    ),
    (
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        rf"{_START}[3-6][0-9]{{3}}([ -]?)(?:[0-9]{{4}}(?:\1[0-9]{{4}}){{2}}|[0-9]{{6}}\1[0-9]{{5}})"
        + _END,
    ),
    ("ssn", "-[0-9]{2}-[0-9]{4}", rf"{_START}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_END}"),
    (
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        rf"{_START}(?<![0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?[0-9])",
    ),
    (
        "ipv6",
        f"{_HEX}:{_HEX}:[0-9A-Fa-f:]",
        rf"{_START}(?:(?:{_HEX}:){{7}}|(?:{_HEX}:){{2,6}}:(?:{_HEX}:){{0,4}}){_HEX}{_END}",
    ),
    (
        "phone",
        r"\+[0-9]|[0-9]{3}[ .-]?[0-9]{4}",
        rf"{_START}(?:(?:\+1[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[.-])[0-9]{{3}}[ .-][0-9]{{4}}"
        rf"|\+[1-9](?:[ ()-]{{0,2}}[0-9]){{8,13}}|1[3-9][0-9]{{9}}){_END}",
    ),
    (
        "person",
        rf"(?:{_TITLE})\.? \p{{Lu}}",
        rf"\b(?P<title>{_TITLE})\.? (?:(?P<given>{_NAME}) )?(?P<family>{_NAME})",
    ),
    (
        "person",
        rf"(?:{_GIVEN}) \p{{Lu}}",
        rf"\b(?P<given>{_GIVEN}) (?P<family>{_NAME})",
    ),
    (
        "person",
        "姓名|先生|女士|同学|老师",
        rf"姓名[:：] ?{_HAN_FAMILY}(?P<given>\p{{Han}}{{1,2}})"
        rf"|{_HAN_FAMILY}(?P<given>\p{{Han}}{{1,2}}?)??(?P<title>先生|女士|同学|老师)",
    ),
]
_GENDER_OF_HAN_TITLE = {"先生": "male", "女士": "female"}


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, list[Mention]]]:
    """Yield the row index and the sorted, non-overlapping mentions of each text that has any."""
    is_candidate = pc.match_substring_regex(
        texts, "|".join(prefilter for _, prefilter, _ in _DETECTORS)
    )
    candidates = texts.filter(is_candidate)
    prefilter_hits = zip(
        *(
            pc.match_substring_regex(candidates, prefilter).to_pylist()
            for _, prefilter, _ in _DETECTORS
        )
    )
    patterns = [(kind, regex.compile(pattern)) for kind, _, pattern in _DETECTORS]
    for row, text, row_hits in zip(
        np.flatnonzero(is_candidate), candidates.to_pylist(), prefilter_hits
    ):
        mentions = [
            mention
            for (kind, pattern), passes_prefilter in zip(patterns, row_hits)
            if passes_prefilter
            for match in pattern.finditer(text)
            for mention in _parse_mentions(kind, match)
        ]
        if mentions:
            yield row, _remove_overlaps(
                [*mentions, *_find_name_references(text, mentions)]
            )


def _parse_mentions(kind: str, match: regex.Match) -> list[Mention]:
    if kind == "person":
        return list(_extract_name_parts(match))
    raw_text = match[0]
    digits = regex.sub("[^0-9]", "", match[0])
    if kind == "card" and luhn_remainder(digits):
        return []
    if kind == "phone":
        # The last ten digits are the same with and without a country code.
        identity = digits[-min(10, len(digits) - raw_text.startswith("+")) :]
    else:
        identity = {"card": digits, "ssn": digits, "secret": raw_text}.get(
            kind, raw_text.lower()
        )
    return [Mention(*match.span(), kind, "", identity)]


def _extract_name_parts(match: regex.Match) -> Iterator[Mention]:
    """Yield given and family names as separate entities, so each keeps its identity when alone."""
    given = match["given"]
    family = match["family"]
    title = match.groupdict().get("title")
    if given:
        title_gender = _GENDER_OF_TITLE.get(title) or _GENDER_OF_HAN_TITLE.get(
            title, ""
        )
        gender = (
            _GENDER_OF_NAME.get(given)
            or title_gender
            or _GENDER_OF_NAME.get(given[-1], "")
        )
        yield Mention(*match.span("given"), "given_name", gender, given.lower())
    masculine_form = regex.sub("(?<=ов|ев|ин)а$", "", family.lower())
    yield Mention(*match.span("family"), "family_name", "", masculine_form)


def _find_name_references(text: str, mentions: list[Mention]) -> Iterator[Mention]:
    names = {
        text[mention.start : mention.end]: mention
        for mention in mentions
        if mention.kind.endswith("_name")
    }
    for match in regex.finditer(rf"\b{_NAME}", text) if names else ():
        if match[0] in names:
            yield names[match[0]]._replace(start=match.start(), end=match.end())
    # Match Chinese names only in full: there are no word boundaries, and a family name on its own
    # is also a common character.
    full_names = {
        text[family.start : given.end]: (family, given)
        for given, family in zip(mentions, mentions[1:])
        if (given.kind, family.kind, family.end)
        == ("given_name", "family_name", given.start)
    }
    for match in (
        regex.finditer(r"\L<names>", text, names=full_names) if full_names else ()
    ):
        family, given = full_names[match[0]]
        yield family._replace(start=match.start(), end=match.start() + 1)
        yield given._replace(start=match.start() + 1, end=match.end())


def _remove_overlaps(mentions: list[Mention]) -> list[Mention]:
    non_overlapping: list[Mention] = []
    for mention in sorted(mentions, key=lambda m: m.start):
        if not non_overlapping or mention.start >= non_overlapping[-1].end:
            non_overlapping.append(mention)
    return non_overlapping
