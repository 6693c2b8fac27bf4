"""Sentence patterns for common licence notices, and rules that map their sequences to licences.

Sentence patterns match normalised text: lowercase, American spelling, single spaces, no
punctuation except dots inside numbers, and versions as bare numbers ("v2.0" becomes "2").
"""

from typing import NamedTuple

# Ordered from least to most restrictive for reuse.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)

# Only sentences containing a keyword are scanned. A strong keyword alone indicates legal language.
STRONG_KEYWORDS = ("licens", "licenc", "copyright", "©", "public domain", "redistribut")
WEAK_KEYWORDS = (
    "reserved",
    "réservés",
    "reservados",
    "vorbehalten",
    "permission",
    "warrant",
    "software",
    "altered",
    "commons",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
)

# Regex replacements that normalise common sentence variants, applied in order.
NORMALIZATION_RULES = (
    (r"©|\(c\)", " copyright "),
    (r"(?<=\d)\+", " or later"),
    (r"(?<!\d)\.|\.(?!\d)|[^\p{L}\p{N}.]+", " "),
    (r" +", " "),
    (r"licenc", "licens"),
    (r"(?:\bversion |\bver |\bv ?|(?<=gpl)v?)(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r" +", " "),
    (r"\b(?:gnu )?affero (?:gnu )?general public license", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) (?:gnu )?general public license", "lgpl"),
    (r"\b(?:gnu )?general public license", "gpl"),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\b(?:creative commons|cc) (?:attribution|by)\b", "cc by"),
    (r"\b(?:creative commons|cc) zero\b", "cc0"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:atives|ative works|s)\b", "nd"),
)

# A licence name matches only as part of a grant (e.g. "licensed under") that is not negated.
_NOT_NEGATED = r"(?<!\b(?:not|never|no longer) (?:\p{L}{1,12} )?(?:\p{L}{1,12} )?under)"
_UNDER = rf"\b(?:under{_NOT_NEGATED}|subject to|governed by|license identifier)"
_GRANT = rf"(?:{_UNDER} (?:\S+ ){{0,12}}?|^ ?license )"

_GNU_VERSIONS = {"AGPL": ("3",), "LGPL": ("3", "2.1", "2"), "GPL": ("3", "2", "1")}
_CC_VERSIONS = ("4", "3", "2.5", "2")
_CC_CATEGORIES = {
    "CC-BY-NC-ND": "noncommercial",
    "CC-BY-NC-SA": "noncommercial",
    "CC-BY-NC": "noncommercial",
    "CC-BY-ND": "no_derivatives",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}


def _grant_pattern(name_pattern: str) -> str:
    return rf"{_GRANT}(?:{name_pattern})\b"


def _version_patterns(
    prefix: str, name_pattern: str, versions: tuple[str, ...]
) -> dict[str, str]:
    return {
        f"{prefix}{v}": _grant_pattern(rf"{name_pattern}\Q{v}\E(?!\.)")
        for v in versions
    }


# Patterns by sentence id. A sentence is tagged with every id it matches, in this order.
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright \d{4}\b",
    "rights_reserved": r"\b(?:all rights reserved|tous droits réservés|alle rechte vorbehalten"
    r"|todos los derechos reservados)",
    "mit_grant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"above copyright notice and this permission notice .{0,40}shall be included",
    "isc_grant": r"permission to use copy modify and (?:or )?distribute this software for any "
    r"purpose with or without fee is hereby granted",
    "isc_notice": r"provided that the above copyright notice and this permission notice appear",
    "bsd_grant": r"redistribution and use in source and binary forms with or without modification",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "zlib_grant": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "zlib_altered": r"altered source versions must be plainly marked as such",
    "unlicense_grant": r"this is free and unencumbered software released into the public domain",
    "as_is": r"(?:software|program|work) is provided .{0,80}\bas is\b",
    "no_warranty": r"distributed in the hope that it will be useful but without any warranty",
    "public_domain": r"(?<!not )\b(?:is|released|placed|dedicated) (?:in|into|to) "
    r"the public domain",
    "mit": _grant_pattern("mit|expat"),
    "isc": _grant_pattern("isc"),
    "zlib": _grant_pattern("zlib"),
    "unlicense": _grant_pattern("unlicense"),
    "bsd3": _grant_pattern("bsd 3 clause|(?:3 clause|new|modified|revised) bsd"),
    "bsd2": _grant_pattern("bsd 2 clause|(?:2 clause|simplified) bsd"),
    "bsd": _grant_pattern("bsd"),
    "apache2": _grant_pattern("apache (?:software )?(?:license )?2"),
    "apache": _grant_pattern("apache"),
    "mpl2": _grant_pattern("mpl 2"),
    "epl2": _grant_pattern("epl 2"),
    "epl1": _grant_pattern("epl 1"),
    "cc0": _grant_pattern("cc0"),
    **{family.lower(): _grant_pattern(family.lower()) for family in _GNU_VERSIONS},
    **_version_patterns("gnu_", r"[al]?gpl (?:[^\d ]+ ){0,9}?", ("3", "2.1", "2", "1")),
    "or_later": r"gpl .{0,120}\bor (?:at your option )?(?:any )?later\b",
    **{
        name.lower(): _grant_pattern(
            name.lower().replace("-", " ") + r"(?! (?:nc|nd|sa)\b)"
        )
        for name in _CC_CATEGORIES
    },
    **_version_patterns("cc_", r"cc by (?:(?:nc|nd|sa|license) ){0,3}", _CC_VERSIONS),
}


class LicenseRule(NamedTuple):
    """A licence and its ordered sequence of sentence ids; a trailing ``?`` marks an id optional."""

    license: str
    category: str
    sequence: str


def _spdx_version(version: str) -> str:
    return version if "." in version else f"{version}.0"


def _gnu_rules() -> list[LicenseRule]:
    rules = []
    for family, versions in _GNU_VERSIONS.items():
        category = "weak_copyleft" if family == "LGPL" else "copyleft"
        for version in versions:
            name = f"{family}-{_spdx_version(version)}"
            sequence = f"{family.lower()} gnu_{version}"
            rules.append(
                LicenseRule(f"{name}-or-later", category, f"{sequence} or_later")
            )
            rules.append(LicenseRule(f"{name}-only", category, sequence))
        rules.append(LicenseRule(family, category, family.lower()))
    return rules


def _cc_rules() -> list[LicenseRule]:
    rules = []
    for name, category in _CC_CATEGORIES.items():
        for version in _CC_VERSIONS:
            spdx_id = f"{name}-{_spdx_version(version)}"
            rules.append(LicenseRule(spdx_id, category, f"{name.lower()} cc_{version}"))
        rules.append(LicenseRule(name, category, name.lower()))
    return rules


# The standard copyright header of a licence text; it does not restrict the grant that follows.
HEADING = "copyright rights_reserved"
_BSD = "bsd_grant bsd_source bsd_binary"

# Earlier rules consume their matched sentences, so a longer licence must precede any it contains.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", f"{_BSD} bsd_advertising bsd_endorsement"
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} bsd_endorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("BSD-3-Clause", "permissive", "bsd3 bsd?"),
    LicenseRule("BSD-2-Clause", "permissive", "bsd2 bsd?"),
    LicenseRule("BSD", "permissive", "bsd"),
    LicenseRule("MIT", "permissive", "mit_grant mit_notice"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenseRule("MIT", "permissive", "mit"),
    LicenseRule("ISC", "permissive", "isc_grant isc_notice"),
    LicenseRule("0BSD", "permissive", "isc_grant as_is"),
    LicenseRule("ISC", "permissive", "isc"),
    LicenseRule("Zlib", "permissive", "zlib_grant zlib_origin zlib_altered"),
    LicenseRule("Zlib", "permissive", "zlib"),
    LicenseRule("Apache-2.0", "permissive", "apache2 apache?"),
    LicenseRule("Apache", "permissive", "apache"),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl2"),
    LicenseRule("EPL-2.0", "weak_copyleft", "epl2"),
    LicenseRule("EPL-1.0", "weak_copyleft", "epl1"),
    *_gnu_rules(),
    *_cc_rules(),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant public_domain?"),
    LicenseRule("Unlicense", "public_domain", "public_domain? unlicense"),
    LicenseRule("CC0-1.0", "public_domain", "public_domain? cc0"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "proprietary", "rights_reserved"),
)
