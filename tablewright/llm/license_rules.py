"""Known license sentence patterns, and the rules that map sequences of them to licenses.

Patterns are matched against normalized sentences: lowercase ASCII words and numbers separated by single spaces, with
``licence`` replaced by ``license`` and the copyright sign by ``copyright``. For example, ``CC BY-NC 4.0`` becomes
``cc by nc 4 0``.
"""

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


@dataclass(frozen=True)
class LicenseRule:
    """A sentence sequence that identifies a license. Licenses are named by SPDX identifier where one exists.

    Attributes:
        sentences: space-separated IDs of consecutive sentences. A trailing ``?`` marks a sentence as optional.
    """

    license: str
    category: str
    sentences: str


@dataclass(frozen=True)
class LicenseCatalog:
    """The keywords, sentence patterns and rules used by a license scan.

    Attributes:
        keywords: lowercase substrings used as a prefilter. Text without any is skipped, so every known sentence must
            contain one.
        sentences: maps each sentence ID to a regular expression that matches whole words within a sentence.
        rules: applied in order; a sentence consumed by one rule cannot be matched by later rules.
    """

    keywords: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[LicenseRule, ...]


_KEYWORDS = (
    "licen",
    "copyright",
    "\N{COPYRIGHT SIGN}",
    "rights",
    "permi",
    "distribut",
    "warrant",
    "liable",
    "domain",
    "under",
    "governed",
    "subject",
    "misrepresent",
    "acknowledg",
)

# Matches the phrase before the license name in a one-sentence notice, such as "licensed under the".
_GRANT_PATTERN = (
    "(?<!not )(?<!never )(?<!no longer )"
    "(?:(?:licensed|released|distributed|published|available|provided|modify it|redistribute it)(?: to you)? under"
    "|governed by|subject to|spdx license identifier|^license)"
    "(?: the terms(?: and conditions)? of)?(?: the| an?)? "
)
_VERSION = "(?: as published by the free software foundation)?(?: either)?(?: version | v | v|v| )"
_CC_BY = "(?:cc by|creative commons attribution)"
_CC_NC = "(?:nc|non ?commercial)"
_CC_SA = "(?:sa|share ?alike)"
_CC_ND = "(?:nd|no ?deriv(?:ative)?s?)"
_GPL = "(?:gnu )?(?:general public license(?: gpl)?|gpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)"
_AGPL = "(?:gnu )?(?:affero general public license|agpl)"

# Licenses that a notice can reference by name, mapped to (category, name pattern).
_NAMED_LICENSES = {
    "MIT": ("permissive", "(?:mit|expat)"),
    "Apache-2.0": ("permissive", f"apache(?: software)?(?: license)?{_VERSION}2"),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    ),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    "ISC": ("permissive", "isc"),
    "Zlib": ("permissive", "zlib"),
    "BSL-1.0": ("permissive", "(?:boost software license|bsl 1 0)"),
    "MPL-2.0": ("weak_copyleft", f"(?:mozilla public license|mpl){_VERSION}2"),
    "EPL-2.0": ("weak_copyleft", f"(?:eclipse public license|epl){_VERSION}2"),
    "LGPL-2.1": ("weak_copyleft", f"{_LGPL}{_VERSION}2 1"),
    "LGPL-3.0": ("weak_copyleft", f"{_LGPL}{_VERSION}3"),
    "LGPL": ("weak_copyleft", f"(?>{_LGPL})(?!{_VERSION}(?:2 1|3))"),
    "GPL-2.0": ("copyleft", f"{_GPL}{_VERSION}2"),
    "GPL-3.0": ("copyleft", f"{_GPL}{_VERSION}3"),
    "GPL": ("copyleft", f"(?>{_GPL})(?!{_VERSION}[23])"),
    "AGPL-3.0": ("copyleft", f"{_AGPL}(?:v3)?"),
    "CC0-1.0": ("public_domain", "(?:cc0|cc zero|creative commons (?:zero|cc0))"),
    "Unlicense": ("public_domain", "unlicense"),
}
# Creative Commons license variants. Each is recognized with or without a version.
_CREATIVE_COMMONS_LICENSES = {
    "CC-BY": ("permissive", f"{_CC_BY}(?! {_CC_NC}| {_CC_SA}| {_CC_ND})"),
    "CC-BY-SA": ("copyleft", f"{_CC_BY} {_CC_SA}"),
    "CC-BY-ND": ("restricted", f"{_CC_BY} {_CC_ND}"),
    "CC-BY-NC": ("restricted", f"{_CC_BY} {_CC_NC}(?! {_CC_SA}| {_CC_ND})"),
    "CC-BY-NC-SA": ("restricted", f"{_CC_BY} {_CC_NC} {_CC_SA}"),
    "CC-BY-NC-ND": ("restricted", f"{_CC_BY} {_CC_NC} {_CC_ND}"),
}
_NAMED_LICENSES |= {
    name + suffix: (category, pattern + version_pattern)
    for name, (category, pattern) in _CREATIVE_COMMONS_LICENSES.items()
    for suffix, version_pattern in {
        "-4.0": " 4 0",
        "-3.0": " 3 0",
        "": "(?! [34] 0)",
    }.items()
}

# Patterns for the opening words of sentences in public license texts and standard file headers.
_BODY_SENTENCES = {
    "copyright": r"copyright(?: copyright| c)* \d{4}",
    "rights_reserved": "(?<!not )all rights (?:are )?reserved",
    "no_copying": "(?:may not be|no part of this \\w+ may be) (?:reproduced|copied|redistributed).{0,300} permission",
    "public_domain": "(?<!not )(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "unlicense_grant": "this is free and unencumbered software(?= released into the public domain)",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_notice": "the above copyright notice and this permission notice.{0,40} shall be included in all copies",
    "as_is": "the software is provided as is without warranty of any kind",
    "not_liable": "in no event (?:shall|will) .{1,120} be (?:held )?liable",
    "isc_grant": "permission to use copy modify and(?: or)? distribute this software for any purpose with or "
    "without fee",
    "isc_as_is": "the software is provided as is and .{1,60} disclaims? all warranties",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display the "
    "following acknowledge?ment",
    "bsd_endorsement": "be used to endorse or promote products derived from this software without specific prior "
    "written permission",
    "bsd_as_is": "this software is provided by .{1,120} as is and any express(?:ed)? or implied warranties",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "apache_copy": "you may obtain a copy of the license at",
    "gnu_no_warranty": "is distributed in the hope that it will be useful but without any warranty",
}

# Match the copyright header as part of the license below it, so the work is not classified as proprietary.
_COPYRIGHT_HEADER = "copyright? rights_reserved?"
_BSD_START = f"{_COPYRIGHT_HEADER} bsd_grant bsd_source bsd_binary"
_BSD_END = "bsd_as_is? not_liable?"

STANDARD_LICENSES = LicenseCatalog(
    keywords=_KEYWORDS,
    sentences=_BODY_SENTENCES
    | {
        f"notice:{name}": _GRANT_PATTERN + pattern
        for name, (_, pattern) in _NAMED_LICENSES.items()
    },
    rules=(
        LicenseRule(
            "BSD-4-Clause",
            "permissive",
            f"{_BSD_START} bsd_advertising bsd_endorsement? {_BSD_END}",
        ),
        LicenseRule(
            "BSD-3-Clause", "permissive", f"{_BSD_START} bsd_endorsement {_BSD_END}"
        ),
        LicenseRule("BSD-2-Clause", "permissive", f"{_BSD_START} {_BSD_END}"),
        LicenseRule(
            "MIT",
            "permissive",
            f"{_COPYRIGHT_HEADER} mit_grant mit_notice as_is? not_liable?",
        ),
        LicenseRule(
            "MIT-0", "permissive", f"{_COPYRIGHT_HEADER} mit_grant as_is not_liable?"
        ),
        LicenseRule(
            "ISC", "permissive", f"{_COPYRIGHT_HEADER} isc_grant isc_as_is? not_liable?"
        ),
        LicenseRule(
            "Zlib",
            "permissive",
            f"{_COPYRIGHT_HEADER} not_liable? zlib_grant zlib_origin",
        ),
        LicenseRule("BSL-1.0", "permissive", f"{_COPYRIGHT_HEADER} boost_grant"),
        LicenseRule("Unlicense", "public_domain", "unlicense_grant public_domain"),
        *(
            LicenseRule(
                name,
                category,
                f"{_COPYRIGHT_HEADER} notice:{name} apache_copy? gnu_no_warranty?",
            )
            for name, (category, _) in _NAMED_LICENSES.items()
        ),
        LicenseRule("Public-Domain", "public_domain", "public_domain"),
        LicenseRule(
            "All-Rights-Reserved",
            "proprietary",
            "copyright? rights_reserved no_copying?",
        ),
        LicenseRule("All-Rights-Reserved", "proprietary", "copyright? no_copying"),
    ),
)
