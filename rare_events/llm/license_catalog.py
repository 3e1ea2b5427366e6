"""Default sentence patterns and rules for licence scanning.

The patterns match the standard wording of public licences and their notices in normalised form:
lowercase alphanumeric tokens separated by single spaces. Licences use SPDX identifiers.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
FAMILIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A sequence of consecutive sentence ids that identifies a licence; `name?` is optional."""

    license: str
    family: str
    sentences: str


class LicenseCatalog(NamedTuple):
    """Patterns keyed by sentence id, and rules in evaluation order.

    Every sentence that a pattern can match must contain one of the keywords in `cues`.
    """

    sentences: dict[str, str]
    rules: list[LicenseRule]
    cues: str


_GRANT = (
    "(?<!not )(?<!never )(?<!no longer )"
    "(?:(?:licensed|released|distributed|published|available|provided) under|license identifier) "
    "(?:the terms of )?(?:the |an? )?"
)
_CC = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w+)"
_GPL = "(?:gnu )?(?:general public license|gpl)"
_LGPL = "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
_AGPL = "(?:gnu )?(?:affero general public license|agpl)"
_VERSION = (
    " ?(?:as published by the free software foundation )?(?:either )?(?:version |v ?)?"
)
_GNU_GRANT = "you can redistribute it and or modify it under the terms of the "

# Licence names as they appear in one-sentence notices, such as "Released under the MIT License."
_NAMED_LICENSES = (
    ("CC0-1.0", "public_domain", "(?:cc0|creative commons zero)"),
    ("Unlicense", "public_domain", "unlicense"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("Apache-2.0", "permissive", f"apache(?: software)?(?: license)?{_VERSION}2"),
    ("CC-BY", "permissive", rf"{_CC}(?! (?:{_NC}|{_SA}|{_ND})\b)"),
    ("MPL-2.0", "weak_copyleft", f"(?:mozilla public license|mpl){_VERSION}2"),
    ("EPL-2.0", "weak_copyleft", f"(?:eclipse public license|epl){_VERSION}2"),
    ("LGPL-2.1", "weak_copyleft", f"{_LGPL}{_VERSION}2 1"),
    ("LGPL-3.0", "weak_copyleft", f"{_LGPL}{_VERSION}3"),
    ("GPL-2.0", "copyleft", f"{_GPL}{_VERSION}2"),
    ("GPL-3.0", "copyleft", f"{_GPL}{_VERSION}3"),
    ("GPL", "copyleft", f"{_GPL}(?!{_VERSION}[23])"),
    ("AGPL-3.0", "copyleft", f"{_AGPL}{_VERSION}3"),
    ("CC-BY-SA", "copyleft", f"{_CC} {_SA}"),
    ("CC-BY-ND", "no_derivatives", f"{_CC} {_ND}"),
    ("CC-BY-NC", "non_commercial", rf"{_CC} {_NC}(?! (?:{_SA}|{_ND})\b)"),
    ("CC-BY-NC-SA", "non_commercial", f"{_CC} {_NC} {_SA}"),
    ("CC-BY-NC-ND", "non_commercial", f"{_CC} {_NC} {_ND}"),
)

# Sentences from the full licence texts and their recommended file headers.
_CLAUSE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "all_rights_reserved": "all rights reserved",
    "public_domain": "(?<!not )(?:released into|dedicated to|placed in) the public domain",
    "unlicense_freedom": "anyone is free to copy modify publish use compile sell or distribute",
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "the above copyright notice and this permission notice shall be included",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_preamble": "redistribution and use in source and binary forms with or without",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "apache_copy": "you may obtain a copy of the license at",
    "apache_as_is": "distributed under the license is distributed on an as is basis",
    "apache_see": "see the license for the specific language governing permissions",
    "mpl_subject": f"is subject to the terms of the mozilla public license{_VERSION}2 0",
    "mpl_copy": "if a copy of the mpl was not distributed with this file",
    "gnu_no_warranty": "is distributed in the hope that it will be useful but without any warranty",
    "gnu_see": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu_copy": r"you should have received a copy of the gnu (?:\w+ )?general public license",
    "as_is": r"software is provided (?:by (?:\w+ ){1,8})?as is",
    "no_liability": r"in no event shall (?:\w+ ){1,10}be liable",
}

_COPYRIGHT_HEADER = "copyright? all_rights_reserved?"
_BSD = f"{_COPYRIGHT_HEADER} bsd_preamble bsd_source bsd_binary"
_DISCLAIMER = "as_is? no_liability?"


def _notice_id(name: str) -> str:
    return "under_" + name.lower().replace("-", "_").replace(".", "_")


# A rule consumes the sentences it matches, so longer rules must precede the ones they contain.
_RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD} bsd_advertising bsd_endorsement {_DISCLAIMER}",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD} bsd_endorsement {_DISCLAIMER}"),
    LicenseRule("BSD-2-Clause", "permissive", f"{_BSD} {_DISCLAIMER}"),
    LicenseRule(
        "MIT",
        "permissive",
        f"{_COPYRIGHT_HEADER} mit_permission mit_condition {_DISCLAIMER}",
    ),
    LicenseRule(
        "ISC", "permissive", f"{_COPYRIGHT_HEADER} isc_permission {_DISCLAIMER}"
    ),
    LicenseRule("Unlicense", "public_domain", "public_domain unlicense_freedom"),
    LicenseRule(
        "MPL-2.0", "weak_copyleft", f"{_COPYRIGHT_HEADER} mpl_subject mpl_copy?"
    ),
    *(
        LicenseRule(name, family, f"{_COPYRIGHT_HEADER} {_notice_id(name)}")
        for name, family, _ in _NAMED_LICENSES
    ),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "public_domain"),
    LicenseRule(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        "copyright? all_rights_reserved",
    ),
]

CATALOG = LicenseCatalog(
    _CLAUSE_PATTERNS
    | {
        _notice_id(name): f"(?:{_GRANT}|{_GNU_GRANT}){pattern}"
        for name, _, pattern in _NAMED_LICENSES
    },
    _RULES,
    "advertising distribut domain endorse liable licen permission provided right under warrant",
)
